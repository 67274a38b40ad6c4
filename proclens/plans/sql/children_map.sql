-- Child pids per tick and parent.
WITH raw AS (SELECT DISTINCT ON (host, ts, pid) * FROM raw_samples),
kids AS (
    SELECT host, ts, ppid, list_sort(list(DISTINCT pid)) AS children
    FROM raw WHERE ppid IS NOT NULL GROUP BY host, ts, ppid
)
SELECT * FROM kids
