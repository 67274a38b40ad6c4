-- Each reading with its children at the same tick.
WITH raw AS (SELECT DISTINCT ON (host, ts, pid) * FROM raw_samples),
kids AS (
    SELECT host, ts, ppid, list_sort(list(DISTINCT pid)) AS children
    FROM raw WHERE ppid IS NOT NULL GROUP BY host, ts, ppid
)
SELECT r.host, r.ts, r.pid, coalesce(k.children, CAST([] AS BIGINT[])) AS children
FROM raw r LEFT JOIN kids k ON r.host = k.host AND r.ts = k.ts AND r.pid = k.ppid
