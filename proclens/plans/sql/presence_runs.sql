-- Start tick and length of each reading's presence run.
WITH raw AS (SELECT DISTINCT ON (host, ts, pid) * FROM raw_samples),
runs AS (
    SELECT *, tick_no - row_number() OVER (PARTITION BY host, pid ORDER BY tick_no) AS grp FROM raw
)
SELECT host, ts, pid, tick_no,
       min(tick_no) OVER (PARTITION BY host, pid, grp) AS run_start,
       count(*) OVER (PARTITION BY host, pid, grp) AS run_len
FROM runs
