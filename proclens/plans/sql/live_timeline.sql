-- Every sample of the process id with the most samples, CPU to 2 decimals.
WITH rows AS (
    SELECT DISTINCT ON (host, ts, pid) host, ts, pid, name, user_name,
           CAST(cpu_percent AS DOUBLE) AS cpu_percent, mem_rss
    FROM proc_metrics
),
target AS (
    SELECT host, pid FROM rows GROUP BY host, pid ORDER BY count(*) DESC, host, pid LIMIT 1
)
SELECT ts, round(cpu_percent * 100) / 100 AS cpu_percent, mem_rss
FROM rows JOIN target USING (host, pid) ORDER BY ts
