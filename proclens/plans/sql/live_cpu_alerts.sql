WITH r AS (
  SELECT DISTINCT host, pid, CAST(start_time AS DOUBLE) AS create_time, tick_no, ts, name,
         CAST(cpu_percent AS DOUBLE) AS cpu
  FROM raw_samples WHERE cpu_percent >= 30),
g AS (SELECT *, tick_no - row_number() OVER (PARTITION BY host, pid, create_time ORDER BY tick_no) AS stretch FROM r)
SELECT host, pid, create_time, min(ts) AS first_ts, max(ts) AS last_ts, arg_max(name, tick_no) AS name,
       count(*) AS samples, avg(cpu) AS avg_cpu, max(cpu) AS peak_cpu
FROM g GROUP BY host, pid, create_time, stretch HAVING max(ts) - min(ts) >= 30
