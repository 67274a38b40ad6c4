-- Per host and UTC hour over the whole store.
WITH store AS (
    SELECT DISTINCT ON (host, ts, pid)
           host, ts, pid, ppid, name, user_name, status,
           CAST(cpu_percent AS DOUBLE) AS cpu_percent, mem_rss, mem_vms,
           num_threads, create_time, cwd, num_fds, children
    FROM (SELECT * FROM proc_metrics UNION ALL BY NAME SELECT * FROM legacy_metrics)
),
per_pid AS (
    SELECT host, strftime(make_timestamp(CAST(floor(ts) AS BIGINT) * 1000000), '%Y-%m-%dT%H') AS hour, pid, avg(cpu_percent) AS avg_cpu,
           max(mem_rss) AS peak_rss, count(*) AS n
    FROM store GROUP BY 1, 2, 3
)
SELECT host, hour, count(*) AS active_procs, coalesce(sum(avg_cpu), 0.0) AS total_cpu,
       CAST(sum(peak_rss) AS BIGINT) AS total_rss, CAST(sum(n) AS BIGINT) AS samples
FROM per_pid GROUP BY host, hour
