-- Raw readings typed as samples.
WITH raw AS (SELECT DISTINCT ON (host, ts, pid) * FROM raw_samples)
SELECT host, ts, pid, ppid, name, uid, lower(status) AS status,
       CAST(cpu_percent AS DOUBLE) AS cpu_percent, mem_rss, mem_vms,
       CAST(coalesce(task_count + 1, 1) AS BIGINT) AS num_threads,
       CAST(start_time AS DOUBLE) AS create_time
FROM raw
