-- Rows kept by a 7-day retention from 1773100800.
WITH store AS (
    SELECT DISTINCT ON (host, ts, pid)
           host, ts, pid, ppid, name, user_name, status,
           CAST(cpu_percent AS DOUBLE) AS cpu_percent, mem_rss, mem_vms,
           num_threads, create_time, cwd, num_fds, children, batch_id
    FROM (SELECT *, 'proc_metrics' AS batch_id FROM proc_metrics
          UNION ALL BY NAME SELECT *, 'legacy_metrics' AS batch_id FROM legacy_metrics)
)
SELECT host, ts, pid, strftime(make_timestamp(CAST(floor(ts) AS BIGINT) * 1000000), '%Y-%m-%dT%H') AS hour FROM store WHERE ts >= 1773100800 - 7 * 86400
