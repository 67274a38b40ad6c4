-- Every stored row of both collector generations, children parsed, hour from ts.
SELECT host, ts, pid, ppid, name, user_name, status,
       CAST(cpu_percent AS DOUBLE) AS cpu_percent, mem_rss, mem_vms, num_threads,
       create_time, cwd, num_fds, CAST(children AS BIGINT[]) AS children, src_file,
       strftime(make_timestamp(CAST(floor(ts) AS BIGINT) * 1000000), '%Y-%m-%dT%H') AS hour
FROM (SELECT * FROM proc_metrics UNION ALL BY NAME SELECT * FROM legacy_metrics)
