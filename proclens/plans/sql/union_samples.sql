-- Both generations by column name, duplicates kept.
SELECT host, ts, pid, ppid, name, user_name, status,
       CAST(cpu_percent AS DOUBLE) AS cpu_percent, mem_rss, mem_vms, num_threads,
       create_time, cwd, num_fds, children, src_file
FROM (SELECT * FROM proc_metrics UNION ALL BY NAME SELECT * FROM legacy_metrics)
