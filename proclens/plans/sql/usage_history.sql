WITH s AS (
  SELECT DISTINCT * FROM (
    SELECT host, ts, pid, create_time, name, user_name, CAST(cpu_percent AS DOUBLE) AS cpu, mem_rss, num_fds
    FROM proc_metrics
    UNION ALL
    SELECT host, ts, pid, create_time, name, user_name, cpu_percent, mem_rss, NULL FROM legacy_metrics))
SELECT host, pid, create_time, to_timestamp(floor(ts / 60) * 60) AT TIME ZONE 'UTC' AS bucket_start,
       arg_max(struct_pack(v := name), ts).v AS name, arg_max(struct_pack(v := user_name), ts).v AS user_name,
       count(*) AS samples, count(cpu) AS cpu_samples, avg(cpu) AS avg_cpu, max(cpu) AS max_cpu,
       max(mem_rss) AS max_rss, max(num_fds) AS max_fds
FROM s GROUP BY ALL
