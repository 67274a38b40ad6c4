-- Distinct stored rows with the first failing rule, or null when valid.
WITH rows AS (
    SELECT DISTINCT host, ts, pid, ppid, name, user_name, status,
           CAST(cpu_percent AS DOUBLE) AS cpu_percent, mem_rss, mem_vms, num_threads,
           create_time, cwd, num_fds, children, src_file
    FROM (SELECT * FROM proc_metrics UNION ALL BY NAME SELECT * FROM legacy_metrics)
),
variants AS (
    SELECT host, ts, pid,
           count(DISTINCT (ppid, name, user_name, status, cpu_percent, mem_rss, mem_vms,
                           num_threads, create_time, cwd, num_fds, children)) AS n
    FROM rows GROUP BY host, ts, pid
)
SELECT r.host, r.ts, r.pid, r.src_file,
       CASE WHEN r.host IS NULL OR r.ts IS NULL OR r.pid IS NULL OR r.mem_rss IS NULL
                 OR r.mem_vms IS NULL OR r.num_threads IS NULL OR r.create_time IS NULL
                THEN 'null_field'
            WHEN r.children IS NOT NULL AND (TRY_CAST(r.children AS BIGINT[]) IS NULL
                 OR list_bool_or(list_transform(TRY_CAST(r.children AS BIGINT[]),
                                                lambda x: x IS NULL OR x < 0)))
                THEN 'bad_children'
            WHEN v.n > 1 THEN 'key_conflict' END AS reason
FROM rows r LEFT JOIN variants v ON r.host = v.host AND r.ts = v.ts AND r.pid = v.pid
