-- No user selected: the number of selector entries.
WITH store AS (
    SELECT DISTINCT ON (host, ts, pid)
           host, ts, pid, ppid, name, user_name, status,
           CAST(cpu_percent AS DOUBLE) AS cpu_percent, mem_rss, mem_vms,
           num_threads, create_time, cwd, num_fds, children
    FROM (SELECT * FROM proc_metrics UNION ALL BY NAME SELECT * FROM legacy_metrics)
),
scoped AS (SELECT * FROM store WHERE ts > 1773100800 - 300),
entries AS (
    SELECT DISTINCT
           CASE WHEN starts_with(user_name, '_') THEN '__system' ELSE user_name END AS value,
           CASE WHEN starts_with(user_name, '_') THEN 'system' ELSE user_name END AS label
    FROM (SELECT DISTINCT coalesce(user_name, '') AS user_name FROM scoped) WHERE user_name <> ''
)
SELECT 'distinct users' AS label, CAST(count(*) AS BIGINT) AS value FROM entries
