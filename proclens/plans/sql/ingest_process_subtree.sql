-- The default root's tree, enriched.
WITH raw AS (SELECT DISTINCT ON (host, ts, pid) * FROM raw_samples),
parsed AS (
    SELECT DISTINCT ON (host, ts, pid) host, ts, pid,
           substr(list_filter(string_split_regex(cwd_output, '\r?\n'),
                              lambda x: starts_with(x, 'n') AND length(x) > 1 AND x <> 'n/')[1], 2)
               AS cwd,
           CASE WHEN len(list_filter(string_split_regex(fds_output, '\r?\n'), lambda x: x <> '')) > 0
                THEN CAST(len(list_filter(string_split_regex(fds_output, '\r?\n'), lambda x: x <> ''))
                          - 1 AS BIGINT) END AS num_fds
    FROM listings
),
probes_all AS (
    SELECT DISTINCT ON (host, ts, pid) * FROM (
        SELECT host, ts, pid, cwd, num_fds FROM probes UNION ALL SELECT * FROM parsed)
),
runs AS (
    SELECT *, tick_no - row_number() OVER (PARTITION BY host, pid ORDER BY tick_no) AS grp FROM raw
),
probe_runs AS (
    SELECT p.host, p.ts, p.pid, p.cwd, p.num_fds, r.grp
    FROM probes_all p JOIN runs r USING (host, ts, pid)
),
carried AS (
    SELECT r.*, p.cwd, p.num_fds
    FROM runs r ASOF LEFT JOIN probe_runs p
      ON r.host = p.host AND r.pid = p.pid AND r.grp = p.grp AND r.ts >= p.ts
),
kids AS (
    SELECT host, ts, ppid, list_sort(list(DISTINCT pid)) AS children
    FROM raw WHERE ppid IS NOT NULL GROUP BY host, ts, ppid
),
ingested AS (
    SELECT c.host, c.ts, c.pid, c.ppid, c.name, u.user_name, lower(c.status) AS status,
           CAST(c.cpu_percent AS DOUBLE) AS cpu_percent, c.mem_rss, c.mem_vms,
           CAST(coalesce(c.task_count + 1, 1) AS BIGINT) AS num_threads,
           CAST(c.start_time AS DOUBLE) AS create_time, c.cwd, c.num_fds,
           coalesce(k.children, CAST([] AS BIGINT[])) AS children,
           strftime(make_timestamp(CAST(floor(c.ts) AS BIGINT) * 1000000), '%Y-%m-%dT%H') AS hour
    FROM carried c
    LEFT JOIN users u ON c.uid = u.uid
    LEFT JOIN kids k ON c.host = k.host AND c.ts = k.ts AND c.pid = k.ppid
),
cand AS (
    SELECT host, pid, bool_or(coalesce(name = 'quillhost', false)) AS named,
           count(DISTINCT ts) AS ticks
    FROM raw WHERE (host, pid) IN (SELECT (host, ppid) FROM raw WHERE ppid IS NOT NULL)
    GROUP BY host, pid
),
root AS (SELECT host, pid AS root_pid FROM cand ORDER BY named DESC, ticks DESC, host, pid LIMIT 1),
edges AS (SELECT host, ts, pid, ppid FROM raw WHERE host = (SELECT host FROM root)),
reach AS (
    WITH RECURSIVE r(host, ts, pid, depth) AS (
        SELECT DISTINCT e.host, e.ts, (SELECT root_pid FROM root), 0 FROM edges e
        UNION ALL
        SELECT e.host, e.ts, e.pid, r.depth + 1
        FROM edges e JOIN r ON e.host = r.host AND e.ts = r.ts AND e.ppid = r.pid
        WHERE e.pid <> (SELECT root_pid FROM root) AND r.depth < 100
    )
    SELECT DISTINCT host, ts, pid FROM r
),
subtree AS (SELECT e.* FROM edges e JOIN reach USING (host, ts, pid))
SELECT i.host, i.ts, i.pid, i.ppid, i.name, i.user_name, i.cpu_percent, i.mem_rss, i.cwd,
       i.num_fds, i.children, i.hour
FROM ingested i JOIN subtree s ON i.host = s.host AND i.ts = s.ts AND i.pid = s.pid
