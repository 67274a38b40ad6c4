-- The default root's tree per tick.
WITH raw AS (SELECT DISTINCT ON (host, ts, pid) * FROM raw_samples),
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
SELECT ts, pid, ppid FROM subtree
