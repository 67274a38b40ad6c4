-- Latest probe of the same presence run, as an as-of join.
WITH raw AS (SELECT DISTINCT ON (host, ts, pid) * FROM raw_samples),
probes_u AS (SELECT DISTINCT ON (host, ts, pid) * FROM probes),
runs AS (
    SELECT *, tick_no - row_number() OVER (PARTITION BY host, pid ORDER BY tick_no) AS grp FROM raw
),
probe_runs AS (
    SELECT p.host, p.ts, p.pid, p.cwd, p.num_fds, r.grp
    FROM probes_u p JOIN runs r USING (host, ts, pid)
),
carried AS (
    SELECT r.*, p.cwd, p.num_fds
    FROM runs r ASOF LEFT JOIN probe_runs p
      ON r.host = p.host AND r.pid = p.pid AND r.grp = p.grp AND r.ts >= p.ts
)
SELECT host, ts, pid, cwd, num_fds FROM carried
