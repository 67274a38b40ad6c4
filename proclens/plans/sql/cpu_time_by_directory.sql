-- CPU seconds of each reading, counted for its working directory and all above it.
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
r AS (SELECT DISTINCT host, ts, tick_no, pid, ppid, name, start_time, cpu_percent FROM raw_samples),
tick AS (SELECT host, ts, lag(ts) OVER (PARTITION BY host ORDER BY ts) AS t
         FROM (SELECT DISTINCT host, ts FROM raw_samples)),
n AS (SELECT DISTINCT host, ts, tick_no FROM raw_samples),
spent AS (
  SELECT r.*, CASE WHEN n.ts IS NULL THEN 0 ELSE CAST(r.cpu_percent AS DOUBLE) / 100 * (r.ts - tick.t) END AS seconds
  FROM r JOIN tick ON tick.host = r.host AND tick.ts = r.ts
  LEFT JOIN n ON n.host = r.host AND n.ts = tick.t AND n.tick_no = r.tick_no - 1),
part AS (
  SELECT s.host, s.pid, s.start_time, s.seconds, list_filter(string_split(c.cwd, '/'), lambda x: x <> '') AS parts
  FROM spent s JOIN carried c ON c.host = s.host AND c.ts = s.ts AND c.pid = s.pid WHERE starts_with(c.cwd, '/')),
level AS (SELECT *, unnest(range(1, len(parts) + 1)) AS k FROM part)
SELECT '/' || array_to_string(parts[1:k], '/') AS directory,
       coalesce(sum(seconds) FILTER (k = len(parts)), 0) AS own_seconds, sum(seconds) AS total_seconds,
       count(DISTINCT (host, pid, start_time)) AS procs, count(DISTINCT host) AS hosts
FROM level GROUP BY 1
