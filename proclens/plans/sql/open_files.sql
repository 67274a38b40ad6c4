-- Lines of the captured open-file listings below the header, by the file that they name.
WITH l AS (SELECT DISTINCT host, ts, pid, fds_output FROM listings),
line AS (
  SELECT host, ts, pid, unnest(list_filter(string_split_regex(fds_output, '\r?\n'), lambda x: x <> '')[2:]) AS line FROM l),
held AS (
  SELECT host, ts, pid, regexp_extract(line, '^ *([^ ]+ +){8}([^ ].*)$', 2, 's') AS file, count(*) AS handles
  FROM line WHERE regexp_matches(line, '^ *([^ ]+ +){8}[^ ]') GROUP BY ALL),
peak AS (
  SELECT * FROM held QUALIFY row_number() OVER (PARTITION BY host, file ORDER BY handles DESC, ts, pid) = 1),
names AS (SELECT DISTINCT host, ts, pid, name FROM raw_samples)
SELECT h.host, h.file, count(DISTINCT h.pid) AS procs, min(h.ts) AS first_ts, max(h.ts) AS last_ts,
       any_value(p.handles) AS peak_handles, any_value(p.ts) AS peak_ts, any_value(p.pid) AS peak_pid,
       any_value(n.name) AS peak_name
FROM held h JOIN peak p ON p.host = h.host AND p.file = h.file
LEFT JOIN names n ON n.host = p.host AND n.ts = p.ts AND n.pid = p.pid
GROUP BY h.host, h.file
