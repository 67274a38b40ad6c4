-- Owner names by uid; unknown or null uids give null.
WITH raw AS (SELECT DISTINCT ON (host, ts, pid) * FROM raw_samples)
SELECT r.host, r.ts, r.pid, r.uid, u.user_name FROM raw r LEFT JOIN users u ON r.uid = u.uid
