-- Hours kept by a 7-day retention from 1773100800, each merged into one file.
WITH store AS (
    SELECT DISTINCT ON (host, ts, pid) host, ts, pid, src_file
    FROM (SELECT host, ts, pid, src_file FROM proc_metrics
          UNION ALL SELECT host, ts, pid, src_file FROM legacy_metrics)
    WHERE ts >= 1773100800 - 7 * 86400
)
SELECT strftime(make_timestamp(CAST(floor(ts) AS BIGINT) * 1000000), '%Y-%m-%dT%H') AS hour,
       count(*) AS samples,
       count(DISTINCT (host, src_file)) AS flush_files,
       floor(ts / 3600) * 3600 + 3600 <= 1773100800 AS closed,
       1 AS files
FROM store
GROUP BY hour, closed
