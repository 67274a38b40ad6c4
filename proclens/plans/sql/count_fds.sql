-- Open files from each open-file listing.
WITH parsed AS (
    SELECT DISTINCT ON (host, ts, pid) host, ts, pid,
           substr(list_filter(string_split_regex(cwd_output, '\r?\n'),
                              lambda x: starts_with(x, 'n') AND length(x) > 1 AND x <> 'n/')[1], 2)
               AS cwd,
           CASE WHEN len(list_filter(string_split_regex(fds_output, '\r?\n'), lambda x: x <> '')) > 0
                THEN CAST(len(list_filter(string_split_regex(fds_output, '\r?\n'), lambda x: x <> ''))
                          - 1 AS BIGINT) END AS num_fds
    FROM listings
)
SELECT host, ts, pid, num_fds FROM parsed
