-- Final state of the stream: processes per tick and whether it was probed.
WITH ticks AS (SELECT host, ts, count(DISTINCT pid) AS procs FROM raw_samples GROUP BY host, ts),
probed AS (SELECT DISTINCT host, ts FROM (SELECT host, ts FROM probes UNION ALL
                                           SELECT host, ts FROM listings))
SELECT t.host, t.ts, t.procs, p.host IS NOT NULL AS probed
FROM ticks t LEFT JOIN probed p ON t.host = p.host AND t.ts = p.ts
