-- The ten percentages of the report with their labels.
WITH latest AS (
  SELECT s.dataset, s.qualifier AS metric, s.key, s.n
  FROM stored_metrics s
  JOIN (SELECT dataset, family, qualifier, max(written_at) AS w FROM stored_metrics GROUP BY ALL) l
    ON s.dataset = l.dataset AND s.family = l.family AND s.qualifier = l.qualifier AND s.written_at = l.w
),
m AS (SELECT metric, sum(n) AS n FROM latest GROUP BY metric),
v AS (SELECT coalesce((SELECT n FROM m WHERE metric = x), 0)::DOUBLE AS n, x FROM (SELECT unnest(['tot_bugs', 'bugs_open', 'bugs_closed', 'bugs_fixed', 'bugs_invalid', 'security_bugs', 'memory_bugs', 'io_bugs', 'network_bugs', 'italian_users']) AS x)),
w AS (SELECT max(n) FILTER (x = 'tot_bugs') AS total, max(n) FILTER (x = 'bugs_closed') AS closed FROM v),
parts AS (
  SELECT MAP {'bugs_open': 'Open', 'bugs_closed': 'Closed', 'security_bugs': 'Security', 'memory_bugs': 'Memory', 'io_bugs': 'I/O', 'network_bugs': 'Network'}[x] AS share, n, total AS whole
  FROM v, w WHERE x IN ('bugs_open', 'bugs_closed', 'security_bugs', 'memory_bugs', 'io_bugs', 'network_bugs')
  UNION ALL SELECT MAP {'bugs_fixed': 'Fixed', 'bugs_invalid': 'Invalid'}[x], n, closed FROM v, w WHERE x IN ('bugs_fixed', 'bugs_invalid')
  UNION ALL SELECT 'Others', total - (SELECT sum(n) FROM v WHERE x IN ('security_bugs', 'memory_bugs', 'io_bugs', 'network_bugs')), total FROM w
  UNION ALL SELECT 'Italian''s users', n, (SELECT count(DISTINCT key) FROM latest WHERE metric = 'bugs_per_user') FROM v WHERE x = 'italian_users'
),
shares AS (SELECT share, CASE WHEN whole <> 0 THEN n * 100.0 / whole END AS pct FROM parts)
SELECT share, pct, regexp_replace(regexp_replace(printf('%.2f', pct), '0+$', ''), '\.$', '') || '%' AS label FROM shares
