-- Bugs per keyword category and the remainder, as counts and percentages of all bugs.
WITH latest AS (
  SELECT s.dataset, s.qualifier AS metric, s.key, s.n
  FROM stored_metrics s
  JOIN (SELECT dataset, family, qualifier, max(written_at) AS w FROM stored_metrics GROUP BY ALL) l
    ON s.dataset = l.dataset AND s.family = l.family AND s.qualifier = l.qualifier AND s.written_at = l.w
),
s AS (SELECT coalesce(sum(n) FILTER (WHERE metric = 'tot_bugs'), 0) AS total,
             coalesce(sum(n) FILTER (WHERE metric = 'security_bugs'), 0) AS security,
             coalesce(sum(n) FILTER (WHERE metric = 'memory_bugs'), 0) AS memory,
             coalesce(sum(n) FILTER (WHERE metric = 'io_bugs'), 0) AS io,
             coalesce(sum(n) FILTER (WHERE metric = 'network_bugs'), 0) AS network FROM latest),
c AS (
  SELECT 'security' AS category, security AS n, total FROM s
  UNION ALL SELECT 'memory', memory, total FROM s
  UNION ALL SELECT 'io', io, total FROM s
  UNION ALL SELECT 'network', network, total FROM s
  UNION ALL SELECT 'others', total - security - memory - io - network, total FROM s
)
SELECT category, n::BIGINT AS n, CASE WHEN total <> 0 THEN n::DOUBLE * 100.0 / total::DOUBLE END AS pct FROM c
