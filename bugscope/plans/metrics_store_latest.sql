-- The latest version of every cell of the metric store.
SELECT s.dataset, s.family, s.qualifier AS metric, s.key, s.n, s.written_at
FROM stored_metrics s
JOIN (SELECT dataset, family, qualifier, max(written_at) AS w FROM stored_metrics GROUP BY ALL) l
  ON s.dataset = l.dataset AND s.family = l.family AND s.qualifier = l.qualifier AND s.written_at = l.w
