-- Distinct assignees over the latest user histograms.
WITH latest AS (
  SELECT s.dataset, s.qualifier AS metric, s.key, s.n
  FROM stored_metrics s
  JOIN (SELECT dataset, family, qualifier, max(written_at) AS w FROM stored_metrics GROUP BY ALL) l
    ON s.dataset = l.dataset AND s.family = l.family AND s.qualifier = l.qualifier AND s.written_at = l.w
)
SELECT count(DISTINCT key)::BIGINT AS n FROM latest WHERE metric = 'bugs_per_user'
