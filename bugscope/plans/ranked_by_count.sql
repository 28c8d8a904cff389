-- Every merged histogram key ranked by count within its metric, ties by key.
WITH latest AS (
  SELECT s.dataset, s.qualifier AS metric, s.key, s.n
  FROM stored_metrics s
  JOIN (SELECT dataset, family, qualifier, max(written_at) AS w FROM stored_metrics GROUP BY ALL) l
    ON s.dataset = l.dataset AND s.family = l.family AND s.qualifier = l.qualifier AND s.written_at = l.w
),
h AS (SELECT metric, key, sum(n) AS n FROM latest
      WHERE metric IN ('bugs_per_function', 'bugs_per_year', 'bugs_per_hour', 'bugs_per_program', 'bugs_per_component', 'bugs_per_user', 'bugs_languages')
      GROUP BY metric, key)
SELECT metric, (row_number() OVER (PARTITION BY metric ORDER BY n DESC, key))::INTEGER AS rank, key, n::BIGINT AS n FROM h
