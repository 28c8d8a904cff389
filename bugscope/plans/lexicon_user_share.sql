-- Summed lexicon-matched assignees over distinct assignees of all datasets.
WITH latest AS (
  SELECT s.dataset, s.qualifier AS metric, s.key, s.n
  FROM stored_metrics s
  JOIN (SELECT dataset, family, qualifier, max(written_at) AS w FROM stored_metrics GROUP BY ALL) l
    ON s.dataset = l.dataset AND s.family = l.family AND s.qualifier = l.qualifier AND s.written_at = l.w
)
SELECT m.matched::BIGINT AS matched, a.assignees::BIGINT AS assignees,
       CASE WHEN a.assignees <> 0 THEN m.matched::DOUBLE * 100.0 / a.assignees::DOUBLE END AS pct
FROM (SELECT coalesce(sum(n) FILTER (WHERE metric = 'italian_users'), 0) AS matched FROM latest) m,
     (SELECT count(DISTINCT key) FILTER (WHERE metric = 'bugs_per_user') AS assignees FROM latest) a
