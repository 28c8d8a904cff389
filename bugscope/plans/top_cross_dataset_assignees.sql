-- Assignees in more than one dataset, the 11 spanning most datasets.
WITH latest AS (
  SELECT s.dataset, s.qualifier AS metric, s.key, s.n
  FROM stored_metrics s
  JOIN (SELECT dataset, family, qualifier, max(written_at) AS w FROM stored_metrics GROUP BY ALL) l
    ON s.dataset = l.dataset AND s.family = l.family AND s.qualifier = l.qualifier AND s.written_at = l.w
),
a AS (SELECT key AS assignee, count(DISTINCT dataset) AS datasets FROM latest WHERE metric = 'bugs_per_user' GROUP BY key HAVING count(DISTINCT dataset) > 1)
SELECT rank::INTEGER AS rank, assignee, datasets::BIGINT AS datasets FROM (
  SELECT *, row_number() OVER (ORDER BY datasets DESC, assignee) AS rank FROM a
) WHERE rank <= 11
