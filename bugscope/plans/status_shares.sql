-- Open and closed bugs as percentages of all bugs.
WITH latest AS (
  SELECT s.dataset, s.qualifier AS metric, s.key, s.n
  FROM stored_metrics s
  JOIN (SELECT dataset, family, qualifier, max(written_at) AS w FROM stored_metrics GROUP BY ALL) l
    ON s.dataset = l.dataset AND s.family = l.family AND s.qualifier = l.qualifier AND s.written_at = l.w
),
s AS (SELECT coalesce(sum(n) FILTER (WHERE metric = 'tot_bugs'), 0) AS total,
             coalesce(sum(n) FILTER (WHERE metric = 'bugs_open'), 0) AS open,
             coalesce(sum(n) FILTER (WHERE metric = 'bugs_closed'), 0) AS closed FROM latest)
SELECT total::BIGINT AS total, open::BIGINT AS open, closed::BIGINT AS closed,
       CASE WHEN total <> 0 THEN open::DOUBLE * 100.0 / total::DOUBLE END AS open_pct,
       CASE WHEN total <> 0 THEN closed::DOUBLE * 100.0 / total::DOUBLE END AS closed_pct
FROM s
