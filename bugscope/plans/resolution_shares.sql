-- Fixed and invalid bugs as percentages of closed bugs.
WITH latest AS (
  SELECT s.dataset, s.qualifier AS metric, s.key, s.n
  FROM stored_metrics s
  JOIN (SELECT dataset, family, qualifier, max(written_at) AS w FROM stored_metrics GROUP BY ALL) l
    ON s.dataset = l.dataset AND s.family = l.family AND s.qualifier = l.qualifier AND s.written_at = l.w
),
s AS (SELECT coalesce(sum(n) FILTER (WHERE metric = 'bugs_closed'), 0) AS closed,
             coalesce(sum(n) FILTER (WHERE metric = 'bugs_fixed'), 0) AS fixed,
             coalesce(sum(n) FILTER (WHERE metric = 'bugs_invalid'), 0) AS invalid FROM latest)
SELECT closed::BIGINT AS closed, fixed::BIGINT AS fixed, invalid::BIGINT AS invalid,
       CASE WHEN closed <> 0 THEN fixed::DOUBLE * 100.0 / closed::DOUBLE END AS fixed_pct,
       CASE WHEN closed <> 0 THEN invalid::DOUBLE * 100.0 / closed::DOUBLE END AS invalid_pct
FROM s
