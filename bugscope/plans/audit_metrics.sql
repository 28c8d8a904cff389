-- Stored metrics that contradict others of their dataset.
WITH latest AS (SELECT * FROM stored_metrics QUALIFY written_at = max(written_at) OVER (PARTITION BY dataset, family, qualifier)),
v AS (
  SELECT dataset, qualifier AS metric, sum(n)::BIGINT AS n,
         count(DISTINCT key) + max(CASE WHEN key IS NULL THEN 1 ELSE 0 END) AS keys
  FROM latest GROUP BY ALL
),
rules(metric, kind, a, b) AS (VALUES
  ('bugs_per_year', '=', 'tot_bugs', NULL), ('bugs_per_hour', '=', 'tot_bugs', NULL), ('bugs_per_program', '=', 'tot_bugs', NULL),
  ('bugs_per_component', '=', 'tot_bugs', NULL), ('bugs_per_user', '=', 'tot_bugs', NULL), ('bugs_invalid', '=', 'bugs_closed', 'bugs_fixed'),
  ('bugs_open', '<', 'tot_bugs', 'bugs_closed'), ('bugs_fixed', '<', 'tot_bugs', NULL), ('security_bugs', '<', 'tot_bugs', NULL),
  ('memory_bugs', '<', 'tot_bugs', NULL), ('io_bugs', '<', 'tot_bugs', NULL), ('network_bugs', '<', 'tot_bugs', NULL),
  ('bugs_languages', '<', 'tot_bugs', NULL), ('italian_users', '<', NULL, NULL)
),
checked AS (
  SELECT d.dataset, r.metric, r.kind, coalesce(m.n, 0)::BIGINT AS value,
         (CASE WHEN r.metric = 'italian_users' THEN coalesce(u.keys, 0) ELSE coalesce(a.n, 0) - coalesce(b.n, 0) END)::BIGINT AS expected
  FROM (SELECT DISTINCT dataset FROM stored_metrics) d CROSS JOIN rules r
  LEFT JOIN v m ON m.dataset = d.dataset AND m.metric = r.metric
  LEFT JOIN v a ON a.dataset = d.dataset AND a.metric = r.a
  LEFT JOIN v b ON b.dataset = d.dataset AND b.metric = r.b
  LEFT JOIN v u ON u.dataset = d.dataset AND u.metric = 'bugs_per_user'
)
SELECT dataset, metric, value, expected FROM checked WHERE CASE kind WHEN '=' THEN value <> expected ELSE value > expected END
