-- Each dataset's rows from its latest run that wrote all 17 metrics.
WITH starts AS (SELECT DISTINCT dataset, written_at AS start FROM stored_metrics WHERE qualifier = 'tot_bugs'),
assigned AS (
  SELECT s.*, (SELECT max(st.start) FROM starts st WHERE st.dataset = s.dataset AND st.start <= s.written_at) AS run_started
  FROM stored_metrics s
),
runs AS (
  SELECT dataset, run_started FROM assigned WHERE run_started IS NOT NULL
  GROUP BY dataset, run_started
  HAVING count(DISTINCT qualifier) FILTER (WHERE qualifier IN ('tot_bugs', 'bugs_fixed', 'bugs_per_function', 'bugs_per_year', 'bugs_per_hour', 'bugs_per_program', 'bugs_per_component', 'bugs_open', 'bugs_closed', 'bugs_invalid', 'memory_bugs', 'security_bugs', 'io_bugs', 'network_bugs', 'italian_users', 'bugs_languages', 'bugs_per_user')) = 17
),
best AS (SELECT dataset, max(run_started) AS run_started FROM runs GROUP BY dataset)
SELECT a.dataset, a.qualifier AS metric, a.key, a.n, a.run_started
FROM assigned a JOIN best b ON a.dataset = b.dataset AND a.run_started = b.run_started
