-- Datasets whose latest profiling run (from its last tot_bugs write on) lacks some of the 17 metrics.
WITH starts AS (SELECT dataset, max(written_at) AS run_started FROM stored_metrics WHERE qualifier = 'tot_bugs' GROUP BY dataset),
datasets AS (SELECT DISTINCT dataset FROM stored_metrics),
run AS (
  SELECT s.dataset, st.run_started,
         count(DISTINCT s.qualifier) FILTER (WHERE s.qualifier IN ('tot_bugs', 'bugs_fixed', 'bugs_per_function', 'bugs_per_year', 'bugs_per_hour', 'bugs_per_program', 'bugs_per_component', 'bugs_open', 'bugs_closed', 'bugs_invalid', 'memory_bugs', 'security_bugs', 'io_bugs', 'network_bugs', 'italian_users', 'bugs_languages', 'bugs_per_user')) AS covered,
         max(s.written_at) AS last_written
  FROM stored_metrics s JOIN starts st ON s.dataset = st.dataset AND s.written_at >= st.run_started
  GROUP BY s.dataset, st.run_started
)
SELECT d.dataset, r.run_started, (17 - coalesce(r.covered, 0))::INTEGER AS missing, r.last_written
FROM datasets d LEFT JOIN run r USING (dataset)
WHERE 17 - coalesce(r.covered, 0) > 0
