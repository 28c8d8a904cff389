-- Keys whose count differs between the last two versions of a stored metric cell.
WITH versions AS (
  SELECT *, dense_rank() OVER (PARTITION BY dataset, family, qualifier ORDER BY written_at DESC) AS age FROM stored_metrics
),
counts AS (
  SELECT dataset, family, qualifier AS metric, key,
         coalesce(max(n) FILTER (age = 2), 0) AS before, coalesce(max(n) FILTER (age = 1), 0) AS after
  FROM versions v
  WHERE age <= 2 AND EXISTS (
    SELECT 1 FROM versions w WHERE w.age = 2 AND w.dataset = v.dataset AND w.family = v.family AND w.qualifier = v.qualifier)
  GROUP BY ALL
)
SELECT *, after - before AS change FROM counts WHERE before <> after
