-- Every row of the metric store.
SELECT dataset, family, qualifier, key, n, written_at FROM stored_metrics
