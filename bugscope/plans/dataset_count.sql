-- Distinct datasets in the metric store.
SELECT count(DISTINCT dataset)::BIGINT AS n FROM stored_metrics
