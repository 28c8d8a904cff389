-- Rows per dataset, product and component, with the share of the product's rows.
WITH c AS (
  SELECT regexp_replace(regexp_replace(export_file, '^.*/', ''), '(\.csv\.bz2|\.csv)$', '') AS dataset, coalesce(lower(product), '') AS product, coalesce(lower(component), '') AS component, count(*) AS n
  FROM bug_rows WHERE changed IS NOT NULL GROUP BY ALL
)
SELECT dataset, product, component, n::BIGINT AS n, n::DOUBLE * 100.0 / (sum(n) OVER (PARTITION BY dataset, product))::DOUBLE AS pct FROM c
