-- Per dataset, the 11 lower-cased products with most rows, ties by name.
WITH c AS (
  SELECT regexp_replace(regexp_replace(export_file, '^.*/', ''), '(\.csv\.bz2|\.csv)$', '') AS dataset, coalesce(lower(product), '') AS product, count(*) AS n
  FROM bug_rows WHERE changed IS NOT NULL GROUP BY ALL
)
SELECT dataset, rank::INTEGER AS rank, product, n::BIGINT AS n FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY n DESC, product) AS rank FROM c
) WHERE rank <= 11
