-- Per dataset and lower-cased product, the 5 most mentioned function-like names.
WITH m AS (
  SELECT regexp_replace(regexp_replace(export_file, '^.*/', ''), '(\.csv\.bz2|\.csv)$', '') AS dataset, coalesce(lower(product), '') AS product,
         unnest(regexp_extract_all(CASE WHEN summary <> '' THEN lower(summary) END,
                '[a-z_][a-z0-9]*_[a-z0-9_]*_[a-z0-9^.]*|[a-z0-9_]+ ?\(\)')) AS f
  FROM bug_rows WHERE changed IS NOT NULL
),
c AS (SELECT dataset, product, replace(replace(f, '(', ''), ')', '') AS function, count(*) AS n FROM m GROUP BY ALL)
SELECT dataset, product, rank::INTEGER AS rank, function, n::BIGINT AS n FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset, product ORDER BY n DESC, function) AS rank FROM c
) WHERE rank <= 5
