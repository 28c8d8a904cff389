-- Lower-cased products with at least two spellings, their sorted spellings and rows.
WITH t AS (SELECT regexp_replace(regexp_replace(export_file, '^.*/', ''), '(\.csv\.bz2|\.csv)$', '') AS dataset, product FROM bug_rows WHERE changed IS NOT NULL AND product IS NOT NULL)
SELECT dataset, lower(product) AS product, list_sort(list(DISTINCT product)) AS variants, count(*)::BIGINT AS n
FROM t GROUP BY dataset, lower(product)
HAVING count(DISTINCT product) >= 2
