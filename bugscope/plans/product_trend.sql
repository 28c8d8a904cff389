-- Rows per dataset, lower-cased product and year of last change.
SELECT regexp_replace(regexp_replace(export_file, '^.*/', ''), '(\.csv\.bz2|\.csv)$', '') AS dataset,
       coalesce(lower(product), '') AS product, lpad(year(changed)::VARCHAR, 4, '0') AS year, count(*)::BIGINT AS n
FROM bug_rows WHERE changed IS NOT NULL GROUP BY ALL
