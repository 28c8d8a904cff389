-- Rows per dataset and lower-cased product; NULL under ''.
SELECT regexp_replace(regexp_replace(export_file, '^.*/', ''), '(\.csv\.bz2|\.csv)$', '') AS dataset, coalesce(lower(product), '') AS key, count(*)::BIGINT AS n
FROM bug_rows WHERE changed IS NOT NULL GROUP BY ALL
