-- Rows per dataset with a security keyword in the summary.
SELECT dataset, count(*) FILTER (WHERE text LIKE '%security%' OR text LIKE '%secure%' OR text LIKE '%insecure%' OR text LIKE '%unsecure%' OR text LIKE '%secured%' OR text LIKE '%non-secure%' OR text LIKE '%vulnerable%' OR text LIKE '%vulnerability%' OR text LIKE '%overflow%' OR text LIKE '%overflows%' OR text LIKE '%unauthorized%' OR text LIKE '%unautheticated%' OR text LIKE '%injection%' OR text LIKE '%format string%' OR text LIKE '%use-after-free%' OR text LIKE '%use after free%')::BIGINT AS n
FROM (SELECT regexp_replace(regexp_replace(export_file, '^.*/', ''), '(\.csv\.bz2|\.csv)$', '') AS dataset, CASE WHEN summary <> '' THEN lower(summary) END AS text FROM bug_rows WHERE changed IS NOT NULL)
GROUP BY dataset
