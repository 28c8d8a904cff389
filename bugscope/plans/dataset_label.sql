-- Each export file with its dataset name and row count.
SELECT export_file, regexp_replace(regexp_replace(export_file, '^.*/', ''), '(\.csv\.bz2|\.csv)$', '') AS dataset, count(*)::BIGINT AS rows FROM bug_rows GROUP BY ALL
