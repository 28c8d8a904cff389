-- Rows per dataset and four-digit year of the last change.
SELECT regexp_replace(regexp_replace(export_file, '^.*/', ''), '(\.csv\.bz2|\.csv)$', '') AS dataset, lpad(year(changed)::VARCHAR, 4, '0') AS key, count(*)::BIGINT AS n
FROM bug_rows WHERE changed IS NOT NULL GROUP BY ALL
