-- Rows per dataset and exact (status, resolution) pair.
SELECT regexp_replace(regexp_replace(export_file, '^.*/', ''), '(\.csv\.bz2|\.csv)$', '') AS dataset, status, resolution, count(*)::BIGINT AS n
FROM bug_rows WHERE changed IS NOT NULL GROUP BY ALL
