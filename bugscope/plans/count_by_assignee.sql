-- Rows per dataset and exact assignee; NULL under ''.
SELECT regexp_replace(regexp_replace(export_file, '^.*/', ''), '(\.csv\.bz2|\.csv)$', '') AS dataset, coalesce(assignee, '') AS key, count(*)::BIGINT AS n
FROM bug_rows WHERE changed IS NOT NULL GROUP BY ALL
