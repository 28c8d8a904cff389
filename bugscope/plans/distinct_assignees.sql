-- The set of assignees of each dataset.
SELECT DISTINCT regexp_replace(regexp_replace(export_file, '^.*/', ''), '(\.csv\.bz2|\.csv)$', '') AS dataset, assignee FROM bug_rows WHERE changed IS NOT NULL AND assignee IS NOT NULL
