-- Distinct runs of a-z in each dataset's assignee logins.
SELECT DISTINCT dataset, assignee, unnest(regexp_extract_all(assignee, '[a-z]+')) AS token
FROM (SELECT DISTINCT regexp_replace(regexp_replace(export_file, '^.*/', ''), '(\.csv\.bz2|\.csv)$', '') AS dataset, assignee FROM bug_rows WHERE changed IS NOT NULL AND assignee IS NOT NULL)
