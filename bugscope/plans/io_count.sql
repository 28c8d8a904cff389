-- Rows per dataset with a io keyword in the summary.
SELECT dataset, count(*) FILTER (WHERE text LIKE '%i/o%' OR text LIKE '%disk%' OR text LIKE '%hdd%' OR text LIKE '%ssd%')::BIGINT AS n
FROM (SELECT regexp_replace(regexp_replace(export_file, '^.*/', ''), '(\.csv\.bz2|\.csv)$', '') AS dataset, CASE WHEN summary <> '' THEN lower(summary) END AS text FROM bug_rows WHERE changed IS NOT NULL)
GROUP BY dataset
