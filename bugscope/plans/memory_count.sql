-- Rows per dataset with a memory keyword in the summary.
SELECT dataset, count(*) FILTER (WHERE text LIKE '%memory%' OR text LIKE '%heap%' OR text LIKE '%stack%' OR text LIKE '%invalid pointer%' OR text LIKE '%sigsegv%' OR text LIKE '%address 0x%' OR text LIKE '%segmentation%' OR text LIKE '%double free%')::BIGINT AS n
FROM (SELECT regexp_replace(regexp_replace(export_file, '^.*/', ''), '(\.csv\.bz2|\.csv)$', '') AS dataset, CASE WHEN summary <> '' THEN lower(summary) END AS text FROM bug_rows WHERE changed IS NOT NULL)
GROUP BY dataset
