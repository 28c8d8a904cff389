-- Closed rows per dataset.
SELECT dataset, count(*) FILTER (WHERE status IN ('CLOSED', 'RESOLVED'))::BIGINT AS n
FROM (SELECT regexp_replace(regexp_replace(export_file, '^.*/', ''), '(\.csv\.bz2|\.csv)$', '') AS dataset, * FROM bug_rows WHERE changed IS NOT NULL) GROUP BY dataset
