-- Rows per exact assignee and year of last change, with the number of datasets.
SELECT assignee, lpad(year(changed)::VARCHAR, 4, '0') AS year, count(*)::BIGINT AS n,
       count(DISTINCT regexp_replace(regexp_replace(export_file, '^.*/', ''), '(\.csv\.bz2|\.csv)$', ''))::BIGINT AS datasets
FROM bug_rows WHERE changed IS NOT NULL AND assignee IS NOT NULL GROUP BY ALL
