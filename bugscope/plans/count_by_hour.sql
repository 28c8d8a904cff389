-- Rows per dataset and wall-clock hour '00'..'23' of the last change.
SELECT regexp_replace(regexp_replace(export_file, '^.*/', ''), '(\.csv\.bz2|\.csv)$', '') AS dataset, lpad(hour(changed)::VARCHAR, 2, '0') AS key, count(*)::BIGINT AS n
FROM bug_rows WHERE changed IS NOT NULL GROUP BY ALL
