-- Year and two-digit hour of each profiled row's last change.
SELECT regexp_replace(regexp_replace(export_file, '^.*/', ''), '(\.csv\.bz2|\.csv)$', '') AS dataset, bug_id, lpad(year(changed)::VARCHAR, 4, '0') AS year, lpad(hour(changed)::VARCHAR, 2, '0') AS hour
FROM bug_rows WHERE changed IS NOT NULL
