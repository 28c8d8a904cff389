-- Profiled fields of each row, product and component lower-cased.
SELECT regexp_replace(regexp_replace(export_file, '^.*/', ''), '(\.csv\.bz2|\.csv)$', '') AS dataset, bug_id, lower(product) AS product, lower(component) AS component, assignee, status, resolution
FROM bug_rows WHERE changed IS NOT NULL
