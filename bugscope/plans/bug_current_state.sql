-- One row per dataset and bug: its latest row, with the number of rows it had.
-- Rows tied on (changed, fetched_at) are ordered by their remaining fields, greatest first.
WITH t AS (SELECT regexp_replace(regexp_replace(export_file, '^.*/', ''), '(\.csv\.bz2|\.csv)$', '') AS dataset, * FROM bug_rows WHERE changed IS NOT NULL)
SELECT dataset, bug_id, product, component, assignee, status, resolution, summary, changed, fetched_at, versions::BIGINT AS versions
FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset, bug_id ORDER BY changed DESC, fetched_at DESC, product DESC NULLS LAST, component DESC NULLS LAST, assignee DESC NULLS LAST, status DESC NULLS LAST, resolution DESC NULLS LAST, summary DESC NULLS LAST) AS r,
         count(*) OVER (PARTITION BY dataset, bug_id) AS versions
  FROM t
) WHERE r = 1
