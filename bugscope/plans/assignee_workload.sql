-- Per exact assignee over current bug states: bugs, open, closed, fixed and datasets.
WITH t AS (SELECT regexp_replace(regexp_replace(export_file, '^.*/', ''), '(\.csv\.bz2|\.csv)$', '') AS dataset, * FROM bug_rows WHERE changed IS NOT NULL),
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset, bug_id ORDER BY changed DESC, fetched_at DESC, product DESC NULLS LAST, component DESC NULLS LAST, assignee DESC NULLS LAST, status DESC NULLS LAST, resolution DESC NULLS LAST, summary DESC NULLS LAST) AS r FROM t
  ) WHERE r = 1
)
SELECT assignee,
       count(*)::BIGINT AS bugs,
       count(*) FILTER (WHERE status IN ('UNCONFIRMED', 'ASSIGNED', 'NEW', 'REOPENED', 'NEEDINFO', 'NEEDSINFO'))::BIGINT AS open,
       count(*) FILTER (WHERE status IN ('CLOSED', 'RESOLVED'))::BIGINT AS closed,
       count(*) FILTER (WHERE resolution = 'FIXED')::BIGINT AS fixed,
       count(DISTINCT dataset)::BIGINT AS datasets
FROM cur WHERE assignee IS NOT NULL GROUP BY assignee
