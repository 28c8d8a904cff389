-- Per dataset: all rows, open, closed, fixed and invalid (closed minus fixed).
SELECT dataset,
       count(*)::BIGINT AS total,
       count(*) FILTER (WHERE status IN ('UNCONFIRMED', 'ASSIGNED', 'NEW', 'REOPENED', 'NEEDINFO', 'NEEDSINFO'))::BIGINT AS open,
       count(*) FILTER (WHERE status IN ('CLOSED', 'RESOLVED'))::BIGINT AS closed,
       count(*) FILTER (WHERE resolution = 'FIXED')::BIGINT AS fixed,
       (count(*) FILTER (WHERE status IN ('CLOSED', 'RESOLVED')) - count(*) FILTER (WHERE resolution = 'FIXED'))::BIGINT AS invalid
FROM (SELECT regexp_replace(regexp_replace(export_file, '^.*/', ''), '(\.csv\.bz2|\.csv)$', '') AS dataset, * FROM bug_rows WHERE changed IS NOT NULL)
GROUP BY dataset
