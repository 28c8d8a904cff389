-- Whether each profiled row is open, closed and fixed.
SELECT regexp_replace(regexp_replace(export_file, '^.*/', ''), '(\.csv\.bz2|\.csv)$', '') AS dataset, bug_id,
       coalesce(status IN ('UNCONFIRMED', 'ASSIGNED', 'NEW', 'REOPENED', 'NEEDINFO', 'NEEDSINFO'), false) AS is_open,
       coalesce(status IN ('CLOSED', 'RESOLVED'), false) AS is_closed,
       coalesce(resolution = 'FIXED', false) AS is_fixed
FROM bug_rows WHERE changed IS NOT NULL
