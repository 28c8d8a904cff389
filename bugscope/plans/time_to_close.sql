-- Closed bugs per year of closing, with the median days from first open to first later closed state.
WITH rows AS (SELECT regexp_replace(regexp_replace(export_file, '^.*/', ''), '(\.csv\.bz2|\.csv)$', '') AS dataset, * EXCLUDE (export_file) FROM bug_rows WHERE changed IS NOT NULL),
opened AS (SELECT dataset, bug_id, min(changed) AS opened FROM rows WHERE status IN ('UNCONFIRMED', 'ASSIGNED', 'NEW', 'REOPENED', 'NEEDINFO', 'NEEDSINFO') GROUP BY ALL),
closed AS (
  SELECT dataset, bug_id, any_value(opened) AS opened, min(changed) AS closed
  FROM rows JOIN opened USING (dataset, bug_id) WHERE status IN ('CLOSED', 'RESOLVED') AND changed > opened GROUP BY dataset, bug_id
)
SELECT dataset, year(closed)::INT AS year, count(*) AS bugs, median(epoch_us(closed) - epoch_us(opened)) / 86400000000 AS median_days
FROM closed GROUP BY ALL
