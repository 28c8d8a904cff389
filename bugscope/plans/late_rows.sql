-- Rows changed more than 365 days before the newest change of their dataset seen in earlier fetches.
WITH rows AS (SELECT regexp_replace(regexp_replace(export_file, '^.*/', ''), '(\.csv\.bz2|\.csv)$', '') AS dataset, bug_id, changed, fetched_at FROM bug_rows WHERE changed IS NOT NULL),
per_fetch AS (SELECT dataset, fetched_at, max(changed) AS m FROM rows GROUP BY ALL),
prior AS (
  SELECT dataset, fetched_at,
         max(m) OVER (PARTITION BY dataset ORDER BY fetched_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM per_fetch
)
SELECT r.dataset, r.bug_id, r.changed, r.fetched_at,
       floor(epoch_us(p.prior_max - r.changed) / 86400000000)::BIGINT AS lag_days
FROM rows r JOIN prior p USING (dataset, fetched_at)
WHERE epoch_us(p.prior_max - r.changed) > 365 * 86400000000
