-- Bugs known, open and closed at the end of each month, from each bug's newest row before the next month.
WITH rows AS (SELECT regexp_replace(regexp_replace(export_file, '^.*/', ''), '(\.csv\.bz2|\.csv)$', '') AS dataset, * EXCLUDE (export_file) FROM bug_rows WHERE changed IS NOT NULL),
months AS (
  SELECT dataset, unnest(generate_series(date_trunc('month', min(changed)), date_trunc('month', max(changed)), INTERVAL 1 MONTH))::DATE AS month
  FROM rows GROUP BY dataset
),
last AS (
  SELECT dataset, bug_id, date_trunc('month', changed)::DATE AS from_month, status FROM rows
  QUALIFY row_number() OVER (
    PARTITION BY dataset, bug_id, date_trunc('month', changed)
    ORDER BY changed DESC, fetched_at DESC, product DESC NULLS LAST, component DESC NULLS LAST, assignee DESC NULLS LAST,
             status DESC NULLS LAST, resolution DESC NULLS LAST, summary DESC NULLS LAST) = 1
),
held AS (SELECT *, lead(from_month) OVER (PARTITION BY dataset, bug_id ORDER BY from_month) AS to_month FROM last)
SELECT m.dataset, m.month, count(*) AS known,
       count(*) FILTER (h.status IN ('UNCONFIRMED', 'ASSIGNED', 'NEW', 'REOPENED', 'NEEDINFO', 'NEEDSINFO')) AS open, count(*) FILTER (h.status IN ('CLOSED', 'RESOLVED')) AS closed
FROM months m JOIN held h ON m.dataset = h.dataset AND h.from_month <= m.month AND (h.to_month IS NULL OR h.to_month > m.month)
GROUP BY ALL
