-- Per dataset: rows, distinct rows, repeats, distinct bugs and bugs with several change times.
WITH t AS (SELECT regexp_replace(regexp_replace(export_file, '^.*/', ''), '(\.csv\.bz2|\.csv)$', '') AS dataset, * FROM bug_rows),
d AS (SELECT dataset, count(*) AS rows, count(DISTINCT (bug_id, export_file, product, component, assignee, status, resolution, summary, changed, fetched_at)) AS distinct_rows,
             count(DISTINCT bug_id) AS bugs FROM t GROUP BY dataset),
m AS (SELECT dataset, count(*) AS multi_state FROM (
        SELECT dataset, bug_id FROM t GROUP BY dataset, bug_id
        HAVING count(DISTINCT changed) + max(CASE WHEN changed IS NULL THEN 1 ELSE 0 END) > 1
      ) GROUP BY dataset)
SELECT d.dataset, d.rows::BIGINT AS rows, d.distinct_rows::BIGINT AS distinct_rows, (d.rows - d.distinct_rows)::BIGINT AS repeats,
       d.bugs::BIGINT AS bugs, coalesce(m.multi_state, 0)::BIGINT AS multi_state
FROM d LEFT JOIN m USING (dataset)
