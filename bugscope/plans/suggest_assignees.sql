-- For each open bug, the assignees who fixed most bugs that mention the same functions.
WITH rows AS (SELECT regexp_replace(regexp_replace(export_file, '^.*/', ''), '(\.csv\.bz2|\.csv)$', '') AS dataset, * FROM bug_rows WHERE changed IS NOT NULL),
bugs AS (
  SELECT dataset, bug_id, assignee, resolution, regexp_replace(lower(replace(summary, 'İ', 'i̇')), '(\p{L})σ([^\p{L}]|$)', '\1ς\2', 'g') AS summary,
         status IN ('UNCONFIRMED', 'ASSIGNED', 'NEW', 'REOPENED', 'NEEDINFO', 'NEEDSINFO') AS open
  FROM rows
  QUALIFY row_number() OVER (
    PARTITION BY dataset, bug_id
    ORDER BY changed DESC, fetched_at DESC, product DESC NULLS LAST, component DESC NULLS LAST, assignee DESC NULLS LAST,
             status DESC NULLS LAST, resolution DESC NULLS LAST, rows.summary DESC NULLS LAST) = 1
),
named AS (
  SELECT DISTINCT dataset, bug_id, assignee, resolution, open, translate(name, '()', '') AS function
  FROM (SELECT *, unnest(regexp_extract_all(summary, '[a-z_][a-z0-9]*_[a-z0-9_]*_[a-z0-9^.]*|[a-z0-9_]+ ?\(\)')) AS name FROM bugs)
),
fixed AS (SELECT * FROM named WHERE open IS NOT TRUE AND resolution = 'FIXED' AND assignee IS NOT NULL),
scores AS (
  SELECT o.dataset, o.bug_id, f.assignee, count(*) AS score
  FROM named o JOIN fixed f ON o.dataset = f.dataset AND o.function = f.function WHERE o.open GROUP BY ALL
)
SELECT dataset, bug_id, (row_number() OVER (PARTITION BY dataset, bug_id ORDER BY score DESC, assignee))::INT AS rank, assignee, score
FROM scores QUALIFY rank <= 11
