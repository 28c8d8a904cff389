-- The earlier bug of its dataset that each open bug most resembles by the words of their summaries.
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
words AS (SELECT DISTINCT dataset, bug_id, open, word FROM (SELECT dataset, bug_id, open, unnest(string_split(summary, ' ')) AS word FROM bugs) WHERE length(word) > 3),
sizes AS (SELECT dataset, bug_id, count(*) AS size FROM words GROUP BY ALL),
pairs AS (
  SELECT a.dataset, a.bug_id, b.bug_id AS original, count(*) AS shared
  FROM words a JOIN words b ON a.dataset = b.dataset AND a.word = b.word AND b.bug_id < a.bug_id WHERE a.open GROUP BY ALL
)
SELECT p.dataset, p.bug_id, original, shared / (x.size + y.size - shared)::DOUBLE AS similarity
FROM pairs p JOIN sizes x ON x.dataset = p.dataset AND x.bug_id = p.bug_id JOIN sizes y ON y.dataset = p.dataset AND y.bug_id = original
WHERE 5 * shared >= 4 * (x.size + y.size - shared)
QUALIFY row_number() OVER (PARTITION BY p.dataset, p.bug_id ORDER BY similarity DESC, original) = 1
