-- Per dataset, distinct assignees with an a-z token equal to a lower-cased lexicon entry.
WITH rows AS (SELECT regexp_replace(regexp_replace(export_file, '^.*/', ''), '(\.csv\.bz2|\.csv)$', '') AS dataset, assignee FROM bug_rows WHERE changed IS NOT NULL),
people AS (SELECT DISTINCT dataset, assignee FROM rows WHERE assignee IS NOT NULL),
tokens AS (SELECT dataset, assignee, unnest(regexp_extract_all(assignee, '[a-z]+')) AS token FROM people),
lexicon AS (SELECT DISTINCT lower(token) AS token FROM name_lexicon WHERE token IS NOT NULL),
matched AS (SELECT DISTINCT dataset, assignee FROM tokens WHERE token IN (SELECT token FROM lexicon))
SELECT d.dataset, coalesce(m.n, 0)::BIGINT AS n
FROM (SELECT DISTINCT dataset FROM rows) d
LEFT JOIN (SELECT dataset, count(*) AS n FROM matched GROUP BY dataset) m USING (dataset)
