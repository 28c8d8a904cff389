-- Lexicon-matched assignees with their sorted matching tokens and row counts.
WITH rows AS (SELECT regexp_replace(regexp_replace(export_file, '^.*/', ''), '(\.csv\.bz2|\.csv)$', '') AS dataset, assignee FROM bug_rows WHERE changed IS NOT NULL AND assignee IS NOT NULL),
people AS (SELECT dataset, assignee, count(*) AS bugs FROM rows GROUP BY ALL),
tokens AS (SELECT DISTINCT dataset, assignee, unnest(regexp_extract_all(assignee, '[a-z]+')) AS token FROM people),
lexicon AS (SELECT DISTINCT lower(token) AS token FROM name_lexicon WHERE token IS NOT NULL)
SELECT t.dataset, t.assignee, list_sort(list(t.token)) AS names, any_value(p.bugs)::BIGINT AS bugs
FROM tokens t JOIN people p USING (dataset, assignee)
WHERE t.token IN (SELECT token FROM lexicon)
GROUP BY t.dataset, t.assignee
