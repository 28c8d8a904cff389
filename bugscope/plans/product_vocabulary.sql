-- Per dataset and product as written, the sorted distinct summary words of at least 4 characters.
WITH rows AS (
  SELECT regexp_replace(regexp_replace(export_file, '^.*/', ''), '(\.csv\.bz2|\.csv)$', '') AS dataset, product, regexp_replace(lower(replace(summary, 'İ', 'i̇')), '(\p{L})σ([^\p{L}]|$)', '\1ς\2', 'g') AS text
  FROM bug_rows WHERE changed IS NOT NULL
),
words AS (
  SELECT dataset, product, unnest(string_split(text, ' ')) AS word FROM rows
)
SELECT p.dataset, p.product, coalesce(w.words, []::VARCHAR[]) AS words
FROM (SELECT DISTINCT dataset, product FROM rows) p
LEFT JOIN (
  SELECT dataset, product, list_sort(list(DISTINCT word)) AS words
  FROM words WHERE length(word) > 3 GROUP BY ALL
) w ON p.dataset = w.dataset AND p.product IS NOT DISTINCT FROM w.product
