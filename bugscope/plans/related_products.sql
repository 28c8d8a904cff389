-- Pairs of products whose summaries share words, with the Jaccard similarity of their vocabularies.
WITH rows AS (SELECT regexp_replace(regexp_replace(export_file, '^.*/', ''), '(\.csv\.bz2|\.csv)$', '') AS dataset, lower(coalesce(product, '')) AS product, regexp_replace(lower(replace(summary, 'İ', 'i̇')), '(\p{L})σ([^\p{L}]|$)', '\1ς\2', 'g') AS summary FROM bug_rows WHERE changed IS NOT NULL),
words AS (SELECT DISTINCT dataset, product, word FROM (SELECT dataset, product, unnest(string_split(summary, ' ')) AS word FROM rows) WHERE length(word) > 3),
sizes AS (SELECT dataset, product, count(*) AS size FROM words GROUP BY ALL),
shared AS (
  SELECT a.dataset, a.product AS product_a, b.product AS product_b, count(*) AS shared
  FROM words a JOIN words b ON a.dataset = b.dataset AND a.word = b.word AND a.product < b.product GROUP BY ALL
)
SELECT s.dataset, product_a, product_b, shared, shared / (x.size + y.size - shared)::DOUBLE AS similarity
FROM shared s JOIN sizes x ON x.dataset = s.dataset AND x.product = product_a JOIN sizes y ON y.dataset = s.dataset AND y.product = product_b
