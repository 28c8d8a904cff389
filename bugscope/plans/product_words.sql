-- Distinct (dataset, product, word) of summary words of at least 4 characters.
SELECT DISTINCT dataset, product, word FROM (
  SELECT regexp_replace(regexp_replace(export_file, '^.*/', ''), '(\.csv\.bz2|\.csv)$', '') AS dataset, product, unnest(string_split(regexp_replace(lower(replace(summary, 'İ', 'i̇')), '(\p{L})σ([^\p{L}]|$)', '\1ς\2', 'g'), ' ')) AS word
  FROM bug_rows WHERE changed IS NOT NULL
) WHERE length(word) > 3
