-- Normalised summaries shared by at least two distinct (dataset, bug_id).
WITH t AS (
  SELECT DISTINCT regexp_replace(regexp_replace(export_file, '^.*/', ''), '(\.csv\.bz2|\.csv)$', '') AS dataset, bug_id,
         regexp_replace(regexp_replace(regexp_replace(lower(replace(summary, 'İ', 'i̇')), '(\p{L})σ([^\p{L}]|$)', '\1ς\2', 'g'), '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g') AS summary
  FROM bug_rows WHERE changed IS NOT NULL AND summary IS NOT NULL
)
SELECT summary, count(*)::BIGINT AS bugs, count(DISTINCT dataset)::BIGINT AS datasets
FROM t WHERE summary <> '' GROUP BY summary HAVING count(*) >= 2
