-- Distinct lower-cased lexicon entries, untrimmed.
SELECT DISTINCT regexp_replace(lower(replace(token, 'İ', 'i̇')), '(\p{L})σ([^\p{L}]|$)', '\1ς\2', 'g') AS token
FROM name_lexicon WHERE token IS NOT NULL
