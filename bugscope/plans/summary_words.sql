-- Words of at least 4 characters of each lower-cased summary, split on single spaces.
SELECT regexp_replace(regexp_replace(export_file, '^.*/', ''), '(\.csv\.bz2|\.csv)$', '') AS dataset, bug_id, list_filter(string_split(regexp_replace(lower(replace(summary, 'İ', 'i̇')), '(\p{L})σ([^\p{L}]|$)', '\1ς\2', 'g'), ' '), lambda w: length(w) > 3) AS words
FROM bug_rows WHERE changed IS NOT NULL AND summary IS NOT NULL
