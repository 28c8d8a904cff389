-- Lower-cased summaries of the profiled rows, NULL and empty ones left out.
SELECT regexp_replace(regexp_replace(export_file, '^.*/', ''), '(\.csv\.bz2|\.csv)$', '') AS dataset, bug_id, regexp_replace(lower(replace(summary, 'İ', 'i̇')), '(\p{L})σ([^\p{L}]|$)', '\1ς\2', 'g') AS text
FROM bug_rows WHERE changed IS NOT NULL AND summary <> ''
