-- One row per function-like name mentioned in a summary, parentheses removed.
SELECT dataset, bug_id, replace(replace(f, '(', ''), ')', '') AS function
FROM (
  SELECT regexp_replace(regexp_replace(export_file, '^.*/', ''), '(\.csv\.bz2|\.csv)$', '') AS dataset, bug_id,
         unnest(regexp_extract_all(CASE WHEN summary <> '' THEN lower(summary) END,
                '[a-z_][a-z0-9]*_[a-z0-9_]*_[a-z0-9^.]*|[a-z0-9_]+ ?\(\)')) AS f
  FROM bug_rows WHERE changed IS NOT NULL
)
