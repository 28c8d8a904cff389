-- Mentions per dataset and function-like name.
SELECT dataset, replace(replace(f, '(', ''), ')', '') AS key, count(*)::BIGINT AS n
FROM (
  SELECT regexp_replace(regexp_replace(export_file, '^.*/', ''), '(\.csv\.bz2|\.csv)$', '') AS dataset,
         unnest(regexp_extract_all(CASE WHEN summary <> '' THEN lower(summary) END,
                '[a-z_][a-z0-9]*_[a-z0-9_]*_[a-z0-9^.]*|[a-z0-9_]+ ?\(\)')) AS f
  FROM bug_rows WHERE changed IS NOT NULL
)
GROUP BY ALL
