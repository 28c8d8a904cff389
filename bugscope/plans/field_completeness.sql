-- Per dataset and field: rows, NULLs, empty strings, blank and padded values.
WITH t AS (SELECT regexp_replace(regexp_replace(export_file, '^.*/', ''), '(\.csv\.bz2|\.csv)$', '') AS dataset, * FROM bug_rows)
  SELECT dataset, 'product' AS field, count(*)::BIGINT AS rows,
         count(*) FILTER (WHERE product IS NULL)::BIGINT AS nulls,
         count(*) FILTER (WHERE product = '')::BIGINT AS empties,
         count(*) FILTER (WHERE regexp_full_match(product, '[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))::BIGINT AS blanks,
         count(*) FILTER (WHERE regexp_matches(product, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$') AND NOT regexp_full_match(product, '[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))::BIGINT AS padded
  FROM t GROUP BY dataset
UNION ALL
  SELECT dataset, 'component' AS field, count(*)::BIGINT AS rows,
         count(*) FILTER (WHERE component IS NULL)::BIGINT AS nulls,
         count(*) FILTER (WHERE component = '')::BIGINT AS empties,
         count(*) FILTER (WHERE regexp_full_match(component, '[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))::BIGINT AS blanks,
         count(*) FILTER (WHERE regexp_matches(component, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$') AND NOT regexp_full_match(component, '[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))::BIGINT AS padded
  FROM t GROUP BY dataset
UNION ALL
  SELECT dataset, 'assignee' AS field, count(*)::BIGINT AS rows,
         count(*) FILTER (WHERE assignee IS NULL)::BIGINT AS nulls,
         count(*) FILTER (WHERE assignee = '')::BIGINT AS empties,
         count(*) FILTER (WHERE regexp_full_match(assignee, '[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))::BIGINT AS blanks,
         count(*) FILTER (WHERE regexp_matches(assignee, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$') AND NOT regexp_full_match(assignee, '[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))::BIGINT AS padded
  FROM t GROUP BY dataset
UNION ALL
  SELECT dataset, 'status' AS field, count(*)::BIGINT AS rows,
         count(*) FILTER (WHERE status IS NULL)::BIGINT AS nulls,
         count(*) FILTER (WHERE status = '')::BIGINT AS empties,
         count(*) FILTER (WHERE regexp_full_match(status, '[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))::BIGINT AS blanks,
         count(*) FILTER (WHERE regexp_matches(status, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$') AND NOT regexp_full_match(status, '[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))::BIGINT AS padded
  FROM t GROUP BY dataset
UNION ALL
  SELECT dataset, 'resolution' AS field, count(*)::BIGINT AS rows,
         count(*) FILTER (WHERE resolution IS NULL)::BIGINT AS nulls,
         count(*) FILTER (WHERE resolution = '')::BIGINT AS empties,
         count(*) FILTER (WHERE regexp_full_match(resolution, '[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))::BIGINT AS blanks,
         count(*) FILTER (WHERE regexp_matches(resolution, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$') AND NOT regexp_full_match(resolution, '[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))::BIGINT AS padded
  FROM t GROUP BY dataset
UNION ALL
  SELECT dataset, 'summary' AS field, count(*)::BIGINT AS rows,
         count(*) FILTER (WHERE summary IS NULL)::BIGINT AS nulls,
         count(*) FILTER (WHERE summary = '')::BIGINT AS empties,
         count(*) FILTER (WHERE regexp_full_match(summary, '[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))::BIGINT AS blanks,
         count(*) FILTER (WHERE regexp_matches(summary, '^[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$') AND NOT regexp_full_match(summary, '[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))::BIGINT AS padded
  FROM t GROUP BY dataset
UNION ALL
  SELECT dataset, 'changed', count(*)::BIGINT, count(*) FILTER (WHERE changed IS NULL)::BIGINT, 0::BIGINT, 0::BIGINT, 0::BIGINT
  FROM t GROUP BY dataset
