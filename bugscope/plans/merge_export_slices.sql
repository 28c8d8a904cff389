-- The last record of every bug of each tracker, written anew and numbered by change time.
WITH p AS (
  SELECT export_file, line, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",][^,]*|)', 1) AS raw FROM export_lines
),
f AS (
  SELECT *, list_transform(raw, lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS v FROM p
),
a AS (
  SELECT split_part(regexp_replace(regexp_replace(export_file, '^.*/', ''), '(\.csv\.bz2|\.csv)$', ''), '_', 1) AS tracker,
         TRY_CAST(v[1] AS BIGINT) AS bug_id, TRY_STRPTIME(v[8], '%Y-%m-%d %H:%M:%S')::TIMESTAMP AS changed,
         TRY_CAST(v[1] AS BIGINT)::VARCHAR || ',' || array_to_string(list_transform(v[2:8], lambda x: '"' || replace(x, '"', '""') || '"'), ',') AS line
  FROM f
  WHERE len(raw) = 8 AND array_to_string(raw, ',') = f.line
    AND regexp_full_match(v[1], '[+-]?[0-9]+') AND TRY_CAST(v[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(v[8], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_STRPTIME(v[8], '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
latest AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY tracker, bug_id ORDER BY changed DESC, line DESC) = 1)
SELECT tracker, bug_id, row_number() OVER (PARTITION BY tracker ORDER BY changed, bug_id) AS position, changed, line FROM latest
