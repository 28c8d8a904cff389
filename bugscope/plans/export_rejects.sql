-- Export lines that are not well-formed bug records.
WITH p AS (
  SELECT export_file, line_no, line,
         regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",][^,]*|)', 1) AS raw
  FROM export_lines
),
f AS (
  SELECT *, list_transform(raw, lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS v
  FROM p
),
a AS (
  SELECT *,
         coalesce(len(raw) = 8 AND array_to_string(raw, ',') = line
                  AND regexp_full_match(v[1], '[+-]?[0-9]+') AND TRY_CAST(v[1] AS BIGINT) IS NOT NULL
                  AND regexp_full_match(v[8], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                  AND TRY_STRPTIME(v[8], '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) AS accepted
  FROM f
)
SELECT export_file, line_no, line FROM a WHERE NOT accepted
