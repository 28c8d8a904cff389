-- Rows per dataset, year of last change and keyword category, for categories with rows.
WITH t AS (
  SELECT regexp_replace(regexp_replace(export_file, '^.*/', ''), '(\.csv\.bz2|\.csv)$', '') AS dataset, year(changed)::INTEGER AS year, CASE WHEN summary <> '' THEN lower(summary) END AS text
  FROM bug_rows WHERE changed IS NOT NULL
),
f AS (
  SELECT dataset, year,
    coalesce(text LIKE '%security%' OR text LIKE '%secure%' OR text LIKE '%insecure%' OR text LIKE '%unsecure%' OR text LIKE '%secured%' OR text LIKE '%non-secure%' OR text LIKE '%vulnerable%' OR text LIKE '%vulnerability%' OR text LIKE '%overflow%' OR text LIKE '%overflows%' OR text LIKE '%unauthorized%' OR text LIKE '%unautheticated%' OR text LIKE '%injection%' OR text LIKE '%format string%' OR text LIKE '%use-after-free%' OR text LIKE '%use after free%', false) AS security,
    coalesce(text LIKE '%memory%' OR text LIKE '%heap%' OR text LIKE '%stack%' OR text LIKE '%invalid pointer%' OR text LIKE '%sigsegv%' OR text LIKE '%address 0x%' OR text LIKE '%segmentation%' OR text LIKE '%double free%', false) AS memory,
    coalesce(text LIKE '%i/o%' OR text LIKE '%disk%' OR text LIKE '%hdd%' OR text LIKE '%ssd%', false) AS io,
    coalesce(text LIKE '%network%' OR text LIKE '%internet%', false) AS network
  FROM t
)
SELECT * FROM (
  SELECT dataset, year, 'security' AS category, count(*) FILTER (WHERE security)::BIGINT AS n FROM f GROUP BY dataset, year
  UNION ALL SELECT dataset, year, 'memory', count(*) FILTER (WHERE memory)::BIGINT FROM f GROUP BY dataset, year
  UNION ALL SELECT dataset, year, 'io', count(*) FILTER (WHERE io)::BIGINT FROM f GROUP BY dataset, year
  UNION ALL SELECT dataset, year, 'network', count(*) FILTER (WHERE network)::BIGINT FROM f GROUP BY dataset, year
) WHERE n > 0
