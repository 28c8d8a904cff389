-- Per dataset: rows whose lower-cased summary contains a keyword of each category.
WITH t AS (
  SELECT regexp_replace(regexp_replace(export_file, '^.*/', ''), '(\.csv\.bz2|\.csv)$', '') AS dataset, CASE WHEN summary <> '' THEN lower(summary) END AS text
  FROM bug_rows WHERE changed IS NOT NULL
)
SELECT dataset,
  count(*) FILTER (WHERE text LIKE '%security%' OR text LIKE '%secure%' OR text LIKE '%insecure%' OR text LIKE '%unsecure%' OR text LIKE '%secured%' OR text LIKE '%non-secure%' OR text LIKE '%vulnerable%' OR text LIKE '%vulnerability%' OR text LIKE '%overflow%' OR text LIKE '%overflows%' OR text LIKE '%unauthorized%' OR text LIKE '%unautheticated%' OR text LIKE '%injection%' OR text LIKE '%format string%' OR text LIKE '%use-after-free%' OR text LIKE '%use after free%')::BIGINT AS security,
  count(*) FILTER (WHERE text LIKE '%memory%' OR text LIKE '%heap%' OR text LIKE '%stack%' OR text LIKE '%invalid pointer%' OR text LIKE '%sigsegv%' OR text LIKE '%address 0x%' OR text LIKE '%segmentation%' OR text LIKE '%double free%')::BIGINT AS memory,
  count(*) FILTER (WHERE text LIKE '%i/o%' OR text LIKE '%disk%' OR text LIKE '%hdd%' OR text LIKE '%ssd%')::BIGINT AS io,
  count(*) FILTER (WHERE text LIKE '%network%' OR text LIKE '%internet%')::BIGINT AS network
FROM t GROUP BY dataset
