-- Distinct call stacks in summaries, with the bugs and datasets that show them.
WITH rows AS (
  SELECT regexp_replace(regexp_replace(export_file, '^.*/', ''), '(\.csv\.bz2|\.csv)$', '') AS dataset, bug_id, changed,
         regexp_extract_all(lower(replace(summary, 'İ', 'i̇')), '#[0-9]+ +(?:0x[0-9a-f]+ in )?([^ (]+) ?\(', 1) AS frames
  FROM bug_rows WHERE changed IS NOT NULL
)
SELECT array_to_string(frames, ' ') AS stack, len(frames)::INT AS frames, count(DISTINCT (dataset, bug_id)) AS bugs,
       count(DISTINCT dataset) AS datasets, min(changed) AS first_changed, max(changed) AS last_changed
FROM rows WHERE len(frames) > 0 GROUP BY rows.frames
