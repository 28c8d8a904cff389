-- Every state of every bug with the times from which and until which it held.
WITH rows AS (SELECT regexp_replace(regexp_replace(export_file, '^.*/', ''), '(\.csv\.bz2|\.csv)$', '') AS dataset, * EXCLUDE (export_file) FROM bug_rows WHERE changed IS NOT NULL),
known AS (
  SELECT * FROM rows
  QUALIFY row_number() OVER (
    PARTITION BY dataset, bug_id, changed
    ORDER BY fetched_at DESC, product DESC NULLS LAST, component DESC NULLS LAST, assignee DESC NULLS LAST,
             status DESC NULLS LAST, resolution DESC NULLS LAST, summary DESC NULLS LAST) = 1
),
compared AS (
  SELECT *, row_number() OVER bug AS place,
         lag({'a': product, 'b': component, 'c': assignee, 'd': status, 'e': resolution, 'f': summary}) OVER bug AS before
  FROM known WINDOW bug AS (PARTITION BY dataset, bug_id ORDER BY changed)
),
states AS (
  SELECT * FROM compared
  WHERE place = 1 OR product IS DISTINCT FROM before.a OR component IS DISTINCT FROM before.b OR assignee IS DISTINCT FROM before.c
     OR status IS DISTINCT FROM before.d OR resolution IS DISTINCT FROM before.e OR summary IS DISTINCT FROM before.f
)
SELECT dataset, bug_id, changed AS valid_from, lead(changed) OVER (PARTITION BY dataset, bug_id ORDER BY changed) AS valid_to,
       product, component, assignee, status, resolution, summary
FROM states
