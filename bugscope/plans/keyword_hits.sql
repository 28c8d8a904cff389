-- Rows per dataset containing each category keyword, every keyword listed.
WITH t AS (
  SELECT regexp_replace(regexp_replace(export_file, '^.*/', ''), '(\.csv\.bz2|\.csv)$', '') AS dataset, CASE WHEN summary <> '' THEN lower(summary) END AS text
  FROM bug_rows WHERE changed IS NOT NULL
),
k(category, keyword) AS (VALUES
  ('security', 'security'),
  ('security', 'secure'),
  ('security', 'insecure'),
  ('security', 'unsecure'),
  ('security', 'secured'),
  ('security', 'non-secure'),
  ('security', 'vulnerable'),
  ('security', 'vulnerability'),
  ('security', 'overflow'),
  ('security', 'overflows'),
  ('security', 'unauthorized'),
  ('security', 'unautheticated'),
  ('security', 'injection'),
  ('security', 'format string'),
  ('security', 'use-after-free'),
  ('security', 'use after free'),
  ('memory', 'memory'),
  ('memory', 'heap'),
  ('memory', 'stack'),
  ('memory', 'invalid pointer'),
  ('memory', 'sigsegv'),
  ('memory', 'address 0x'),
  ('memory', 'segmentation'),
  ('memory', 'double free'),
  ('io', 'i/o'),
  ('io', 'disk'),
  ('io', 'hdd'),
  ('io', 'ssd'),
  ('network', 'network'),
  ('network', 'internet')
)
SELECT d.dataset, k.category, k.keyword,
       (SELECT count(*) FROM t WHERE t.dataset = d.dataset AND contains(t.text, k.keyword))::BIGINT AS n
FROM (SELECT DISTINCT dataset FROM t) d CROSS JOIN k
