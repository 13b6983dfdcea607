"""Reference SQL (DuckDB dialect) for sales placed without the lookup, used to test them."""

PLACE_UNMATCHED_SALES = r"""
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY published_at DESC, record_status DESC) AS k FROM property_sales
),
cur AS (SELECT * FROM latest WHERE k = 1 AND record_status <> 'D' AND date LIKE '2024%'),
codes AS (SELECT DISTINCT pcds, pcon FROM postcodes WHERE pcon IS NOT NULL),
geo AS (SELECT c.*, p.pcon FROM cur c LEFT JOIN codes p ON p.pcds = upper(regexp_replace(c.postcode, '^\s+|\s+$', '', 'g'))),
hit AS (SELECT * FROM geo WHERE pcon IS NOT NULL),
votes AS (
  SELECT 1 AS rank, 'postcode' AS source, u.transaction_id, c.pcon, count(*) AS n
  FROM geo u JOIN codes c ON upper(regexp_replace(c.pcds, '\s+', '', 'g')) = upper(regexp_replace(u.postcode, '\s+', '', 'g'))
  WHERE u.pcon IS NULL AND trim(u.postcode) <> '' GROUP BY ALL
  UNION ALL
  SELECT 2, 'street', u.transaction_id, h.pcon, count(*) FROM geo u JOIN hit h USING (street, town, district) WHERE u.pcon IS NULL GROUP BY ALL
  UNION ALL
  SELECT 3, 'district', u.transaction_id, h.pcon, sum(h.n)
  FROM geo u JOIN (SELECT district, pcon, count(*) AS n FROM hit GROUP BY ALL) h USING (district) WHERE u.pcon IS NULL GROUP BY ALL
),
best AS (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY rank, n DESC, pcon) AS k FROM votes)
SELECT g.transaction_id, b.pcon, c.PCON24NM AS constituency_name, b.source
FROM geo g LEFT JOIN best b ON b.transaction_id = g.transaction_id AND b.k = 1 LEFT JOIN constituencies c ON c.PCON24CD = b.pcon
WHERE g.pcon IS NULL
"""
