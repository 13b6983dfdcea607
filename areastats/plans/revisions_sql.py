"""Reference SQL (DuckDB dialect) for revisions, housing stock and the reference table, used to test them."""

from areastats.plans.levy_sql import _SALES

LEVY_REVISIONS_BY_RELEASE = """
WITH releases AS (SELECT DISTINCT strftime(published_at, '%Y-%m') AS release FROM property_sales),
ranked AS (
  SELECT r.release, s.transaction_id, s.price, s.date, s.record_status,
         row_number() OVER (
           PARTITION BY r.release, s.transaction_id
           ORDER BY s.published_at DESC, CASE s.record_status WHEN 'D' THEN 2 WHEN 'C' THEN 1 ELSE 0 END DESC
         ) AS k
  FROM releases r JOIN property_sales s ON strftime(s.published_at, '%Y-%m') <= r.release
),
counts AS (
  SELECT release, threshold, transaction_id
  FROM ranked, (VALUES (1500000::BIGINT), (2000000::BIGINT)) t(threshold)
  WHERE k = 1 AND record_status <> 'D' AND date LIKE '2024%' AND price * (154.030 / 148.743)::DOUBLE >= threshold
),
steps AS (SELECT release, lag(release) OVER (ORDER BY release) AS before FROM releases)
SELECT s.release, t.threshold,
       (SELECT count(*) FROM counts c WHERE c.release = s.release AND c.threshold = t.threshold AND c.transaction_id NOT IN
         (SELECT transaction_id FROM counts b WHERE b.release = s.before AND b.threshold = t.threshold)) AS added,
       (SELECT count(*) FROM counts b WHERE b.release = s.before AND b.threshold = t.threshold AND b.transaction_id NOT IN
         (SELECT transaction_id FROM counts c WHERE c.release = s.release AND c.threshold = t.threshold)) AS removed,
       (SELECT count(*) FROM counts c WHERE c.release = s.release AND c.threshold = t.threshold) AS sales_above,
       (SELECT count(*) FROM counts c WHERE c.release = s.release AND c.threshold = t.threshold) * 2000 AS revenue
FROM steps s, (VALUES (1500000::BIGINT), (2000000::BIGINT)) t(threshold)
"""

LEVY_HOUSING_STOCK_ESTIMATE = f"""
WITH {_SALES},
a AS (SELECT name, count(*) AS n, count(*) FILTER (WHERE uprated >= 1500000) AS low, count(*) FILTER (WHERE uprated >= 2000000) AS high
      FROM geo WHERE name IS NOT NULL GROUP BY 1),
h AS (SELECT constituency_name AS name, CAST(sum(observation) AS BIGINT) AS total FROM household_census WHERE category <> 'Does not apply' GROUP BY 1),
e AS (SELECT 1500000::BIGINT AS threshold, name, n, low AS above FROM a UNION ALL SELECT 2000000::BIGINT, name, n, high FROM a)
SELECT threshold, e.name AS constituency_name, n AS sales, above AS sales_above, total AS total_households,
       total * above / n AS homes_affected, total * above / n * 2000 AS annual_revenue
FROM e LEFT JOIN h USING (name)
"""

CONSTITUENCY_REFERENCE = """
WITH codes AS (
  SELECT PCON24CD AS code FROM constituencies UNION SELECT pcon FROM postcodes UNION SELECT gss FROM uk_hexes
  UNION SELECT constituency_code FROM household_census
),
given AS (SELECT gss AS code, n AS name FROM uk_hexes UNION SELECT constituency_code, constituency_name FROM household_census)
SELECT c.code, n.PCON24NM AS name,
       (SELECT count(DISTINCT pcds) FROM postcodes WHERE pcon = c.code) AS postcodes,
       (SELECT count(DISTINCT pcds) FROM postcodes WHERE pcon = c.code AND doterm IS NULL) AS live_postcodes,
       (SELECT CAST(sum(observation) AS BIGINT) FROM household_census WHERE constituency_code = c.code AND category <> 'Does not apply') AS total_households,
       h.region, h.q, h.r,
       CASE WHEN n.PCON24NM IS NOT NULL THEN NOT EXISTS (SELECT 1 FROM given g WHERE g.code = c.code AND g.name <> n.PCON24NM) END AS names_agree
FROM codes c LEFT JOIN constituencies n ON n.PCON24CD = c.code LEFT JOIN (SELECT DISTINCT gss, region, q, r FROM uk_hexes) h ON h.gss = c.code
WHERE c.code IS NOT NULL
"""
