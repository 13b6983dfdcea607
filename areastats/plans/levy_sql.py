"""Reference SQL (DuckDB dialect) for the levy reports, used to test them.

Views are named after the input tables.  Current sales take each transaction's
latest record (ties: delete over change over add) and drop deletes.
"""

_SALES = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY transaction_id
      ORDER BY published_at DESC,
               CASE record_status WHEN 'D' THEN 2 WHEN 'C' THEN 1 WHEN 'A' THEN 0 ELSE -1 END DESC) AS rn
    FROM property_sales)
  WHERE rn = 1 AND record_status <> 'D'
),
s AS (
  SELECT transaction_id, price, postcode,
         price * (154.030::DOUBLE / 148.743::DOUBLE) AS uprated,
         upper(regexp_replace(postcode, '^\\s+|\\s+$', '', 'g')) AS postcode_key
  FROM cur WHERE starts_with(date, '2024')
),
lk AS (SELECT DISTINCT pcds, pcon FROM postcodes WHERE pcon IS NOT NULL),
geo AS (
  SELECT s.*, lk.pcon, c.PCON24NM AS name
  FROM s LEFT JOIN lk ON s.postcode_key = lk.pcds LEFT JOIN constituencies c ON lk.pcon = c.PCON24CD
),
thr(threshold) AS (VALUES (1500000), (2000000))
"""

_IMPACT = f"""
{_SALES},
hit AS (SELECT geo.*, threshold FROM geo JOIN thr ON geo.uprated >= thr.threshold WHERE name IS NOT NULL),
st AS (
  SELECT threshold, name, count(*) AS n, avg(uprated) AS mean, median(uprated) AS med, sum(uprated) AS tot
  FROM hit GROUP BY 1, 2
),
hh AS (
  SELECT constituency_name, sum(observation) AS h FROM household_census
  WHERE category <> 'Does not apply' GROUP BY 1
),
impact AS (
  SELECT CAST(threshold AS BIGINT) AS threshold, name AS constituency_name, CAST(n AS BIGINT) AS num_sales,
         round_even(mean, 0) AS mean_price, round_even(med, 0) AS median_price, round_even(tot, 0) AS total_value,
         CAST(n * 2000 AS BIGINT) AS estimated_annual_revenue, CAST(h AS BIGINT) AS total_households,
         round_even(CAST(n AS DOUBLE) / h * 100.0 * 1000.0, 0) / 1000.0 AS pct_households_affected
  FROM st LEFT JOIN hh ON st.name = hh.constituency_name
)
"""

THRESHOLD_IMPACT = f"WITH {_IMPACT} SELECT * FROM impact"

HOUSEHOLD_IMPACT = f"""
WITH {_IMPACT}
SELECT threshold, constituency_name, pct_households_affected, CAST(2000 AS BIGINT) AS avg_loss_per_household
FROM impact
"""

RANK_CONSTITUENCIES = f"""
WITH {_IMPACT}
SELECT threshold,
       CAST(row_number() OVER (PARTITION BY threshold ORDER BY num_sales DESC, constituency_name) AS INT) AS rank,
       constituency_name, num_sales
FROM impact
"""

SALES_CONCENTRATION = f"""
WITH {_IMPACT},
r AS (
  SELECT *, row_number() OVER (PARTITION BY threshold ORDER BY num_sales DESC) AS rk,
         ceil(0.1 * count(*) OVER (PARTITION BY threshold)) AS top
  FROM impact
)
SELECT threshold, CAST(count(*) AS BIGINT) AS areas, avg(num_sales) AS mean_sales,
       CAST(median(num_sales) AS DOUBLE) AS median_sales, CAST(max(top) AS BIGINT) AS top_areas,
       100.0 * sum(num_sales) FILTER (WHERE rk <= top) / sum(num_sales) AS top_share_pct
FROM r GROUP BY 1
"""

CURRENT_SALES_UPSERT = f"WITH {_SALES} SELECT * FROM cur"

GEOCODE_SALES = f"""
WITH {_SALES}
SELECT transaction_id, postcode_key, pcon, name AS constituency_name FROM geo
"""

HIGH_VALUE_SALES = f"""
WITH {_SALES}
SELECT transaction_id, price, uprated AS uprated_price, postcode_key, pcon, name AS constituency_name
FROM geo WHERE uprated >= 1500000
"""

THRESHOLD_SENSITIVITY = f"""
WITH {_SALES},
grid AS (SELECT CAST(range AS BIGINT) AS threshold FROM range(1000000, 5000001, 250000))
SELECT threshold,
       CAST((SELECT count(*) FROM s WHERE uprated >= threshold) AS BIGINT) AS sales_above,
       coalesce(round_even((SELECT sum(uprated) FROM s WHERE uprated >= threshold), 0), 0) AS value_above,
       CAST((SELECT count(*) FROM s WHERE uprated >= threshold) * 2000 AS BIGINT) AS revenue
FROM grid
"""

THRESHOLD_OVERVIEW = f"""
WITH {_SALES}
SELECT CAST(threshold AS BIGINT) AS threshold,
       CAST((SELECT count(*) FROM s WHERE uprated >= threshold) AS BIGINT) AS sales_above,
       (SELECT count(*) FROM s WHERE uprated >= threshold) / (SELECT count(*) FROM s) * 100.0 AS share_pct,
       CAST((SELECT count(DISTINCT name) FROM geo WHERE uprated >= threshold) AS BIGINT) AS areas,
       CAST((SELECT count(*) FROM s WHERE uprated >= threshold) * 2000 AS BIGINT) AS revenue
FROM thr
"""

POSTCODE_MATCH_REPORT = f"""
WITH {_SALES},
per AS (
  SELECT transaction_id, any_value(postcode IS NULL) AS null_pc, bool_or(pcon IS NOT NULL) AS matched,
         bool_or(name IS NOT NULL) AS named
  FROM geo GROUP BY 1
)
SELECT CAST(count(*) AS BIGINT) AS sales, CAST(count(*) FILTER (WHERE null_pc) AS BIGINT) AS null_postcode,
       CAST(count(*) FILTER (WHERE matched) AS BIGINT) AS matched,
       CAST(count(*) FILTER (WHERE named) AS BIGINT) AS named,
       count(*) FILTER (WHERE matched) / nullif(count(*), 0) AS match_rate,
       CAST((SELECT count(*) FROM postcodes WHERE pcon IS NOT NULL) AS BIGINT) AS lookup_rows
FROM per
"""

CENSUS_HOUSEHOLD_TOTALS = """
SELECT constituency_code, constituency_name, CAST(sum(observation) AS BIGINT) AS total_households
FROM household_census WHERE category <> 'Does not apply' GROUP BY 1, 2
"""

LOAD_POSTCODE_LOOKUP = "SELECT DISTINCT pcds, pcon FROM postcodes WHERE pcon IS NOT NULL"

REGIONAL_IMPACT = f"""
WITH {_SALES},
per AS (
  SELECT threshold, pcon, count(*) AS n FROM geo JOIN thr ON uprated >= threshold
  WHERE pcon IS NOT NULL GROUP BY 1, 2
),
hx AS (SELECT DISTINCT gss, region FROM uk_hexes),
hh AS (SELECT constituency_code, sum(observation) AS h FROM household_census
       WHERE category <> 'Does not apply' GROUP BY 1)
SELECT CAST(threshold AS BIGINT) AS threshold, region, CAST(count(*) AS BIGINT) AS areas,
       CAST(sum(n) AS BIGINT) AS num_sales, CAST(sum(n) * 2000 AS BIGINT) AS revenue, CAST(sum(h) AS BIGINT) AS households
FROM per LEFT JOIN hx ON per.pcon = hx.gss LEFT JOIN hh ON per.pcon = hh.constituency_code
GROUP BY 1, 2
"""

SEARCH_CONSTITUENCIES = """
WITH q(query) AS (VALUES ('an'), ('North'), ('x')),
hits AS (
  SELECT query, PCON24CD, PCON24NM,
         row_number() OVER (PARTITION BY query ORDER BY PCON24NM COLLATE "C", PCON24CD) AS position
  FROM q JOIN constituencies ON length(query) >= 2 AND contains(lower(PCON24NM), lower(query))
)
SELECT query, CAST(position AS INT) AS position, PCON24CD, PCON24NM FROM hits WHERE position <= 5
"""

LOOKUP_AREAS = f"""
WITH {_IMPACT},
keys AS (SELECT gss AS k FROM uk_hexes UNION SELECT n FROM uk_hexes),
wanted AS (
  SELECT k AS name FROM keys
  UNION SELECT c.PCON24NM FROM keys JOIN constituencies c ON c.PCON24CD = keys.k
)
SELECT * FROM impact WHERE constituency_name IN (SELECT name FROM wanted)
"""



# Levy impact per (threshold, region, property type): sales matched to a constituency code,
# regions from the hex layout (NULL when a code has no cell).
THRESHOLD_IMPACT_BY_TENURE = f"""
WITH {_SALES},
y AS (
  SELECT property_type, duration, price * (154.030::DOUBLE / 148.743::DOUBLE) AS uprated
  FROM cur WHERE starts_with(date, '2024')
)
SELECT CAST(threshold AS BIGINT) AS threshold, property_type, duration, count(*) AS all_sales,
       count(*) FILTER (uprated >= threshold) AS num_sales,
       100.0::DOUBLE * count(*) FILTER (uprated >= threshold) / count(*) AS share_pct,
       round_even(avg(uprated) FILTER (uprated >= threshold), 0) AS mean_price,
       round_even(median(uprated) FILTER (uprated >= threshold), 0) AS median_price,
       CAST(2000 * count(*) FILTER (uprated >= threshold) AS BIGINT) AS estimated_annual_revenue
FROM y CROSS JOIN thr
GROUP BY 1, 2, 3
"""

THRESHOLD_IMPACT_BY_REGION_AND_TYPE = f"""
WITH {_SALES},
hx AS (SELECT DISTINCT gss, region FROM uk_hexes),
hit AS (
  SELECT thr.threshold, geo.pcon, geo.uprated, cur.property_type
  FROM geo JOIN thr ON geo.uprated >= thr.threshold JOIN cur USING (transaction_id)
  WHERE geo.pcon IS NOT NULL
)
SELECT CAST(threshold AS BIGINT) AS threshold, region, property_type,
       CAST(count(DISTINCT pcon) AS BIGINT) AS areas, CAST(count(*) AS BIGINT) AS num_sales,
       round_even(avg(uprated), 0) AS mean_price, CAST(count(*) * 2000 AS BIGINT) AS revenue
FROM hit LEFT JOIN hx ON hit.pcon = hx.gss
GROUP BY 1, 2, 3
"""

# High-value current sales (any year) per sale month, with those published more than 90 days after the sale.
MONTHLY_HIGH_VALUE_SALES = f"""
WITH {_SALES}
SELECT substr(date, 1, 7) AS sale_month, CAST(count(*) AS BIGINT) AS num_sales,
       CAST(count(*) FILTER (WHERE published_at > CAST(substr(date, 1, 10) AS TIMESTAMP) + INTERVAL 90 DAY) AS BIGINT)
         AS late_sales
FROM cur WHERE price * (154.030::DOUBLE / 148.743::DOUBLE) >= 1500000
GROUP BY 1
"""
