"""Reference SQL (DuckDB dialect) for the district reports, used to test them.

Each statement runs over views named after the input tables.  NaN is read as
NULL, identical repeated rows count once, and the weighted median compares the
running weight with half the total using the same relative slack as the Spark
plan.
"""

_CLEAN = """
hh AS (
  SELECT DISTINCT household_id,
         CASE WHEN isnan(household_weight) THEN NULL ELSE household_weight END AS w,
         congressional_district_geoid AS geoid, state_fips,
         CASE WHEN isnan(household_market_income) THEN NULL ELSE household_market_income END AS income,
         CASE WHEN isnan(snap) THEN NULL ELSE snap END AS snap
  FROM households
),
p AS (
  SELECT DISTINCT person_id, person_household_id,
         CASE WHEN isnan(age) THEN NULL ELSE age END AS age,
         CASE WHEN isnan(employment_income) THEN NULL ELSE employment_income END AS emp
  FROM persons
),
m AS (
  SELECT person_household_id AS hid, count(*) AS members,
         count(*) FILTER (WHERE age < 18) AS u18,
         count(*) FILTER (WHERE age >= 65) AS o65,
         count(*) FILTER (WHERE emp > 0) AS emp
  FROM p GROUP BY 1
),
hm AS (
  SELECT hh.*, coalesce(hh.snap > 0, false) AS recipient,
         coalesce(m.members, 0) AS members,
         CASE WHEN coalesce(hh.snap > 0, false) THEN coalesce(m.members, 0) ELSE 0 END AS r_members,
         CASE WHEN coalesce(hh.snap > 0, false) THEN coalesce(m.u18, 0) ELSE 0 END AS r_u18,
         CASE WHEN coalesce(hh.snap > 0, false) THEN coalesce(m.o65, 0) ELSE 0 END AS r_o65,
         CASE WHEN coalesce(hh.snap > 0, false) THEN coalesce(m.emp, 0) ELSE 0 END AS r_emp
  FROM hh LEFT JOIN m ON hh.household_id = m.hid
)
"""

HOUSEHOLD_MEMBER_ROLLUP = f"""
WITH {_CLEAN}
SELECT household_id, recipient, CAST(members AS BIGINT) AS members,
       CAST(r_members AS BIGINT) AS recipient_members, CAST(r_u18 AS BIGINT) AS under_18,
       CAST(r_o65 AS BIGINT) AS over_65, CAST(r_emp AS BIGINT) AS employed
FROM hm
"""

DISTRICT_RECIPIENT_TOTALS = f"""
WITH {_CLEAN}
SELECT geoid AS congressional_district_geoid, state_fips,
       coalesce(sum(w * r_members), 0) AS snap_population,
       coalesce(sum(w * r_u18), 0) AS snap_under_18,
       coalesce(sum(w * r_o65), 0) AS snap_over_65,
       coalesce(sum(w * r_emp), 0) AS snap_employed,
       sum(w) AS household_weight,
       sum(w) FILTER (WHERE recipient) AS recipient_households,
       sum(w * snap) FILTER (WHERE recipient) AS weighted_snap
FROM hm WHERE geoid IS NOT NULL GROUP BY 1, 2
"""

_MEDIAN = """
med_in AS (
  SELECT {keys}, income, sum(w) AS vw FROM hm
  WHERE recipient AND geoid IS NOT NULL AND income IS NOT NULL AND w > 0
  GROUP BY ALL
),
med_run AS (
  SELECT *, sum(vw) OVER (PARTITION BY {keys} ORDER BY income ROWS UNBOUNDED PRECEDING) AS cum,
         sum(vw) OVER (PARTITION BY {keys}) AS total
  FROM med_in
),
med AS (
  SELECT {keys}, min(income) FILTER (WHERE cum >= total / 2 - 1e-12 * abs(total / 2)) AS median_household_income
  FROM med_run GROUP BY ALL
)
"""

DISTRICT_REPORT = f"""
WITH {_CLEAN},
tot AS (
  SELECT geoid, state_fips,
       coalesce(sum(w * r_members), 0) AS snap_population,
       coalesce(sum(w * r_u18), 0) AS snap_under_18,
       coalesce(sum(w * r_o65), 0) AS snap_over_65,
       coalesce(sum(w * r_emp), 0) AS snap_employed,
       sum(w) AS household_weight,
       sum(w) FILTER (WHERE recipient) AS recipient_households,
       sum(w * snap) FILTER (WHERE recipient) AS weighted_snap
  FROM hm WHERE geoid IS NOT NULL GROUP BY 1, 2
),
{_MEDIAN.format(keys="geoid, state_fips")}
SELECT tot.geoid AS congressional_district_geoid, tot.state_fips,
       snap_population, snap_under_18, snap_over_65, snap_employed, household_weight,
       median_household_income,
       weighted_snap * (106744001279.0 / sum(weighted_snap) OVER ()) AS total_weighted_snap,
       recipient_households AS one_sum_test,
       round_even(snap_under_18 / nullif(snap_population, 0) * 100.0 * 10.0, 0) / 10.0 AS pct_under_18,
       round_even(snap_over_65 / nullif(snap_population, 0) * 100.0 * 10.0, 0) / 10.0 AS pct_over_65,
       round_even(snap_employed / nullif(snap_population, 0) * 100.0 * 10.0, 0) / 10.0 AS employment_rate
FROM tot LEFT JOIN med USING (geoid, state_fips)
"""

DISTRICT_WEIGHTED_MEDIAN_INCOME = f"""
WITH {_CLEAN},
{_MEDIAN.format(keys="geoid")}
SELECT geoid AS congressional_district_geoid, median_household_income FROM med
"""

DISTRICT_MEDIAN_INCOME_MIDPOINT = f"""
WITH {_CLEAN},
{_MEDIAN.format(keys="geoid")},
pos AS (SELECT geoid, income, (cum - vw / 2) / total AS p FROM med_run),
lo AS (SELECT geoid, arg_max(income, p) AS lv, max(p) AS lp FROM pos WHERE p <= 0.5 GROUP BY 1),
hi AS (SELECT geoid, arg_min(income, p) AS hv, min(p) AS hp FROM pos WHERE p >= 0.5 GROUP BY 1),
g AS (SELECT DISTINCT geoid FROM pos)
SELECT g.geoid AS congressional_district_geoid,
       CASE WHEN lv IS NULL THEN hv WHEN hv IS NULL THEN lv WHEN hp = lp THEN lv
            ELSE lv + (0.5 - lp) / (hp - lp) * (hv - lv) END AS median_household_income
FROM g LEFT JOIN lo USING (geoid) LEFT JOIN hi USING (geoid)
"""

CALIBRATE_DISTRICT_BENEFITS = f"""
WITH {_CLEAN},
raw AS (SELECT geoid, sum(w * snap) AS raw_snap FROM hm WHERE recipient AND geoid IS NOT NULL GROUP BY 1)
SELECT geoid AS congressional_district_geoid, raw_snap,
       raw_snap * (106744001279.0 / sum(raw_snap) OVER ()) AS total_weighted_snap
FROM raw
"""

DISTRICTS_WITH_RECIPIENTS = """
SELECT DISTINCT congressional_district_geoid,
       CAST(floor(congressional_district_geoid / 100) AS INT) AS state_fips
FROM households
WHERE congressional_district_geoid IS NOT NULL AND snap > 0 AND NOT isnan(snap)
"""

DISTRICT_GEOID_KEYS = """
WITH ids AS (
  SELECT DISTINCT congressional_district_geoid AS g FROM households WHERE congressional_district_geoid IS NOT NULL
),
parts AS (SELECT g, CAST(floor(g / 100) AS INT) AS s, CAST(g % 100 AS INT) AS d FROM ids)
SELECT g AS congressional_district_geoid, s AS state_fips, d AS district,
       lpad(CAST(g AS VARCHAR), 4, '0') AS geoid_text,
       lpad(CAST(s AS VARCHAR), 2, '0') AS state_text,
       lpad(CAST(d AS VARCHAR), 2, '0') AS district_text,
       d IN (0, 1) AND count(*) OVER (PARTITION BY s) = 1 AS is_at_large
FROM parts
"""

_REPORT_CTE = f"""
report AS ({DISTRICT_REPORT.replace("WITH ", "SELECT * FROM (WITH ", 1)}))
"""

STATE_BENEFIT_TOTALS = f"""
WITH {_REPORT_CTE}
SELECT state_fips, sum(total_weighted_snap) AS total_weighted_snap, sum(total_weighted_snap) / 1e9 AS snap_billions,
       sum(snap_population) AS snap_population, CAST(count(*) AS BIGINT) AS districts
FROM report GROUP BY state_fips
"""

DISTRICT_SUMMARY_STATS = f"""
WITH {_REPORT_CTE}
SELECT CAST(count(*) AS BIGINT) AS districts, sum(one_sum_test) AS total_one_sum, sum(total_weighted_snap) AS total_snap,
       sum(snap_population) AS total_recipients, avg(pct_under_18) AS avg_pct_under_18,
       avg(pct_over_65) AS avg_pct_over_65, avg(employment_rate) AS avg_employment_rate,
       avg(median_household_income) AS avg_median_income, min(total_weighted_snap) AS min_snap,
       max(total_weighted_snap) AS max_snap, avg(total_weighted_snap) AS mean_snap,
       CAST(count(*) FILTER (WHERE total_weighted_snap < 1000) AS BIGINT) AS low_snap_districts
FROM report
"""

LOW_SPENDING_DISTRICTS = f"""
WITH {_REPORT_CTE}
SELECT congressional_district_geoid, state_fips, total_weighted_snap, one_sum_test
FROM report WHERE total_weighted_snap < 1000
"""

PER_CAPITA_BENEFIT = f"""
WITH {_REPORT_CTE},
a AS (
  SELECT congressional_district_geoid, state_fips,
         CASE WHEN snap_population > 0 AND total_weighted_snap IS NOT NULL
              THEN total_weighted_snap / snap_population ELSE 0.0 END AS annual_per_recipient
  FROM report
)
SELECT congressional_district_geoid, state_fips, annual_per_recipient, annual_per_recipient / 12.0 AS monthly_per_recipient
FROM a
"""

_RANKED = """
WITH {report},
r AS (
  SELECT *, row_number() OVER (ORDER BY total_weighted_snap {direction}, congressional_district_geoid) AS rk
  FROM report WHERE total_weighted_snap IS NOT NULL
)
SELECT CAST(rk AS INT) AS rank, congressional_district_geoid, state_fips, total_weighted_snap / 1e6 AS snap_millions,
       '$' || printf('%.1f', round_even(total_weighted_snap / 1e6 * 10.0, 0) / 10.0) || 'M' AS label
FROM r WHERE rk <= 10
"""

TOP_DISTRICTS = _RANKED.format(report=_REPORT_CTE, direction="DESC")
BOTTOM_DISTRICTS = _RANKED.format(report=_REPORT_CTE, direction="ASC")

SCALE_METRIC = f"""
WITH {_REPORT_CTE},
b AS (SELECT min(total_weighted_snap) AS lo, max(total_weighted_snap) AS hi FROM report)
SELECT congressional_district_geoid, state_fips, total_weighted_snap AS value,
       CASE WHEN hi <> lo THEN (total_weighted_snap - lo) / (hi - lo) END AS scaled
FROM report, b
"""

DISTRICT_REPORT_EXPORT = f"""
WITH {_REPORT_CTE}
SELECT *, lpad(CAST(congressional_district_geoid AS VARCHAR), 4, '0') AS geoid_text FROM report
"""

TOP_STATES = f"""
WITH {_REPORT_CTE},
st AS (SELECT state_fips, sum(total_weighted_snap) AS t FROM report GROUP BY 1),
nm AS (
  SELECT substr(GEOID, 1, 2) AS s2,
         coalesce(min(STATENAME) FILTER (WHERE layer = 'districts'), min(NAME) FILTER (WHERE layer = 'delegates')) AS nm
  FROM hex_shapes GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY t DESC NULLS LAST, state_fips) AS INT) AS rank, state_fips,
       coalesce(nm, 'Unknown') AS state_name, t / 1e9 AS snap_billions,
       CASE WHEN t IS NOT NULL THEN '$' || printf('%.2f', round_even(t / 1e9 * 100.0, 0) / 100.0) || 'B' END AS label
FROM st LEFT JOIN nm ON lpad(CAST(state_fips AS VARCHAR), 2, '0') = nm.s2
"""

VALIDATE_MICRODATA = """
WITH hd AS (SELECT DISTINCT * FROM households),
hv AS (SELECT household_id, count(*) AS versions FROM hd GROUP BY 1),
pd AS (SELECT DISTINCT * FROM persons),
checks(check_name, rows) AS (
  SELECT 'households_repeated_identical', (SELECT count(*) FROM households) - (SELECT count(*) FROM hd)
  UNION ALL SELECT 'households_conflicting_id', (SELECT count(*) FROM hv WHERE versions > 1)
  UNION ALL SELECT 'households_null_geoid', (SELECT count(*) FROM households WHERE congressional_district_geoid IS NULL)
  UNION ALL SELECT 'households_nonpositive_weight',
    (SELECT count(*) FROM households WHERE household_weight IS NULL OR isnan(household_weight) OR household_weight <= 0)
  UNION ALL SELECT 'households_bad_income',
    (SELECT count(*) FROM households WHERE household_market_income IS NULL OR isnan(household_market_income))
  UNION ALL SELECT 'households_bad_snap', (SELECT count(*) FROM households WHERE snap IS NULL OR isnan(snap))
  UNION ALL SELECT 'households_without_persons',
    (SELECT count(DISTINCT household_id) FROM households
     WHERE household_id NOT IN (SELECT person_household_id FROM persons))
  UNION ALL SELECT 'persons_repeated_identical', (SELECT count(*) FROM persons) - (SELECT count(*) FROM pd)
  UNION ALL SELECT 'persons_orphan',
    (SELECT count(*) FROM persons WHERE person_household_id NOT IN (SELECT household_id FROM households))
  UNION ALL SELECT 'persons_null_age', (SELECT count(*) FROM persons WHERE age IS NULL OR isnan(age))
)
SELECT check_name, CAST(rows AS BIGINT) AS rows FROM checks
"""

# Weighted deciles of recipient household income per district: for each p the smallest
# income whose running weight reaches p of the district total.
DISTRICT_INCOME_DECILES = f"""
WITH {_CLEAN},
{_MEDIAN.format(keys="geoid")},
ps(p) AS (VALUES (0.1::DOUBLE), (0.2::DOUBLE), (0.3::DOUBLE), (0.4::DOUBLE), (0.5::DOUBLE),
                 (0.6::DOUBLE), (0.7::DOUBLE), (0.8::DOUBLE), (0.9::DOUBLE))
SELECT geoid AS congressional_district_geoid, p,
       min(income) FILTER (WHERE cum >= p * total - 1e-12 * abs(p * total)) AS income
FROM med_run CROSS JOIN ps
GROUP BY 1, 2
"""

# District report summed to states; shares recomputed from the summed counts.
STATE_RECIPIENT_PROFILE = f"""
WITH {_REPORT_CTE},
st AS (
  SELECT state_fips, CAST(count(*) AS BIGINT) AS districts,
         sum(snap_population) AS snap_population, sum(snap_under_18) AS snap_under_18,
         sum(snap_over_65) AS snap_over_65, sum(snap_employed) AS snap_employed,
         sum(household_weight) AS household_weight, sum(total_weighted_snap) AS total_weighted_snap
  FROM report GROUP BY state_fips
)
SELECT *,
       round_even(snap_under_18 / nullif(snap_population, 0) * 100.0 * 10.0, 0) / 10.0 AS pct_under_18,
       round_even(snap_over_65 / nullif(snap_population, 0) * 100.0 * 10.0, 0) / 10.0 AS pct_over_65,
       round_even(snap_employed / nullif(snap_population, 0) * 100.0 * 10.0, 0) / 10.0 AS employment_rate
FROM st
"""
