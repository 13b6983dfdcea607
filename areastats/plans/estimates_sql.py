"""Reference SQL (DuckDB dialect) for the survey estimates, used to test them."""

from areastats.plans.benefits_sql import _CLEAN

DISTRICT_BENEFIT_ERROR_MARGINS = f"""
WITH {_CLEAN},
y AS (SELECT geoid, w, snap > 0 AS r, CASE WHEN snap > 0 THEN w * snap ELSE 0 END AS y FROM hh WHERE geoid IS NOT NULL),
d AS (
  SELECT geoid, count(*) AS n, count(*) FILTER (WHERE r) AS m, sum(w) FILTER (WHERE r) AS sw,
         sum(w * w) FILTER (WHERE r) AS sww, sum(y) AS total, var_samp(y) AS v
  FROM y GROUP BY 1
),
f AS (SELECT 106744001279 / sum(total) AS f FROM d)
SELECT geoid AS congressional_district_geoid, n AS households, m AS recipient_households,
       CASE WHEN sww > 0 THEN sw * sw / sww END AS effective_recipients, f * total AS total_weighted_snap,
       f * sqrt(n * v) AS std_error, CASE WHEN total > 0 THEN sqrt(n * v) / total END AS relative_error
FROM d, f WHERE m > 0
"""

_LOCATED = f"""
{_CLEAN},
pm AS (
  SELECT DISTINCT person_id, CASE WHEN isnan(weight) THEN NULL ELSE weight END AS weight,
         CASE WHEN isnan(snap_gross_income_fpg_ratio) THEN NULL ELSE snap_gross_income_fpg_ratio END AS ratio,
         coalesce(has_usda_elderly_disabled, false) AS old, coalesce(ssi > 0 AND NOT isnan(ssi), false) AS ssi
  FROM person_month WHERE period = '2025-10' AND snap > 0 AND NOT isnan(snap)
),
located AS (
  SELECT pm.*, hh.geoid, hh.state_fips FROM pm JOIN p USING (person_id) JOIN hh ON hh.household_id = p.person_household_id
)
"""

RECIPIENTS_AT_RISK_BY_DISTRICT = f"""
WITH {_LOCATED},
t AS (
  SELECT geoid, sum(weight) AS recipients, coalesce(sum(weight) FILTER (WHERE ratio > 1.3), 0) AS above_limit,
         coalesce(sum(weight) FILTER (WHERE ratio > 1.3 AND old), 0) AS exempt_elderly_disabled,
         coalesce(sum(weight) FILTER (WHERE ratio > 1.3 AND ssi), 0) AS exempt_ssi,
         coalesce(sum(weight) FILTER (WHERE ratio > 1.3 AND NOT old AND NOT ssi), 0) AS at_risk
  FROM located WHERE geoid IS NOT NULL GROUP BY 1
)
SELECT geoid AS congressional_district_geoid, * EXCLUDE geoid, CASE WHEN recipients <> 0 THEN 100 * at_risk / recipients END AS at_risk_pct
FROM t
"""

STATE_INCOME_CURVE = f"""
WITH {_LOCATED}
SELECT state_fips, person_id, ratio * 100 AS income_pct,
       100 * sum(weight) OVER (PARTITION BY state_fips ORDER BY ratio, person_id) / nullif(sum(weight) OVER (PARTITION BY state_fips), 0) AS cumsum_pct
FROM located WHERE ratio IS NOT NULL
"""
