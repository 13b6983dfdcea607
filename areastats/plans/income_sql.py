"""Reference SQL (DuckDB dialect) for the income reports, used to test them.

Views are named after the input tables; NaN is read as NULL.
"""

_PM = """
pm AS (
  SELECT person_id, weight,
         CASE WHEN isnan(snap) THEN NULL ELSE snap END AS snap,
         CASE WHEN isnan(snap_gross_income_fpg_ratio) THEN NULL ELSE snap_gross_income_fpg_ratio END AS gross,
         CASE WHEN isnan(snap_net_income_fpg_ratio) THEN NULL ELSE snap_net_income_fpg_ratio END AS net,
         has_usda_elderly_disabled AS flag,
         CASE WHEN isnan(ssi) THEN NULL ELSE ssi END AS ssi
  FROM person_month WHERE period = '2025-10'
)"""

_UM = """
um AS (
  SELECT unit_id, weight,
         CASE WHEN isnan(snap) THEN NULL ELSE snap END AS snap,
         CASE WHEN isnan(snap_gross_income_fpg_ratio) THEN NULL ELSE snap_gross_income_fpg_ratio END AS gross,
         CASE WHEN isnan(snap_net_income_fpg_ratio) THEN NULL ELSE snap_net_income_fpg_ratio END AS net
  FROM unit_month WHERE period = '2025-10'
)"""

RECIPIENT_INCOME_CURVE = f"""
WITH {_PM}
SELECT person_id, gross * 100.0 AS income_pct,
       100.0 * sum(weight) OVER (ORDER BY gross, person_id ROWS UNBOUNDED PRECEDING) / sum(weight) OVER () AS cumsum_pct
FROM pm WHERE snap > 0 AND gross IS NOT NULL
"""

BENEFIT_INCOME_CURVE = f"""
WITH {_UM}
SELECT unit_id, gross * 100.0 AS income_pct,
       100.0 * sum(weight * snap) OVER (ORDER BY gross, unit_id ROWS UNBOUNDED PRECEDING)
             / sum(weight * snap) OVER () AS cumsum_pct
FROM um WHERE snap > 0 AND gross IS NOT NULL
"""

RECIPIENT_SHARE_ABOVE = f"""
WITH {_PM}, t(threshold) AS (VALUES (1.3::DOUBLE), (2.0::DOUBLE)),
r AS (SELECT * FROM pm WHERE snap > 0)
SELECT threshold, coalesce((SELECT sum(weight) FROM r), 0) AS recipients,
       coalesce((SELECT sum(weight) FROM r WHERE gross > threshold), 0) AS above,
       (SELECT sum(weight) FROM r WHERE gross > threshold) / nullif((SELECT sum(weight) FROM r), 0) AS share
FROM t
"""

BENEFIT_SHARE_ABOVE = f"""
WITH {_UM}, t(threshold) AS (VALUES (1.3::DOUBLE), (2.0::DOUBLE)),
r AS (SELECT * FROM um WHERE snap IS NOT NULL)
SELECT threshold, coalesce((SELECT sum(weight * snap) FROM r), 0) AS benefits,
       coalesce((SELECT sum(weight * snap) FROM r WHERE gross > threshold), 0) AS above,
       coalesce((SELECT sum(weight * snap) FROM r WHERE gross > threshold), 0)
         / nullif((SELECT sum(weight * snap) FROM r), 0) AS share
FROM t
"""

BENEFITS_BY_INCOME = f"""
WITH {_PM}, {_UM}, t(threshold) AS (VALUES (1.3::DOUBLE), (2.0::DOUBLE)),
r AS (SELECT * FROM pm WHERE snap > 0), u AS (SELECT * FROM um WHERE snap IS NOT NULL),
x AS (
  SELECT threshold,
         coalesce((SELECT sum(weight) FROM r), 0) AS recipients,
         coalesce((SELECT sum(weight) FROM r WHERE gross > threshold), 0) AS recipients_above,
         coalesce((SELECT sum(weight * snap) FROM u), 0) AS benefits,
         coalesce((SELECT sum(weight * snap) FROM u WHERE gross > threshold), 0) AS benefits_above
  FROM t
)
SELECT threshold, recipients, recipients_above, recipients_above / nullif(recipients, 0) AS recipient_share,
       benefits, benefits_above, benefits_above / nullif(benefits, 0) AS benefit_share
FROM x
"""

HIGH_INCOME_RECIPIENT_PROFILE = f"""
WITH {_PM}, {_UM},
g AS (SELECT * FROM pm WHERE snap > 0 AND gross > 2.0 AND net > 2.0),
x AS (
  SELECT coalesce((SELECT sum(weight) FROM g), 0) AS persons,
         coalesce((SELECT sum(weight) FROM g WHERE flag), 0) AS with_elderly_disabled,
         coalesce((SELECT sum(weight) FROM g WHERE ssi > 0), 0) AS with_ssi,
         coalesce((SELECT sum(weight) FROM um WHERE snap > 0 AND gross > 2.0 AND net > 2.0), 0) AS units
)
SELECT persons, with_elderly_disabled, with_ssi,
       with_elderly_disabled / nullif(persons, 0) AS share_elderly_disabled,
       with_ssi / nullif(persons, 0) AS share_ssi, units
FROM x
"""

INCOME_BAND_TOTALS = f"""
WITH {_PM}, {_UM},
rows AS (
  SELECT floor(gross * 10.0) / 10.0 AS band, CASE WHEN snap > 0 THEN weight END AS rw, NULL::DOUBLE AS bd FROM pm
  UNION ALL
  SELECT floor(gross * 10.0) / 10.0 AS band, NULL::DOUBLE, CASE WHEN snap > 0 THEN weight * snap END FROM um
)
SELECT band, coalesce(sum(rw), 0) AS recipients, coalesce(sum(bd), 0) AS benefits FROM rows GROUP BY band
"""

READ_MICRODATA_PERIOD = f"""
WITH {_PM}
SELECT person_id, weight, snap, gross AS snap_gross_income_fpg_ratio, net AS snap_net_income_fpg_ratio,
       flag AS has_usda_elderly_disabled, ssi
FROM pm
"""
