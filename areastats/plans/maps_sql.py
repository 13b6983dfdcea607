"""Reference SQL (DuckDB dialect) for map layers and page geometry, used to test them."""

PREPARE_HEX_LAYER = """
WITH x AS (
  SELECT GEOID, STATEAB, STATENAME, CDLABEL, geometry FROM hex_shapes WHERE layer = 'districts'
  UNION ALL
  SELECT GEOID, ABBREV, NAME, NULL, geometry FROM hex_shapes WHERE layer = 'delegates' AND GEOID = '1198'
)
SELECT GEOID,
       CAST(CASE TRY_CAST(GEOID AS INT)
              WHEN 200 THEN 201 WHEN 1000 THEN 1001 WHEN 3800 THEN 3801 WHEN 4600 THEN 4601
              WHEN 5000 THEN 5001 WHEN 5600 THEN 5601 WHEN 1198 THEN 1101 ELSE TRY_CAST(GEOID AS INT) END AS INT)
         AS congressional_district_geoid,
       STATEAB, STATENAME, CDLABEL, geometry
FROM x
"""

PREPARE_BOUNDARY_LAYER = """
SELECT GEOID, STATEFP AS STATE, CD118FP AS CD, GEOID AS GEOID_FULL, NAMELSAD AS NAME, geometry
FROM district_shapes WHERE STATEFP IS NULL OR STATEFP NOT IN ('60', '66', '69', '72', '78')
"""

_POINTS = """
pts AS (
  SELECT GSScode, unnest(flatten(flatten(geometry.coordinates))) AS p
  FROM uk_boundaries WHERE geometry IS NOT NULL
)"""

FEATURE_BOUNDS = f"""
WITH {_POINTS},
b AS (SELECT GSScode, min(p[1]) AS x_min, max(p[1]) AS x_max, min(p[2]) AS y_min, max(p[2]) AS y_max FROM pts GROUP BY 1)
SELECT GSScode, x_min, x_max, y_min, y_max, x_max - x_min AS width, y_max - y_min AS height,
       (x_min + x_max) / 2 AS cx, (y_min + y_max) / 2 AS cy
FROM b
"""

LAYER_EXTENT = f"""
WITH {_POINTS}
SELECT (SELECT min(p[1]) FROM pts) AS x_min, (SELECT max(p[1]) FROM pts) AS x_max,
       (SELECT min(p[2]) FROM pts) AS y_min, (SELECT max(p[2]) FROM pts) AS y_max,
       (SELECT min(q) FROM uk_hexes) AS q_min, (SELECT max(q) FROM uk_hexes) AS q_max,
       (SELECT min(r) FROM uk_hexes) AS r_min, (SELECT max(r) FROM uk_hexes) AS r_max
"""

HEX_CENTERS = """
WITH b AS (SELECT min(q) AS q0, max(q) - min(q) AS dq, max(r) AS r1, max(r) - min(r) AS dr FROM uk_hexes),
c AS (SELECT DISTINCT gss, q, r FROM uk_hexes)
SELECT gss, q, r,
       (800 - (1.5 * 12 * dq + 2 * 12)) / 2.0 + 1.5 * 12 * (q - q0) + 12 AS x,
       (900 - sqrt(3) * 12 * (dr + 1)) / 2.0 + sqrt(3) * 12 * (r1 - r) + sqrt(3) * 12 / 2
         + CASE WHEN q % 2 <> 0 THEN sqrt(3) * 12 / 2 ELSE 0 END AS y
FROM c, b
"""
