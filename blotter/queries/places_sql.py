"""The exact spatial queries in DuckDB SQL, using brute-force pairwise comparison."""

from __future__ import annotations

from blotter.queries.dashboard_sql import SELECTED

INCIDENTS_ON_GRID = """(
    SELECT * FROM incidents JOIN locations USING (location_id)
    WHERE x_coord IS NOT NULL AND y_coord IS NOT NULL AND NOT (x_coord = 0 AND y_coord = 0))"""

MAP_TILE_COUNTS = f"""
WITH boroughs AS (
    SELECT CAST(zoom AS INTEGER) AS zoom, CAST(floor((longitude + 180) / 360 * 2 ** zoom) AS INTEGER) AS tile_x,
           CAST(floor((1 - ln(tan(radians(latitude)) + 1 / cos(radians(latitude))) / pi()) / 2 * 2 ** zoom) AS INTEGER)
               AS tile_y,
           boro, count(*) AS incidents, max(occur_date) AS last_date
    FROM {SELECTED}, range(10, 16) zooms(zoom)
    WHERE latitude BETWEEN -85 AND 85 AND longitude >= -180 AND longitude < 180 GROUP BY ALL
)
SELECT zoom, tile_x, tile_y, CAST(sum(incidents) AS BIGINT) AS incident_count,
       first(boro ORDER BY incidents DESC, boro) AS top_boro, max(last_date) AS last_date
FROM boroughs GROUP BY zoom, tile_x, tile_y
"""

MAP_DENSITY_SURFACE = f"""
WITH reached AS (
    SELECT (CAST(floor(x_coord / 250) AS BIGINT) + east) * 250 AS grid_x,
           (CAST(floor(y_coord / 250) AS BIGINT) + north) * 250 AS grid_y,
           (x_coord - grid_x) ** 2 + (y_coord - grid_y) ** 2 AS squared_feet
    FROM {INCIDENTS_ON_GRID}, range(-4, 5) eastwards(east), range(-4, 5) northwards(north)
    WHERE occur_date IS NOT NULL AND boro IS NOT NULL AND loc_of_occur_desc IS NOT NULL
)
SELECT grid_x, grid_y, count(*) AS incident_count,
       sum((1000 ** 2 - squared_feet) ** 2) * (3 * 5280 ** 2 / (pi() * 1000 ** 6)) AS density
FROM reached WHERE squared_feet < 1000 ** 2 GROUP BY grid_x, grid_y
"""

HOTSPOT_REGIONS = f"""
WITH RECURSIVE dense AS (
    SELECT CAST(floor(x_coord / 500) AS INTEGER) AS cell_x, CAST(floor(y_coord / 500) AS INTEGER) AS cell_y,
           count(*) AS incident_count
    FROM {INCIDENTS_ON_GRID} GROUP BY cell_x, cell_y QUALIFY count(*) * count(*) OVER () >= 2 * sum(count(*)) OVER ()
), reached AS (
    SELECT cell_x, cell_y, [cell_x, cell_y] AS origin FROM dense
    UNION
    SELECT dense.cell_x, dense.cell_y, origin FROM reached, range(-1, 2) east(step), range(-1, 2) north(step), dense
    WHERE dense.cell_x = reached.cell_x + east.step AND dense.cell_y = reached.cell_y + north.step
      AND origin < [dense.cell_x, dense.cell_y]
), named AS (
    SELECT cell_x, cell_y, min(origin)[1] AS region_x, min(origin)[2] AS region_y FROM reached GROUP BY cell_x, cell_y
)
SELECT *, count(*) OVER region AS region_cells, CAST(sum(incident_count) OVER region AS BIGINT) AS region_incidents
FROM dense JOIN named USING (cell_x, cell_y) WINDOW region AS (PARTITION BY region_x, region_y)
"""

_CLOSE_PAIRS = f"""
points AS (
    SELECT incident_key, occur_date, CAST(x_coord AS DOUBLE) AS x, CAST(y_coord AS DOUBLE) AS y
    FROM {INCIDENTS_ON_GRID} WHERE occur_date IS NOT NULL
), pairs AS MATERIALIZED (
    SELECT one.incident_key, other.incident_key AS other_key, age,
           sqrt((one.x - other.x) ** 2 + (one.y - other.y) ** 2) AS feet
    FROM (SELECT *, CAST(unnest(range(-7, 8)) AS INTEGER) AS age FROM points) one
    JOIN points other ON other.occur_date = one.occur_date - age
    WHERE feet <= 500
)"""

NEAR_REPEAT_COUNTS = f"""
WITH {_CLOSE_PAIRS}
SELECT incident_key, count(other_key) AS forerunner_count, first(other_key ORDER BY feet, other_key) AS nearest_key,
       min(feet) AS nearest_feet
FROM points LEFT JOIN (SELECT * FROM pairs WHERE age > 0) USING (incident_key) GROUP BY incident_key
"""

NEAR_REPEAT_CHAINS = f"""
WITH RECURSIVE {_CLOSE_PAIRS}, reached AS (
    SELECT incident_key, incident_key AS origin FROM points
    UNION
    SELECT other_key, origin FROM reached JOIN pairs USING (incident_key) WHERE origin < other_key
), named AS (SELECT incident_key, min(origin) AS chain_key FROM reached GROUP BY incident_key)
SELECT incident_key, chain_key, count(*) OVER whole AS chain_size,
       min(occur_date) OVER whole AS first_date, max(occur_date) OVER whole AS last_date
FROM points JOIN named USING (incident_key) WINDOW whole AS (PARTITION BY chain_key)
"""
