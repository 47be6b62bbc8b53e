"""Reference SQL (DuckDB dialect) for the station geometry jobs, by comparing every pair."""

_PAIRS = """
SELECT a.station_id, a.area_code, sqrt((a.lon - b.lon) * (a.lon - b.lon) + (a.lat - b.lat) * (a.lat - b.lat)) AS d
FROM stations a JOIN stations b ON a.area_code = b.area_code AND a.station_id <> b.station_id
"""

NEAREST_NEIGHBOURS_SQL = f"""
SELECT s.station_id, s.area_code,
       (SELECT min(d) FROM ({_PAIRS}) p WHERE p.station_id = s.station_id) AS d1,
       (SELECT d FROM ({_PAIRS}) p WHERE p.station_id = s.station_id ORDER BY d LIMIT 1 OFFSET 1) AS d2
FROM stations s
"""

TOUR_LOWER_BOUND_SQL = f"""
SELECT area_code, CAST(count(*) AS INTEGER) AS n_stations,
       CASE WHEN count(*) >= 3 THEN sum(d1 + d2) / 2 END AS bound
FROM ({NEAREST_NEIGHBOURS_SQL}) GROUP BY area_code
"""
