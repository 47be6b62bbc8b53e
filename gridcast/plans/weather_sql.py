"""Reference SQL (DuckDB dialect) stating what the weather jobs return.

Each constant reads the stored tables as views named after them and computes the
same rows as the job of the same name, written the plain relational way.  Tests run
both and compare.
"""

_SLASH = r"^(\d{4})/(\d{1,2})/(\d{1,2})$"
_DASH = r"^(\d{4})-(\d{1,2})-(\d{1,2})$"
_CJK = r"^(\d{4})年(\d{1,2})月(\d{1,2})日$"
_PADDED = r"^(\d{4})/(\d{2})/(\d{2})$"


def day_sql(x: str, patterns=(_SLASH, _DASH, _CJK)) -> str:
    """SQL for the date a text names in one of the given forms, else NULL."""
    arms = " ".join(
        f"WHEN regexp_matches(trim({x}), '{p}') THEN "
        f"try_strptime(regexp_replace(trim({x}), '{p}', '\\1-\\2-\\3'), '%Y-%m-%d')::DATE"
        for p in patterns
    )
    return f"(CASE {arms} END)"


CLEAN_OBSERVATIONS_SQL = f"""
WITH t AS (
  SELECT station_id, {day_sql('day_text')} AS day, NULLIF(trim(condition), '') AS condition,
         t_min, t_max, loaded_at
  FROM observations),
r AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, day
            ORDER BY loaded_at DESC, t_max ASC NULLS LAST, t_min ASC NULLS LAST,
                     condition ASC NULLS LAST) AS rn
  FROM t WHERE day IS NOT NULL)
SELECT station_id, day, condition, t_min, t_max, loaded_at FROM r WHERE rn = 1
"""


def _nearest_sql(field: str) -> str:
    """Per station and day: its own value of a field or that of the nearest station of the area, and whose it is."""
    order = "{'o': a.station_id <> b.station_id, 'd': round(sqrt((b.lon - a.lon) * (b.lon - a.lon) + (b.lat - a.lat) * (b.lat - a.lat)), 9), 's': b.station_id}"
    return f"""SELECT a.station_id, a.day, arg_min(b.{field}, {order}) AS value, arg_min(b.station_id, {order}) AS source
  FROM c a JOIN c b ON b.area_code = a.area_code AND b.day = a.day AND b.{field} IS NOT NULL GROUP BY a.station_id, a.day"""


COMPLETE_HISTORY_SQL = f"""
WITH h AS ({CLEAN_OBSERVATIONS_SQL}),
d AS (SELECT DISTINCT s.area_code, h.day FROM h JOIN stations s ON s.station_id = h.station_id),
c AS (
  SELECT d.area_code, s.station_id, s.lon, s.lat, d.day, h.t_min, h.t_max
  FROM d JOIN stations s ON s.area_code = d.area_code
  LEFT JOIN h ON h.station_id = s.station_id AND h.day = d.day),
low AS ({_nearest_sql("t_min")}),
high AS ({_nearest_sql("t_max")})
SELECT c.station_id, c.day, low.value AS t_min, high.value AS t_max, low.source AS min_from, high.source AS max_from
FROM c LEFT JOIN low ON low.station_id = c.station_id AND low.day = c.day
LEFT JOIN high ON high.station_id = c.station_id AND high.day = c.day
"""

PARSE_LABELS_SQL = f"""
WITH t AS (
  SELECT area_code, measure, source_file, row_no,
         {day_sql('data_datetime', (_SLASH, _DASH))} AS day,
         CASE WHEN regexp_matches(trim(param_value), '^[+-]?(\\d+(\\.\\d*)?|\\.\\d+)$')
              THEN CAST(trim(param_value) AS DOUBLE) END AS value
  FROM load_history
  WHERE data_datetime NOT IN ('DATA_DATETIME', 'PARAM_VALUE', '#NAME?')
    AND param_value NOT IN ('DATA_DATETIME', 'PARAM_VALUE', '#NAME?')
    AND trim(param_value) <> ''),
r AS (
  SELECT *, row_number() OVER (PARTITION BY area_code, measure, day
                               ORDER BY source_file DESC, row_no DESC) AS rn
  FROM t WHERE day IS NOT NULL AND value IS NOT NULL)
SELECT area_code, measure, day, value FROM r WHERE rn = 1
"""

SNAPSHOT_FORECASTS_SQL = f"""
WITH t AS (
  SELECT run_hour, area_code, station_id, {day_sql('day_text', (_PADDED,))} AS day,
         NULLIF(trim(condition), '') AS condition, t_min, t_max, loaded_at
  FROM forecasts),
r AS (
  SELECT *, row_number() OVER (PARTITION BY run_hour, station_id, day
            ORDER BY loaded_at DESC, t_max ASC NULLS LAST, t_min ASC NULLS LAST,
                     condition ASC NULLS LAST) AS rn
  FROM t WHERE day IS NOT NULL),
n AS (SELECT area_code, count(*) AS n_stations FROM stations GROUP BY area_code),
snap AS (
  SELECT f.area_code, f.run_hour, min(f.loaded_at) AS loaded_at,
         count(DISTINCT CASE WHEN s.area_code = f.area_code THEN f.station_id END) AS n_held
  FROM forecasts f LEFT JOIN stations s ON s.station_id = f.station_id
  GROUP BY f.area_code, f.run_hour)
SELECT r.run_hour, r.area_code, r.station_id, r.day,
       CAST(r.day - CAST(r.run_hour AS DATE) AS INTEGER) AS lead,
       r.condition, r.t_min, r.t_max,
       snap.n_held >= coalesce(n.n_stations, 0) AS complete, snap.loaded_at
FROM r JOIN snap ON snap.area_code = r.area_code AND snap.run_hour = r.run_hour
LEFT JOIN n ON n.area_code = r.area_code
WHERE r.rn = 1
"""


def _rolled_sql(rows_sql: str, keys: list[str]) -> str:
    """Area rollup of station rows: weighted sums, counts, modal condition, lead presence."""
    k = ", ".join(keys)
    kj = " AND ".join(f"m.{x} = d.{x}" for x in keys)
    return f"""
WITH rows AS ({rows_sql}),
a AS (
  SELECT area_code, count(*) AS n_stations,
         arg_min(station_id, {{'o': ord, 's': station_id}}) AS lead_id
  FROM stations GROUP BY area_code),
j AS (
  SELECT s.area_code, rows.*, s.ord, s.weight
  FROM rows JOIN stations s ON s.station_id = rows.station_id),
d AS (
  SELECT {k}, count(*) AS n_present,
         round(sum(weight * t_min), 2) AS s_min, round(sum(weight * t_max), 2) AS s_max,
         count(t_min) AS c_min, count(t_max) AS c_max,
         bool_or(station_id = (SELECT lead_id FROM a WHERE a.area_code = j.area_code)) AS has_lead
  FROM j GROUP BY {k}),
c AS (
  SELECT {k}, condition, count(*) AS holders, min({{'o': ord, 's': station_id}}) AS first
  FROM j WHERE condition IS NOT NULL GROUP BY {k}, condition),
m AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {k} ORDER BY holders DESC, first) AS rn FROM c)
  WHERE rn = 1)
SELECT d.*, a.n_stations, m.condition, m.holders,
       CAST(CASE WHEN c_min = a.n_stations THEN s_min END AS DECIMAL(10,2)) AS t_min,
       CAST(CASE WHEN c_max = a.n_stations THEN s_max END AS DECIMAL(10,2)) AS t_max
FROM d JOIN a ON a.area_code = d.area_code
LEFT JOIN m ON {kj}
"""


_HISTORY_ROLLUP = _rolled_sql(
    f"SELECT station_id, day, condition, t_min, t_max FROM ({CLEAN_OBSERVATIONS_SQL})",
    ["area_code", "day"])

WEIGHTED_TEMPERATURE_SQL = f"""
SELECT area_code, day, t_min, t_max, CAST(n_stations AS INTEGER) AS n_stations,
       CAST(n_present AS INTEGER) AS n_present
FROM ({_HISTORY_ROLLUP})
"""

MODAL_CONDITION_SQL = f"""
SELECT area_code, day, condition, CAST(holders AS INTEGER) AS n FROM ({_HISTORY_ROLLUP})
"""

ROLLUP_HISTORY_SQL = f"""
SELECT area_code, day, condition, t_min, t_max FROM ({_HISTORY_ROLLUP}) WHERE has_lead
"""

ROLLUP_FORECAST_SQL = f"""
SELECT area_code, run_hour, day, condition, t_min, t_max
FROM ({_rolled_sql(f"SELECT run_hour, station_id, day, condition, t_min, t_max FROM ({SNAPSHOT_FORECASTS_SQL})",
                   ["area_code", "run_hour", "day"])})
"""

FEATURE_BOUNDS_SQL = f"""
SELECT area_code, min(t_min) AS t_min_lo, max(t_min) AS t_min_hi,
       min(t_max) AS t_max_lo, max(t_max) AS t_max_hi
FROM ({ROLLUP_HISTORY_SQL}) GROUP BY area_code
"""

AS_OF = "TIMESTAMP '2021-12-31 21:00:00'"

LATEST_FORECAST_SQL = f"""
SELECT station_id, day, run_hour, lead, condition, t_min, t_max FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, day ORDER BY run_hour DESC) AS rn
  FROM ({SNAPSHOT_FORECASTS_SQL}) WHERE run_hour <= {AS_OF} AND loaded_at <= {AS_OF})
WHERE rn = 1
"""

FUTURE_ONLY_SQL = f"""
SELECT * FROM ({LATEST_FORECAST_SQL}) WHERE CAST(day AS TIMESTAMP) >= {AS_OF}
"""

_ARRIVED = f"(SELECT * FROM ({SNAPSHOT_FORECASTS_SQL}) WHERE run_hour <= {AS_OF} AND loaded_at <= {AS_OF})"

_LATEST_AREA_SNAPSHOT = f"""
SELECT x.* FROM {_ARRIVED} x
JOIN (SELECT area_code, max(run_hour) AS run_hour FROM {_ARRIVED} GROUP BY area_code) r
  ON r.area_code = x.area_code AND r.run_hour = x.run_hour
"""

AREA_PLUS_STATIONS_SQL = f"""
SELECT s.region_code AS place_code, 'station' AS level, x.day,
       CAST(x.t_min AS DOUBLE) AS t_min, CAST(x.t_max AS DOUBLE) AS t_max
FROM ({_LATEST_AREA_SNAPSHOT}) x JOIN stations s ON s.station_id = x.station_id
UNION ALL
SELECT area_code, 'area', day, CAST(t_min AS DOUBLE), CAST(t_max AS DOUBLE)
FROM ({_rolled_sql(f"SELECT run_hour, station_id, day, condition, t_min, t_max FROM ({_LATEST_AREA_SNAPSHOT})",
                   ["area_code", "run_hour", "day"])})
"""

HISTORY_PLUS_FORECAST_SQL = f"""
SELECT station_id, day, 'obs' AS source, condition, t_min, t_max
FROM ({CLEAN_OBSERVATIONS_SQL})
WHERE date_trunc('month', day) = date_trunc('month', CAST({AS_OF} AS DATE))
  AND day < CAST({AS_OF} AS DATE)
UNION ALL
SELECT x.station_id, x.day, 'forecast', x.condition, x.t_min, x.t_max
FROM {_ARRIVED} x
JOIN (SELECT station_id, max(run_hour) AS run_hour FROM {_ARRIVED} GROUP BY station_id) r
  ON r.station_id = x.station_id AND r.run_hour = x.run_hour
"""

HORIZON_DATES_SQL = f"""
SELECT run_hour, day_text, day, CAST(day - CAST(run_hour AS DATE) AS INTEGER) AS lead,
       CAST(dayofweek(day) AS INTEGER) AS weekday, strftime(day, '%Y/%m/%d') AS label
FROM (SELECT DISTINCT run_hour, day_text, {day_sql('day_text', (_PADDED,))} AS day FROM forecasts)
WHERE day IS NOT NULL
"""

FORECAST_ERROR_BY_LEAD_SQL = f"""
SELECT s.area_code, f.lead,
  count(*) FILTER (WHERE f.t_max IS NOT NULL AND o.t_max IS NOT NULL) AS n,
  avg(abs(f.t_max - o.t_max)) FILTER (WHERE f.t_max IS NOT NULL AND o.t_max IS NOT NULL) AS mae_max,
  avg(abs(f.t_min - o.t_min)) FILTER (WHERE f.t_min IS NOT NULL AND o.t_min IS NOT NULL) AS mae_min,
  avg(CASE WHEN f.condition = o.condition THEN 1.0 ELSE 0.0 END)
    FILTER (WHERE f.condition IS NOT NULL AND o.condition IS NOT NULL) AS cond_hit
FROM ({SNAPSHOT_FORECASTS_SQL}) f
JOIN ({CLEAN_OBSERVATIONS_SQL}) o ON o.station_id = f.station_id AND o.day = f.day
JOIN stations s ON s.station_id = f.station_id
GROUP BY s.area_code, f.lead
"""

PARSE_DATES_SQL = f"""
SELECT text, {day_sql('text')} AS day FROM (
  SELECT day_text AS text FROM observations UNION SELECT day_text FROM forecasts
  UNION SELECT data_datetime FROM load_history)
WHERE text IS NOT NULL
"""

STATION_NAME_CHECK_SQL = """
WITH l AS (
  SELECT station_id, line_station, count(*) AS n_lines FROM (
    SELECT station_id, line_station FROM observations
    UNION ALL SELECT station_id, line_station FROM forecasts)
  WHERE line_station IS NOT NULL GROUP BY ALL)
SELECT l.station_id, l.line_station,
       coalesce(lower(trim(l.line_station)) = lower(trim(s.station))
                OR coalesce(lower(trim(l.line_station)) = lower(trim(s.alias)), false), false) AS resolved,
       s.station, s.region_code, l.n_lines
FROM l LEFT JOIN stations s ON s.station_id = l.station_id
"""

STATION_COVERAGE_SQL = f"""
WITH a AS (SELECT area_code, count(*) AS n FROM stations GROUP BY area_code),
months AS (
  SELECT a.area_code, a.n, CAST(m AS DATE) AS month
  FROM a, range(DATE '2016-01-01', DATE '2022-01-01', INTERVAL 1 MONTH) t(m)),
h AS (
  SELECT s.area_code, o.* FROM ({CLEAN_OBSERVATIONS_SQL}) o JOIN stations s USING (station_id)),
d AS (
  SELECT area_code, date_trunc('month', day) AS month, day, count(*) AS present,
         count(*) FILTER (WHERE t_min IS NOT NULL AND t_max IS NOT NULL) AS full_rows
  FROM h GROUP BY ALL),
pm AS (
  SELECT d.area_code, d.month, sum(present) AS present,
         count(*) FILTER (WHERE full_rows = a.n) AS complete_days
  FROM d JOIN a USING (area_code) GROUP BY ALL),
raw AS (
  SELECT s.area_code, date_trunc('month', x.day) AS month, count(*) AS raw_lines
  FROM (SELECT station_id, {day_sql('day_text')} AS day FROM observations) x
  JOIN stations s USING (station_id) WHERE x.day IS NOT NULL GROUP BY ALL)
SELECT m.area_code, m.month,
       CAST(m.n * day(last_day(m.month)) AS BIGINT) AS expected,
       CAST(coalesce(pm.present, 0) AS BIGINT) AS present,
       CAST(coalesce(pm.complete_days, 0) AS INTEGER) AS complete_days,
       CAST(coalesce(raw.raw_lines, 0) - coalesce(pm.present, 0) AS BIGINT) AS repeats
FROM months m
LEFT JOIN pm ON pm.area_code = m.area_code AND pm.month = m.month
LEFT JOIN raw ON raw.area_code = m.area_code AND raw.month = m.month
"""

TOKENIZE_CONDITION_SQL = """
SELECT condition,
  list_filter(list_transform(regexp_split_to_array(condition, '[转~]'), lambda p: trim(p)), lambda p: p <> '') AS train_tokens,
  list_transform(list_filter(list_transform(regexp_split_to_array(condition, '[转到~]'), lambda p: trim(p)), lambda p: p <> ''),
                 lambda p: CASE WHEN p = '雨' THEN '小雨' ELSE p END) AS score_tokens
FROM (SELECT DISTINCT trim(condition) AS condition FROM (
  SELECT condition FROM observations UNION ALL SELECT condition FROM forecasts)
  WHERE condition IS NOT NULL)
"""

FORECAST_SKILL_BY_MONTH_SQL = f"""
SELECT s.area_code, f.lead, CAST(date_trunc('month', f.day) AS DATE) AS month,
  count(*) FILTER (WHERE f.t_max IS NOT NULL AND o.t_max IS NOT NULL) AS n,
  avg(abs(f.t_max - o.t_max)) FILTER (WHERE f.t_max IS NOT NULL AND o.t_max IS NOT NULL) AS mae_max,
  avg(abs(f.t_min - o.t_min)) FILTER (WHERE f.t_min IS NOT NULL AND o.t_min IS NOT NULL) AS mae_min
FROM ({SNAPSHOT_FORECASTS_SQL}) f
JOIN ({CLEAN_OBSERVATIONS_SQL}) o ON o.station_id = f.station_id AND o.day = f.day
JOIN stations s ON s.station_id = f.station_id
GROUP BY s.area_code, f.lead, date_trunc('month', f.day)
"""
