"""Reference SQL (DuckDB dialect) stating what the label and feature jobs return."""

from gridcast.plans.weather_sql import (
    PARSE_LABELS_SQL, ROLLUP_HISTORY_SQL, SNAPSHOT_FORECASTS_SQL, _LATEST_AREA_SNAPSHOT, _rolled_sql,
)

JOIN_LABELS_SQL = f"""
SELECT r.area_code, r.day, r.condition, r.t_min, r.t_max, l.value / 10000.0 AS label
FROM ({ROLLUP_HISTORY_SQL}) r
JOIN ({PARSE_LABELS_SQL}) l ON l.area_code = r.area_code AND l.day = r.day AND l.measure = 'consumption'
WHERE r.t_max IS NOT NULL
"""

EXPORT_TRAINING_CSV_SQL = f"""
SELECT r.area_code, l.measure, r.day, r.condition, r.t_min, r.t_max, l.value / 10000.0 AS label
FROM ({ROLLUP_HISTORY_SQL}) r
JOIN ({PARSE_LABELS_SQL}) l ON l.area_code = r.area_code AND l.day = r.day AND l.measure IN ('peak_load', 'consumption')
WHERE r.t_max IS NOT NULL
"""

DROP_MISSING_SQL = f"SELECT * FROM ({ROLLUP_HISTORY_SQL}) WHERE t_max IS NOT NULL"

SEASON_FILTER_SQL = f"SELECT * FROM ({JOIN_LABELS_SQL}) WHERE month(day) BETWEEN 4 AND 10"

RESCALE_UNITS_SQL = f"""
SELECT l.area_code, l.measure, l.day, l.value / 10000.0 AS model_value,
       l.value / 10000.0 * m.out_scale * CASE WHEN l.measure = 'consumption' THEN 1.05 ELSE 1.0 END
         AS stored_value
FROM ({PARSE_LABELS_SQL}) l LEFT JOIN measure_codes m ON m.measure = l.measure
"""

REPAIR_LABEL_UNITS_SQL = f"""
SELECT area_code, day,
       (CASE WHEN i > 10000 THEN i / 10 ELSE i END) / 1000.0 AS peak, j / 10000.0 AS consumption
FROM (SELECT area_code, day, max(value) FILTER (WHERE measure = 'peak_load') AS i,
             max(value) FILTER (WHERE measure = 'consumption') AS j
      FROM ({PARSE_LABELS_SQL}) GROUP BY area_code, day)
WHERE i IS NOT NULL AND j IS NOT NULL
"""

_PAIRS = f"""
SELECT a.area_code, a.measure, a.day, a.value AS actual, p.value AS prediction
FROM ({PARSE_LABELS_SQL}) a
JOIN ({PARSE_LABELS_SQL}) p ON p.area_code = a.area_code AND p.measure = a.measure
 AND p.day = a.day - INTERVAL 7 DAY
"""

MAPE_SQL = f"""
SELECT area_code, measure, count(*) FILTER (WHERE actual <> 0) AS n,
       avg(abs(prediction - actual) / actual) FILTER (WHERE actual <> 0) AS mape,
       count(*) FILTER (WHERE actual = 0) AS zeros
FROM ({_PAIRS}) GROUP BY area_code, measure
"""

MAE_SQL = f"""
SELECT area_code, measure, count(*) AS n, avg(abs(prediction - actual)) AS mae
FROM ({_PAIRS}) GROUP BY area_code, measure
"""

_MONTHS = "list_transform(range(1, 13), lambda i: CASE WHEN i = month(day) THEN 1.0 ELSE 0.0 END)"

CALENDAR_FEATURES_SQL = f"""
SELECT area_code, day, (year(day) - 2015) / 5.0 AS year_f, {_MONTHS} AS months
FROM ({JOIN_LABELS_SQL})
"""

WEEKDAY_FLAGS_SQL = f"""
SELECT area_code, day, CASE WHEN isodow(day) <= 5 THEN [1.0, 0.0] ELSE [0.0, 1.0] END AS flags
FROM ({JOIN_LABELS_SQL})
"""

_TRAIN_SPLIT = ("list_filter(list_transform(regexp_split_to_array(trim(condition), '[转~]'), "
                "lambda p: trim(p)), lambda p: p <> '')")
_SCORE_SPLIT = ("list_transform(list_filter(list_transform(regexp_split_to_array(trim(condition), '[转到~]'), "
                "lambda p: trim(p)), lambda p: p <> ''), lambda p: CASE WHEN p = '雨' THEN '小雨' ELSE p END)")

CONDITION_VOCABULARY_SQL = f"""
SELECT token, max(n) AS n FROM (
  SELECT token, count(*) AS n FROM (
    SELECT unnest(list_distinct({_TRAIN_SPLIT})) AS token
    FROM ({JOIN_LABELS_SQL}) WHERE condition IS NOT NULL)
  GROUP BY token
  UNION ALL SELECT '雷阵雨', 0)
GROUP BY token
"""

PINYIN_ORDER_SQL = f"""
SELECT v.token, t.reading,
       CAST(row_number() OVER (ORDER BY t.reading IS NULL, t.reading, v.token) - 1 AS INTEGER) AS slot
FROM ({CONDITION_VOCABULARY_SQL}) v LEFT JOIN condition_terms t ON t.term = v.token
"""

_BOUNDS = f"""
SELECT area_code, min(t_min) AS t_min_lo, max(t_min) AS t_min_hi,
       min(t_max) AS t_max_lo, max(t_max) AS t_max_hi
FROM ({ROLLUP_HISTORY_SQL}) GROUP BY area_code
"""


def _scaled(v: str) -> str:
    return (f"CASE WHEN {v}_hi <> {v}_lo THEN CAST({v} - {v}_lo AS DOUBLE) / "
            f"CAST({v}_hi - {v}_lo AS DOUBLE) END")


MIN_MAX_SCALE_SQL = f"""
SELECT r.area_code, r.day, {_scaled('t_max')} AS t_max_s, {_scaled('t_min')} AS t_min_s
FROM ({ROLLUP_HISTORY_SQL}) r LEFT JOIN ({_BOUNDS}) b ON b.area_code = r.area_code
"""

_FLAGS = ("(SELECT list(CASE WHEN list_contains(x.tokens, s.token) THEN 1.0 ELSE 0.0 END ORDER BY s.slot) "
          f"FROM ({PINYIN_ORDER_SQL}) s)")

TRAINING_FEATURES_SQL = f"""
SELECT x.area_code, x.day,
       [(year(x.day) - 2015) / 5.0]
       || list_transform(range(1, 13), lambda i: CASE WHEN i = month(x.day) THEN 1.0 ELSE 0.0 END)
       || {_FLAGS}
       || [{_scaled('t_max')}, {_scaled('t_min')}] AS features,
       x.label
FROM (SELECT j.*, coalesce({_TRAIN_SPLIT}, []) AS tokens FROM ({JOIN_LABELS_SQL}) j) x
LEFT JOIN ({_BOUNDS}) b ON b.area_code = x.area_code
"""

_SCORED_ROWS = f"""
SELECT f.*, coalesce({_SCORE_SPLIT}, []) AS tokens
FROM ({_rolled_sql(f"SELECT run_hour, station_id, day, condition, t_min, t_max FROM ({_LATEST_AREA_SNAPSHOT})",
                   ["area_code", "run_hour", "day"])}) f
"""

_VOCAB = f"(SELECT list(token) AS vocab FROM ({PINYIN_ORDER_SQL})) v"
_SEEN = "list_has_all(v.vocab, x.tokens)"

SCORING_FEATURES_SQL = f"""
SELECT x.area_code, x.day, x.run_hour,
       [(year(x.day) - 2015) / 5.0]
       || list_transform(range(1, 13), lambda i: CASE WHEN i = month(x.day) THEN 1.0 ELSE 0.0 END)
       || {_FLAGS}
       || [{_scaled('t_max')}, {_scaled('t_min')}] AS features
FROM ({_SCORED_ROWS}) x LEFT JOIN ({_BOUNDS}) b ON b.area_code = x.area_code, {_VOCAB}
WHERE {_SEEN}
"""

_ALL_FORECAST_ROWS = f"""
SELECT f.*, {_SCORE_SPLIT} AS tokens
FROM ({_rolled_sql("SELECT run_hour, station_id, day, condition, t_min, t_max FROM (" +
                   SNAPSHOT_FORECASTS_SQL + ")",
                   ["area_code", "run_hour", "day"])}) f
WHERE f.condition IS NOT NULL
"""

CONDITION_MULTI_HOT_SQL = f"""
SELECT x.area_code, x.run_hour, x.day, {_FLAGS} AS flags
FROM ({_ALL_FORECAST_ROWS}) x, {_VOCAB} WHERE {_SEEN}
"""

TAIL_HOLDOUT_SQL = f"""
SELECT area_code, day, row_number() OVER (PARTITION BY area_code ORDER BY day DESC) <= 50 AS is_test
FROM ({SEASON_FILTER_SQL})
"""

_WINDOWS = f"""
SELECT * FROM (
  SELECT area_code, day, label,
         lag(day, 7) OVER w AS first_day, lag(day, 1) OVER w AS last_day,
         row_number() OVER w AS rn
  FROM ({JOIN_LABELS_SQL}) WINDOW w AS (PARTITION BY area_code ORDER BY day))
WHERE rn > 7
"""

SEQUENCE_WINDOWS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT area_code, day,
         first(day) OVER w AS first_day, last(day) OVER w AS last_day,
         list(features) OVER w AS steps, label,
         row_number() OVER (PARTITION BY area_code ORDER BY day) AS rn
  FROM ({TRAINING_FEATURES_SQL})
  WINDOW w AS (PARTITION BY area_code ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
WHERE rn > 7
"""

SEQUENCE_SEASON_FILTER_SQL = f"""
SELECT area_code, day, first_day, last_day, label FROM ({_WINDOWS})
WHERE month(first_day) BETWEEN 6 AND 10
"""

CALENDAR_HOLDOUT_SQL = f"""
SELECT area_code, day, year(first_day) = 2020 AND month(last_day) = 8 AS is_test
FROM ({SEQUENCE_SEASON_FILTER_SQL})
"""

RANDOM_BATCH_SQL = f"""
SELECT area_code, day FROM ({CALENDAR_HOLDOUT_SQL}) WHERE NOT is_test
ORDER BY md5('0|0|' || area_code || '|' || strftime(day, '%Y-%m-%d')) LIMIT 30
"""

HEAD_BATCH_SQL = f"""
SELECT area_code, day FROM ({CALENDAR_HOLDOUT_SQL}) WHERE is_test ORDER BY area_code, day LIMIT 30
"""
