"""Reference SQL (DuckDB dialect) stating what the indicator publishing jobs return."""

from gridcast.plans.weather_sql import (
    AREA_PLUS_STATIONS_SQL, AS_OF, CLEAN_OBSERVATIONS_SQL, PARSE_LABELS_SQL, ROLLUP_HISTORY_SQL,
)

KEYS = ["table_id", "edition_id", "source_id", "param_id", "timeflag_id", "data_datetime",
        "rd_id1", "rd_id2", "param_unit", "data_type"]
COLS = ["event_id"] + KEYS + ["param_value", "input_datetime", "last_modified",
                              "trans_hny_status", "trans_status_nyj", "trans_status_self"]
_ON = " AND ".join(f"t.{k} = c.{k}" for k in KEYS)
_KEYLIST = ", ".join(KEYS)
_MD5 = ("md5(concat_ws('|', " + ", ".join(
    f"strftime(c.{k}, '%Y-%m-%d %H:%M:%S')" if k == "data_datetime" else f"c.{k}" for k in KEYS) + "))")


def _code(values_sql: str) -> str:
    return f"""
SELECT m.table_id, m.edition_id, m.source_id, m.param_id, m.timeflag_id,
       CAST(v.day AS TIMESTAMP) AS data_datetime, m.rd_id1, v.rd_id2, m.param_unit, m.data_type,
       v.measure, CAST(v.param_value AS DOUBLE) AS param_value
FROM ({values_sql}) v JOIN measure_codes m ON m.measure = v.measure
"""


UNPIVOT_TEMPERATURES_SQL = _code(f"""
SELECT place_code AS rd_id2, day, 't_max' AS measure, t_max AS param_value
FROM ({AREA_PLUS_STATIONS_SQL}) WHERE t_max IS NOT NULL AND CAST(day AS TIMESTAMP) >= {AS_OF}
UNION ALL
SELECT place_code, day, 't_min', t_min
FROM ({AREA_PLUS_STATIONS_SQL}) WHERE t_min IS NOT NULL AND CAST(day AS TIMESTAMP) >= {AS_OF}
""")


def _merge(changes_sql: str, as_of: str) -> str:
    """The whole table after merging changes at as_of."""
    sets = []
    for col in COLS:
        if col == "param_value":
            sets.append("CASE WHEN c.hit THEN c.new_value ELSE t.param_value END AS param_value")
        elif col == "last_modified":
            sets.append(f"CASE WHEN c.hit THEN {as_of} ELSE t.last_modified END AS last_modified")
        elif col.startswith("trans_"):
            sets.append(f"CASE WHEN c.hit THEN NULL ELSE t.{col} END AS {col}")
        else:
            sets.append(f"t.{col}")
    return f"""
WITH c AS (SELECT {_KEYLIST}, max(param_value) AS new_value, true AS hit
           FROM ({changes_sql}) GROUP BY ALL)
SELECT {', '.join(sets)} FROM indicator_values t LEFT JOIN c ON {_ON}
UNION ALL
{_inserts(changes_sql, as_of)}
"""


def _inserts(changes_sql: str, as_of: str) -> str:
    return f"""
SELECT {_MD5} AS event_id, {', '.join('c.' + k for k in KEYS)}, c.new_value AS param_value,
       {as_of} AS input_datetime, {as_of} AS last_modified,
       CAST(NULL AS VARCHAR) AS trans_hny_status, CAST(NULL AS VARCHAR) AS trans_status_nyj,
       CAST(NULL AS VARCHAR) AS trans_status_self
FROM (SELECT {_KEYLIST}, max(param_value) AS new_value FROM ({changes_sql}) GROUP BY ALL) c
WHERE NOT EXISTS (SELECT 1 FROM indicator_values t WHERE {_ON})
"""


SPLIT_EXISTING_SQL = f"""
SELECT c.rd_id2, c.data_datetime, c.measure,
       CASE WHEN count(t.event_id) > 0 THEN 'update' ELSE 'insert' END AS action,
       CAST(count(t.event_id) AS INTEGER) AS n_matches
FROM ({UNPIVOT_TEMPERATURES_SQL}) c LEFT JOIN indicator_values t ON {_ON}
GROUP BY ALL
"""

UPDATE_MATCHED_INDICATORS_SQL = f"""
SELECT t.event_id, {', '.join('t.' + k for k in KEYS)}, c.new_value AS param_value, t.input_datetime,
       {AS_OF} AS last_modified, CAST(NULL AS VARCHAR) AS trans_hny_status,
       CAST(NULL AS VARCHAR) AS trans_status_nyj, CAST(NULL AS VARCHAR) AS trans_status_self
FROM indicator_values t
JOIN (SELECT {_KEYLIST}, max(param_value) AS new_value FROM ({UNPIVOT_TEMPERATURES_SQL}) GROUP BY ALL) c ON {_ON}
"""

INSERT_NEW_INDICATORS_SQL = _inserts(UNPIVOT_TEMPERATURES_SQL, AS_OF)

PUBLISH_WEATHER_SQL = _merge(UNPIVOT_TEMPERATURES_SQL, AS_OF)

RESTATE_AS_OF = "TIMESTAMP '2022-01-01 09:00:00'"

_RESTATED = _code(f"""
SELECT measure, area_code AS rd_id2, day, value AS param_value FROM ({PARSE_LABELS_SQL})
WHERE day BETWEEN DATE '2021-12-01' AND DATE '2021-12-31'
""")

UPSERT_INDICATORS_SQL = _merge(_RESTATED, RESTATE_AS_OF)

_BACKFILL = _code("""
SELECT 'consumption' AS measure, '180000' AS rd_id2, CAST(d AS DATE) AS day, 0.0 AS param_value
FROM range(DATE '2021-07-11', DATE '2021-08-19', INTERVAL 1 DAY) t(d)
""")

BACKFILL_RANGE_SQL = f"""
SELECT m.* FROM ({_merge(_BACKFILL, RESTATE_AS_OF)}) m
WHERE EXISTS (SELECT 1 FROM ({_BACKFILL}) c WHERE {_ON.replace('t.', 'm.')})
"""

SCAN_INDICATORS_SQL = """
SELECT * FROM indicator_values WHERE param_id = 'PWD00912*' AND rd_id1 = 'RWX02001'
"""

COPY_DOWNSTREAM_SQL = " UNION ALL ".join(
    f"SELECT '{system}' AS system, * EXCLUDE (trans_hny_status, trans_status_nyj, trans_status_self) "
    f"FROM indicator_values WHERE {system} IS DISTINCT FROM '1'"
    for system in ("trans_hny_status", "trans_status_nyj", "trans_status_self"))

AUDIT_PUBLISHED_SQL = f"""
WITH p AS (
  SELECT m.measure, i.rd_id2 AS place_code, CAST(i.data_datetime AS DATE) AS day, i.param_value AS published,
         row_number() OVER (PARTITION BY m.measure, i.rd_id2, i.data_datetime
                            ORDER BY i.last_modified DESC NULLS LAST, i.event_id DESC) AS rn
  FROM indicator_values i JOIN measure_codes m
    USING (table_id, edition_id, source_id, param_id, timeflag_id, rd_id1, param_unit, data_type)),
places AS (
  SELECT code, any_value(station_id) AS station_id, any_value(area_code) AS area_code
  FROM (SELECT region_code AS code, station_id, NULL AS area_code FROM stations
        UNION SELECT area_code, NULL, area_code FROM stations)
  GROUP BY code HAVING count(*) = 1),
h AS ({CLEAN_OBSERVATIONS_SQL}),
r AS ({ROLLUP_HISTORY_SQL}),
measured AS (
  SELECT q.code, 't_min' AS measure, h.day, CAST(h.t_min AS DOUBLE) AS v FROM h JOIN places q ON q.station_id = h.station_id
  UNION ALL SELECT q.code, 't_max', h.day, h.t_max FROM h JOIN places q ON q.station_id = h.station_id
  UNION ALL SELECT q.code, 't_min', r.day, r.t_min FROM r JOIN places q ON q.area_code = r.area_code
  UNION ALL SELECT q.code, 't_max', r.day, r.t_max FROM r JOIN places q ON q.area_code = r.area_code
  UNION ALL SELECT q.code, l.measure, l.day, l.value FROM ({PARSE_LABELS_SQL}) l JOIN places q ON q.area_code = l.area_code)
SELECT p.measure, p.place_code, count(*) AS days, count(p.published - m.v) AS n,
       round(avg(abs(p.published - m.v)), 6) AS mae, round(avg(p.published - m.v), 6) AS bias
FROM p JOIN places q ON q.code = p.place_code
LEFT JOIN measured m ON m.code = p.place_code AND m.measure = p.measure AND m.day = p.day
WHERE p.rn = 1 GROUP BY p.measure, p.place_code
"""
