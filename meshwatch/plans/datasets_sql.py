"""DuckDB reference SQL for the dataset queries that involve no random sampling."""

from meshwatch.plans import common_sql as sql
from meshwatch.records import MEASURES

_FINITE = "CASE WHEN isfinite({0}) THEN {0} END AS {0}"
_Z_SCORE = """CASE WHEN min({0}) OVER () = max({0}) OVER () THEN {0} - {0}
    ELSE ({0} - avg({0}) OVER ()) / stddev_pop({0}) OVER () END AS {0}"""
_TRAIN_MIN = "min({0}) FILTER (data_type = 'train') OVER ()"
_TRAIN_MAX = "max({0}) FILTER (data_type = 'train') OVER ()"
_MIN_MAX = f"({{0}} - {_TRAIN_MIN}) / coalesce(nullif({_TRAIN_MAX} - {_TRAIN_MIN}, 0), 1) AS {{0}}"

TRAINING_TABLE = (
    f"SELECT row_id, {sql.MEASURE_COLUMNS}, is_malicious FROM node_readings"
)

STANDARDIZED_MEASURES = f"""
SELECT row_id, {", ".join(map(_Z_SCORE.format, MEASURES))}, is_malicious
FROM (SELECT row_id, {", ".join(map(_FINITE.format, MEASURES))}, is_malicious FROM node_readings)
"""

MIN_MAX_SCALED_MEASURES = f"""
SELECT message_id, data_type, {", ".join(map(_MIN_MAX.format, MEASURES))} FROM {sql.CLIENT_RECORDS}
"""
