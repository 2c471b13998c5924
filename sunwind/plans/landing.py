"""Landed-line queries of a lake folder: the ``weather_lines`` table of history lines.

``weather_lines`` holds one row per line of a history JSON Lines file
(``line_id``, ``site``, ``file_path``, ``line_no``, ``body``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunwind.functions.convert import DECIMAL_NUMBER
from sunwind.operators import normalize as N
from sunwind.sources.tables import read_table


def _lines(spark: SparkSession, lake_dir: str) -> DataFrame:
    return read_table(spark, lake_dir, "weather_lines")


def flatten_envelope(spark: SparkSession, lake_dir: str) -> DataFrame:
    return N.flatten_envelope(_lines(spark, lake_dir))


def cast_measurements(spark: SparkSession, lake_dir: str) -> DataFrame:
    return N.cast_measurements(N.flatten_envelope(_lines(spark, lake_dir)))


def tag_site(spark: SparkSession, lake_dir: str) -> DataFrame:
    return N.tag_site(_lines(spark, lake_dir).drop("site")).select("line_id", "site")


def unparseable_lines(spark: SparkSession, lake_dir: str) -> DataFrame:
    return N.unparseable_lines(_lines(spark, lake_dir))


# Leaves of each non-blank line in DuckDB: text of the JSON value, all null
# unless the body is a JSON object.
_LEAF_PATHS = {
    "dt": "dt",
    "lat": "coord.lat",
    "lon": "coord.lon",
    "temp": "main.temp",
    "humidity": "main.humidity",
    "wind_speed": "wind.speed",
    "clouds": "clouds.all",
}

FLATTEN_ENVELOPE_SQL = (
    "SELECT line_id, "
    + ", ".join(
        f"CASE WHEN ok THEN json_extract_string(body, '$._airbyte_data.{p}') END AS {c}"
        for c, p in _LEAF_PATHS.items()
    )
    + " FROM (SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS ok"
    + " FROM weather_lines WHERE NOT regexp_matches(body, '^\\s*$'))"
)


def double_sql(x: str) -> str:
    return (
        f"CASE WHEN regexp_matches(trim({x}), '{DECIMAL_NUMBER}') "
        f"THEN TRY_CAST(trim({x}) AS DOUBLE) END"
    )


def integral_sql(x: str, target: str) -> str:
    return f"TRY_CAST(trunc({double_sql(x)}) AS {target})"


_TARGETS = {"dt": "BIGINT", "humidity": "INTEGER", "clouds": "INTEGER"}

CAST_MEASUREMENTS_SQL = (
    "SELECT line_id, "
    + ", ".join(
        (integral_sql(c, _TARGETS[c]) if c in _TARGETS else double_sql(c)) + f" AS {c}"
        for c in _LEAF_PATHS
    )
    + f" FROM ({FLATTEN_ENVELOPE_SQL})"
)

TAG_SITE_SQL = "SELECT line_id, regexp_extract(file_path, '(?:^|/)history/([^/]+)/', 1) AS site FROM weather_lines"

UNPARSEABLE_LINES_SQL = """
SELECT line_id, site, file_path, line_no,
       CASE WHEN regexp_matches(body, '^\\s*$') THEN 'empty' ELSE 'malformed' END AS reason
FROM weather_lines
WHERE regexp_matches(body, '^\\s*$') OR NOT CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
"""
