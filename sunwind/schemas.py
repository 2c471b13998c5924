"""Column lists and Spark schemas shared by every layer of the lake."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# One weather reading: refined table, raw stream table and flat message.
OBSERVATION_SCHEMA = StructType(
    [
        StructField("dt", LongType()),
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
        StructField("temp", DoubleType()),
        StructField("humidity", IntegerType()),
        StructField("wind_speed", DoubleType()),
        StructField("clouds", IntegerType()),
        StructField("site", StringType()),
    ]
)
OBSERVATION_COLUMNS = [f.name for f in OBSERVATION_SCHEMA.fields]
MEASUREMENT_COLUMNS = ["dt", "lat", "lon", "temp", "humidity", "wind_speed", "clouds"]

CALENDAR_FIELDS = [
    StructField("observed_at", TimestampNTZType()),
    StructField("day", DateType()),
    StructField("hour", IntegerType()),
    StructField("month", IntegerType()),
]
CALENDAR_COLUMNS = [f.name for f in CALENDAR_FIELDS]

# Processed stream rows: an observation plus its calendar columns.
PROCESSED_SCHEMA = StructType(OBSERVATION_SCHEMA.fields + CALENDAR_FIELDS)
PROCESSED_COLUMNS = [f.name for f in PROCESSED_SCHEMA.fields]

SCORE_FIELDS = [
    StructField("solar_score", DoubleType()),
    StructField("wind_score", DoubleType()),
]
SCORE_COLUMNS = [f.name for f in SCORE_FIELDS]

# Gold rows: processed columns plus both scores.
GOLD_SCHEMA = StructType(PROCESSED_SCHEMA.fields + SCORE_FIELDS)
GOLD_COLUMNS = [f.name for f in GOLD_SCHEMA.fields]

# Every leaf of the landed envelope is declared as text, so that a value
# written as a string, a bad value or a missing object never fails the read;
# conversion happens afterwards with one rule (functions.convert).
ENVELOPE_DATA_SCHEMA = StructType(
    [
        StructField("dt", StringType()),
        StructField(
            "coord",
            StructType([StructField("lat", StringType()), StructField("lon", StringType())]),
        ),
        StructField(
            "main",
            StructType(
                [StructField("temp", StringType()), StructField("humidity", StringType())]
            ),
        ),
        StructField("wind", StructType([StructField("speed", StringType())])),
        StructField("clouds", StructType([StructField("all", StringType())])),
    ]
)
ENVELOPE_SCHEMA = StructType(
    [
        StructField("_airbyte_raw_id", StringType()),
        StructField("_airbyte_extracted_at", StringType()),
        StructField("_airbyte_data", ENVELOPE_DATA_SCHEMA),
    ]
)

# Flat name of each measurement and its path inside the envelope's data object.
FIELD_MAP = {
    "dt": "dt",
    "lat": "coord.lat",
    "lon": "coord.lon",
    "temp": "main.temp",
    "humidity": "main.humidity",
    "wind_speed": "wind.speed",
    "clouds": "clouds.all",
}

# Message payloads: the flat shape and the nested shape under _airbyte_data.
MESSAGE_SCHEMA = StructType(
    [StructField(c, StringType()) for c in MEASUREMENT_COLUMNS]
    + [StructField("source_stream", StringType())]
    + [
        StructField(
            "_airbyte_data",
            StructType(ENVELOPE_DATA_SCHEMA.fields + [StructField("source_stream", StringType())]),
        )
    ]
)

# A message-topic record, as a Kafka source exposes it.
RECORD_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)

# A file listing of the landing area.
LISTING_SCHEMA = StructType(
    [
        StructField("site", StringType()),
        StructField("path", StringType()),
        StructField("modified_at", TimestampType()),
    ]
)

# One row per file copied into history.
ARCHIVE_LOG_SCHEMA = StructType(
    [
        StructField("archive_path", StringType()),
        StructField("site", StringType()),
        StructField("archive_name", StringType()),
        StructField("source_path", StringType()),
        StructField("source_mtime", LongType()),
        StructField("archived_at", TimestampType()),
        StructField("size_bytes", LongType()),
        StructField("copied_by", StringType()),  # the copying step that wrote the file
    ]
)


def ddl(schema: StructType) -> str:
    """The schema as a DDL string, for readers that take one."""
    return schema.simpleString()[len("struct<") : -1].replace(":", " ")
