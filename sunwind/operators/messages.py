"""Message payloads to observations and back.

Two payload shapes travel on the topic: a flat object with the eight
observation fields (``source_stream`` naming the site) and the landed
envelope shape, with the same fields nested under ``_airbyte_data``.
Decoding reads both with one declared schema and takes, per column, the
flat field when it converts to a value, else the nested one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunwind.functions.convert import CONVERTERS
from sunwind.operators.normalize import as_written, is_blank, is_json_object, numbers_as_text, with_parsed
from sunwind.schemas import FIELD_MAP, MEASUREMENT_COLUMNS, MESSAGE_SCHEMA, OBSERVATION_COLUMNS


def _nested(data: Column, path: str) -> Column:
    leaf = data
    for part in path.split("."):
        leaf = leaf.getField(part)
    return as_written(leaf)


PAYLOAD = "_payload"
TEXTS = "_texts"
DECODED = "_decoded"


def parse_payload(value: Column) -> Column:
    """The payload struct of a message value (bytes or text); null unless it is a JSON object."""
    text = value.cast("string")
    return F.when(is_json_object(text), F.from_json(numbers_as_text(text), MESSAGE_SCHEMA))


def with_decoded(messages: DataFrame, value: str = "value") -> DataFrame:
    """``messages`` and ``_decoded``, the observation of each payload, whose fields may be flat or nested.

    The fields' texts are made once per row and then converted, not anew in
    each use of a field.
    """
    parsed = with_parsed(messages, parse_payload(F.col(value)), PAYLOAD)
    payload = F.col(PAYLOAD)
    nested = payload.getField("_airbyte_data")
    flat = F.struct(*[as_written(payload.getField(name)).alias(name) for name in FIELD_MAP])
    deep = F.struct(*[_nested(nested, path).alias(name) for name, path in FIELD_MAP.items()])
    site = F.coalesce(as_written(payload.getField("source_stream")), as_written(nested.getField("source_stream")))
    texts = with_parsed(parsed, F.struct(flat.alias("flat"), deep.alias("nested"), site.alias("site")), TEXTS)
    found = [
        F.coalesce(*[CONVERTERS[name](F.col(TEXTS).getField(shape).getField(name)) for shape in ("flat", "nested")]).alias(name)
        for name in FIELD_MAP
    ]
    return with_parsed(texts, F.struct(*found, F.col(TEXTS).getField("site").alias("site")), DECODED).drop(PAYLOAD, TEXTS)


def decode_messages(
    messages: DataFrame, value: str = "value", keep: Sequence[str] = ("msg_id",)
) -> DataFrame:
    """``keep`` columns plus the decoded observation, one row per message."""
    return with_decoded(messages, value).select(*keep, *[F.col(DECODED).getField(c).alias(c) for c in OBSERVATION_COLUMNS])


def undecodable_reason(value: Column) -> Column:
    """Why a value decodes to nothing: null, empty, malformed, not_object or no_fields."""
    text = value.cast("string")
    starts_as_object = text.rlike(r"^\s*\{")
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(is_blank(text), F.lit("empty"))
        .when(is_json_object(text), F.lit("no_fields"))
        .when(F.try_parse_json(text).isNull() | starts_as_object | ~alone, F.lit("malformed"))
        .otherwise(F.lit("not_object"))
    )


def undecodable_messages(messages: DataFrame) -> DataFrame:
    """Messages whose decoded observation is entirely null, with the reason."""
    decoded = with_decoded(messages)
    all_null = F.lit(True)
    for c in OBSERVATION_COLUMNS:
        all_null = all_null & F.col(DECODED).getField(c).isNull()
    return decoded.where(all_null).select(
        "msg_id", "topic", "topic_partition", "msg_offset",
        undecodable_reason(F.col("value")).alias("reason"),
    )


def encoded_value(shape: str = "flat") -> Column:
    """UTF-8 JSON bytes of an observation row, flat or nested; null fields are left out."""
    if shape == "flat":
        payload = F.struct(
            *[F.col(c) for c in MEASUREMENT_COLUMNS], F.col("site").alias("source_stream")
        )
    elif shape == "nested":
        data = F.struct(
            F.col("dt"),
            F.struct(F.col("lat"), F.col("lon")).alias("coord"),
            F.struct(F.col("temp"), F.col("humidity")).alias("main"),
            F.struct(F.col("wind_speed").alias("speed")).alias("wind"),
            F.struct(F.col("clouds").alias("all")).alias("clouds"),
            F.col("site").alias("source_stream"),
        )
        payload = F.struct(data.alias("_airbyte_data"))
    else:
        raise ValueError(f"unknown payload shape {shape!r}; use 'flat' or 'nested'")
    return F.to_json(payload).cast("binary")


def encode_messages(observations: DataFrame, shape: str = "flat") -> DataFrame:
    """One message value per observation."""
    return observations.select(encoded_value(shape).alias("value"))


def to_records(observations: DataFrame, shape: str = "flat") -> DataFrame:
    """Topic records without a key: ``key`` null and ``value`` the encoded observation."""
    return observations.select(
        F.lit(None).cast("binary").alias("key"), encoded_value(shape).alias("value")
    )
