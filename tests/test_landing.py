"""Landed lines and topic messages: flattening, conversion, quarantine and decoding."""

import pytest
from pyspark.sql import functions as F

from sunwind.functions.convert import to_long
from sunwind.operators import messages as M
from sunwind.operators import normalize as N
from sunwind.schemas import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA
from sunwind.testing import assert_same_rows


# Made-up readings of a made-up site.
FLAT = '{"dt":1718000460,"lat":61.07,"lon":9.82,"temp":7.25,"humidity":83,"wind_speed":4.6,"clouds":35,"source_stream":"fjell"}'
NESTED = ('{"_airbyte_data":{"dt":1718000460,"coord":{"lat":61.07,"lon":9.82},'
          '"main":{"temp":7.25,"humidity":83},"wind":{"speed":4.6},"clouds":{"all":35},'
          '"source_stream":"fjell"}}')
EXPECTED = (1718000460, 61.07, 9.82, 7.25, 83, 4.6, 35, "fjell")


def _decode(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "msg_id long, value string")
    df = df.withColumn("value", F.col("value").cast("binary"))
    return [tuple(r[c] for c in OBSERVATION_COLUMNS)
            for r in M.decode_messages(df).orderBy("msg_id").collect()]


def test_both_shapes_decode_alike(spark):
    assert _decode(spark, [FLAT, NESTED]) == [EXPECTED, EXPECTED]


def test_message_dirt(spark):
    rows = _decode(spark, [
        FLAT.replace(',"clouds":35', '').replace('}', ',"extra":"x"}'),
        FLAT.replace('"humidity":83', '"humidity":83.9'),
        FLAT.replace('"temp":7.25', '"temp":"n/a"'),
        FLAT.replace('"temp":7.25', '"temp":"7.25"'),
        "{bad", "", None, "[1,2]", "{}",
    ])
    assert rows[0] == EXPECTED[:6] + (None, "fjell")
    assert rows[1] == EXPECTED
    assert rows[2] == EXPECTED[:3] + (None,) + EXPECTED[4:]
    assert rows[3] == EXPECTED
    assert all(r == (None,) * 8 for r in rows[4:])


def test_undecodable_reasons(spark):
    # Made-up payloads for the test.
    values = [None, "  ", "{bad", "42", '{"other": 1}', FLAT, '{"dt": 1} trailing', "[1, 2]"]
    df = spark.createDataFrame(
        [(i, "t", 0, i, v) for i, v in enumerate(values)],
        "msg_id long, topic string, topic_partition int, msg_offset long, value string",
    ).withColumn("value", F.col("value").cast("binary"))
    got = {r["msg_id"]: r["reason"] for r in M.undecodable_messages(df).collect()}
    assert got == {0: "null", 1: "empty", 2: "malformed", 3: "not_object", 4: "no_fields",
                   6: "malformed", 7: "not_object"}


@pytest.mark.parametrize("shape", ["flat", "nested"])
def test_encode_round_trip_is_exact(spark, lake_odd, shape):
    obs = spark.read.parquet(f"{lake_odd}/observations.parquet")
    encoded = M.encode_messages(obs, shape).withColumn("msg_id", F.lit(0))
    back = M.decode_messages(encoded, keep=()).toPandas()
    assert_same_rows(back, obs.select(*OBSERVATION_COLUMNS).toPandas(), rel=0, abs_=0)


def test_lines_quarantine_and_refine(spark):
    lines = spark.createDataFrame(
        [
            (1, "history/south/f.jsonl.gz", "  "),
            (2, "history/south/f.jsonl.gz", '{"_airbyte_data":{"dt":1,"coord":{"lat'),
            (3, "history/ñandú/g.jsonl.gz", '{"_airbyte_data":{"dt":"5","main":{"humidity":60.9}}}'),
            (4, "history/south/f.jsonl.gz", "7"),
            (5, "history/south/f.jsonl.gz", '{"_airbyte_data":{"dt":9}} trailing'),
        ],
        "line_id long, file_path string, body string",
    ).withColumn("line_no", F.col("line_id").cast("int"))
    tagged = N.tag_site(lines)
    assert [r["site"] for r in tagged.orderBy("line_id").collect()] == [
        "south", "south", "ñandú", "south", "south"]
    reasons = {r["line_id"]: r["reason"] for r in N.unparseable_lines(tagged).collect()}
    assert reasons == {1: "empty", 2: "malformed", 4: "malformed", 5: "malformed"}
    refined = N.refine_lines(tagged, body="body").orderBy("site").collect()
    assert len(refined) == 4
    assert all(r["dt"] is None for r in refined if r["site"] == "south")
    ok = [r for r in refined if r["site"] == "ñandú"][0]
    assert (ok["dt"], ok["humidity"], ok["clouds"]) == (5, 60, None)


def test_dedupe_sorts_no_row_before_rows_are_dealt_by_key(spark, scratch):
    # The reading task would hold a whole packed file in memory for the sort.
    spark.createDataFrame([], OBSERVATION_SCHEMA).write.parquet(f"{scratch}/readings")
    out = N.dedupe_observations(spark.read.schema(OBSERVATION_SCHEMA).parquet(f"{scratch}/readings"))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Sort" not in plan.split("Exchange")[1]


def test_dedupe_keeps_one_per_key_nulls_last(spark):
    rows = [
        (10, None, 1.0, 1.0, 1, 1.0, 1, "s"),
        (10, 2.0, 1.0, 1.0, 1, 1.0, 1, "s"),
        (10, 2.0, 1.0, 1.0, 1, 1.0, 1, "s"),
        (10, 2.0, 1.0, 1.0, 1, 1.0, 1, "S"),
        (None, 5.0, 1.0, 1.0, 1, 1.0, 1, "s"),
        (None, 5.0, 1.0, 1.0, 1, 1.0, 1, "s"),
    ]
    out = N.dedupe_observations(spark.createDataFrame(rows, OBSERVATION_SCHEMA)).collect()
    keyed = sorted((r["site"], r["lat"]) for r in out if r["dt"] is not None)
    assert keyed == [("S", 2.0), ("s", 2.0)]
    assert sum(1 for r in out if r["dt"] is None) == 2


def test_drop_incomplete(spark):
    rows = [(1, None, None, None, None, None, None, "s"), (None, 1.0, 1.0, 1.0, 1, 1.0, 1, "s")]
    out = N.drop_incomplete(spark.createDataFrame(rows, OBSERVATION_SCHEMA))
    assert out.count() == 1


def test_numbers_stay_as_written_and_only_whole_objects_count(spark):
    bodies = [
        '{"_airbyte_data":{"main":{"temp":15.750,"humidity":60.9999999999},"dt":1e5,"n\\"1":-2}}',
        '{"a":1} {"b":2}', '{"a":1}}', '{"a":1},{"b":2}',
    ]
    lines = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "line_id long, body string")
    flat = N.flatten_envelope(lines).orderBy("line_id").collect()
    assert (flat[0].temp, flat[0].humidity, flat[0].dt) == ("15.750", "60.9999999999", "1e5")
    assert all(row.temp is None and row.dt is None for row in flat[1:])
    typed = N.cast_measurements(N.flatten_envelope(lines)).orderBy("line_id").first()
    assert (typed.temp, typed.humidity, typed.dt) == (15.75, 60, 100000)


def test_values_with_more_than_one_object_are_malformed(spark):
    assert _decode(spark, ['{"dt":1} {"dt":2}']) == [(None,) * 8]
    values = spark.createDataFrame([("42 43",), ('{"a":1}}',), ("42",), ("{}",)], "value string")
    reasons = [r[0] for r in values.select(M.undecodable_reason(F.col("value"))).collect()]
    assert reasons == ["malformed", "malformed", "not_object", "no_fields"]


def test_lists_and_objects_keep_their_text(spark):
    body = '{"_airbyte_raw_id":7,"_airbyte_data":{"main":{"temp":[1,2.50,"3"],"humidity":{"a":-1}},"dt":5}}'
    flat = N.flatten_envelope(spark.createDataFrame([(1, body)], "line_id long, body string")).first()
    assert (flat.temp, flat.humidity, flat.dt) == ('[1,2.50,"3"]', '{"a":-1}', "5")


def test_exponents_truncate_toward_zero(spark):
    texts = {
        "6.09999999999e1": 60, "-6.09999999999e1": -60, "1e5": 100000, "1234e-2": 12, "99e-2": 0, "0.00012345E6": 123,
        "9223372036854775807e0": 2**63 - 1, "9223372036854775808e0": None, "1e99": None, "0e99": 0, "1e-99999999999": 0,
        ".5e1": 5, "7.e0": 7, "e1": None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", to_long(F.col("t")).alias("n")).collect()
    assert {r.t: r.n for r in rows} == texts


def test_refining_is_compiled(spark):
    # A made-up line for the test.
    lines = spark.createDataFrame([('{"_airbyte_data":{"dt":"17e1","main":{"temp":"1.5","humidity":60.9}}}', "south")], "value string, site string")
    spark.conf.set("spark.sql.codegen.factoryMode", "CODEGEN_ONLY")
    spark.conf.set("spark.sql.codegen.fallback", "false")
    try:
        row = N.refine_lines(lines.repartition(1)).collect()[0]
    finally:
        spark.conf.unset("spark.sql.codegen.fallback")
        spark.conf.unset("spark.sql.codegen.factoryMode")
    assert (row.dt, row.temp, row.humidity, row.clouds, row.site) == (170, 1.5, 60, None, "south")


def test_the_texts_of_a_message_are_made_once(spark):
    """Made anew in each use of a field, they outgrow what the JVM compiles as one method."""
    messages = spark.createDataFrame([(1, b'{"dt":1,"temp":"2.5"}')], "msg_id long, value binary")  # made up for the test
    decoded = M.decode_messages(messages)
    assert [(r.dt, r.temp, r.clouds) for r in decoded.collect()] == [(1, 2.5, None)]
    # Seven fields in two shapes, and the site in two.
    assert 16 <= decoded._jdf.queryExecution().optimizedPlan().toString().count("substr") < 32
