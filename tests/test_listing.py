"""Landing listings and the archiver."""

import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import functions as F

from sunwind.cli import landing_listing
from sunwind.functions.naming import stamp_text
from sunwind.operators import listing as L
from sunwind.plans import refined as R
from sunwind.plans.archive import archive_snapshot, copied_lines
from sunwind.testing import assert_same_rows, run_sql

from .conftest import LAKE_TABLES

STAMP = dt.datetime(2024, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)
REGISTRY = [("south", "landing/south/"), ("north", "landing/north/"), ("east", "landing/east/")]


def _ts(seconds):
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc)


def _listing(spark):
    rows = [
        ("south", "landing/south/a.jsonl.gz", _ts(300)),
        ("south", "landing/south/b.jsonl.gz", _ts(100)),
        ("north", "landing/north/d.jsonl.gz", _ts(200)),
        ("north", "landing/north/c.jsonl.gz", _ts(200)),
        ("north", "landing/north/", _ts(900)),
        ("other", "elsewhere/x.jsonl.gz", _ts(999)),
    ]
    return spark.createDataFrame(rows, "site string, path string, modified_at timestamp")


def test_stamp_format():
    assert stamp_text(STAMP) == "20240102T030405Z"


def test_latest_file_ties_to_smallest_path(spark):
    registry = spark.createDataFrame(REGISTRY, "site string, landing_prefix string")
    files = L.list_landed_files(registry, _listing(spark))
    assert files.count() == 4
    latest = {r["site"]: r["path"] for r in L.latest_file(files).collect()}
    assert latest == {"south": "landing/south/a.jsonl.gz", "north": "landing/north/c.jsonl.gz"}


def test_listing_queries_match_duckdb_sql(spark, lake_odd):
    for name in ["list_landed_files", "latest_file", "archive_name", "unarchived_files"]:
        got = getattr(R, name)(spark, lake_odd)
        want = run_sql(lake_odd, getattr(R, name.upper() + "_SQL"), LAKE_TABLES)
        assert_same_rows(got, want)


def _land(store, name, lines, packed=True):
    os.makedirs(os.path.dirname(f"{store}/{name}"), exist_ok=True)
    with (gzip.open if packed else open)(f"{store}/{name}", "wt") as fh:
        fh.writelines(f"{line}\n" for line in lines)


def _envelope(number):
    # A made-up line for the test.
    return '{"_airbyte_raw_id":"r1","_airbyte_extracted_at":1,"_airbyte_data":{"dt":%d}}' % number


@pytest.fixture()
def store(scratch):
    store = os.path.join(scratch.replace("file:", ""), "store")
    for site, name in [("south", "a"), ("south", "b"), ("north", "c"), ("north", "d")]:
        _land(store, f"landing/{site}/{name}.jsonl.gz", [_envelope(ord(name)), ""])
    return store


def _registry(spark):
    return spark.createDataFrame(REGISTRY, "site string, landing_prefix string")


def test_odd_objects_are_copied_whole(spark, scratch, store):
    _land(store, "landing/east/x [1]{2}.jsonl.gz.tmp", ["  one ", "one", "tw"], packed=False)
    _land(store, "landing/south/z.jsonl.gz", [])
    rows = [("east", "landing/east/x [1]{2}.jsonl.gz.tmp", _ts(1)), ("south", "landing/south/z.jsonl.gz", _ts(999))]
    listing = spark.createDataFrame(rows, "site string, path string, modified_at timestamp")
    copied = archive_snapshot(spark, _registry(spark), listing, f"{scratch}/log", store, f"{store}/history", STAMP)
    assert copied.count() == 2
    lines = copied_lines(spark, copied, f"{store}/history").collect()
    assert sorted(r.body for r in lines) == ["  one ", "one", "tw"]


def test_landing_keys_start_below_the_root(spark, scratch):
    root = scratch.replace("file:", "") + "/landing/lake one"
    os.makedirs(f"{root}/landing/south")
    with open(f"{root}/landing/south/a b.jsonl", "w") as fh:
        fh.write("{}")
    assert [r["path"] for r in landing_listing(spark, root).collect()] == ["landing/south/a b.jsonl"]


def test_unarchived_counts_overwritten_objects(spark):
    listing = _listing(spark).where(F.col("site") != "other")
    archived = spark.createDataFrame(
        [("landing/south/a.jsonl.gz", 300), ("landing/north/c.jsonl.gz", 150)],
        "source_path string, source_mtime bigint",
    )
    paths = sorted(r["path"] for r in L.unarchived_files(listing, archived).collect())
    assert paths == ["landing/north/c.jsonl.gz", "landing/north/d.jsonl.gz", "landing/south/b.jsonl.gz"]
