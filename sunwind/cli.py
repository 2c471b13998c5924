"""Command line for the lake's jobs: ``python -m sunwind.cli <job> [options]``.

Each job runs in one Spark application and exits with status 1 on any
error, so a scheduler can chain them (refine, then score) and stop at the
first failure.
"""

from __future__ import annotations

import argparse
import sys
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from sunwind.plans import archive, batch
from sunwind.streaming import jobs as streams


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="sunwind")
    sub = p.add_subparsers(dest="job", required=True)

    r = sub.add_parser("refine", help="history JSON Lines to the refined Parquet table")
    r.add_argument("--history", required=True)
    r.add_argument("--refined", required=True)
    r.add_argument("--clean", action="store_true", help="drop incomplete rows and repeated readings")

    s = sub.add_parser("score", help="refined table to site-partitioned gold plus a CSV export")
    s.add_argument("--refined", required=True)
    s.add_argument("--gold", required=True)
    s.add_argument("--csv")
    s.add_argument("--csv-single-file", action="store_true", help="export one CSV file, written by one task")

    f = sub.add_parser("refresh", help="refine, then score only if refining succeeded")
    f.add_argument("--history", required=True)
    f.add_argument("--refined", required=True)
    f.add_argument("--gold", required=True)
    f.add_argument("--csv")
    f.add_argument("--csv-single-file", action="store_true", help="export one CSV file, written by one task")

    u = sub.add_parser("unify", help="refined batch plus processed stream to unified gold")
    u.add_argument("--batch", required=True)
    u.add_argument("--stream", required=True)
    u.add_argument("--out", required=True)
    u.add_argument("--dedupe", action="store_true")

    a = sub.add_parser("archive", help="copy each site's newest landed file into history")
    a.add_argument("--registry", required=True, help="Parquet site registry")
    a.add_argument("--landing", required=True, help="root holding the landing/ objects")
    a.add_argument("--log", required=True, help="Parquet history log")
    a.add_argument("--history", required=True)
    a.add_argument("--stamp", help="UTC run stamp, ISO format; default now")

    i = sub.add_parser("ingest", help="Kafka topic to the raw stream table, until stopped")
    i.add_argument("--servers", required=True)
    i.add_argument("--topic", required=True)
    i.add_argument("--raw", required=True)
    i.add_argument("--checkpoint", required=True)

    e = sub.add_parser("enrich", help="raw stream files to the processed table, until stopped")
    e.add_argument("--raw", required=True)
    e.add_argument("--processed", required=True)
    e.add_argument("--checkpoint", required=True)
    return p


def run(args: argparse.Namespace, spark: SparkSession) -> None:
    if args.job == "refine":
        batch.refine_history(spark, args.history, args.refined, quality=args.clean)
    elif args.job == "score":
        batch.score_gold(spark, args.refined, args.gold, args.csv,
                         csv_single_file=args.csv_single_file)
    elif args.job == "refresh":
        batch.refresh_batch(spark, args.history, args.refined, args.gold, args.csv,
                            csv_single_file=args.csv_single_file)
    elif args.job == "unify":
        batch.gold_unified(spark, args.batch, args.stream, args.out, args.dedupe)
    elif args.job == "archive":
        stamp = datetime.fromisoformat(args.stamp) if args.stamp else datetime.now(timezone.utc)
        listing = landing_listing(spark, args.landing)
        archive.archive_snapshot(
            spark, spark.read.parquet(args.registry), listing, args.log, args.landing,
            args.history, stamp,
        )
    elif args.job == "ingest":
        records = streams.subscribe(spark, args.servers, args.topic)
        streams.stream_ingest(records, args.raw, args.checkpoint).awaitTermination()
    elif args.job == "enrich":
        streams.stream_enrich(spark, args.raw, args.processed, args.checkpoint).awaitTermination()


def landing_listing(spark: SparkSession, landing_root: str):
    """The landing objects below ``landing_root`` as keys relative to it."""
    from pyspark.sql import functions as F

    from sunwind.sources.files import list_files, path_below

    files = list_files(spark, landing_root.rstrip("/") + "/landing")
    key = path_below(spark, F.col("path"), landing_root)
    return files.select(F.lit(None).cast("string").alias("site"), key.alias("path"),
                        "modified_at", "size_bytes")


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"sunwind-{args.job}").getOrCreate()
    try:
        run(args, spark)
    except Exception as err:  # every failure becomes exit status 1
        print(f"sunwind {args.job} failed: {err}", file=sys.stderr)
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
