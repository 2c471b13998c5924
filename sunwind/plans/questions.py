"""The business questions, answered from a gold CSV export tree.

One long table answers them all, one row per figure: ``question`` names
the analysis, ``site`` the site, ``label`` the hour, month, day, cloud band
or rank the figure belongs to, ``value`` the figure and ``n`` its row count
where one applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunwind.operators import analytics as A
from sunwind.operators.normalize import stack_by_name
from sunwind.schemas import GOLD_SCHEMA
from sunwind.session import run_folder
from sunwind.sources.files import scan_csv_tree

QUESTIONS = (
    "solar_by_hour",
    "solar_by_month",
    "wind_by_day",
    "cloud_impact",
    "top_solar_days",
    "calmest_day",
)


def _long(df: DataFrame, question: str, label, value: str, n=None) -> DataFrame:
    return df.select(
        F.lit(question).alias("question"),
        F.col("site"),
        label.cast("string").alias("label"),
        F.col(value).cast("double").alias("value"),
        (n if n is not None else F.lit(None)).cast("long").alias("n"),
    )


def answer(gold: DataFrame, daily: DataFrame) -> DataFrame:
    """Every figure of the business questions over ``gold`` rows and their ``daily`` scores."""
    hourly = A.solar_by_hour(gold)
    monthly = A.solar_by_month(gold)
    clouds = A.cloud_impact(gold)
    parts = [
        _long(hourly, "solar_by_hour", F.col("hour"), "mean_solar", F.col("n")),
        _long(monthly, "solar_by_month", F.col("month"), "mean_solar"),
        _long(daily, "wind_by_day", F.col("day"), "mean_wind"),
        _long(clouds, "cloud_impact", F.col("cloud_band"), "mean_solar", F.col("n")),
        _long(
            A.top_solar_days(daily),
            "top_solar_days",
            F.concat(F.col("rank").cast("string"), F.lit(":"), F.col("day").cast("string")),
            "mean_solar",
        ),
        _long(A.calmest_day(daily), "calmest_day", F.col("day"), "mean_wind"),
    ]
    return stack_by_name(parts)


def answer_business_questions(spark: SparkSession, csv_root: str) -> DataFrame:
    """Load every gold CSV below ``csv_root`` and answer the business questions.

    The export is parsed once, into a Parquet table in the shared folder that
    all questions read; those about days share one daily table.
    """
    run = run_folder(spark, "questions")
    scan_csv_tree(spark, csv_root).write.parquet(f"{run}/gold")
    gold = spark.read.schema(GOLD_SCHEMA).parquet(f"{run}/gold")
    A.daily_scores(gold).write.parquet(f"{run}/daily")
    return answer(gold, spark.read.parquet(f"{run}/daily"))
