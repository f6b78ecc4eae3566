"""The run log of the monthly load: progress per feed and outcome summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regista.layout import MAIN_FEED


def last_loaded_period(runs: DataFrame) -> DataFrame:
    """Per feed, the last loaded period according to the newest run.

    The newest run is the one with the greatest ``run_ts`` (ties by greatest ``run_id``). Its
    ``start_period`` counts when the download failed (``ERROR``), else its ``end_period``.
    Exact repeated rows count once, which the max-by reduction gives for free.
    """
    order = F.struct("run_ts", "run_id")
    newest = runs.groupBy("feed").agg(
        F.max_by(F.struct("run_id", "run_ts", "download_status", "start_period", "end_period"), order).alias("r")
    )
    last = F.when(F.col("r.download_status") == "ERROR", F.col("r.start_period")).otherwise(F.col("r.end_period"))
    return newest.select(
        "feed",
        F.col("r.run_id").alias("run_id"),
        F.col("r.run_ts").alias("run_ts"),
        F.col("r.download_status").alias("download_status"),
        last.cast("int").alias("last_period"),
    )


def last_period_of(runs: DataFrame, feed: str = MAIN_FEED) -> DataFrame:
    """One row (or none) holding ``last_period`` of one feed."""
    return last_loaded_period(runs.filter(F.col("feed") == feed)).select("last_period")


def run_outcome_summary(runs: DataFrame) -> DataFrame:
    """Runs per feed and outcome: count, first and last run time, and runs that logged an error step."""
    distinct_runs = runs.dropDuplicates()
    return distinct_runs.groupBy("feed", "download_status").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.min("run_ts").alias("first_run_ts"),
        F.max("run_ts").alias("last_run_ts"),
        F.count_if(F.col("error_step").isNotNull()).alias("n_with_error"),
    )
