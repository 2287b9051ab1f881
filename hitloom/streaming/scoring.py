"""Streaming inference on exported records using a saved browser model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitloom.formats import csv
from hitloom.functions.browsers import browser_family
from hitloom.models.browser import BrowserModel
from hitloom.sources.tables import Table
from hitloom.streaming.runner import StreamConfig, StreamJob, write_batches


def open_scores_table(spark: SparkSession, path: str) -> Table:
    """Return the table of reported and predicted browser families per record."""
    return Table(
        spark,
        path,
        "record_id bigint, family string, predicted string, mismatch boolean",
    )


def start_scoring(
    records_df: DataFrame, model_path: str, output: str, schedule: StreamConfig
) -> StreamJob:
    """Score each valid CSV record once, flagging reported vs. predicted browser mismatches."""
    requests_df = csv.decode(records_df, F.col("csv_text")).filter(
        F.col("error").isNull()
    )
    predictions_df = BrowserModel.load(model_path).predict(
        requests_df.select("*", browser_family())
    )
    is_mismatch = (F.col("family") != F.col("predicted")).alias("mismatch")
    scored_df = predictions_df.select("record_id", "family", "predicted", is_mismatch)
    return write_batches(
        scored_df, open_scores_table(records_df.sparkSession, output), schedule
    )
