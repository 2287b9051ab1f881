"""Corpus table readers, and id filters that avoid shuffling document text where possible."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitloom.operators.joins import broadcast_if_small
from hitloom.sources.datasets import get_table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and any other columns."""
    return spark.read.parquet(get_table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id``, ``quality`` and ``toxic`` (1, 0 or null) for the labelled documents."""
    return spark.read.parquet(get_table_path(data_dir, "labels"))


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep the rows whose ``doc_id`` is in ``ids``, which should be cheap to evaluate twice."""
    return _join_ids(docs, ids, "left_semi")


def exclude_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop the rows whose ``doc_id`` is in ``ids``; the complement of ``filter_by_ids``."""
    return _join_ids(docs, ids, "left_anti")


def _join_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    # If the ids are too large to broadcast, the documents are shuffled once, without skew.
    lookup_ids = broadcast_if_small(ids.select("doc_id")).alias("listed")
    join_condition = F.col("docs.doc_id").eqNullSafe(F.col("listed.doc_id"))
    return docs.alias("docs").join(lookup_ids, join_condition, how)
