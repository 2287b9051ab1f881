"""Exact deduplication with skew-resistant salted aggregation, using only DataFrame functions.

A first pass counts digests to exclude texts that must be unique, so they need no shuffle. The rest
are aggregated in three stages, each of which groups by the full text and not by digest alone:

1. each task pre-aggregates its own copies of a text into one row,
2. those rows are merged per digest and salt, where each salt covers a subset of the tasks,
3. the per-salt results are merged.

However many copies a text has, no task receives more than one row for it from each upstream task.

Texts are duplicates if they are identical, with null treated as the empty string. Among duplicates,
the row with the highest ``doc_id`` is kept; a null id sorts lowest.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitloom.llm.corpus import filter_by_ids, exclude_by_ids
from hitloom.operators.joins import salted_lookup_join
from hitloom.sources.scratch import materialize

DigestFn = Callable[[Column], Column]

_NUM_SALTS = 256


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def find_duplicate_groups(docs: DataFrame, digest_fn: DigestFn = sha256) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text ``digest`` per row.

    Rows repeated with the same id are counted and reported once per occurrence.
    """
    docs = docs.select("doc_id", "text")
    digests = _compute_digests(docs, digest_fn)
    aggregated = _aggregate_by_text(
        filter_by_ids(docs, _find_candidate_ids(digests)), digest_fn
    )
    groups = aggregated.select(
        "digest", "text", F.col("winner.doc_id").alias("winner"), "size"
    )

    groups_by_digest = materialize(groups.drop("text"))
    if _find_duplicate_digests(groups_by_digest).isEmpty():
        # Grouping by full text found no hash collisions, so the digest alone is a safe join key.
        joined = salted_lookup_join(digests, groups_by_digest, ["digest"], "doc_id")
    else:
        texts = docs.select("doc_id", *_digest_and_text(digest_fn))
        joined = salted_lookup_join(texts, groups, ["digest", "text"], "doc_id")

    keep_id = F.coalesce("winner", "doc_id")
    return joined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame, digest_fn: DigestFn = sha256) -> DataFrame:
    """Return exactly one row per distinct text, with all columns, even if ids are repeated."""
    candidate_ids = _find_candidate_ids(_compute_digests(docs, digest_fn))
    aggregated = _aggregate_by_text(filter_by_ids(docs, candidate_ids), digest_fn)
    restored_row = F.col("winner").withField("text", F.concat("winner.text", "text"))
    deduplicated = aggregated.select(restored_row.alias("row")).select("row.*")
    return exclude_by_ids(docs, candidate_ids).union(deduplicated)


def _digest_and_text(digest_fn: DigestFn) -> tuple[Column, Column]:
    text = F.coalesce("text", F.lit(""))
    return digest_fn(text).alias("digest"), text.alias("text")


def _compute_digests(docs: DataFrame, digest_fn: DigestFn) -> DataFrame:
    return materialize(docs.select("doc_id", *_digest_and_text(digest_fn)).drop("text"))


def _find_duplicate_digests(df: DataFrame) -> DataFrame:
    return df.groupBy("digest").count().filter(F.col("count") > 1)


def _find_candidate_ids(digests: DataFrame) -> DataFrame:
    """Return the ids of the rows whose digest occurs more than once."""
    with_counts = salted_lookup_join(
        digests, _find_duplicate_digests(digests), ["digest"], "doc_id"
    )
    return materialize(with_counts.filter(F.col("count").isNotNull()).select("doc_id"))


def _aggregate_by_text(docs: DataFrame, digest_fn: DigestFn) -> DataFrame:
    """Return ``digest``, ``text``, the row to keep (``winner``) and row count (``size``) per text."""
    salted = docs.select(
        *_digest_and_text(digest_fn),
        F.pmod(F.spark_partition_id(), F.lit(_NUM_SALTS)).alias("salt"),
        # The text is already in the grouping key, so the struct only records whether it was null.
        F.struct("*").withField("text", F.left("text", F.lit(0))).alias("winner"),
        F.lit(1).alias("size"),
    )
    agg_exprs = (
        F.max_by("winner", F.struct("winner.doc_id")).alias("winner"),
        F.sum("size").alias("size"),
    )
    # Spark runs this as a map-side partial aggregate (stage 1), then after the shuffle (stage 2).
    per_salt = salted.groupBy("digest", "salt", "text").agg(*agg_exprs)
    return per_salt.groupBy("digest", "text").agg(*agg_exprs)
