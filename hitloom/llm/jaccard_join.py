"""An exact Jaccard similarity self-join on word shingles, using parity sketches.

Two documents are *linked* if their Jaccard similarity meets the configured threshold.

1. Documents with identical shingle sets form an equivalence *class*, represented by its minimum id.
2. Each set is sketched, and the sketch cells become join keys within bands of set size. Linked
   sets are guaranteed to share several keys; see ``parity_sketches``.
3. That guarantee lets each document drop its most frequent keys, which come from boilerplate
   (prefix filtering).
4. Documents that share a key are candidate pairs. Keys with the same minimum document id are merged
   into one *group*, so long near-duplicates are compared a few times rather than once per key.
5. Texts that are mostly boilerplate can form an oversized group without being linked. Such a group
   is joined again on the finest sketch (one cell per shingle), which separates all documents with
   enough unique words.
6. Groups are split into tiles of bounded size. Each task filters a tile's pairs by Hamming distance
   and verifies the rest against the full shingle sets. Only verified pairs are emitted.

Text is split on ASCII whitespace, and only A-Z are lowercased. A text shorter than one shingle is
treated as a single shingle. Null texts, texts without words and rows with a null id are never
linked. Rows with the same id should have the same text; each occurrence is reported.
"""

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitloom.llm import parity_sketches
from hitloom.llm.batches import apply_arrow_udf
from hitloom.llm.corpus import filter_by_ids, exclude_by_ids
from hitloom.llm.parity_sketches import (
    NUM_BANDS,
    LINK_SCHEMA,
    PROFILE_SCHEMA,
    SimilarityConfig,
)
from hitloom.operators.components import connected_components
from hitloom.operators.joins import lookup_join, salted_join
from hitloom.sources.scratch import Materializer, materialize, temporary_tables

# Approximate document and shingle limits for one part of a group. A tile is a pair of parts.
PART_DOCUMENTS = 512
_PART_SHINGLES = 500_000


@dataclass(frozen=True)
class _Candidates:
    """Candidate groups from the sketch join, and the data needed to verify them."""

    similarity: SimilarityConfig
    classes: DataFrame  # doc_id, n_shingles, class_id: one row per input row
    members: (
        DataFrame  # group, doc_id, load, pivot, parts: groups with at least two members
    )
    texts: DataFrame  # doc_id, text: group members only

    def links(self, members: DataFrame, spanning: bool) -> DataFrame:
        """Verify each group's pairs, except those within its ``core`` or sharing a ``label``."""
        similarity = self.similarity

        def verify_tile(tile: pa.Table) -> pa.Table:
            return parity_sketches.find_tile_links(tile, similarity, spanning)

        tiles = _deal_into_tiles(members).join(self.texts, "doc_id").drop("doc_id")
        return tiles.groupBy("group", "first", "second").applyInArrow(
            verify_tile, LINK_SCHEMA
        )

    def thinned(self, members: DataFrame) -> DataFrame:
        """Flag each group's ``core``, and split groups whose non-core load exceeds one part."""
        members = _with_core_component(members)
        is_oversized = F.col("outside") > 1
        if (oversized := members.filter(is_oversized)).isEmpty():
            return members
        with temporary_tables() as materialize_temp:
            groups = _build_finest_groups(
                filter_by_ids(self.texts, oversized), self.similarity, materialize_temp
            )
            oversized_docs = oversized.select("doc_id", "load", "label").dropDuplicates(
                ["doc_id"]
            )
            regrouped = _with_core_component(
                materialize_temp(groups.join(oversized_docs, "doc_id"))
            )
        # Hash the new group ids so they don't collide with old groups with the same minimum doc id.
        return members.filter(~is_oversized).union(
            regrouped.withColumn("group", F.xxhash64("group"))
        )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    part_documents: int = PART_DOCUMENTS,
) -> tuple[DataFrame, DataFrame]:
    """Return all links between classes (``a`` < ``b``, ``similarity``) and each row's ``class_id``.

    The number of links is quadratic in a text's near-duplicates; ``find_components`` avoids this.
    """
    candidates = _find_candidates(docs, similarity, part_documents)
    members = candidates.thinned(
        candidates.members.withColumn("label", F.col("doc_id"))
    )
    return candidates.links(members, spanning=False).distinct(), candidates.classes


def find_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    part_documents: int = PART_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum reachable id) per row.

    The first pass compares each part of a group with itself and with the group's pivot (minimum id).
    This takes linear work and connects most near-duplicates. In groups with several parts, a second
    pass compares the members still outside the largest component with all their candidates.
    """
    candidates = _find_candidates(docs, similarity, part_documents)
    is_pivot = F.col("doc_id") == F.col("pivot")
    members = candidates.members.withColumns(
        {"label": F.col("doc_id"), "core": ~is_pivot}
    )
    labels = connected_components(candidates.links(members, spanning=True))

    if not (
        multipart_members := candidates.members.filter(F.col("parts") > 1)
    ).isEmpty():
        labelled = multipart_members.join(
            labels.toDF("doc_id", "label"), "doc_id", "left"
        )
        labelled = labelled.withColumn("label", F.coalesce("label", "doc_id"))
        extra_links = candidates.links(candidates.thinned(labelled), spanning=True)
        labels = _apply_label_merges(labels, connected_components(extra_links))

    min_ids = labels.groupBy("label").agg(F.min("node").alias("least"))
    component_ids = materialize(
        lookup_join(labels, min_ids, ["label"], "node").select("node", "least")
    )
    joined = lookup_join(
        candidates.classes,
        component_ids.toDF("class_id", "least"),
        ["class_id"],
        "doc_id",
    )
    component_id = F.coalesce("least", "class_id").alias("component_id")
    return joined.select("doc_id", "n_shingles", component_id)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows with the minimum id in each connected component, preserving all columns."""
    components = find_components(docs, similarity)
    return exclude_by_ids(
        docs, materialize(components.filter(F.col("doc_id") != F.col("component_id")))
    )


def _find_candidates(
    docs: DataFrame, similarity: SimilarityConfig, part_documents: int
) -> _Candidates:
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    profile_fn = partial(parity_sketches.profile, similarity=similarity)
    profiled = docs.select(
        "doc_id", apply_arrow_udf(profile_fn, "text", PROFILE_SCHEMA).alias("set")
    )
    with temporary_tables() as materialize_temp:
        profiles = materialize_temp(profiled.select("doc_id", "set.*"))
        classes = materialize(_assign_classes(profiles.drop("keys")))
        duplicates = classes.filter(F.col("doc_id") != F.col("class_id"))
        representatives = exclude_by_ids(
            profiles.filter(F.col("doc_id").isNotNull()), duplicates
        )
        groups = materialize_temp(
            _group_by_sketch_keys(representatives, similarity, materialize_temp)
        )
        members = materialize(_with_loads(groups, classes, part_documents))
    return _Candidates(
        similarity, classes, members, materialize(filter_by_ids(docs, members))
    )


def _assign_classes(profiles: DataFrame) -> DataFrame:
    is_linkable = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    digest_stats = profiles.groupBy("digest").agg(
        F.min("doc_id").alias("least"), F.count("*").alias("n")
    )
    duplicate_digests = digest_stats.filter(F.col("n") > 1).drop("n")
    class_id = F.coalesce(F.when(is_linkable, F.col("least")), "doc_id").alias(
        "class_id"
    )
    return lookup_join(profiles, duplicate_digests, ["digest"], "doc_id").select(
        "doc_id", "n_shingles", class_id
    )


def _group_by_sketch_keys(
    profiles: DataFrame, similarity: SimilarityConfig, materializer: Materializer
) -> DataFrame:
    band = F.col("key").bitwiseAND(NUM_BANDS - 1).cast("int")
    num_droppable = F.get(
        F.lit([similarity.spare_keys(band_idx) for band_idx in range(NUM_BANDS)]), band
    )
    return _build_candidate_groups(
        profiles.select("doc_id", F.explode("keys").alias("key")),
        num_droppable,
        materializer,
        band,
    )


def _build_finest_groups(
    texts: DataFrame, similarity: SimilarityConfig, materializer: Materializer
) -> DataFrame:
    keys_fn = partial(parity_sketches.finest_keys, similarity=similarity)
    doc_keys = materializer(
        texts.select(
            "doc_id", apply_arrow_udf(keys_fn, "text", "array<bigint>").alias("keys")
        )
    )
    # Linked sets share at least ``percent`` percent of each set's shingles.
    num_droppable = F.ceil(F.size("keys").cast("bigint") * similarity.percent / 100) - 1
    postings = (
        doc_keys.withColumn("spare", num_droppable)
        .withColumn("key", F.explode("keys"))
        .drop("keys")
    )
    return _build_candidate_groups(postings, F.col("spare"), materializer)


def _build_candidate_groups(
    postings: DataFrame,
    num_droppable: Column,
    materializer: Materializer,
    *band_cols: Column,
) -> DataFrame:
    """Return (``group``, ``doc_id``) rows such that any two linked documents share a group.

    Within some band, linked documents must share more keys than either one's ``num_droppable``.
    """
    key_stats = postings.groupBy("key").agg(
        F.count("*").alias("count"), F.min("doc_id").alias("group")
    )
    key_stats = materializer(key_stats.filter(F.col("count") > 1))
    shared_postings = salted_join(
        postings, key_stats, key_stats.drop("group"), spread_by="doc_id"
    )

    # Prefix filter: a linked pair's rarest shared key ranks after enough more frequent keys that
    # neither document drops it.
    frequency_window = Window.partitionBy("doc_id", *band_cols).orderBy(
        F.desc("count"), "key"
    )
    flagged = shared_postings.withColumn(
        "needed", F.row_number().over(frequency_window) > num_droppable
    )
    return flagged.filter("needed").select("group", "doc_id").distinct()


def _with_loads(
    groups: DataFrame, classes: DataFrame, part_documents: int
) -> DataFrame:
    """Add each member's ``load`` (fraction of a part), and its group's minimum id and total load."""
    load = F.greatest(F.max("n_shingles") / _PART_SHINGLES, F.lit(1 / part_documents))
    members = groups.join(classes.groupBy("doc_id").agg(load.alias("load")), "doc_id")
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("size"),
        F.min("doc_id").alias("pivot"),
        F.sum("load").alias("parts"),
    )
    return (
        lookup_join(members, group_stats, ["group"], "doc_id")
        .filter(F.col("size") > 1)
        .drop("size")
    )


def _with_core_component(members: DataFrame) -> DataFrame:
    """Flag each group's highest-load ``label`` as ``core``; add the other load as ``outside``."""
    members = members.select("group", "doc_id", "load", "label")
    label_loads = members.groupBy("group", "label").agg(F.sum("load").alias("load"))
    core_stats = label_loads.groupBy("group").agg(
        F.max(F.struct("load", "label"))["label"].alias("main"),
        (F.sum("load") - F.max("load")).alias("outside"),
    )
    # Materialize because floating-point sums may round differently on a task retry, and all
    # members of a group must see the same values.
    joined = lookup_join(members, materialize(core_stats), ["group"], "doc_id")
    return materialize(joined.withColumn("core", F.col("label") == F.col("main")))


def _apply_label_merges(labels: DataFrame, merges: DataFrame) -> DataFrame:
    """Apply ``merges``, whose nodes are either existing labels or unlabelled documents."""
    joined = lookup_join(labels, merges.toDF("label", "merged"), ["label"], "node")
    relabelled = joined.select("node", F.coalesce("merged", "label").alias("label"))
    return materialize(relabelled.union(merges).distinct())


def _deal_into_tiles(members: DataFrame) -> DataFrame:
    """Hash each group's core and non-core members into separate parts, and assign them to tiles.

    Every pair of distinct parts forms a tile, unless both are core parts.
    """
    is_core = F.col("core")
    num_noncore_parts = F.col("outer")
    num_core_parts = F.col("inner")
    part_counts = members.groupBy("group").agg(
        F.ceil(F.sum(F.when(~is_core, F.col("load")))).alias("outer"),
        F.ceil(F.sum(F.when(is_core, F.col("load")))).alias("inner"),
    )
    member_hash = F.xxhash64("group", "doc_id")
    part_id = F.when(
        is_core, num_noncore_parts + F.pmod(member_hash, num_core_parts)
    ).otherwise(F.pmod(member_hash, num_noncore_parts))
    paired_part_ids = F.sequence(
        F.lit(0),
        F.when(is_core, num_noncore_parts).otherwise(num_noncore_parts + num_core_parts)
        - 1,
    )
    unresolved = lookup_join(members, part_counts, ["group"], "doc_id").filter(
        num_noncore_parts.isNotNull()
    )
    assignments = unresolved.withColumn("own", part_id).withColumn(
        "met", F.explode(paired_part_ids)
    )
    return assignments.filter(F.col("own") != F.col("met")).select(
        "group",
        F.least("own", "met").alias("first"),
        F.greatest("own", "met").alias("second"),
        "doc_id",
        "label",
    )
