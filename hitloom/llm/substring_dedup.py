"""Find and remove passages that are exact or near duplicates of text in a lower-id document.

1. Extract seeds from every text and join each seed only to its first occurrence in the corpus.
   A passage with a million copies then produces a million matches rather than all pairs.
2. Chain the matches of each (document, source) pair using positions only; see ``chaining``.
3. Fetch only the words around long chains from both documents and align them.
4. A seed's first occurrence may be in a third document that contains too little of the passage.
   So when a shared seed is not well inside a passage, also join the n-grams of ``min_words``
   words around all of its occurrences.
5. The steps above find most duplicates cheaply. For the remaining words, use every 4-gram as a seed
   and compare it with all earlier documents that contain it; see ``passage_search``. The resulting
   short matches are kept, and are also chained and extended as in steps 2 and 3.

This gives two guarantees, stated here for the default ``MatchConfig``. Every 50-word sequence that
occurs in an earlier document is found in full. Every word is found in any passage of 50 to 100
words that has an identity of 0.8 and starts and ends with four unedited words. Fewer than four do
not offset the adjacent edit, so they are not part of a passage. Longer passages are found through
their seeds in step 1 or through any sub-passage that meets these conditions.

Words are split on ASCII whitespace, with A-Z lowercased. Duplicates within a document are kept. A
null text has no words and stays null. Rows with a null id are not matched. Rows that share an id
are treated as one document and should have the same text; the same word positions are removed from
each.
"""

from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitloom.llm import passage_batches as batches
from hitloom.llm import passage_search as search
from hitloom.llm.batches import apply_arrow_udf, pieces
from hitloom.llm.passage_batches import MatchConfig
from hitloom.operators.joins import TILE_ROWS, broadcast_if_small, salted_join
from hitloom.session import default_settings
from hitloom.sources.scratch import Materializer, materialize, temporary_tables

# Excerpts are padded by this margin around a chain, then rounded so that chains can share them.
_MARGIN_WORDS = 48
_ROUNDING_WORDS = 32

# Approximate bytes of text per bucket. The seeds of a bucket are sorted together.
_BUCKET_BYTES = 2**22

# Seeds that first occur in the same block of this many words form a family and share tiles.
_FAMILY_WORDS = 32
# Endpoints of one family in the same block of this many words share an excerpt.
_STRETCH_WORDS = 256
# Approximate bytes of excerpts per comparison bucket.
_COMPARED_BYTES = 2**20
# Each pass shuffles about max(corpus text size, this value) bytes of excerpts.
_PASS_BYTES = 2**28

# One salt per bit of a bigint bitmask.
_SALTS = 64

# Without this, shuffle files from every step accumulate until the JVM runs garbage collection.
_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def find_passages(docs: DataFrame, matching: MatchConfig = MatchConfig()) -> DataFrame:
    """Return one row per duplicate passage: ``doc_id``, ``source_id``, ``start`` and ``end``
    (0-based word offsets, end exclusive), ``source_start``, ``source_end`` and ``identity``.

    Passages in the same document may overlap.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text").dropna()
    seeds = apply_arrow_udf(
        partial(batches.seeds, matching=matching), "text", batches.SEEDS_SCHEMA
    )
    with default_settings(
        docs.sparkSession, _FREE_SHUFFLES
    ), temporary_tables() as store_result:
        with temporary_tables() as store:
            matches = store(
                _match_first_occurrences(
                    docs.select("doc_id", seeds.alias("seeds")), store
                )
            )
            aligned = store_result(
                _align_chains(
                    store(_build_chains(matches, matching)), docs, matching, store
                )
            )
            exact = store_result(
                _find_remaining_exact_repeats(docs, matches, aligned, matching, store)
            )
        text_bytes = _sum_column(docs, F.octet_length("text"))
        with temporary_tables() as store:
            endpoints = store(
                _find_candidate_endpoints(
                    docs, text_bytes, aligned, exact, matching, store
                )
            )
            requests = store_result(
                _assign_excerpts_to_tiles(endpoints, matching, store)
            )
        with temporary_tables() as store:
            short_matches = store_result(
                _match_endpoints(docs, text_bytes, requests, matching, store)
            )
        fuzzy = _drop_nested_passages(
            short_matches.unionByName(
                _chain_short_matches(short_matches, docs, matching, store_result)
            )
        )
        passages = aligned.unionByName(exact)
        return materialize(passages.unionByName(_drop_contained_spans(fuzzy, passages)))


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return every row with the passages removed from its ``text``.

    Adds or replaces ``n_words`` (before removal), ``n_removed_words``, the ``source_ids`` of the
    removed passages, and ``shares_passage``, which is also true for source documents.
    """
    duplicates = passages.select(
        "doc_id", "source_id", F.struct("start", "end").alias("span")
    )
    sources = passages.select(F.col("source_id").alias("doc_id"))
    spans_by_doc = duplicates.unionByName(sources, allowMissingColumns=True).groupBy(
        "doc_id"
    )
    spans_by_doc = spans_by_doc.agg(
        F.collect_set("span").alias("spans"), F.collect_set("source_id").alias("ids")
    )

    rows = docs.select("doc_id", F.struct("*").alias("row"))
    rows = rows.join(broadcast_if_small(materialize(spans_by_doc)), "doc_id", "left")
    remainder = apply_arrow_udf(
        batches.remainders, F.struct("row.text", "spans"), batches.REMAINDER_SCHEMA
    )
    row = F.col("row")
    for name in ("text", "n_words", "n_removed_words"):
        row = row.withField(name, F.col("cut")[name])
    row = row.withField("source_ids", F.array_sort(F.coalesce("ids", F.array())))
    row = row.withField("shares_passage", F.col("ids").isNotNull())
    return rows.withColumn("cut", remainder).select(row.alias("row")).select("row.*")


def _match_first_occurrences(doc_seeds: DataFrame, store: Materializer) -> DataFrame:
    """Join each seed in the ``seeds`` column to its first occurrence, if in another document."""
    seeds = doc_seeds.select("doc_id", F.inline("seeds"))
    first_occurrences = seeds.groupBy("seed").agg(
        F.min("doc_id").alias("source_id"),
        F.max("doc_id").alias("last_id"),
        F.min_by("first_position", "doc_id").alias("source_position"),
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), _salt())).alias(
            "salts"
        ),
    )
    shared_seeds = store(
        first_occurrences.filter(F.col("source_id") < F.col("last_id")).drop("last_id")
    )
    matches = _salted_join_seeds(seeds.drop("first_position"), shared_seeds)
    return matches.filter(F.col("source_id") < F.col("doc_id"))


def _salt() -> Column:
    return F.pmod(F.hash("doc_id"), F.lit(_SALTS))


def _salted_join_seeds(occurrences: DataFrame, seeds: DataFrame) -> DataFrame:
    """Inner join ``occurrences``, salted by document, to ``seeds``, which has one row per seed.

    Each seed is replicated only for the salts it occurs with, given by its ``salts`` bitmask.
    """
    all_salts = F.sequence(F.lit(0), F.lit(_SALTS - 1))
    used_salts = F.filter(all_salts, lambda salt: F.bit_get("salts", salt) == 1)
    replicated = seeds.withColumn("salt", F.explode(used_salts))
    return (
        occurrences.withColumn("salt", _salt())
        .join(replicated, ["seed", "salt"])
        .drop("salt")
    )


def _build_chains(matches: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return one row per ``chain``, with the ``own`` and ``source`` word spans to align."""
    # The size of each collected list is bounded by the length of one document.
    positions = F.collect_list(F.struct("position", "source_position")).alias(
        "positions"
    )
    pairs = matches.groupBy("doc_id", "source_id").agg(positions)
    chains = apply_arrow_udf(
        partial(batches.chains, matching=matching), "positions", batches.CHAINS_SCHEMA
    )
    chained = pairs.select("doc_id", "source_id", F.explode(chains).alias("chain"))

    def padded_span(start_field: str) -> Column:
        first = F.element_at("chain", 1)
        last = F.element_at("chain", -1)
        low = F.greatest(first[start_field] - _MARGIN_WORDS, F.lit(0))
        high = last[start_field] + last["reach"] + matching.seed_words + _MARGIN_WORDS
        return F.struct(
            (F.floor(low / _ROUNDING_WORDS) * _ROUNDING_WORDS).alias("start"),
            (F.ceil(high / _ROUNDING_WORDS) * _ROUNDING_WORDS).alias("end"),
        )

    return chained.withColumns(
        {"own": padded_span("start"), "source": padded_span("source_start")}
    )


def _align_chains(
    chains: DataFrame, docs: DataFrame, matching: MatchConfig, store: Materializer
) -> DataFrame:
    spans = chains.select("doc_id", "own").union(chains.select("source_id", "source"))
    requests = store(spans.groupBy("doc_id").agg(F.collect_set("own").alias("spans")))
    requested_docs = docs.join(broadcast_if_small(requests), "doc_id")
    excerpts = store(
        _map_texts(requested_docs, batches.excerpts, batches.EXCERPTS_SCHEMA)
    )
    excerpts = excerpts.select(
        "doc_id", F.struct("start", "end"), F.struct("start", "words")
    )

    sources = excerpts.toDF("source_id", "source", "theirs")
    pairs = salted_join(
        chains, sources, chains.groupBy("source_id", "source").count(), "doc_id"
    )
    pairs = pairs.join(excerpts.toDF("doc_id", "own", "ours"), ["doc_id", "own"])
    texts = F.struct(
        "chain", F.col("ours").alias("own"), F.col("theirs").alias("source")
    )
    passages = apply_arrow_udf(
        partial(batches.alignments, matching=matching), texts, batches.PASSAGES_SCHEMA
    )
    return pairs.select("doc_id", "source_id", F.inline(passages)).distinct()


def _find_remaining_exact_repeats(
    docs: DataFrame,
    matches: DataFrame,
    passages: DataFrame,
    matching: MatchConfig,
    store: Materializer,
) -> DataFrame:
    """Find exact repeats of at least ``min_words`` words not contained in any of ``passages``.

    An n-gram's seed is its minimum hash, so every document with the n-gram also has that seed.
    """
    context_span = {
        "start": F.greatest(
            F.col("position") + matching.seed_words - matching.min_words, F.lit(0)
        ),
        "end": F.col("position") + F.col("reach") + matching.min_words,
    }
    uncovered = _drop_contained_spans(matches.withColumns(context_span), passages)
    seeds = store(uncovered.select("seed", "salts").distinct())
    occurrences = _salted_join_seeds(
        matches.select("seed", "doc_id", "source_id"), seeds
    )
    occurrences = occurrences.select(
        F.explode(F.array("doc_id", "source_id")).alias("doc_id"), "seed"
    )

    requests = store(
        occurrences.groupBy("doc_id").agg(F.collect_set("seed").alias("seeds"))
    )
    requested_docs = docs.join(broadcast_if_small(requests), "doc_id")
    extract_ngrams = partial(batches.whole_passage_seeds, matching=matching)
    ngrams = apply_arrow_udf(
        extract_ngrams, F.struct("text", "seeds"), batches.SEEDS_SCHEMA
    )
    repeats = _match_first_occurrences(
        store(requested_docs.select("doc_id", ngrams.alias("seeds"))), store
    )

    position_window = Window.partitionBy("doc_id", "source_id").orderBy("position")
    islands = repeats.withColumn(
        "stretch", F.col("position") - F.dense_rank().over(position_window)
    )
    merged = islands.groupBy("doc_id", "source_id", "stretch").agg(
        F.min("position").alias("start"),
        (F.max("position") + matching.min_words).alias("end"),
        F.min("source_position").alias("source_start"),
        (F.max("source_position") + matching.min_words).alias("source_end"),
    )
    return _drop_contained_spans(merged.drop("stretch"), passages).withColumn(
        "identity", F.lit(1.0)
    )


def _find_candidate_endpoints(
    docs: DataFrame,
    text_bytes: int,
    aligned: DataFrame,
    exact: DataFrame,
    matching: MatchConfig,
    store: Materializer,
) -> DataFrame:
    """Find candidate endpoints, in document or source, of short matches with uncovered words."""
    span = F.struct("start", "end")
    covered = aligned.withColumn("copy", F.when(F.col("identity") == 1, span))
    covered = covered.unionByName(exact, allowMissingColumns=True).groupBy("doc_id")
    covered = covered.agg(
        F.collect_set(span).alias("spans"), F.collect_set("copy").alias("copies")
    )
    docs_with_spans = docs.join(broadcast_if_small(store(covered)), "doc_id", "left")

    pack_seeds = partial(
        search.parcels, matching=matching, buckets=text_bytes // _BUCKET_BYTES + 1
    )
    packed_seeds = docs_with_spans.mapInArrow(pack_seeds, search.PACKED_SEEDS_SCHEMA)
    shared_seeds = store(
        packed_seeds.groupBy("bucket").applyInArrow(
            search.shared_seeds, search.SHARED_SEEDS_SCHEMA
        )
    )
    seeds = F.collect_list(F.struct(*shared_seeds.drop("doc_id").columns)).alias(
        "seeds"
    )
    endpoints = apply_arrow_udf(
        partial(search.rarer_ends, matching=matching), "seeds", search.ENDPOINTS_SCHEMA
    )
    seeds_by_doc = shared_seeds.repartition("doc_id").groupBy("doc_id").agg(seeds)
    return seeds_by_doc.select("doc_id", F.inline(endpoints))


def _assign_excerpts_to_tiles(
    endpoints: DataFrame, matching: MatchConfig, store: Materializer
) -> DataFrame:
    """Return one row per excerpt to compare, with its endpoints (``ends``) and target ``tiles``.

    For a frequent seed, both the query side (``asks``) and the candidate side (``holds``) are
    salted into partitions, and each pair of partitions is compared in its own tile. Seeds that are
    adjacent in one text are usually adjacent in the others, so they are assigned the same tiles and
    their surrounding words are shuffled only once.
    """
    keys = ["seed", "backward"]
    is_query = F.col("reach") > 0
    position = F.col("position")
    seed_stats = endpoints.groupBy(keys).agg(
        F.count("*").alias("count"),
        F.min("doc_id").alias("first_id"),
        F.min(F.shiftleft("doc_id", 32) + F.floor(position / _FAMILY_WORDS)).alias(
            "origin"
        ),
        F.max(F.when(is_query, F.col("doc_id"))).alias("last_id"),
        F.ceil(F.count_if(is_query) / TILE_ROWS).alias("asking_parts"),
        F.ceil(F.count("*") / TILE_ROWS).alias("holding_parts"),
    )
    part_count_cols = "asking_parts", "holding_parts"
    query_parts, candidate_parts = map(F.col, part_count_cols)
    family = F.xxhash64("origin", "backward", F.ceil(F.log2(candidate_parts)))
    seed_stats = seed_stats.filter(F.col("first_id") < F.col("last_id")).withColumn(
        "family", family
    )
    max_parts = {
        name: F.max(name).over(Window.partitionBy("family")) for name in part_count_cols
    }
    seed_stats = store(seed_stats.drop("first_id", "origin").withColumns(max_parts))
    endpoints = salted_join(
        endpoints, seed_stats, seed_stats.select(*keys, "count"), spread_by="doc_id"
    )
    endpoints = endpoints.filter(F.col("doc_id") <= F.col("last_id"))

    block = F.floor(position / _STRETCH_WORDS).alias("stretch")
    excerpts = endpoints.repartition("doc_id").groupBy(
        "doc_id", block, "family", "backward", *part_count_cols
    )
    excerpts = excerpts.agg(
        F.min(position).alias("first"),
        F.max(position).alias("last"),
        F.max(is_query).alias("asks"),
        F.collect_list(F.shiftleft(F.col("reach").cast("bigint"), 32) + position).alias(
            "ends"
        ),
    )

    row, column = (
        F.pmod(F.xxhash64("doc_id", "stretch"), count)
        for count in (query_parts, candidate_parts)
    )
    candidate_cells = F.sequence(
        column, query_parts * candidate_parts - 1, candidate_parts
    )
    combined_cells = F.array_union(
        candidate_cells,
        F.sequence(row * candidate_parts, (row + 1) * candidate_parts - 1),
    )

    def to_tile(cell: Column) -> Column:
        return F.struct(
            F.xxhash64("family", cell).alias("tile"),
            (F.floor(cell / candidate_parts) == row).alias("asks"),
            (cell % candidate_parts == column).alias("holds"),
        )

    return excerpts.select(
        *("doc_id", "backward", "ends"),
        F.when(F.col("backward"), F.col("last"))
        .otherwise(F.col("first"))
        .alias("position"),
        (F.col("last") - F.col("first") + matching.source_words).alias("size"),
        F.transform(
            F.when(F.col("asks"), combined_cells).otherwise(candidate_cells), to_tile
        ).alias("tiles"),
    )


def _match_endpoints(
    docs: DataFrame,
    text_bytes: int,
    requests: DataFrame,
    matching: MatchConfig,
    store: Materializer,
) -> DataFrame:
    """Return the longest match in any earlier document for each query endpoint in ``requests``.

    Excerpts overlap, so their total size can far exceed the corpus. Tiles are therefore split
    across as many passes as needed to bound the disk usage of each pass.
    """
    excerpt_bytes = 4 * F.col("size").cast("bigint") + 8 * F.size("ends")
    total_bytes = _sum_column(requests, excerpt_bytes * F.size("tiles"))
    n_passes = total_bytes // max(text_bytes, _PASS_BYTES) + 1
    n_buckets = n_passes * (total_bytes // n_passes // _COMPARED_BYTES + 1)

    request_list = F.collect_list(F.struct(*requests.drop("doc_id").columns)).alias(
        "requests"
    )
    requested_docs = store(
        docs.join(requests.groupBy("doc_id").agg(request_list), "doc_id")
    )

    def match_bucket(bucket: pa.Table) -> pa.Table:
        return search.find_longest_matches(bucket, matching)

    def run_pass(pass_index: int) -> DataFrame:
        def filter_tiles(request: Column) -> Column:
            pass_tiles = F.filter(
                request["tiles"], lambda x: F.pmod(x["tile"], n_passes) == pass_index
            )
            return request.withField("tiles", pass_tiles)

        pass_requests = F.filter(
            F.transform("requests", filter_tiles), lambda x: F.size(x["tiles"]) > 0
        )
        extract_excerpts = partial(search.excerpts, matching=matching)
        excerpts = _map_texts(
            requested_docs.withColumn("requests", pass_requests),
            extract_excerpts,
            search.EXCERPTS,
        )
        excerpts = excerpts.select("doc_id", "words", "outside", "request.*")
        tiles = excerpts.select("*", F.inline("tiles")).drop("tiles", "size")
        bucketed = tiles.withColumn("bucket", F.pmod("tile", n_buckets))
        return store(
            bucketed.groupBy("bucket").applyInArrow(match_bucket, search.MATCHES_SCHEMA)
        )

    matches = reduce(DataFrame.union, map(run_pass, range(n_passes)))
    anchor, source_anchor = (
        F.when(F.col("backward"), F.col(f"{prefix}end")).otherwise(
            F.col(f"{prefix}start")
        )
        for prefix in ("", "source_")
    )
    endpoint_window = Window.partitionBy("doc_id", "backward", anchor)
    rank = F.row_number().over(
        endpoint_window.orderBy("start", F.desc("end"), "source_id", source_anchor)
    )
    return (
        matches.withColumn("rank", rank)
        .filter(F.col("rank") == 1)
        .drop("rank", "backward")
    )


def _chain_short_matches(
    short_matches: DataFrame,
    docs: DataFrame,
    matching: MatchConfig,
    store: Materializer,
) -> DataFrame:
    """Chain the seeds at both ends of ``short_matches`` and align the chains into passages."""
    first_seeds = short_matches.select("doc_id", "source_id", "start", "source_start")
    last_seeds = (F.col(end) - matching.end_words for end in ("end", "source_end"))
    matches = first_seeds.union(
        short_matches.select("doc_id", "source_id", *last_seeds)
    )
    matches = matches.toDF("doc_id", "source_id", "position", "source_position")
    dense_config = replace(matching, seed_words=matching.end_words, window=1)
    return _align_chains(
        store(_build_chains(matches, dense_config)), docs, dense_config, store
    )


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages that are contained in another passage of the same document."""
    sort_keys = (
        "start",
        F.desc("end"),
        F.desc("identity"),
        "source_id",
        "source_start",
        "source_end",
    )
    preceding_rows = (
        Window.partitionBy("doc_id")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_max_end = passages.withColumn(
        "reached", F.coalesce(F.max("end").over(preceding_rows), F.lit(0))
    )
    return with_max_end.filter(F.col("end") > F.col("reached")).drop("reached")


def _map_texts(docs: DataFrame, compute: Callable, returns: str) -> DataFrame:
    def map_sub_batches(requests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in requests:
            for sub_batch in pieces(batch):
                yield from compute(sub_batch)

    return docs.mapInArrow(map_sub_batches, returns)


def _sum_column(rows: DataFrame, amount: Column) -> int:
    return rows.agg(F.sum(amount)).first()[0] or 0


def _drop_contained_spans(spans: DataFrame, passages: DataFrame) -> DataFrame:
    outer = passages.select("doc_id", "start", "end").toDF(
        "outer_id", "outer_start", "outer_end"
    )
    is_contained = (F.col("outer_start") <= F.col("start")) & (
        F.col("end") <= F.col("outer_end")
    )
    return spans.join(
        outer, (F.col("outer_id") == F.col("doc_id")) & is_contained, "left_anti"
    )
