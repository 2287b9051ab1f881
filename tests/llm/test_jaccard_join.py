"""Tests for the parity-sketch similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from hitloom.llm import jaccard_join, parity_sketches
from hitloom.llm.parity_sketches import NUM_BANDS, SimilarityConfig
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents_df,
    random_words,
    random_text,
    split,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples


def shingles(text, shingle_size):
    words = split(ascii_lower(text))
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size, 0) + 1)
    } - {()}


def reference_edges(shingle_sets, threshold_percent):
    for (a, left), (b, right) in combinations(sorted(shingle_sets.items()), 2):
        overlap = len(left & right)
        if left and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            yield a, b, overlap / len(left | right)


def reference_components(rows, similarity):
    shingle_sets = {
        doc_id: shingles(text, similarity.shingle_words) for doc_id, text in rows
    }
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b, _ in reference_edges(shingle_sets, similarity.percent):
        low, high = sorted((component_ids[a], component_ids[b]))
        component_ids = {
            doc_id: low if label == high else label
            for doc_id, label in component_ids.items()
        }
    return [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id]) for doc_id, _ in rows
    ]


def corpus():
    """Return ``(doc_id, text)`` test rows.

    Covers near-duplicates above and below the threshold, a transitive chain, shared boilerplate,
    exact duplicates and edge cases.
    """
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "two\nwords", "ha ha ha"]
    for size, num_variants in [(12, 6), (34, 8), (66, 8), (130, 60), (3_000, 4)]:
        for variant in range(num_variants):
            words = random_words(size, seed=size)[rng.randrange(3) :]
            for i in rng.sample(range(len(words)), rng.randrange(size // 40 + 2)):
                words[i] = f"edit{variant}"
            texts.append(" ".join(words))
    texts += [
        " ".join(random_words(300, seed=1)[i : i + 100]) for i in range(0, 120, 4)
    ]
    texts += [
        f"{random_text(30, 2)} {random_text(12, seed)}" for seed in range(100, 140)
    ]
    return list(zip(rng.sample(range(-50, 1_000), len(texts)), texts))


def test_components_match_brute_force(spark):
    rows = corpus()
    similarity = SimilarityConfig(3, 90)
    rows += rows[-60:-55]
    docs_df = with_conflicting_columns(make_documents_df(spark, [*rows, (None, "one")]))
    result_df = jaccard_join.find_components(docs_df, similarity, part_documents=4)
    assert_same_rows(
        result_df, [*reference_components(rows, similarity), (None, 1, None)]
    )


@pytest.mark.usefixtures("too_large_to_broadcast")
def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = corpus()
    pairs_df, classes_df = jaccard_join.find_similar_pairs(
        make_documents_df(spark, rows), part_documents=8
    )
    shingle_sets = {doc_id: shingles(text, 5) for doc_id, text in rows}
    class_ids = dict(collect_tuples(classes_df.drop("n_shingles")))
    assert all(
        shingle_sets[doc_id] == shingle_sets[class_ids[doc_id]]
        for doc_id in shingle_sets
    )
    assert_same_rows(
        pairs_df,
        reference_edges(
            {class_id: shingle_sets[class_id] for class_id in class_ids.values()}, 80
        ),
    )


def test_avoids_pairwise_comparison_of_pages_sharing_a_template(spark, monkeypatch):
    # With 22 extra words, a page's similarity to the bare template is exactly at the threshold.
    rows = [
        (i, f"{random_text(92, 0)} {random_text(23 if i % 50 else 22, i)}")
        for i in range(1, 400)
    ]
    rows += [(400, random_text(92, 0)), (401, f"{rows[0][1]} more")]
    assign_tiles = jaccard_join._deal_into_tiles
    tiled_row_counts = []

    def assign_tiles_spy(members_df):
        tiled_row_counts.append(assign_tiles(members_df).count())
        return assign_tiles(members_df)

    monkeypatch.setattr(jaccard_join, "_deal_into_tiles", assign_tiles_spy)
    pairs_df, _ = jaccard_join.find_similar_pairs(
        make_documents_df(spark, rows), part_documents=8
    )
    expected = list(
        reference_edges({doc_id: shingles(text, 5) for doc_id, text in rows}, 80)
    )
    assert_same_rows(pairs_df, expected)
    assert len(expected) == 8 and sum(tiled_row_counts) < len(rows)


@pytest.mark.parametrize("percent", [50, 80, 90, 100])
def test_shared_keys_exceed_spare_keys_at_threshold(percent):
    similarity = SimilarityConfig(1, percent)
    for overlap in [*range(1, 140), 1_000, 1_023, 1_024]:
        max_difference = similarity.max_difference(overlap)
        for num_left_only in {0, max_difference // 2}:
            words = [f"{overlap}-{i}" for i in range(overlap + max_difference)]
            texts = pa.array(
                [
                    " ".join(words[: num_left_only + overlap]),
                    " ".join(words[num_left_only:]),
                ]
            )
            left_keys, right_keys = (
                parity_sketches.profile(texts, similarity).field("keys").to_pylist()
            )
            band_counts = Counter(
                key % NUM_BANDS for key in set(left_keys) & set(right_keys)
            )
            assert any(
                count > similarity.spare_keys(band)
                for band, count in band_counts.items()
            )

            tile = pa.table({"text": texts, "label": [1, 2]})
            assert (
                len(parity_sketches.find_tile_links(tile, similarity, spanning=False))
                == 1
            )


def test_tile_of_near_duplicates_yields_spanning_tree():
    tile = pa.table(
        {
            "text": [f"{random_text(200, 0)} {n}" for n in range(100)],
            "label": range(100),
        }
    )
    assert (
        len(parity_sketches.find_tile_links(tile, SimilarityConfig(), spanning=True))
        == 99
    )


def test_near_duplicates_link_to_min_label_regardless_of_input_order():
    texts = [f"{random_text(200, 0)} {n}" for n in range(20)]
    tile = pa.table({"text": texts, "label": range(20, 0, -1)})
    edges = parity_sketches.find_tile_links(tile, SimilarityConfig(), spanning=True)
    assert edges["a"].to_pylist() == [1] * 19


@pytest.mark.usefixtures("too_large_to_broadcast")
def test_resolves_barely_dissimilar_clusters_across_group_partitions(spark):
    rows = [
        (i, f"{random_text(200, 0)} {random_text(30, 1 + i % 12)} {i}")
        for i in range(48)
    ]
    expected = reference_components(rows, SimilarityConfig())
    assert {component_id for *_, component_id in expected} == set(range(12))
    assert_same_rows(
        jaccard_join.find_components(make_documents_df(spark, rows), part_documents=6),
        expected,
    )
