"""Test substring deduplication on synthetic texts, and chaining against a quadratic reference."""

import random
from pathlib import Path

import numpy as np
import pytest

from hitloom.llm import chaining, substring_dedup
from hitloom.llm.chaining import GAP_COST, Fragment
from hitloom.llm.substring_dedup import find_passages, remove_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_doc_id,
    make_documents_df,
    random_words,
    random_text,
    split,
    with_conflicting_columns,
)

EXACT = random_words(50, "a")
SHORT = random_words(49, "b")
LONG = random_words(300, "c")
EDITED = [
    *LONG[:70],
    "changed",
    *LONG[71:140],
    "two",
    "more",
    *LONG[140:210],
    *LONG[213:],
]
SHADOWED = random_words(60, "d")

PLANTED_PASSAGES = {
    100: EXACT,
    101: [word.upper() for word in EXACT],
    **dict.fromkeys(range(200, 260), EXACT),
    110: SHORT,
    111: SHORT,
    120: LONG,
    121: EDITED,
    122: [*LONG[200:], *random_words(40, "e"), *LONG[:100]],
    # Every seed in 132 and 133 first occurs in 130 or 131, where the overlap is too short to match.
    130: SHADOWED[:45],
    131: SHADOWED[15:],
    132: SHADOWED,
    133: SHADOWED,
    140: random_words(60, "f") * 2,
    150: ["la"] * 80,
    151: ["la"] * 70,
}


def embed_in_random_text(doc_id, words):
    return " ".join(
        [random_text(30, doc_id), *words, random_text(30, f"after {doc_id}")]
    )


def reference_duplicate_words(texts, width=50):
    """Return (doc_id, position) for each word in an n-gram that also occurs under a lower doc_id."""
    first_doc_ids, duplicates = {}, set()
    for doc_id, text in sorted(texts):
        words = split(ascii_lower(text))
        for start in range(len(words) - width + 1):
            if (
                first_doc_ids.setdefault(
                    hash(tuple(words[start : start + width])), doc_id
                )
                != doc_id
            ):
                duplicates.update((doc_id, pos) for pos in range(start, start + width))
    return duplicates


@pytest.fixture(scope="module")
def result(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *(
            (doc_id, embed_in_random_text(doc_id, words))
            for doc_id, words in PLANTED_PASSAGES.items()
        ),
    ]
    rows += [
        rows[-1],
        (None, " ".join(LONG)),
        (300, f"{random_text(100_000, 0)} {' '.join(EXACT)}"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    passages = find_passages(docs)
    return passages.collect(), collect_by_doc_id(remove_passages(docs, passages))


def test_finds_passages_with_exact_boundaries(result):
    actual = {(p.doc_id, p.start, p.end, p.source_id) for p in result[0]}
    assert actual == {
        *((doc_id, 30, 80, 100) for doc_id in [101, *range(200, 260)]),
        (121, 30, 329, 120),
        (122, 30, 130, 120),
        (122, 170, 270, 120),
        (133, 30, 90, 132),
        (151, 30, 100, 150),
        (300, 100_000, 100_050, 100),
    }
    (edited,) = (p for p in result[0] if p.doc_id == 121)
    assert (edited.source_start, edited.source_end, edited.identity) == (
        30,
        330,
        1 - 6 / 300,
    )


def test_removes_later_duplicates_and_preserves_other_text(result):
    _, rows = result
    assert [
        rows[doc_id].text for doc_id in range(len(EDGE_CASE_TEXTS))
    ] == EDGE_CASE_TEXTS
    for doc_id in (100, 110, 111, 120, 130, 131, 132, 140, 150):
        assert rows[doc_id].text == embed_in_random_text(
            doc_id, PLANTED_PASSAGES[doc_id]
        )
        assert rows[doc_id].shares_passage == (doc_id in (100, 120, 132, 150))
    for doc_id in (101, 121, 133, 151):
        assert rows[doc_id].text == embed_in_random_text(doc_id, [])
        assert (
            rows[doc_id].n_removed_words
            == len(PLANTED_PASSAGES[doc_id])
            == rows[doc_id].n_words - 60
        )
    assert (rows[122].source_ids, rows[122].spans) == ([120], "spans")
    assert rows[None].n_removed_words == 0


@pytest.mark.usefixtures("too_large_to_broadcast")
def test_finds_all_exact_duplicates_in_overlapping_excerpts(spark):
    rng = random.Random(0)
    texts = [random_words(400, 0), ["la", "di"] * 40]
    for i in range(150):
        words = []
        for source in rng.choices(texts, k=4):
            start = rng.randrange(len(source))
            words += source[start : start + rng.randint(10, 120)] + [f"own{i}"] * (
                start % 2
            )
        texts.append(words)
    rows = list(zip(rng.sample(range(999), len(texts)), map(" ".join, texts)))
    passages = find_passages(make_documents_df(spark, rows)).collect()
    actual = {(p.doc_id, pos) for p in passages for pos in range(p.start, p.end)}
    assert set() < reference_duplicate_words(rows) <= actual
    assert all(p.source_id < p.doc_id and p.end - p.start >= 50 for p in passages)


def reference_aligned_words(words, source):
    """Return near-duplicate word positions by aligning each shared 4-gram through every later one."""
    anchors = [
        (pos, source_pos)
        for pos in range(len(words) - 3)
        for source_pos in range(len(source) - 3)
        if words[pos : pos + 4] == source[source_pos : source_pos + 4]
    ]
    positions = set()
    for start, source_start in anchors:
        source_suffix = np.array(source[source_start:])
        distances = list(
            chaining._iter_edit_distance_rows(words[start : start + 100], source_suffix)
        )
        for last, source_last in anchors:
            size = last + 4 - start
            source_size = source_last + 4 - source_start
            if 50 <= size <= 100 and source_size > 0:
                if 5 * distances[size][source_size] <= max(size, source_size):
                    positions.update(range(start, start + size))
    return positions


def test_finds_all_near_duplicates_found_by_exhaustive_alignment(spark):
    # The passages and the edits to their copies are synthetic.
    rng, pairs = random.Random(0), []
    for size, edit_interval in [
        (60, 10),
        (60, 15),
        (100, 10),
        (54, 5),
        (99, 5),
        (304, 5),
    ]:
        words = random_words(size, f"{size} {edit_interval}")
        pairs.append(
            (
                words,
                [
                    w if (pos + 1) % edit_interval else "x"
                    for pos, w in enumerate(words)
                ],
            )
        )
    for i in range(200):
        words = random_words(rng.randint(50, 100), f"passage {i}")
        edited = [[word] for word in words]
        for pos in rng.sample(
            range(len(words)), round(len(words) * rng.uniform(0.05, 0.2))
        ):
            edited[pos] = rng.choice([["x"], ["x"], [], ["x", words[pos]]])
        pairs.append((words, sum(edited, [])))
    texts = [
        embed_in_random_text(doc_id, words)
        for doc_id, words in enumerate(sum(pairs, ()))
    ]

    passages = find_passages(make_documents_df(spark, enumerate(texts))).collect()
    actual = {(p.doc_id, pos) for p in passages for pos in range(p.start, p.end)}
    expected = {
        (doc_id, pos)
        for doc_id in range(1, len(texts), 2)
        for pos in reference_aligned_words(
            split(texts[doc_id]), split(texts[doc_id - 1])
        )
    }
    missed_ids, expected_ids = (
        {doc_id for doc_id, _ in words} for words in (expected - actual, expected)
    )
    assert (
        len(expected_ids) > 180 and not missed_ids
    ), f"{len(missed_ids)} of {len(expected_ids)} missed"
    assert (11, 30, 334) in {(p.doc_id, p.start, p.end) for p in passages}
    for p in passages:
        words = np.array(split(texts[p.doc_id])[p.start : p.end])
        source = np.array(split(texts[p.source_id])[p.source_start : p.source_end])
        assert len(words) >= 50 and p.source_id == p.doc_id - 1
        assert 5 * chaining._edit_distance(words, source) <= max(
            len(words), len(source)
        )


@pytest.mark.usefixtures("too_large_to_broadcast")
def test_finds_near_duplicates_whose_seeds_first_occur_in_other_documents(
    spark, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "TILE_ROWS", 3, raising=False)
    planted = {130: SHADOWED[:45], 131: SHADOWED[15:], 132: SHADOWED}
    # Each synthetic copy has a different word replaced.
    for doc_id, pos in zip(range(133, 140), [30, 20, 23, 26, 33, 36, 39]):
        planted[doc_id] = [*SHADOWED[:pos], "changed", *SHADOWED[pos + 1 :]]
    docs = make_documents_df(
        spark,
        [
            (doc_id, embed_in_random_text(doc_id, words))
            for doc_id, words in planted.items()
        ],
    )
    actual = [
        (p.doc_id, p.start, p.end, p.source_id) for p in find_passages(docs).collect()
    ]
    assert sorted(actual) == [(doc_id, 30, 90, 132) for doc_id in range(133, 140)]


def make_near_duplicates(count):
    """Generate synthetic documents that share one passage, each with different words replaced."""
    rng = random.Random(0)
    passage = random_words(96, "g")
    rows = []
    for doc_id in range(count):
        edit_positions = rng.sample(range(4, 92, 5), 9)
        words = [
            f"x{doc_id}" if pos in edit_positions else word
            for pos, word in enumerate(passage)
        ]
        rows.append((doc_id, embed_in_random_text(doc_id, words)))
    return rows


def test_overlapping_windows_are_shuffled_once_and_multiple_passes_lose_no_matches(
    spark, monkeypatch
):
    rows = make_near_duplicates(24)
    shuffled_word_counts = []
    original_map_texts = substring_dedup._map_texts

    def spy_map_texts(docs, compute, returns):
        mapped_df = original_map_texts(docs, compute, returns)
        if "outside" in mapped_df.columns:
            shuffled_word_counts.append(
                sum(len(row.words) // 4 for row in mapped_df.collect())
            )
        return mapped_df

    def find_duplicate_positions():
        passages = find_passages(make_documents_df(spark, rows)).collect()
        return {(p.doc_id, pos) for p in passages for pos in range(p.start, p.end)}

    monkeypatch.setattr(substring_dedup, "_map_texts", spy_map_texts)
    monkeypatch.setattr(substring_dedup, "TILE_ROWS", 12)
    monkeypatch.setattr(substring_dedup, "_PASS_BYTES", 2**16, raising=False)
    assert find_duplicate_positions() == {
        (doc_id, pos) for doc_id in range(1, 24) for pos in range(30, 126)
    }
    assert len(shuffled_word_counts) > 1 and max(shuffled_word_counts) < 6 * sum(
        len(split(text)) for _, text in rows
    )


def test_cleans_up_shuffle_files(spark):
    local_dirs = spark.sparkContext._jsc.sc().env().blockManager().getLocalDiskDirs()

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    conf_before = spark.conf.getAll
    assert find_passages(make_documents_df(spark, make_near_duplicates(3))).collect()
    assert not list_shuffle_files() - files_before
    assert not [
        key for key in spark.conf.getAll.keys() - conf_before.keys() if "shuffle" in key
    ]


def test_prefix_alignment_matches_full_edit_distance_matrix():
    rng = random.Random(0)
    for _ in range(2000):
        vocab_size, edit_rate = rng.choice([2, 3, 50]), rng.uniform(0, 0.5)
        source = [rng.randrange(vocab_size) for _ in range(rng.randrange(80))]
        choices = (
            [[word], [], [rng.randrange(vocab_size)], [-1, word]] for word in source
        )
        words = sum(
            (rng.choice(x) if rng.random() < edit_rate else x[0] for x in choices), []
        )
        words, source = (
            np.array(x[: rng.randrange(160)], int) for x in (words, source)
        )

        best, best_score = (0, 0, 0, 0, 0), 0
        for prefix_len, row in enumerate(
            chaining._iter_edit_distance_rows(words, source)
        ):
            scores = (prefix_len + np.arange(len(row))) / 2 - 4 * row
            source_len = scores.argmax()
            if scores[source_len] > best_score:
                best = (0, prefix_len, 0, source_len, row[source_len])
                best_score = scores[source_len]
            elif scores[source_len] < best_score - 16:
                break
        assert chaining._align_prefixes(words, source) == best


def test_tree_based_chaining_matches_brute_force():
    rng = random.Random(0)
    for _ in range(50):
        fragment_args = (
            (rng.randrange(300), rng.randrange(300), rng.randrange(9))
            for _ in range(40)
        )
        fragments, best_scores = sorted(Fragment(*args) for args in fragment_args), []
        for current in fragments:
            gains = (
                score
                - GAP_COST
                * (current.start - prev.last + current.source_start - prev.source_last)
                for score, prev in zip(best_scores, fragments)
                if prev.last < current.start and prev.source_last < current.source_start
            )
            best_scores.append(current.reach + 8 + max([0, *gains]))
        assert [
            score for score, _ in chaining.score_chains(fragments, 8)
        ] == pytest.approx(best_scores)
        assert sorted(sum(chaining.extract_best_chains(fragments, 8), [])) == fragments


def test_alignment_extends_past_edits_outside_seeds_and_splits_at_unrelated_block():
    source = np.arange(100)
    words = np.array(
        [-1, *range(10), *range(11, 40), *range(-40, -10), *range(40, 100)]
    )
    actual = chaining.align_chain(
        words, source, [Fragment(20, 20, 0), Fragment(80, 50, 5)], 8
    )
    assert actual == [(1, 40, 0, 40, 1), (70, 130, 40, 100, 0)]
