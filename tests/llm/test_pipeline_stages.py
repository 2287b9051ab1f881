"""Tests for each pipeline stage in isolation on edge-case rows. All texts are synthetic."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from hitloom.llm.parity_sketches import SimilarityConfig
from hitloom.llm.plans import TRAINING_RECIPE
from hitloom.llm.tokenization import default_tokenizer_file
from hitloom.sources.scratch import materialize
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    split,
    with_conflicting_columns,
)
from tests.llm.test_jaccard_join import reference_components
from tests.llm.test_quality import reference_counts
from tests.support import assert_same_rows

_TEXTS = [
    *EDGE_CASE_TEXTS,
    random_text(60_000, 0),
    random_text(90, 1),
    f"{random_text(90, 2)} more",
]
_TEXTS += [random_text(90, seed) for seed in range(1, 30)]
ROWS = [
    (i, text, ["en", None, ""][i % 3], ["src1", "src12", None, "src17"][i % 4])
    for i, text in enumerate(_TEXTS)
]
ROWS += [
    ROWS[-1],
    ROWS[0],
    (None, random_text(90, 99), "en", "src1"),
    (None, None, None, None),
]


@pytest.fixture(scope="module")
def apply(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    label_data = {
        "doc_id": [20, 20, 21, None],
        "quality": [1, 0, None, 1],
        "toxic": [0, 1, 0, None],
    }
    pq.write_table(pa.table(label_data), data_dir / "labels.parquet")
    docs_df = materialize(with_conflicting_columns(make_documents_df(spark, ROWS)))
    return lambda stage: materialize(stage(spark, docs_df, str(data_dir)))


def collect_without_extra_columns(df):
    """Assert that the extra columns are unchanged and return a Counter of the rows without them."""
    rows = df.collect()
    assert df.columns[4:] == CONFLICTING_COLUMN_NAMES
    assert all(list(row[4:]) == CONFLICTING_COLUMN_NAMES for row in rows)
    return Counter(row[:4] for row in rows)


def test_quality_filter_falls_back_to_base_rules_with_few_labels(apply):
    expected = Counter(row for row in ROWS if not reference_counts(row[1])[-1])
    assert (
        collect_without_extra_columns(apply(corpus_pipeline.drop_low_quality))
        == expected
    )


def test_exact_dedup_keeps_one_row_per_text(apply):
    sorted_rows = sorted(ROWS, key=lambda row: -1 if row[0] is None else row[0])
    expected = Counter({row[1] or "": row for row in sorted_rows}.values())
    assert (
        collect_without_extra_columns(apply(corpus_pipeline.drop_exact_copies))
        == expected
    )


def test_near_dedup_drops_only_duplicates_with_higher_ids(apply):
    components = reference_components(
        [row[:2] for row in ROWS if row[0] is not None], SimilarityConfig(5, 80)
    )
    duplicate_ids = {
        doc_id for doc_id, _, component_id in components if doc_id != component_id
    }
    expected = Counter(row for row in ROWS if row[0] not in duplicate_ids)
    assert (
        len(duplicate_ids) == 2
        and collect_without_extra_columns(apply(corpus_pipeline.drop_near_copies))
        == expected
    )


def test_mixture_fills_budget_within_max_epochs(apply):
    def count_words(rows):
        return sum(len(split(row[1])) for row in rows)

    row_counts = collect_without_extra_columns(apply(corpus_pipeline.mix_sources))
    assert row_counts <= Counter(ROWS * int(TRAINING_RECIPE.max_epochs))
    assert count_words(row_counts.elements()) >= round(
        TRAINING_RECIPE.budget_share * count_words(ROWS)
    )


def test_tokenizes_every_row(apply):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    expected = []
    for doc_id, text, *_ in ROWS:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append(
            (doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False), len(ids))
        )
    assert_same_rows(apply(corpus_pipeline.tokenize), expected)
