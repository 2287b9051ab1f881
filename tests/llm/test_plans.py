"""End-to-end tests for the plans and the pipeline on the sample corpus and an empty corpus."""

import hashlib
import struct
import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from hitloom.llm import plans
from hitloom.llm.corpus import read_documents
from hitloom.llm.parity_sketches import SimilarityConfig
from hitloom.llm.tokenization import default_tokenizer_file
from hitloom.sources.scratch import materialize
from tests.llm.support import DOCUMENT_SCHEMA, collect_by_doc_id
from tests.llm.test_jaccard_join import reference_components
from tests.llm.test_licenses import reference_license_stats
from tests.llm.test_quality import reference_counts
from tests.llm.test_substring_dedup import reference_duplicate_words
from tests.support import assert_same_rows, collect_tuples, read_stored_rows


@pytest.fixture(scope="module")
def texts(sample_dir):
    rows = read_stored_rows(sample_dir, "documents")
    return dict(sorted((row["doc_id"], row["text"]) for row in rows))


@pytest.fixture(scope="module")
def labels(sample_dir):
    return {row["doc_id"]: row for row in read_stored_rows(sample_dir, "labels")}


@pytest.fixture(scope="module")
def tokenized(texts):
    """Map each document ID to its token IDs and decoded text, using the tokenizers library."""
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            list(texts.values()), add_special_tokens=False
        )
    ]
    return dict(
        zip(texts, zip(ids, tokenizer.decode_batch(ids, skip_special_tokens=False)))
    )


def test_licenses_match_reference(spark, sample_dir, texts):
    results = collect_by_doc_id(plans.document_licenses(spark, sample_dir))
    for doc_id, text in texts.items():
        assert results[doc_id][1:6] == reference_license_stats(text)
        assert ("cc-by-nc-4.0" in results[doc_id].labels) == ("CC BY-NC 4.0" in text)


def test_toxicity_is_accurate_on_held_out_documents(spark, sample_dir, texts, labels):
    results = collect_by_doc_id(plans.toxicity_scores(spark, sample_dir))
    assert all(
        results[doc_id].held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id in texts
    )
    is_correct = [
        results[doc_id].predicted == labels[doc_id]["toxic"]
        for doc_id in labels
        if results[doc_id].held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.95


def test_near_duplicate_components_match_reference(spark, sample_dir, texts):
    expected = reference_components(texts.items(), SimilarityConfig(3, 90))
    assert_same_rows(plans.near_copy_components(spark, sample_dir), expected)


def test_tokenization_matches_reference(spark, sample_dir, tokenized):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        for doc_id, (ids, decoded) in tokenized.items()
    ]
    assert_same_rows(plans.tokenization_round_trip(spark, sample_dir), expected)


def test_exact_duplicate_groups_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.sql(plans.EXACT_COPY_GROUPS_SQL).fetchall()
    assert_same_rows(plans.exact_copy_groups(spark, sample_dir), expected)


def test_token_records_round_trip(spark, sample_dir, tokenized):
    records = [ids + [plans.END_OF_DOCUMENT] for ids, _ in tokenized.values()]
    sizes = list(map(len, records))
    checksums = (zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) for ids in records)
    expected = zip(tokenized, accumulate(sizes, initial=0), sizes, checksums)
    assert_same_rows(plans.token_record_round_trip(spark, sample_dir), expected)


def test_mixture_approximates_domain_weights(spark, sample_dir):
    tokens_by_domain = Counter()
    for row in plans.training_mixture(spark, sample_dir).collect():
        tokens_by_domain[row.domain] += row.n_tokens
    for domain, count in tokens_by_domain.items():
        weight = plans.TRAINING_RECIPE.weights[domain,]
        assert count / tokens_by_domain.total() == pytest.approx(weight, abs=0.03)


def test_quality_filter_agrees_with_labels(spark, sample_dir, texts, labels):
    results = collect_by_doc_id(plans.quality_verdicts(spark, sample_dir))
    assert all(
        results[doc_id][1:7] == reference_counts(text) for doc_id, text in texts.items()
    )
    for doc_id, label in labels.items():
        assert results[doc_id].kept == (
            label["quality"] and not results[doc_id].base_failed
        )


def test_substring_dedup_removes_cross_document_duplicates(spark, sample_dir, texts):
    results = collect_by_doc_id(plans.documents_without_repeats(spark, sample_dir))
    duplicate_counts = Counter(
        doc_id for doc_id, _ in reference_duplicate_words(texts.items())
    )
    assert duplicate_counts and all(
        results[doc_id].n_removed_words >= count
        for doc_id, count in duplicate_counts.items()
    )
    assert not reference_duplicate_words(
        (doc_id, row.text) for doc_id, row in results.items()
    )
    assert all(
        (results[doc_id].text == texts[doc_id]) == (not results[doc_id].source_ids)
        for doc_id in texts
    )


def test_each_pipeline_stage_produces_expected_output(
    spark, sample_dir, texts, labels, tokenized
):
    stage_dfs = [read_documents(spark, sample_dir)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    filtered, exact_deduped, near_deduped, mixed = (
        collect_tuples(df.select("doc_id", "text")) for df in stage_dfs[1:-1]
    )

    good_ids = {
        doc_id
        for doc_id in labels
        if labels[doc_id]["quality"] and not reference_counts(texts[doc_id])[-1]
    }
    assert dict(filtered).keys() & labels == good_ids
    assert sorted(exact_deduped) == sorted(
        {row[1]: row for row in sorted(filtered)}.values()
    )
    component_ids = {
        component
        for *_, component in reference_components(
            exact_deduped, SimilarityConfig(5, 80)
        )
    }
    assert sorted(near_deduped) == sorted(
        (doc_id, texts[doc_id]) for doc_id in component_ids
    )
    assert set(mixed) < set(near_deduped) and max(Counter(mixed).values()) == 2
    assert_same_rows(
        stage_dfs[-1].drop("n_tokens"),
        [(doc_id, *tokenized[doc_id]) for doc_id, _ in mixed],
    )


@pytest.mark.parametrize(
    "plan",
    [
        plans.document_licenses,
        plans.toxicity_scores,
        plans.exact_copy_groups,
        plans.token_record_round_trip,
        plans.quality_verdicts,
        plans.documents_without_repeats,
        corpus_pipeline.run,
    ],
)
def test_empty_corpus_returns_empty_result(spark, tmp_path, plan):
    labels_schema = pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"})
    pq.write_table(DOCUMENT_SCHEMA.empty_table(), tmp_path / "documents.parquet")
    pq.write_table(labels_schema.empty_table(), tmp_path / "labels.parquet")
    assert plan(spark, str(tmp_path)).collect() == []
