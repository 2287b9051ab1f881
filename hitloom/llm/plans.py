"""Predefined plans that each apply one operator to a whole corpus with production settings.

A corpus is a directory containing ``documents.parquet`` and ``labels.parquet``. Where a result can
be expressed in SQL, the plan has an equivalent DuckDB query, and the tests compare the two.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitloom.llm import (
    exact_dedup,
    jaccard_join,
    quality,
    substring_dedup,
    token_records,
)
from hitloom.llm.corpus import read_documents, read_labels
from hitloom.llm.licenses import scan_licenses
from hitloom.llm.mixing import WILDCARD, MixtureConfig, sample_mixture
from hitloom.llm.parity_sketches import SimilarityConfig
from hitloom.llm.tokenization import LibraryEncoder, default_tokenizer_file, round_trip
from hitloom.llm.toxicity import ToxicityModel
from hitloom.llm.words import word_count
from hitloom.sources.scratch import new_scratch_path, materialize

TRAINING_RECIPE = MixtureConfig(
    weights={
        ("web",): 0.5,
        ("books",): 0.3,
        ("science",): 0.2,
        (WILDCARD, "en"): 4.0,
    },
    domains={
        f"src{number}": "books" if number < 15 else "science"
        for number in range(10, 20)
    },
    budget_share=0.8,
    max_epochs=2.0,
)

END_OF_DOCUMENT = 1
_FOLDS = 5


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document and their locations."""
    return scan_licenses(read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on 80% of the labels and score every document."""
    docs = read_documents(spark, data_dir)
    is_holdout = F.crc32(F.col("doc_id").cast("string")) % _FOLDS == 0
    model = ToxicityModel.train(docs, read_labels(spark, data_dir).filter(~is_holdout))
    scored_df = docs.select(
        "doc_id", is_holdout.alias("held_out"), model.score("text").alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of near-duplicates (90% Jaccard similarity on 3-word shingles)."""
    similarity = SimilarityConfig(shingle_words=3, percent=90)
    return jaccard_join.find_components(read_documents(spark, data_dir), similarity)


def tokenization_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded text."""
    round_trip_col = round_trip("text", default_tokenizer_file()).alias("both")
    token_ids = F.col("both.token_ids")
    encoded_df = read_documents(spark, data_dir).select("doc_id", round_trip_col)
    return encoded_df.select(
        "doc_id",
        F.size(token_ids).cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(token_ids.cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("both.decoded", 256).alias("decoded_sha256"),
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every document to the one retained from its group of exact duplicates."""
    groups_df = exact_dedup.find_duplicate_groups(read_documents(spark, data_dir))
    return groups_df.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


EXACT_COPY_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def token_record_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token id records, then read them back and summarize each record."""
    path = new_scratch_path(spark, "tokens")
    encoder = LibraryEncoder(default_tokenizer_file())
    docs = read_documents(spark, data_dir)
    token_records.write_token_records(docs, path, encoder, END_OF_DOCUMENT)
    return token_records.read_token_records(spark, path, packed=True).select(
        "doc_id",
        "start",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the training mixture, one row per document and epoch, counting words as tokens."""
    docs = read_documents(spark, data_dir)
    token_counts_df = docs.select(
        "doc_id", *TRAINING_RECIPE.leaf(), word_count("text").alias("n_tokens")
    )
    return sample_mixture(
        materialize(token_counts_df), TRAINING_RECIPE, F.col("n_tokens")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the base rules and the cutoffs certified for its language."""
    assessed_df = quality.assess_quality(
        read_documents(spark, data_dir), read_labels(spark, data_dir)
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    broken_rules = F.array_join("broken_rules", ",").alias("broken_rules")
    return assessed_df.select(
        "doc_id", *count_cols, "base_failed", "kept", broken_rules
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return substring_dedup.remove_passages(docs, substring_dedup.find_passages(docs))
