"""Five-stage pipeline that turns raw documents into a tokenized training mixture.

Each stage consumes the full output of the previous one, which is materialized as Parquet first.
All stages except the last preserve their input columns. See each operator's module for how it
handles nulls, empty tables and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitloom.llm import exact_dedup, jaccard_join, mixing, quality, tokenization
from hitloom.llm.corpus import read_documents, read_labels
from hitloom.llm.parity_sketches import SimilarityConfig
from hitloom.llm.plans import TRAINING_RECIPE
from hitloom.llm.words import word_count
from hitloom.sources.scratch import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and the thresholds calibrated on corpus labels."""
    return quality.drop_low_quality(
        docs, quality.calibrate(docs, read_labels(spark, sf_dir))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the highest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (80% Jaccard similarity, 5-word shingles)."""
    return jaccard_join.drop_near_duplicates(
        docs, SimilarityConfig(shingle_words=5, percent=80)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture. A document appears once for each epoch it is sampled in."""
    return mixing.sample_mixture(docs, TRAINING_RECIPE, word_count("text"), epoch=None)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``token_ids``, ``decoded`` text and ``n_tokens``."""
    round_trip = tokenization.round_trip("text", tokenization.default_tokenizer_file())
    encoded = docs.select("doc_id", round_trip.alias("both")).select("doc_id", "both.*")
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of the corpus in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
