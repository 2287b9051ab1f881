"""Score toxicity with a factorization machine over hashed terms.

A text's *terms* are its words plus their four- and six-byte prefixes, which act as
language-agnostic stems, all hashed to 32 bits. Features are binary (term presence), so an insult is
not diluted in a long text. Unlike a linear model, a factorization machine can learn that two terms
are toxic together but harmless separately, such as an insult and the name of a group.

A score depends only on the text. A null or empty text has no terms and is scored by the bias alone.
Null labels are ignored, and a text with conflicting labels is treated as toxic. If there are no
labels, every text scores 1/3.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitloom.llm.batches import apply_arrow_udf, from_lists, to_lists
from hitloom.llm.factorization import FactorizationMachine, TrainingConfig
from hitloom.llm.words import NON_ALPHANUMERIC, Texts, Vocabulary
from hitloom.sources.scratch import temporary_tables

MAX_EXAMPLES = 30_000

_STEM_BYTES = 4, 6

# Feature selection keeps the terms most associated with the label (G-test, p < 0.0001) plus the
# most frequent terms, which may matter in interactions even if they are uninformative alone.
_TELLING_TERMS, _FREQUENT_TERMS = 1_024, 256
_MIN_G_STATISTIC = 15.1


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: Vocabulary
    machine: FactorizationMachine

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        training: TrainingConfig = TrainingConfig(),
    ) -> "ToxicityModel":
        """Train on ``labels`` (``doc_id``, ``toxic``), sampled down to at most ``max_examples``.

        Term counting and feature selection run in Spark. The model is then fitted on the driver,
        using one bit per example and selected term.
        """
        valid_labels = labels.select(
            "doc_id", (F.col("toxic").cast("int") != 0).alias("toxic")
        ).dropna()
        sample = F.broadcast(
            valid_labels.distinct().orderBy(F.xxhash64("doc_id")).limit(max_examples)
        )
        texts = docs.select("doc_id", "text").join(sample, "doc_id")
        deduplicated = texts.groupBy("text").agg(F.max("toxic").alias("toxic"))
        terms = apply_arrow_udf(
            lambda batch: to_lists(*_terms(batch)), "text", "array<int>"
        )

        with temporary_tables() as store:
            sort_key = F.xxhash64("text").alias("order")
            examples = store(
                deduplicated.select(sort_key, "toxic", terms.alias("terms"))
            )
            vocabulary = _select_terms(store(_count_terms(examples)), examples)

            def pack_features(term_lists: pa.Array) -> pa.Array:
                bits = np.packbits(vocabulary.presence(*from_lists(term_lists)), axis=1)
                return pa.array(map(bytes, bits), pa.binary())

            rows = examples.withColumn(
                "terms", apply_arrow_udf(pack_features, "terms", "binary")
            )
            rows = rows.orderBy("order").take(max_examples)

        bits = np.frombuffer(b"".join(row.terms for row in rows), np.uint8)
        bits = bits.reshape(len(rows), -(-len(vocabulary) // 8))
        features = np.unpackbits(bits, axis=1, count=len(vocabulary)).view(bool)
        targets = np.array([row.toxic for row in rows], bool)
        return cls(vocabulary, FactorizationMachine.fit(features, targets, training))

    def score(self, text: Column | str) -> Column:
        """Return the estimated probability that each text, taken as a whole, is toxic."""

        def predict(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.machine.predict(self.vocabulary.presence(*_terms(texts)))
            )

        return apply_arrow_udf(predict, text, "double")


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct terms as one flat array, along with the per-text offsets."""
    words = Texts.of(texts).lower().split(NON_ALPHANUMERIC)
    forms = [words, *map(words.truncated, _STEM_BYTES)]
    keys = np.concatenate(
        [words.owners << 32 | (form.hashes >> 32).view("i8") for form in forms]
    )
    keys.sort()
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return keys.astype(np.int32), np.searchsorted(keys >> 32, np.arange(len(texts) + 1))


def _count_terms(examples: DataFrame) -> DataFrame:
    occurrences = examples.select("toxic", F.explode("terms").alias("term"))
    return occurrences.groupBy("term").agg(
        F.count("*").alias("texts"), F.count_if("toxic").alias("toxic")
    )


def _select_terms(term_counts: DataFrame, examples: DataFrame) -> Vocabulary:
    def log_likelihood(n_toxic: Column, n_texts: Column) -> Column:
        parts = (
            count * F.log(F.try_divide(count, n_texts))
            for count in (n_toxic, n_texts - n_toxic)
        )
        return sum(F.coalesce(part, F.lit(0.0)) for part in parts)

    total_toxic, total_texts = map(
        F.lit, examples.agg(F.count_if("toxic"), F.count("*")).first()
    )
    n_toxic, n_texts = F.col("toxic"), F.col("texts")
    split_log_likelihood = log_likelihood(n_toxic, n_texts) + log_likelihood(
        total_toxic - n_toxic, total_texts - n_texts
    )
    g_statistic = 2 * (split_log_likelihood - log_likelihood(total_toxic, total_texts))

    selected = (
        term_counts.filter(g_statistic >= _MIN_G_STATISTIC)
        .orderBy(g_statistic.desc(), "term")
        .take(_TELLING_TERMS)
    )
    selected += term_counts.orderBy(n_texts.desc(), "term").take(_FREQUENT_TERMS)
    return Vocabulary.of(np.array([row.term for row in selected], np.int32))
