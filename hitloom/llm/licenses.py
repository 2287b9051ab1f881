"""Detect license notices using a positional index of rare words.

A first pass over the corpus computes the inverse document frequency (IDF) of every template word. A
template's *anchors* are its rarest words, enough of them that any match must contain at least one.
A second, shuffle-free pass then scans each text:

1. Each anchor occurrence, minus the anchor's offset in the template, gives a candidate start.
2. The template's key phrases must appear verbatim near their expected offsets from that start.
3. Every template word is looked up near its expected offset, with a tolerance for inserted or
   missing words. The score is the fraction of the template's total IDF that is matched.

When matches overlap, the one with the highest matched IDF is kept. Texts are tokenized on ASCII
whitespace, control characters and punctuation, and only A to Z are lowercased. Each row is scanned
independently, regardless of its ID, and a null text has no words.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitloom.llm.batches import apply_arrow_udf, sizes_to_offsets, to_lists, to_structs
from hitloom.llm.license_templates import BASE_PHRASES, TEMPLATES, LicenseTemplate
from hitloom.llm.words import NON_ALPHANUMERIC, Texts, Vocabulary, Words

_MATCHES_TYPE = pa.list_(
    pa.struct({"label": pa.string(), "word": pa.int64(), "score": pa.float64()})
)
_MATCHES_SCHEMA = "array<struct<label: string, word: bigint, score: double>>"


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    base_phrases: Mapping[str, str] = BASE_PHRASES,
    min_score: float = 0.7,
) -> DataFrame:
    """Return the ``doc_id``, ``n_words`` and detected licenses for every row.

    - ``n_base``, ``first_word``, ``last_word``, ``base_labels``: the number of base phrase matches,
      the start positions of the first and last one (null if there are none), and their labels
    - ``labels``: the distinct base phrase and matched template labels, sorted and comma-separated
    - ``score``: the highest template match score, or 0 if no template matches
    - ``matches``: the ``label``, starting ``word`` and ``score`` of each template match
    """
    reference_texts = [*base_phrases, *(template.text for template in templates)]
    vocabulary = Vocabulary.of(_split(pa.array(reference_texts, pa.string())).hashes)
    idf = _inverse_document_frequencies(docs_df, vocabulary)
    scanner = _LicenseScanner(
        vocabulary,
        [(label, _terms(phrase, vocabulary)) for phrase, label in base_phrases.items()],
        [
            _IndexedTemplate.of(template, vocabulary, idf, min_score)
            for template in templates
        ],
    )
    schema = f"n_words bigint, base {_MATCHES_SCHEMA}, matches {_MATCHES_SCHEMA}"
    scanned_df = docs_df.select(
        "doc_id", apply_arrow_udf(scanner.scan, "text", schema).alias("found")
    )

    def format_labels(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return scanned_df.select("doc_id", "found.*").select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels(F.concat("base.label", "matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
        "matches",
    )


def _split(texts: pa.Array) -> Words:
    return Texts.of(texts).lower().split(NON_ALPHANUMERIC)


def _terms(text: str, vocabulary: Vocabulary) -> list[int]:
    return vocabulary.numbers(_split(pa.array([text])).hashes).tolist()


def _inverse_document_frequencies(
    docs_df: DataFrame, vocabulary: Vocabulary
) -> np.ndarray:
    def get_distinct_terms(texts: pa.Array) -> pa.Array:
        words = _split(texts)
        has_term = vocabulary.presence(words.hashes, words.bounds)
        return to_lists(np.nonzero(has_term)[1], sizes_to_offsets(has_term.sum(axis=1)))

    terms_df = docs_df.select(
        apply_arrow_udf(get_distinct_terms, "text", "array<bigint>").alias("terms")
    )
    doc_frequencies = np.zeros(len(vocabulary))
    for term, count in (
        terms_df.select(F.explode("terms")).groupBy("col").count().collect()
    ):
        doc_frequencies[term] = count
    return np.log((docs_df.count() + 2) / (doc_frequencies + 1))


class _Match(NamedTuple):
    weight: float
    votes: int
    label: str
    start: int
    end: int
    score: float


class _Postings:
    """Positional index from vocabulary terms to their batch-wide word positions."""

    def __init__(self, words: Words, vocabulary: Vocabulary):
        self.words = words
        self._terms = vocabulary.numbers(words.hashes)
        vocab_positions = np.flatnonzero(self._terms >= 0)
        self._positions = vocab_positions[
            np.argsort(self._terms[vocab_positions], kind="stable")
        ]
        self._bounds = sizes_to_offsets(
            np.bincount(self._terms[vocab_positions], minlength=len(vocabulary))
        )

    def of_term(self, term: int) -> np.ndarray:
        return self._positions[self._bounds[term] : self._bounds[term + 1]]

    def of_phrase(self, terms: Sequence[int]) -> np.ndarray:
        starts = self.of_term(terms[0])
        starts = starts[
            starts + len(terms) <= self.words.bounds[self.words.owners[starts] + 1]
        ]
        for offset, term in enumerate(terms[1:], start=1):
            starts = starts[self._terms[starts + offset] == term]
        return starts


@dataclass(frozen=True)
class _IndexedTemplate:
    label: str
    terms: list[int]
    weights: np.ndarray
    anchors: np.ndarray  # Word offsets within the template
    key_phrases: list[tuple[int, list[int]]]  # (word offset, term IDs) for each phrase
    min_score: float

    @classmethod
    def of(
        cls,
        template: LicenseTemplate,
        vocabulary: Vocabulary,
        idf: np.ndarray,
        min_score: float,
    ) -> "_IndexedTemplate":
        terms = _terms(template.text, vocabulary)
        key_phrases = []
        for text in template.key_phrases:
            phrase = _terms(text, vocabulary)
            offsets = [
                i for i in range(len(terms)) if terms[i : i + len(phrase)] == phrase
            ]
            if not (phrase and offsets):
                raise ValueError(
                    f"the template {template.label} lacks its key phrase {text!r}"
                )
            key_phrases.append((offsets[0], phrase))

        weights = idf[terms]
        rarest_first = np.argsort(-weights, kind="stable")
        preceding_weight = np.cumsum(weights[rarest_first]) - weights[rarest_first]
        anchors = rarest_first[preceding_weight <= (1 - min_score) * weights.sum()]
        return cls(template.label, terms, weights, anchors, key_phrases, min_score)

    def matches(self, postings: _Postings) -> Iterator[tuple[int, _Match]]:
        """Yield ``(text index, match)`` for each match of this template in a batch."""
        anchor_hits = [postings.of_term(self.terms[offset]) for offset in self.anchors]
        starts = np.concatenate(
            [hits - offset for hits, offset in zip(anchor_hits, self.anchors)]
        )
        text_indices = postings.words.owners[np.concatenate(anchor_hits)]
        tolerance = 2 + len(self.terms) // 8
        bounds = postings.words.bounds

        def occurs_near_offset(positions: np.ndarray, offset: int) -> np.ndarray:
            low = np.maximum(starts + offset - tolerance, bounds[text_indices])
            high = np.minimum(starts + offset + tolerance + 1, bounds[text_indices + 1])
            return np.searchsorted(positions, low) < np.searchsorted(positions, high)

        for offset, phrase in self.key_phrases:
            has_phrase = occurs_near_offset(postings.of_phrase(phrase), offset)
            starts, text_indices = starts[has_phrase], text_indices[has_phrase]
        if not len(starts):
            return

        (text_indices, starts), votes = np.unique(
            [text_indices, starts], axis=1, return_counts=True
        )
        missing_weight = np.zeros(len(starts))
        for offset, (term, weight) in enumerate(zip(self.terms, self.weights)):
            missing_weight += weight * ~occurs_near_offset(
                postings.of_term(term), offset
            )
        total_weight = self.weights.sum()
        for i in np.flatnonzero(1 - missing_weight / total_weight >= self.min_score):
            start = starts[i] - bounds[text_indices[i]]
            matched_weight = total_weight - missing_weight[i]
            end = start + len(self.terms)
            yield text_indices[i], _Match(
                matched_weight,
                votes[i],
                self.label,
                start,
                end,
                matched_weight / total_weight,
            )


@dataclass(frozen=True)
class _LicenseScanner:
    vocabulary: Vocabulary
    base_phrases: list[tuple[str, list[int]]]
    templates: list[_IndexedTemplate]

    def scan(self, texts: pa.Array) -> pa.Array:
        words = _split(texts)
        postings = _Postings(words, self.vocabulary)
        base_matches = defaultdict(list)
        template_matches = defaultdict(list)
        for label, phrase in self.base_phrases:
            for start in postings.of_phrase(phrase):
                text_index = words.owners[start]
                base_matches[text_index].append(
                    (label, start - words.bounds[text_index], 1.0)
                )
        for template in self.templates:
            for text_index, match in template.matches(postings):
                template_matches[text_index].append(match)

        text_indices = range(len(texts))
        return to_structs(
            n_words=words.per_text,
            base=pa.array([base_matches[i] for i in text_indices], _MATCHES_TYPE),
            matches=pa.array(
                [_drop_overlapping_matches(template_matches[i]) for i in text_indices],
                _MATCHES_TYPE,
            ),
        )


def _drop_overlapping_matches(matches: list[_Match]) -> list[tuple[str, int, float]]:
    """Drop matches more than half covered by higher-weight ones, and sort the rest by position."""
    selected, covered_positions = [], set()
    for match in sorted(matches, reverse=True):
        span = range(match.start, match.end)
        if 2 * len(covered_positions.intersection(span)) <= len(span):
            covered_positions.update(span)
            selected.append((match.label, max(match.start, 0), match.score))
    return sorted(selected, key=lambda entry: entry[1])
