"""Quality filter tests: counts against a Python reference, and the false rejection rate bound."""

import math
import random
import re
from collections import Counter

import pytest

from hitloom.llm import quality
from hitloom.llm.binomial import clopper_pearson_upper_bound
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    random_words,
    random_text,
    split,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, get_physical_plan


def reference_counts(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    counts = (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *counts, len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)


def make_text_with_symbols(num_symbols, seed):
    """Return a 100-word text in which the first ``num_symbols`` words end with a symbol."""
    return " ".join(
        word + "#" * (i < num_symbols) for i, word in enumerate(random_words(100, seed))
    )


def test_counts_and_base_rules_match_reference_without_labels(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("aab# \n", k=rng.randrange(60))) for _ in range(200)]
    half_repeated = f"{random_text(25, 1)} {random_text(25, 1)} {random_text(50, 2)}"
    texts += [*EDGE_CASE_TEXTS, random_text(49, 0), random_text(50, 0)]
    texts += [half_repeated, half_repeated.rsplit(" ", 1)[0]]
    rows = [*enumerate(texts), (None, random_text(60, 3)), (0, random_text(60, 4))]
    labels_df = spark.createDataFrame([(1, None)], "doc_id bigint, quality int")

    result_df = quality.assess_quality(
        with_conflicting_columns(make_documents_df(spark, rows)), labels_df
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    expected = [
        (doc_id, *reference_counts(text), not reference_counts(text)[-1])
        for doc_id, text in rows
    ]
    assert_same_rows(
        result_df.select("doc_id", *count_cols, "base_failed", "kept"), expected
    )


@pytest.fixture(scope="module")
def labelled(spark):
    """Build a labeled corpus where many symbols indicate low quality.

    Some good documents also have many symbols, but only in the ``code`` stratum.
    """
    doc_specs = [("en", 0, 1)] * 900 + [("en", 30, 0)] * 300 + [("code", 0, 1)] * 170
    doc_specs += [("code", 40, 1)] * 30 + [("code", 90, 0)] * 20
    doc_specs += [(lang, 0, 1) for lang in (None, "fr", "de", "es") for _ in range(40)]
    doc_specs += [("fr", 30, None), ("unseen", 30, None), ("unseen", 1, None)]
    rows = [
        (i, make_text_with_symbols(num_symbols, i), lang)
        for i, (lang, num_symbols, _) in enumerate(doc_specs)
    ]
    labels_df = make_df(
        spark, doc_id=range(len(doc_specs)), quality=[label for *_, label in doc_specs]
    )
    return (
        doc_specs,
        with_conflicting_columns(make_documents_df(spark, rows)),
        labels_df,
    )


def test_selects_strictest_cutoff_certified_on_holdout_per_stratum(labelled):
    doc_specs, docs_df, labels_df = labelled
    calibration = quality.calibrate(docs_df, labels_df)
    assert set(calibration.certificates) == {"en", "code", quality.POOLED_STRATUM}
    for certificate in calibration.certificates.values():
        assert (
            certificate.bound
            == clopper_pearson_upper_bound(
                certificate.rejected, certificate.good, 0.05 / 3
            )
            <= 0.05
        )
    assert (
        0.01
        < calibration.cutoffs("en")["symbols"]
        == calibration.cutoffs("fr")["symbols"]
        < 0.3
    )
    assert 0.4 <= calibration.cutoffs("code")["symbols"] < 0.9

    filtered_df = quality.drop_low_quality(docs_df, calibration)
    assert (
        filtered_df.columns == docs_df.columns
        and "Exchange" not in get_physical_plan(filtered_df)
    )
    assert set(collect_by_doc_id(filtered_df)) == {
        i for i, spec in enumerate(doc_specs) if spec[1] in (0, 1, 40)
    }


def test_calibration_is_independent_of_join_strategy_and_id_type(labelled, request):
    _, docs_df, labels_df = labelled
    int_id_calibration = quality.calibrate(
        docs_df, labels_df.selectExpr("int(doc_id) AS doc_id", "quality")
    )
    request.getfixturevalue("too_large_to_broadcast")
    assert int_id_calibration.proposal and int_id_calibration == quality.calibrate(
        docs_df, labels_df
    )


def test_no_cutoff_is_certified_with_too_few_labels(labelled):
    _, docs_df, labels_df = labelled
    result_df = quality.assess_quality(
        docs_df, labels_df, guarantee=quality.RiskConfig(risk=0.001)
    )
    assert result_df.filter("not kept").isEmpty()


@pytest.mark.parametrize(
    "events, trials", [(0, 1), (0, 90), (3, 40), (39, 40), (50, 1_000)]
)
def test_clopper_pearson_bound_is_exact(events, trials):
    rate = clopper_pearson_upper_bound(events, trials, 0.01)
    terms = (
        math.comb(trials, n) * rate**n * (1 - rate) ** (trials - n)
        for n in range(events + 1)
    )
    assert sum(terms) == pytest.approx(0.01)
    assert (
        clopper_pearson_upper_bound(trials, trials, 0.01)
        == clopper_pearson_upper_bound(0, 0, 0.01)
        == 1
    )
