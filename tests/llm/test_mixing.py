"""Data mixing tests: hand-computed budgets, and sampling against an epoch-by-epoch reference."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hitloom.llm.mixing import (
    WILDCARD,
    MixtureConfig,
    compute_leaf_budgets,
    sample_mixture,
)
from tests.llm.support import make_documents_df, with_conflicting_columns
from tests.support import assert_same_rows, collect_tuples

TOKENS = {
    ("en", "blog"): 1_000,
    ("en", "wiki"): 50,
    ("fr", "blog"): 1_000,
    ("en", "novel"): 100,
}


@pytest.mark.parametrize(
    "settings, budgets",
    [
        # The wiki's shortfall is reallocated to the English blog; French keeps 25% of the web budget.
        (
            {
                "weights": {("web",): 8, (WILDCARD, "en"): 3},
                "budget_share": 900 / 2_150,
            },
            [550, 50, 200, 100],
        ),
        # Books cannot fill half the budget in two epochs, so the remainder is reallocated to web.
        ({"budget_share": 1_000 / 2_150, "max_epochs": 2}, [300, 100, 400, 200]),
        # English web data is exhausted before any budget is reallocated to French.
        (
            {"weights": {("books",): 0, (WILDCARD, "en"): 99}, "budget_share": 0.6},
            [1_000, 50, 240, 0],
        ),
        (
            {"weights": {(WILDCARD, WILDCARD, "blog"): 0, ("web", "fr", "blog"): 1}},
            [0, 50, 1_000, 100],
        ),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(spark, settings, budgets):
    docs_df = make_documents_df(
        spark, [(0, "x" * size, *leaf) for leaf, size in TOKENS.items()]
    )
    result_df = compute_leaf_budgets(
        docs_df, MixtureConfig(domains={"novel": "books"}, **settings), F.length("text")
    )
    expected = [(*leaf, budget) for leaf, budget in zip(TOKENS, budgets)]
    assert_same_rows(result_df.select("lang", "source", "budget"), expected)


def test_splits_budget_exactly_across_100k_sibling_sources(spark):
    docs_df = spark.range(100_000).selectExpr(
        "id AS doc_id", "'en' AS lang", "string(id) AS source"
    )
    token_count = F.when(F.col("doc_id") % 2 == 0, 10).otherwise(90)
    result_df = compute_leaf_budgets(
        docs_df, MixtureConfig(budget_share=0.5), token_count
    )
    expected = [(10, 10, 50_000), (90, 40, 50_000)]
    assert_same_rows(result_df.groupBy("tokens", "budget").count(), expected)


@pytest.mark.usefixtures("too_large_to_broadcast")
def test_samples_each_leaf_in_epoch_order_until_budget_is_reached(spark):
    rng = random.Random(0)
    config = MixtureConfig(max_epochs=2.5, seed=7)
    leaves = [("en", "hot")] * 500 + [("en", "small")] * 40 + [(None, None)] * 200
    rows = [
        (doc_id, "x" * rng.randrange(40) or None, *leaf)
        for doc_id, leaf in enumerate(leaves)
    ]
    rows += [rows[0], (None, "no id", "en", "hot"), (999, "", "de", "empty")]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))

    budgets = dict(
        collect_tuples(
            compute_leaf_budgets(docs_df, config, F.length("text")).select(
                "source", "budget"
            )
        )
    )
    assert sum(budgets.values()) == sum(len(text or "") for _, text, *_ in rows)
    sort_key_cols = (
        F.shiftrightunsigned(F.xxhash64(F.lit(7), F.lit(n), "doc_id"), 1)
        for n in range(3)
    )
    rows_by_key, expected = defaultdict(list), []
    for doc_id, text, source, *sort_keys in collect_tuples(
        docs_df.select("doc_id", "text", "source", *sort_key_cols)
    ):
        for epoch, sort_key in enumerate(sort_keys):
            rows_by_key[source or "", epoch, sort_key].append((doc_id, text, epoch))
    for (source, *_), tied_rows in sorted(rows_by_key.items()):
        if budgets[source] > 0:
            expected += tied_rows
            budgets[source] -= sum(len(text or "") for _, text, _ in tied_rows)

    result_df = sample_mixture(docs_df, config, F.length("text"))
    assert result_df.columns == [*docs_df.columns, "epoch"]
    assert {epoch for *_, epoch in expected} == {0, 1, 2}
    assert_same_rows(result_df.select("doc_id", "text", "epoch"), expected)


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixtureConfig(weights={("web",): -1})
