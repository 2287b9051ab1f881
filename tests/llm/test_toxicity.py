"""Toxicity by held-out accuracy. The insults and groups are invented words."""

import random

import numpy as np
import pytest

from hitloom.llm.factorization import FactorizationMachine, TrainingConfig
from hitloom.llm.toxicity import ToxicityModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_tuples


def scores(model, docs):
    return dict(collect_tuples(docs.select("doc_id", model.score("text"))))


def test_the_machine_equals_its_sum_over_pairs():
    draw = np.random.default_rng(0)
    machine = FactorizationMachine(
        *(draw.normal(size=shape) for shape in [(1, 1), (6, 1), (6, 3)])
    )
    present = draw.random((20, 6)) < 0.5
    pairs = np.triu(machine.vectors @ machine.vectors.T, 1)
    log_odds = [
        machine.bias[0, 0] + row @ (machine.weights[:, 0] + pairs @ row)
        for row in present
    ]
    assert machine.predict(present) == pytest.approx(
        1 / (1 + np.exp(-np.array(log_odds)))
    )


def test_pairs_are_learned_that_no_sum_of_weights_can_tell(spark):
    # Each word is a slur for one group and harmless beside the other.
    draw = random.Random(0)
    words = ["zorbish", "quaxy"]
    groups = ["elves", "gnomes"]
    pairs = [(draw.choice(words), draw.choice(groups)) for _ in range(600)]
    toxic = [pair in {("zorbish", "elves"), ("quaxy", "gnomes")} for pair in pairs]
    rows = [
        (at, f"{word} {random_text(15, at)} {group}!")
        for at, (word, group) in enumerate(pairs)
    ]
    docs = make_documents_df(spark, rows)
    labels = make_df(spark, doc_id=range(400), toxic=toxic[:400])

    def accuracy(training):
        found = scores(ToxicityModel.train(docs, labels, training=training), docs)
        return np.mean([(found[at] >= 0.5) == toxic[at] for at in range(400, 600)])

    assert accuracy(TrainingConfig()) > 0.97
    assert accuracy(TrainingConfig(factors=0)) < 0.8


def test_odd_rows_are_scored_and_an_insult_counts_anywhere_in_a_long_text(spark):
    rows = [(at, random_text(30, at) + " ZORBISH" * (at % 5 == 0)) for at in range(300)]
    marks = [(at, int(at % 5 == 0)) for at in range(300)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (400, 0),
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, start=400),
        (500, f"{random_text(100_000, 0)} zorbishly"),
        (None, ""),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows + rows[:3]))
    labels = spark.createDataFrame(marks, "doc_id bigint, toxic int")

    found = scores(ToxicityModel.train(docs, labels, max_examples=200), docs)
    assert all(0 <= score <= 1 for score in found.values())
    assert found[400] == found[401] == found[None]
    assert {at for at, score in found.items() if score >= 0.5} == {
        *range(0, 300, 5),
        500,
    }
