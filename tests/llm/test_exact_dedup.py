"""Tests for exact deduplication against a pure-Python reference implementation."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hitloom.llm.exact_dedup import find_duplicate_groups, drop_exact_duplicates, sha256
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan

TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS[::2],
    *["hot"] * 200,
    "Hot",
    "hot ",
    "alone",
]
ROWS = [
    *enumerate(TEXTS),
    (900, "twice"),
    (900, "twice"),
    (None, "hot"),
    (None, "no id"),
]
PARAMETRIZE_DIGESTS = pytest.mark.parametrize(
    "digest", [sha256, F.length], ids=["sha256", "colliding"]
)


def expected_groups():
    rows_by_text = defaultdict(list)
    for row in sorted(ROWS, key=lambda row: -1 if row[0] is None else row[0]):
        rows_by_text[row[1] or ""].append(row)
    return rows_by_text.values()


@PARAMETRIZE_DIGESTS
def test_maps_each_row_to_max_doc_id_in_duplicate_group(spark, digest):
    result_df = find_duplicate_groups(
        with_conflicting_columns(make_documents_df(spark, ROWS)), digest
    )
    expected = [
        (doc_id, rows[-1][0], len(rows), doc_id == rows[-1][0])
        for rows in expected_groups()
        for doc_id, _ in rows
    ]
    assert_same_rows(result_df.drop("digest"), expected)


@PARAMETRIZE_DIGESTS
@pytest.mark.usefixtures("too_large_to_broadcast")
def test_keeps_one_full_row_per_distinct_text(spark, digest):
    deduped_df = drop_exact_duplicates(
        with_conflicting_columns(make_documents_df(spark, ROWS)), digest
    )
    assert "Python" not in get_physical_plan(deduped_df)
    assert_same_rows(
        deduped_df,
        [
            (*rows[-1], None, None, *CONFLICTING_COLUMN_NAMES)
            for rows in expected_groups()
        ],
    )
