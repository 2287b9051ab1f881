"""License scan tests: base phrases against a Python reference, templates on synthetic documents."""

import re

import pytest

from hitloom.llm.license_templates import BASE_PHRASES, TEMPLATES, LicenseTemplate
from hitloom.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_doc_id,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan

MIT, BSD = (
    next(t.text for t in TEMPLATES if t.label == name)
    for name in ("mit", "bsd-3-clause")
)

LABELS = {
    "Released under the MIT License.": "mit",
    "Licensed under the Apache License, Version 2.0.": "apache,apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
    "GNU Lesser General Public License, version 3": "gpl,lgpl-3.0",
    "Licensed under CC BY-NC 4.0. ALL RIGHTS\nRESERVED": "all-rights-reserved,cc-by-nc-4.0",
    "// SPDX-License-Identifier: MPL-2.0": "mpl-2.0",
    MIT.replace("\n", "\n * ").replace("any person", "anybody at all"): "mit",
    BSD.replace(
        "the copyright holder", "Example Widgets of Sample Town, Inc."
    ): "bsd-3-clause",
    # Negative cases: missing key phrase, insufficient template coverage, or wrong word order.
    MIT.replace("free of charge", "for a charge"): "",
    "Permission is hereby granted, free of charge, without restriction": "",
    "hereby granted, free of charge "
    + " ".join(MIT.split()[::-1])
    + " without restriction": "",
    "Das ist mit der License von Apache.": "",
}


def reference_license_stats(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (i, label)
        for phrase, label in BASE_PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_base_phrases_match_at_any_position_but_not_across_documents(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "x MIT",
        "License y",
        "general public",
        "license",
        "mit licenseé",
        "mit",
    ]
    texts += [
        "MIT_LICENSE mit-license; Apache\nLicense",
        f"{random_text(200_000, 0)} mit license",
    ]
    rows = [*enumerate(texts), (None, "general public license"), (1, "mit license")]
    result_df = scan_licenses(with_conflicting_columns(make_documents_df(spark, rows)))
    assert "Exchange" not in get_physical_plan(result_df)
    base_stats_df = result_df.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"
    )
    assert_same_rows(
        base_stats_df,
        [(doc_id, *reference_license_stats(text)) for doc_id, text in rows],
    )


def test_templates_tolerate_edits_but_require_key_phrases(spark):
    notices = [*LABELS, *(template.text for template in TEMPLATES)]
    texts = [
        f"{random_text(20, i)}\n{notice}\n{random_text(9, 0)}"
        for i, notice in enumerate(notices)
    ]
    results = collect_by_doc_id(
        scan_licenses(make_documents_df(spark, enumerate(texts)))
    )
    assert {
        text: results[doc_id].labels for doc_id, text in enumerate(LABELS)
    } == LABELS
    assert all(
        0.7 <= row.score <= 1 if row.labels else row.score == 0
        for row in results.values()
    )
    for doc_id, template in enumerate(TEMPLATES, start=len(LABELS)):
        assert results[doc_id].matches == [(template.label, 20, 1.0)]


def test_rejects_template_missing_its_key_phrase(spark):
    with pytest.raises(ValueError, match="lacks its key phrase"):
        scan_licenses(
            make_documents_df(spark, []),
            [LicenseTemplate("own", "some words", ("other words",))],
        )
