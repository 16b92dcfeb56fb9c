"""Tests for exact and fuzzy license matching. The edited notices are synthetic."""

import pytest

from aislepulse.llm.license_scan import find_license_spans, scan_licenses
from aislepulse.llm.license_templates import NOTICES, LicenseTemplate
from tests.llm.corpus import (
    NULL_TEXT,
    EDGE_CASE_DOCUMENTS,
    collect_by_id,
    make_document,
    create_documents_df,
    generate_text,
)
from tests.support import get_executed_plan, collect_sorted_rows

MIT_GRANT_TEMPLATE = (
    "Permission is hereby granted, {}free of charge, to any person obtaining a copy of this {}and "
    "associated documentation files (the Software), to deal in the Software without restriction"
)

# Maps each text to its expected (base phrase positions, base phrase labels, all labels).
CASES = {
    "Released UNDER the\nMIT-License.": ([1], "mit", "mit"),
    "cc by nc CC_BY_NC; Apache License, Version 2.0": (
        [0, 3, 6],
        *["apache-2,cc-by-nc"] * 2,
    ),
    "under the mit licenses, cc by ncé, apache license version 20": ([], "", ""),
    "under the mit and the mit license": ([], "", ""),
    "cc by": ([], "", ""),
    MIT_GRANT_TEMPLATE.format("entirely and for ever ", ""): ([], "", "mit"),
    MIT_GRANT_TEMPLATE.format("", "software ").split(" ", 2)[2]: ([], "", "mit"),
    "Permission is hereby granted, free of charge, to any person who asks nicely.": (
        [],
        "",
        "",
    ),
    "under the GNU General Public Licence, version 3": ([], "", "gpl-3"),
    "under the GNU General Public License, version 7": ([], "", ""),
    "All rights reserved. CC BY-SA": ([], "", "all-rights-reserved,cc-by-sa"),
    f"{generate_text(0, 100_000)} cc by nc": ([100_000], "cc-by-nc", "cc-by-nc"),
    "cc by nc " * 2_000: (range(0, 6_000, 3), "cc-by-nc", "cc-by-nc"),
}


@pytest.fixture(scope="module")
def scanned(spark):
    notices = [
        f"{generate_text(1, 9)} {notice.text} {generate_text(2, 9)}"
        for notice in NOTICES
    ]
    rows = [make_document(*pair) for pair in enumerate([*CASES, *notices])]
    return collect_by_id(
        scan_licenses(
            create_documents_df(spark, [*rows, rows[0], *EDGE_CASE_DOCUMENTS])
        )
    )


@pytest.mark.parametrize("number", range(len(CASES)))
def test_phrases_require_exact_match_and_notices_allow_fuzzy_match(scanned, number):
    positions, base_labels, labels = list(CASES.values())[number]
    position_bounds = min(positions, default=None), max(positions, default=None)
    assert scanned[number][2:7] == (
        len(positions),
        *position_bounds,
        base_labels,
        labels,
    )
    assert 0.8 <= scanned[number].score <= 1 if labels else scanned[number].score == 0


def test_each_notice_matches_only_its_own_license(scanned):
    actual_labels = [scanned[len(CASES) + i].labels for i in range(len(NOTICES))]
    assert actual_labels == [notice.label for notice in NOTICES]


def test_null_text_has_no_words_or_labels(scanned):
    assert scanned[NULL_TEXT] == (NULL_TEXT, 0, 0, None, None, "", "", 0)


def test_finds_edited_notice_span_without_python_udfs(spark):
    text = f"{generate_text(0, 5)} {MIT_GRANT_TEMPLATE.format('quite ', 'software ')} {generate_text(1, 5)}"
    spans_df = find_license_spans(create_documents_df(spark, [make_document(1, text)]))
    assert collect_sorted_rows(spans_df.select("label", "start", "stop")) == [
        ("mit", 5, 35)
    ]
    assert not any(
        keyword in get_executed_plan(spans_df)
        for keyword in ("Python", "Pandas", "Arrow")
    )


def test_rejects_template_shorter_than_ngram_size(spark):
    with pytest.raises(ValueError, match="fewer than 3 words"):
        find_license_spans(
            create_documents_df(spark, []), [LicenseTemplate("mit", "MIT license")]
        )
