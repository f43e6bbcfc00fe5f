"""Tests for licence notice detection. The corrupted notices are synthetic."""

import pytest

from blotter.llm.license_notices import TEMPLATES, Template
from blotter.llm.license_scan import LicenseScanConfig, scan_licenses
from tests.llm.corpora import collect_by_id, documents, generate_text


def test_each_template_matches_only_its_own_license(spark):
    texts = [
        f"{generate_text(1, 7)}\n{template.text.upper()}. {generate_text(2, 5)}"
        for template in TEMPLATES
    ]
    results = collect_by_id(scan_licenses(documents(spark, texts)))
    for doc_id, template in enumerate(TEMPLATES):
        assert [
            (notice.label, notice.start, notice.score)
            for notice in results[doc_id].notices
        ] == [(template.label, 7, 1.0)]


def test_sums_votes_across_adjacent_diagonals_and_verifies_spans(spark, join_route):
    words = generate_text(1, 60).split()
    config = LicenseScanConfig(
        [Template("own", " ".join(words[:2]), " ".join(words))], min_score=0.85
    )
    # No single ten-word chunk reaches the vote threshold.
    chunks = [" ".join(words[start : start + 10]) for start in range(0, 60, 10)]
    texts = [
        generate_text(2, 100) + " " + " extra ".join(chunks),
        " ".join(words[:30] + words[33:])
        + " "
        + generate_text(3, 50)
        + " "
        + " ".join(words),
        " ".join(reversed(chunks)),
        " far too many words added ".join(chunks),
        " ".join(["other", *words[1:]]) + " CC-BY",
    ]
    results = collect_by_id(scan_licenses(documents(spark, texts), config))
    assert results[0].notices == [("own", 100, 165, 1 - 5 / 60)]
    assert results[1].notices == [("own", 0, 57, 1 - 3 / 60), ("own", 107, 167, 1.0)]
    assert [results[doc_id].labels for doc_id in (2, 3, 4)] == ["", "", "cc-by"]
    assert not any(results[doc_id].score for doc_id in (2, 3, 4))


def test_rejects_template_below_minimum_length(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(
            documents(spark, []),
            LicenseScanConfig([Template("own", "mine", "all mine")]),
        )
