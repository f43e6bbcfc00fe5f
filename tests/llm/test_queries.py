"""Tests for each query against SQL or brute force on sample, edge-case and empty corpora."""

import zlib

import pytest

from blotter.llm import expected_sql, queries
from tests.helpers import assert_matches_sql, to_multiset, run_sql
from tests.llm import brute_force
from tests.llm.corpora import read_texts

EXPECTED_SQL = {
    queries.url_verdicts: expected_sql.URL_RULE_VERDICTS,
    queries.quality_verdicts: expected_sql.BASE_QUALITY_COUNTS,
    queries.common_line_removal: expected_sql.TEXTS_WITHOUT_COMMON_LINES,
    queries.license_labels: expected_sql.LICENSE_PHRASES,
    queries.source_mixture: expected_sql.SOURCE_TARGETS,
}


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_leading_columns_match_reference_sql(spark, corpus, query):
    result_df = query(spark, corpus)
    sql_columns = run_sql(corpus, EXPECTED_SQL[query]).columns
    assert_matches_sql(
        result_df.select(result_df.columns[: len(sql_columns)]),
        corpus,
        EXPECTED_SQL[query],
    )


def test_passage_removal_matches_brute_force(spark, corpus):
    expected = brute_force.expected_passage_removal(read_texts(corpus), 400)
    assert to_multiset(queries.repeated_passage_removal(spark, corpus)) == to_multiset(
        expected
    )


def test_near_duplicate_groups_match_brute_force(spark, corpus):
    expected = brute_force.expected_near_duplicate_groups(read_texts(corpus))
    assert to_multiset(queries.near_copy_groups(spark, corpus)) == to_multiset(expected)


def test_flags_exactly_the_documents_containing_a_benchmark_item(spark, corpus):
    benchmark_items = [
        brute_force.spelled(text) for _, text in read_texts(corpus, "benchmark") if text
    ]
    texts = {doc_id: brute_force.spelled(text) for doc_id, text in read_texts(corpus)}
    expected = [
        (doc_id, any(item in text for item in benchmark_items))
        for doc_id, text in texts.items()
    ]
    result_df = queries.benchmark_contamination(spark, corpus).select(
        "doc_id", "contaminated"
    )
    assert to_multiset(result_df) == to_multiset(expected)


def test_predicts_known_or_undetermined_language_for_every_document(spark, corpus):
    texts = dict(read_texts(corpus))
    rows = queries.language_predictions(spark, corpus).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        has_letter = any(map(str.isalpha, texts[row.doc_id] or ""))
        assert row.lang_pred in (("de", "en", "es", "fr") if has_letter else ("und",))
        assert 0 <= row.score <= 1
