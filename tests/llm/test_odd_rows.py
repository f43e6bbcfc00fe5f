"""Tests for how document operators handle null IDs, duplicate IDs and extra columns."""

from functools import partial

import pytest

from blotter.llm.decontamination import drop_contaminated, find_contamination
from blotter.llm.language import (
    TrainingConfig,
    identify_languages,
    train_language_model,
)
from blotter.llm.license_scan import scan_licenses
from blotter.llm.line_dedup import dedup_lines, drop_common_lines
from blotter.llm.mixing import assign_cyclic_weights, mix_sources, plan_mixture
from blotter.llm.near_dedup import drop_near_copies, group_near_copies
from blotter.llm.quality import drop_low_quality, judge_quality
from blotter.llm.suffix_dedup import dedup_passages
from tests.helpers import to_multiset, create_df
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    TABLE_SCHEMAS,
    generate_text,
    with_conflicting_columns,
)

DUPLICATED_ROW = (1, generate_text(1, 100) + "\nAll rights reserved.", "en", "web", 1)
ROWS = [
    DUPLICATED_ROW,
    DUPLICATED_ROW,
    (2, "a " + generate_text(2, 100), "en", "web", 2),
    (2, "b " + generate_text(3, 100), None, None, 3),
    (None, generate_text(4, 100), "de", "web", 4),
    (None, generate_text(4, 100), "de", "web", 5),
    (None, None, None, None, 6),
    (3, generate_text(1, 100), "en", "web", 7),
]


def _run_with_benchmark(operator, docs):
    return operator(
        docs,
        create_df(
            docs.sparkSession, TABLE_SCHEMAS["benchmark"], [(0, generate_text(3, 30))]
        ),
    )


def _train_and_identify_languages(docs):
    return identify_languages(
        docs, train_language_model(docs, TrainingConfig(epochs=1))
    )


OPERATORS = {
    "language": _train_and_identify_languages,
    "quality": judge_quality,
    "lines": dedup_lines,
    "licenses": scan_licenses,
    "passages": dedup_passages,
    "mixture": lambda docs: plan_mixture(docs, assign_cyclic_weights(docs)),
    "contamination": partial(_run_with_benchmark, find_contamination),
    "near_copies": group_near_copies,
}

# Each filter is paired with the rows it should keep, identified by n_chars (the last column).
FILTERS = {
    "quality": (drop_low_quality, [1, 1, 2, 3, 4, 5, 7]),
    "lines": (drop_common_lines, [1, 1, 2, 3, 4, 5, 6, 7]),
    "near_copies": (drop_near_copies, [1, 3, 4, 5, 6]),
    "contamination": (
        partial(_run_with_benchmark, drop_contaminated),
        [1, 1, 2, 4, 5, 6, 7],
    ),
}


@pytest.fixture
def docs(spark):
    return with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, ROWS))


@pytest.mark.parametrize("name", OPERATORS)
def test_returns_one_result_per_row_and_equal_results_for_duplicates(docs, name):
    rows = OPERATORS[name](docs).collect()
    assert to_multiset(row[:1] for row in rows) == to_multiset(row[:1] for row in ROWS)
    first, second = (row for row in rows if row.doc_id == 1)
    assert first == second
    assert not any("mine" in row.asDict().values() for row in rows)


@pytest.mark.parametrize("name", FILTERS)
def test_filters_preserve_schema_and_row_values(docs, name):
    operator, expected_keys = FILTERS[name]
    filtered_df = operator(docs)
    rows_by_key = {row.n_chars: row for row in docs.collect()}
    assert filtered_df.dtypes == docs.dtypes
    assert to_multiset(filtered_df) == to_multiset(
        rows_by_key[key] for key in expected_keys
    )


def test_mixture_preserves_input_columns_and_row_values(docs):
    mixed_df = mix_sources(docs, assign_cyclic_weights(docs))
    assert mixed_df.columns == [*docs.columns, "epoch"]
    assert set() < set(to_multiset(mixed_df.drop("epoch"))) <= set(to_multiset(docs))
