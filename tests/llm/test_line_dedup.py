"""Tests for line-level deduplication across documents."""

from blotter.llm.line_dedup import dedup_lines, drop_common_lines
from tests.helpers import to_multiset, create_df, get_physical_plan
from tests.llm.corpora import documents


def test_counts_lines_once_per_document_and_removes_all_occurrences(spark, join_route):
    texts = [
        "Menu\nfirst\n\n menu\t",
        "twice\ntwice\nMENU\r\ntwice",
        "menu",
        "twice\n\n",
        None,
    ]
    cleaned_df = dedup_lines(documents(spark, texts), min_documents=3)
    assert to_multiset(cleaned_df) == to_multiset(
        [
            (0, 4, 2, "first\n"),
            (1, 4, 1, "twice\ntwice\ntwice"),
            (2, 1, 1, ""),
            (3, 3, 0, "twice\n\n"),
            (4, 1, 0, ""),
        ]
    )
    assert "Python" not in get_physical_plan(
        cleaned_df
    ) and "Arrow" not in get_physical_plan(cleaned_df)


def test_rows_with_duplicate_ids_keep_separate_line_positions(spark):
    rows = [
        (1, "menu\nkeep"),
        (1, "stay\nmenu"),
        (None, "menu"),
        (2, "own"),
        (2, "own"),
        (3, None),
    ]
    cleaned_df = drop_common_lines(
        create_df(spark, "doc_id long, text string", rows), min_documents=2
    )
    assert to_multiset(cleaned_df) == to_multiset(
        [(1, "keep"), (1, "stay"), (None, ""), *rows[3:]]
    )


def test_scales_to_documents_with_many_lines(spark):
    long_text = "\n".join(f"menu\nline {i}" for i in range(100_000))
    row = (
        dedup_lines(documents(spark, [long_text, "menu"]), min_documents=2)
        .where("doc_id = 0")
        .first()
    )
    assert row[1:] == (200_000, 100_000, long_text.replace("menu\n", ""))
