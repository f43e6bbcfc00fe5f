"""End-to-end test that each corpus pipeline stage processes the previous stage's output."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from blotter.llm.queries import read_table
from tests.llm import brute_force
from tests.llm.corpora import lower, read_texts, split_words


def test_each_stage_produces_expected_output(spark, corpus, tmp_path):
    mixed_df = corpus_pipeline.run(spark, corpus, str(tmp_path))
    docs = read_table(spark, corpus, "documents")
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    assert stage_dfs[1].where("n_chars != length(text)").isEmpty()
    stage_texts = (dict(df.select("doc_id", "text").collect()) for df in stage_dfs)
    quality_filtered, line_deduped, near_deduped, decontaminated = stage_texts

    assert quality_filtered.items() <= set(read_texts(corpus))
    assert len(quality_filtered) >= 0.7 * docs.count()
    assert all(len(split_words(text)) >= 50 for text in quality_filtered.values())

    def normalise_line(line):
        return lower(re.sub(r"\A\s+|\s+\Z", "", line, flags=re.ASCII))

    line_keys = (
        key
        for text in quality_filtered.values()
        for key in {*map(normalise_line, text.split("\n"))}
    )
    doc_frequency = Counter(filter(None, line_keys))
    assert line_deduped == {
        doc_id: "\n".join(
            line
            for line in text.split("\n")
            if doc_frequency[normalise_line(line)] < 10
        )
        for doc_id, text in quality_filtered.items()
    }

    groups = brute_force.expected_near_duplicate_groups(list(line_deduped.items()))
    assert near_deduped == {
        doc_id: line_deduped[doc_id] for doc_id, _, _, is_kept in groups if is_kept
    }

    benchmark_items = [
        brute_force.spelled(text) for _, text in read_texts(corpus, "benchmark") if text
    ]
    benchmark_shingles = set().union(*map(brute_force.shingles, benchmark_items))
    for doc_id, normalised_text in zip(
        near_deduped, map(brute_force.spelled, near_deduped.values())
    ):
        if any(item in normalised_text for item in benchmark_items):
            assert doc_id not in decontaminated
        elif not brute_force.shingles(normalised_text) & benchmark_shingles:
            assert decontaminated[doc_id] == near_deduped[doc_id]

    rows = mixed_df.select("doc_id", "text", "epoch").collect()
    assert all(
        decontaminated[row.doc_id] == row.text and 0 <= row.epoch < 3 for row in rows
    )
    word_counts = {
        doc_id: len(split_words(text)) for doc_id, text in decontaminated.items()
    }
    budget = pytest.approx(
        sum(word_counts.values()), abs=max(word_counts.values(), default=0)
    )
    assert sum(word_counts[row.doc_id] for row in rows) == budget
