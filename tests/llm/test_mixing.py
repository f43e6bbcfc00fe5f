"""Tests for mixing sources according to target weights."""

from pyspark.sql import functions as F

from blotter.llm.mixing import (
    MixtureConfig,
    assign_cyclic_weights,
    mix_sources,
    plan_mixture,
)
from blotter.llm.queries import read_table
from tests.helpers import to_multiset, create_df, get_physical_plan

WEIGHTS_SCHEMA = "source string, weight double"


def make_docs_by_source(spark, word_counts):
    """Create enough ten-word documents to reach each source's given word count."""
    sources = [
        source for source, n_words in word_counts.items() for _ in range(n_words // 10)
    ]
    rows = [(doc_id, "word " * 10, source) for doc_id, source in enumerate(sources)]
    return create_df(spark, "doc_id long, text string, source string", rows)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, join_route):
    # Initial targets are 1000 words each. Redistributing the excess from "tiny" also caps "small".
    docs = make_docs_by_source(
        spark, {"tiny": 10, "small": 400, None: 1590, "large": 1900, "unweighted": 100}
    )
    weighted_sources = ("tiny", "small", None, "large", "gone")
    weights_df = create_df(
        spark, WEIGHTS_SCHEMA, [(source, 1.0) for source in weighted_sources]
    )
    totals = (
        plan_mixture(docs, weights_df)
        .groupBy("source", "target")
        .sum("taken")
        .collect()
    )
    expected_targets = {
        "tiny": 30,
        "small": 1200,
        None: 1385,
        "large": 1385,
        "unweighted": 0,
    }
    assert {source: target for source, target, _ in totals} == expected_targets
    assert all(abs(sampled_words - target) <= 5 for _, target, sampled_words in totals)


def test_uses_max_epochs_when_budget_exceeds_all_caps(spark):
    docs = make_docs_by_source(spark, {"a": 20, "b": 50})
    plan_df = plan_mixture(
        docs, assign_cyclic_weights(docs), MixtureConfig(share=9, max_epochs=2)
    )
    assert to_multiset(plan_df.select("copies")) == to_multiset([(2,)] * 7)


def test_each_source_is_within_half_a_document_of_its_target(spark, corpus):
    docs = read_table(spark, corpus, "documents")
    plan_df = plan_mixture(docs, assign_cyclic_weights(docs))
    aggregations = F.sum("taken"), F.max("size"), F.min("copies"), F.max("copies")
    source_stats_df = plan_df.groupBy("source", "target").agg(*aggregations)
    for (
        _,
        target,
        sampled_words,
        max_doc_size,
        min_copies,
        max_copies,
    ) in source_stats_df.collect():
        assert abs(sampled_words - target) <= max_doc_size / 2 + 1e-6
        assert max_copies - min_copies <= 1 and max_copies <= 3
    assert "Python" not in get_physical_plan(
        plan_df
    ) and "Arrow" not in get_physical_plan(plan_df)


def test_mixture_matches_plan_and_depends_on_seed_not_partitioning(spark):
    docs = make_docs_by_source(spark, {"a": 3000, "b": 700})
    weights_df = assign_cyclic_weights(docs)
    plan_rows = plan_mixture(docs, weights_df).select("doc_id", "copies").collect()
    expected = to_multiset(
        (doc_id, epoch) for doc_id, copies in plan_rows for epoch in range(copies)
    )
    assert (
        to_multiset(
            mix_sources(docs.repartition(5), weights_df).select("doc_id", "epoch")
        )
        == expected
    )
    assert (
        to_multiset(
            mix_sources(docs, weights_df, MixtureConfig(seed=1)).select(
                "doc_id", "epoch"
            )
        )
        != expected
    )
