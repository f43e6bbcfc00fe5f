"""Queries that apply the operators to a corpus, stored as a directory of Parquet tables.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``. ``pages`` has
``page_id``, ``url`` and ``html``, and ``benchmark`` has ``item_id`` and ``text``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.decontamination import find_contamination
from blotter.llm.language import identify_languages, train_language_model
from blotter.llm.license_scan import scan_licenses
from blotter.llm.line_dedup import dedup_lines
from blotter.llm.mixing import assign_cyclic_weights, plan_mixture
from blotter.llm.near_dedup import group_near_copies
from blotter.llm.quality import judge_quality
from blotter.llm.suffix_dedup import dedup_passages
from blotter.llm.url_filter import apply_url_rules, parse_rules

URL_RULES = (
    "allow com/",
    "block example.com/en/",
    "allow www.example.com/en/",
    "block net/es/",
    "block net/fr/",
)


def read_table(spark: SparkSession, corpus: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus}/{table_name}.parquet")


def url_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Classify each page as allowed or blocked, based on its own URL or an alias URL."""
    return apply_url_rules(
        read_table(spark, corpus, "pages"), parse_rules(spark, URL_RULES)
    )


def language_predictions(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's language, with a quarter of the documents held out from training."""
    docs = read_table(spark, corpus, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        docs, train_language_model(docs.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's word counts, token metrics and quality filter result."""
    return judge_quality(read_table(spark, corpus, "documents"))


def common_line_removal(spark: SparkSession, corpus: str) -> DataFrame:
    """Drop lines found in at least ten documents and summarise the result per document."""
    cleaned = dedup_lines(read_table(spark, corpus, "documents"))
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def license_labels(spark: SparkSession, corpus: str) -> DataFrame:
    """Label each document with the licences it mentions or contains a notice for."""
    return scan_licenses(read_table(spark, corpus, "documents"))


def repeated_passage_removal(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove all repeated passages of at least 400 bytes and summarise the result per document."""
    return dedup_passages(read_table(spark, corpus, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's sampled word count, with source weights 1, 2 and 3 assigned round-robin."""
    docs = read_table(spark, corpus, "documents")
    return plan_mixture(docs, assign_cyclic_weights(docs))


def benchmark_contamination(spark: SparkSession, corpus: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which one."""
    docs, benchmark = (
        read_table(spark, corpus, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def near_copy_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return group_near_copies(read_table(spark, corpus, "documents"))
