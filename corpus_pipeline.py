"""Turn a corpus into a training mix: filter, deduplicate, decontaminate and weigh its documents.

    spark-submit --py-files blotter.zip corpus_pipeline.py CORPUS OUTPUT

CORPUS contains ``documents.parquet`` and ``benchmark.parquet``. Each stage writes its output to its
own folder under OUTPUT, which the next stage reads. Every stage accepts empty input. Extra columns
are passed through regardless of name, except for ``epoch``, which the mixing stage sets.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.decontamination import drop_contaminated
from blotter.llm.line_dedup import drop_common_lines
from blotter.llm.mixing import assign_cyclic_weights, mix_sources
from blotter.llm.near_dedup import drop_near_copies
from blotter.llm.quality import drop_low_quality
from blotter.llm.queries import read_table
from blotter.scratch import new_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and poorly tokenising documents, including null and empty texts."""
    return drop_low_quality(docs)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by ten or more documents and recompute ``n_chars``, keeping all rows."""
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return drop_common_lines(docs).withColumn("n_chars", n_chars)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest ID.

    Rows with a null ID or no words are not grouped.
    """
    return drop_near_copies(docs)


def remove_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item. Null and empty texts count as uncontaminated."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample sources, including null, to weights that cycle through 1, 2 and 3."""
    return mix_sources(docs, assign_cyclic_weights(docs))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("line_dedup", remove_common_lines),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", remove_test_items),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the saved training mix.

    ``output_dir`` must be a new path. It defaults to a folder under ``spark.checkpoint.dir``.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("corpus", help="folder of the documents and the benchmark")
    parser.add_argument("output", help="new folder for the result of each stage")
    options = parser.parse_args()
    builder = SparkSession.builder.appName("corpus").config("spark.ui.enabled", "false")
    run(builder.getOrCreate(), options.corpus, options.output)
