"""Removing lines that many documents share, such as menus, footers and notices.

Only built-in functions are used. Lines are shuffled as 128-bit hashes, never as text, and each
document is rebuilt in place from the positions that it loses.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.columns import WHITESPACE, ascii_lower
from blotter.llm.frames import (
    join_by_document_key,
    document_key,
    select_keyed_texts,
    pack_rows,
    scratch_tables,
)
from blotter.operators.joins import lookup_join


def dedup_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped`` and the ``text`` that is left.

    Lines compare without the white space at their ends and without the case of A to Z. Those of at
    least ``min_length`` characters that stand in at least ``min_documents`` documents are dropped
    from all of them. Rows equal in id and text count as one document. A null or empty text is one
    empty line, and a text that loses every line is left empty.
    """
    rebuilt = _rebuild_texts(docs, min_documents, min_length)
    return rebuilt.select("row.doc_id", "n_lines", "n_dropped", "text")


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """All rows and columns of ``docs``, with the text that ``dedup_lines`` leaves; null stays."""
    text = F.when(F.col("row.text").isNotNull(), F.col("text"))
    rebuilt = _rebuild_texts(docs, min_documents, min_length)
    return rebuilt.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _rebuild_texts(docs: DataFrame, min_documents: int, min_length: int) -> DataFrame:
    with scratch_tables(docs.sparkSession) as store:
        lines = store(_hash_lines(docs, min_length))
        common = (
            lines.groupBy("high", "low")
            .agg(F.count_distinct("key").alias("documents"))
            .where(F.col("documents") >= min_documents)
        )
        losses = (
            lookup_join(lines, common, ["high", "low"], "left_semi")
            .groupBy("key")
            .agg(F.collect_set("position").alias("dropped"))
        )
        marked = join_by_document_key(pack_rows(docs, document_key()), losses, "key")

    split = marked.select(
        "row",
        _split_lines(F.col("row.text")).alias("lines"),
        F.coalesce("dropped", F.array()).alias("dropped"),
    )
    staying = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    return split.select(
        "row",
        F.size("lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
        F.concat_ws(
            "\n", F.transform(staying, lambda place: F.get("lines", place))
        ).alias("text"),
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """``key``, ``position`` and the two halves of the hash of every line that is long enough."""
    stripped = F.btrim(F.col("line"), F.lit(WHITESPACE))
    return (
        select_keyed_texts(docs)
        .select(
            "key", F.posexplode(_split_lines(F.col("text"))).alias("position", "line")
        )
        .where(F.length(stripped) >= min_length)
        .select("key", "position", ascii_lower(stripped).alias("normal"))
        .select(
            "key",
            "position",
            F.xxhash64("normal").alias("high"),
            F.xxhash64(F.lit(1), "normal").alias("low"),
        )
    )


def _split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")
