"""A keyed merge with SQL ``MERGE`` semantics, which Spark does not support for Parquet.

Rows match on equal keys; null keys never match. Every target row with a matched key is updated, and
every unmatched source row is inserted, including duplicates. Multiple source rows matching one
target key raise an error, because the update would be ambiguous.
"""

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.operators.hot_keys import HotKeys
from blotter.operators.joins import (
    BroadcastJoin,
    JoinStrategy,
    ShuffleJoin,
    is_worth_broadcasting,
    lookup_join,
)
from blotter.operators.partitions import repartition_for_write, null_safe_isin
from blotter.scratch import materialise_measured

# Metadata columns on merged rows: the merge action and, for updated rows, the previous values.
ACTION = "_action"
BEFORE = "_before"
KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"

Expression = Column | str


@dataclass(frozen=True)
class MergeRules:
    """The join keys and clauses of a merge. Expressions are columns or SQL strings.

    Except in ``keys``, expressions refer to the target row as ``tgt`` and the source row as ``src``.

    Attributes:
        keys: Join key expressions, evaluated on both sides. All must be equal for a match.
        update: Assignments for a matched row. Omitted columns keep their value.
        insert: Assignments for an unmatched source row. Omitted columns are null. If empty,
            unmatched source rows are ignored.
        skip: Conditions that leave a matched row unchanged, evaluated in order and keyed by the
            name to report as the row's action.
    """

    keys: Sequence[Expression]
    update: Mapping[str, Expression]
    insert: Mapping[str, Expression] = field(default_factory=dict)
    skip: Mapping[str, Expression] = field(default_factory=dict)


@dataclass(frozen=True)
class MergeResult:
    """The merged ``rows``, which replace the listed ``partitions`` of the target."""

    rows: DataFrame
    partitions: Collection[Any]


class MergeConflict(Exception):
    """Raised when multiple source rows match the same target key.

    ``conflicts`` lists each such ``key`` with its ``stored_rows`` and ``batch_rows`` counts.
    """

    def __init__(self, conflicts: DataFrame, keys: int):
        super().__init__(
            f"{keys} stored keys are each matched by several delivered rows"
        )
        self.conflicts = conflicts


def build_source_assignments(
    columns: Sequence[str], **overrides: Expression
) -> dict[str, Expression]:
    """Build assignments that copy ``columns`` from the source row, with ``overrides`` applied."""
    return {name: f"src.`{name}`" for name in columns} | overrides


def upsert(target: DataFrame, source: DataFrame, rules: MergeRules) -> DataFrame:
    """Return all rows of ``target`` after merging ``source`` into it."""
    return merge(target, source, rules).rows.drop(ACTION, BEFORE)


def merge(
    target: DataFrame,
    source: DataFrame,
    rules: MergeRules,
    partition_by: str | None = None,
    target_row_count: float = math.inf,
) -> MergeResult:
    """Merge ``source`` into ``target``, or raise ``MergeConflict``.

    A first pass over 8-byte key hashes detects conflicts and finds the ``partition_by`` values that
    contain a match. Full rows are then joined for those partitions only, and the result covers just
    those partitions and the inserted rows, repartitioned for writing. Without ``partition_by`` it
    covers the whole target. If the source is small, both in absolute terms and relative to
    ``target_row_count``, its hashes are broadcast and unmatched target rows are never shuffled.

    ``source`` is read several times, so persist it if it is expensive to compute.
    """
    if unknown_columns := {*rules.update, *rules.insert} - {*target.columns}:
        raise ValueError(f"The target has no columns named {sorted(unknown_columns)}")
    join_key = _build_join_key(target, rules.keys)
    packed_target = _pack_rows(target, join_key, "tgt")
    packed_source = _pack_rows(source, join_key, "src")
    source_row_count = source.count()
    max_rows = target_row_count + source_row_count
    source_is_small = is_worth_broadcasting(
        source.sparkSession, source_row_count, against=target_row_count
    )
    join_strategy = (
        BroadcastJoin()
        if source_is_small
        else _plan_shuffle_join(packed_target, packed_source, max_rows)
    )

    partition_col = (
        F.col("tgt")[partition_by] if partition_by else F.lit(None).cast("string")
    )
    matches_by_partition = _max_matches_per_partition(
        packed_target, packed_source, partition_col, join_strategy
    )
    if any(count > 1 for count in matches_by_partition.values()):
        _raise_on_conflicts(packed_target, packed_source)
    if partition_by:
        packed_target = packed_target.where(
            null_safe_isin(partition_col, matches_by_partition)
        )

    def merge_candidates(candidates: DataFrame, shuffle_join: ShuffleJoin) -> DataFrame:
        join_type = "full" if rules.insert else "left"
        joined = shuffle_join.join(
            candidates, packed_source, ["hash", "key"], join_type
        )
        return repartition_for_write(
            _apply_merge_actions(joined, target.schema.toNullable(), rules),
            partition_by,
            max_rows,
        )

    if source_is_small:
        candidates, unmatched = _split_matched_unmatched(packed_target, packed_source)
        merged_candidates = merge_candidates(
            candidates, _plan_shuffle_join(candidates, packed_source, max_rows)
        )
        merged = merged_candidates.unionByName(unmatched, allowMissingColumns=True)
    else:
        merged = merge_candidates(packed_target, join_strategy)
    return MergeResult(merged, list(matches_by_partition) if partition_by else [None])


def _build_join_key(target: DataFrame, keys: Sequence[Expression]) -> Column:
    """Combine ``keys`` into one join key of the target's type, null if any part is null."""
    key_columns = [_to_column(key) for key in keys]
    join_key = key_columns[0]
    if len(key_columns) > 1:
        join_key = F.when(
            F.least(*(column.isNotNull() for column in key_columns)),
            F.struct(*key_columns),
        )
    return join_key.cast(target.select(join_key).schema.toNullable()[0].dataType)


def _pack_rows(df: DataFrame, join_key: Column, alias: str) -> DataFrame:
    """Project to ``key``, its ``hash`` and the full row as a struct named ``alias``."""
    key_hash = F.when(join_key.isNotNull(), F.xxhash64(join_key))
    return df.select(
        key_hash.alias("hash"), join_key.alias("key"), F.struct("*").alias(alias)
    )


def _plan_shuffle_join(
    target: DataFrame, source: DataFrame, max_rows: float
) -> ShuffleJoin:
    hashes = target.select("hash").union(source.select("hash"))
    return ShuffleJoin(HotKeys.find(hashes, ["hash"], max_rows))


def _max_matches_per_partition(
    target: DataFrame,
    source: DataFrame,
    partition_col: Column,
    join_strategy: JoinStrategy,
) -> dict[Any, int]:
    """Map each partition with a match to its maximum source row count per matched hash."""
    target_hashes = target.select("hash", partition_col.alias("partition"))
    matches = join_strategy.join(
        target_hashes, source.groupBy("hash").count(), ["hash"], "inner"
    )
    return dict(matches.groupBy("partition").max("count").collect())


def _split_matched_unmatched(
    target: DataFrame, source: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return target rows matching a broadcast source hash, and the rest unpacked as ``KEPT``."""
    source_hashes = F.broadcast(source.select("hash").where("hash IS NOT NULL"))
    unmatched = target.join(source_hashes, "hash", "left_anti").select(
        "tgt.*", F.lit(KEPT).alias(ACTION)
    )
    return target.join(source_hashes, "hash", "left_semi"), unmatched


def _raise_on_conflicts(target: DataFrame, source: DataFrame) -> None:
    """Raise ``MergeConflict`` unless the suspected duplicate keys are only hash collisions."""
    source_counts = source.groupBy("key").agg(F.count("key").alias("batch_rows"))
    conflicting_rows = lookup_join(
        target.select("key"), source_counts.where("batch_rows > 1"), ["key"]
    )
    conflicts, metrics = materialise_measured(
        conflicting_rows.groupBy("key").agg(
            F.count("*").alias("stored_rows"), F.max("batch_rows").alias("batch_rows")
        ),
        keys=F.count("*"),
    )
    if metrics["keys"]:
        raise MergeConflict(conflicts, metrics["keys"])


def _apply_merge_actions(
    joined: DataFrame, schema: StructType, rules: MergeRules
) -> DataFrame:
    """Apply each row's merge action. Avoids ``coalesce`` so source nulls can overwrite values."""
    action = F.when(F.isnull("src"), KEPT).when(F.isnull("tgt"), INSERTED)
    for name, condition in rules.skip.items():
        action = action.when(_to_column(condition), name)

    def build_row(assignments: Mapping[str, Expression]) -> Column:
        fields = (
            _to_column(assignments.get(name, f"tgt.`{name}`"))
            for name in schema.fieldNames()
        )
        return F.struct(*fields).cast(schema)

    is_updated = F.col(ACTION) == UPDATED
    is_inserted = F.col(ACTION) == INSERTED
    old_row = F.col("tgt")
    new_row = F.when(is_updated, build_row(rules.update)).when(
        is_inserted, build_row(rules.insert)
    )
    return (
        joined.withColumn(ACTION, action.otherwise(UPDATED))
        .withColumns(
            {"row": new_row.otherwise(old_row), BEFORE: F.when(is_updated, old_row)}
        )
        .select("row.*", ACTION, BEFORE)
    )


def _to_column(expression: Expression) -> Column:
    return F.expr(expression) if isinstance(expression, str) else expression
