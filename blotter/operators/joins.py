"""Skew-aware joins that broadcast based on measured size and never send a hot key to one task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from blotter.operators.hot_keys import HotKeys
from blotter.scratch import materialise_measured
from blotter.settings import BROADCAST_BYTES, get_setting

# Per-row and per-field overhead in a broadcast hash table, excluding variable-length data.
_ROW_BYTES, _FIELD_BYTES = 48, 16

# Below this ratio, shuffling both sides is faster than prefiltering one with a broadcast.
_MIN_ROWS_SAVED_PER_HASH = 5

_FIXED_WIDTH_TYPES = (
    BooleanType,
    NumericType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class BroadcastJoin:
    """An equi-join whose right side has a measured size small enough to broadcast."""

    def join(
        self, left: DataFrame, right: DataFrame, keys: list[str], how: str
    ) -> DataFrame:
        """Broadcast the right side to avoid shuffling the left."""
        return left.join(F.broadcast(right), keys, how)


@dataclass(frozen=True)
class ShuffleJoin:
    """An equi-join of two large inputs. Each left key must match at most one right row."""

    hot: HotKeys

    def join(
        self, left: DataFrame, right: DataFrame, keys: list[str], how: str
    ) -> DataFrame:
        """Use a broadcast join for hot keys and a sort-merge join for the rest."""
        # The hint keeps Spark from broadcasting a side that only looks small when compressed.
        if not self.hot:
            return left.join(right.hint("merge"), keys, how)
        hot_left, other_left = self.hot.split(left)
        hot_right, other_right = self.hot.split(right)
        hot_joined = _join_hot_keys(hot_left, hot_right, keys, how)
        return other_left.join(other_right.hint("merge"), keys, how).unionByName(
            hot_joined
        )


JoinStrategy = BroadcastJoin | ShuffleJoin


def choose_join_strategy(keys_df: DataFrame, right_bytes: int) -> JoinStrategy:
    """Broadcast if ``right_bytes`` fits; otherwise shuffle, handling hot keys in ``keys_df``."""
    if right_bytes <= get_setting(keys_df.sparkSession, BROADCAST_BYTES):
        return BroadcastJoin()
    return ShuffleJoin(HotKeys.find(keys_df, keys_df.columns))


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` of any size that has at most one row per key.

    The lookup is materialised and measured in one pass. ``how`` is ``inner``, ``left``,
    ``left_semi`` or ``left_anti``, and the join keys must have the same types on both sides.
    """
    lookup, metrics = materialise_measured(lookup, size=total_bytes(lookup))
    return choose_join_strategy(rows.select(*keys), metrics["size"]).join(
        rows, lookup, list(keys), how
    )


def anti_join(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the source rows whose key is null or absent from ``target``.

    Both sides may have duplicate keys. Only the target's key columns are read, and they are not
    shuffled if the source keys are small enough to broadcast.
    """
    target_keys = target.select(*keys)
    source_keys = source.select(*keys)
    strategy = choose_join_strategy(
        target_keys.union(source_keys),
        source_keys.agg(total_bytes(source_keys)).first()[0],
    )
    matched_keys = strategy.join(
        target_keys, source_keys, list(keys), "left_semi"
    ).distinct()
    return strategy.join(source, matched_keys, list(keys), "left_anti").select(
        *source.columns
    )


def prefilter_by_keys(
    rows: DataFrame, row_count: int, keys_df: DataFrame, key_count: int
) -> DataFrame:
    """Prefilter ``rows`` before a shuffle, always keeping those that match ``keys_df``.

    If ``keys_df`` is small, a broadcast semi-join on its hashes drops almost all unmatched rows.
    Otherwise ``rows`` is returned unchanged, since filtering would cost more than it saves.
    """
    if not is_worth_broadcasting(rows.sparkSession, key_count, against=row_count):
        return rows
    key_hash = F.xxhash64(*keys_df.columns)
    hashes = F.broadcast(keys_df.select(key_hash.alias("_wanted")))
    return rows.join(hashes, key_hash == F.col("_wanted"), "left_semi")


def is_worth_broadcasting(spark: SparkSession, hash_count: int, against: float) -> bool:
    """Return whether the hashes fit the broadcast limit and are far fewer than ``against`` rows."""
    return (
        fits_broadcast_limit(spark, hash_count)
        and hash_count * _MIN_ROWS_SAVED_PER_HASH <= against
    )


def fits_broadcast_limit(spark: SparkSession, hash_count: float) -> bool:
    """Return whether a table of ``hash_count`` key hashes is within the broadcast limit."""
    return hash_count * (_ROW_BYTES + _FIELD_BYTES) <= get_setting(
        spark, BROADCAST_BYTES
    )


def total_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression that estimates the uncompressed size of ``rows``."""
    variable_cols = [
        field.name
        for field in rows.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    text = F.concat_ws("", *(rows[name].cast("string") for name in variable_cols))
    overhead = _ROW_BYTES + _FIELD_BYTES * len(rows.columns)
    return F.zeroifnull(F.sum(F.octet_length(text) + overhead))


def _join_hot_keys(
    left: DataFrame, right: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Broadcast-join a bounded number of hot keys. Each broadcast holds one row per key."""
    broadcast_right = F.broadcast(right.dropDuplicates(keys))
    if how != "full":
        return left.join(broadcast_right, keys, how)
    # Spark cannot broadcast a full outer join, so find the unmatched right rows separately.
    right_only = right.join(
        F.broadcast(left.select(*keys).distinct()), keys, "left_anti"
    )
    return left.join(broadcast_right, keys, "left").unionByName(
        right_only, allowMissingColumns=True
    )
