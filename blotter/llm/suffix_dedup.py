"""Exact substring deduplication of a corpus using a distributed sparse suffix array.

A window is any ``min_bytes`` consecutive bytes of a document.

1. A window's *anchor* is its minimiser: the position whose 16-byte prefix has the lowest hash. It
   depends only on content, so identical windows have their anchors at the same offset. Adjacent
   windows usually share an anchor and are shuffled together as the *segment* around that suffix.
2. Sampled splitters range-partition the anchors' suffixes into buckets of bounded size. Ties are
   broken by position, so even a passage shared by a third of the corpus causes no skew.
3. Each bucket is sorted by multikey quicksort, and matches are extended in both directions.
4. A window can have a duplicate in another bucket only if, from its anchor on, it matches the first
   or last suffix of its own bucket. Such windows differ only left of the anchor, so a much smaller
   reverse pass compares them across bucket boundaries. Windows that still touch a boundary are
   resegmented with denser anchors until the remainder fits in one bucket.

Hashes are used only to select anchors. Matching compares the raw bytes, so the result is exact.
"""

import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.llm.batches import as_bytes, slices
from blotter.llm.frames import (
    Materialiser,
    join_by_document_key,
    select_keyed_texts,
    scratch_tables,
)
from blotter.llm.hashing import GOLDEN_RATIO_64, counts_to_offsets, sliding_uint64_view
from blotter.llm.suffix_sort import Strings, iter_match_candidates, multikey_quicksort
from blotter.settings import overridden, get_shuffle_partitions

_PREFIX_BYTES = 16

# Each segmentation round shrinks the range of allowed anchor offsets by this factor.
_CLOSER = 6

_WINDOWS_PER_CHUNK = 1 << 15

# Spark collects sample suffixes for every task, about 10 kB at this rate. The task count is thus
# capped at the larger of _MOST_TASKS and the session's shuffle partitions. Beyond the cap, each
# task processes several buckets sequentially.
_SAMPLING_CONF = {"spark.sql.execution.rangeExchange.sampleSizePerPartition": "8"}
_MOST_TASKS = 4000

# A segment's ``data`` begins at byte ``start`` of its document. The bytes from there to ``stop``
# are known duplicates. Each pass emits duplicate spans (null ``data``) and segments for the next
# pass (null ``stop``). Offsets into a reversed document are negative.
_SEGMENT_SCHEMA = "start long, stop long, anchor int, data binary"


def dedup_passages(
    docs: DataFrame, min_bytes: int = 400, bucket_rows: int = 30_000
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as UTF-8 offsets from ``start``
    up to ``stop``, and the remaining bytes as ``kept``. A span boundary may split a character. All
    occurrences are removed, including overlapping ones and those within one document. Matches never
    cross document boundaries, and repeated rows count as duplicates of each other. ``bucket_rows``
    is the target number of suffixes that a task sorts at once.
    """
    if min_bytes < _PREFIX_BYTES or bucket_rows < 8:
        raise ValueError(
            f"min_bytes must be at least {_PREFIX_BYTES}, and bucket_rows at least 8"
        )
    data = F.coalesce("text", F.lit("")).cast("binary")
    texts = select_keyed_texts(docs).select("key", data.alias("data"))
    with scratch_tables(docs.sparkSession) as materialise, overridden(
        docs.sparkSession, _SAMPLING_CONF
    ):
        spans = _find_repeated_spans(texts, min_bytes, bucket_rows, materialise)
        with_spans = join_by_document_key(texts, _merge_spans(spans), "key")
    return with_spans.withColumn("spans", F.coalesce("spans", F.array())).select(
        "key.doc_id",
        F.length("data").cast("long").alias("n_bytes"),
        "spans",
        _remove_spans(F.col("data"), F.col("spans")).alias("kept"),
    )


def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, bucket_rows: int, materialise: Materialiser
) -> DataFrame:
    """Return possibly overlapping spans whose union covers exactly the duplicate windows."""
    schema = StructType([texts.schema["key"], *StructType.fromDDL(_SEGMENT_SCHEMA)])
    pending = texts.withColumn("start", F.lit(0)).where(F.length("data") >= min_bytes)
    reach = min_bytes - _PREFIX_BYTES + 1
    span_dfs = []
    for is_reverse_pass in itertools.cycle((False, True)):
        if is_reverse_pass:
            segments = pending.withColumn("stop", F.col("start"))
            n_segments = pending.count()
        else:
            split_fn = partial(_split_into_segments, min_bytes=min_bytes, reach=reach)
            segments = pending.mapInArrow(split_fn, schema)
            n_segments = _count_segments(pending, split_fn)
            reach = max(1, reach // _CLOSER)
        results = materialise(
            _partition_and_search(segments, n_segments, min_bytes, bucket_rows)
        )
        bounds = (
            (-F.col("stop"), -F.col("start")) if is_reverse_pass else ("start", "stop")
        )
        span_dfs.append(results.where(F.isnotnull("stop")).select("key", *bounds))
        if n_segments <= bucket_rows:
            return reduce(lambda acc, df: acc.union(df), span_dfs)
        pending = results.where(F.isnull("stop"))


def _count_segments(pending: DataFrame, split_fn: Callable) -> int:
    """Count segments exactly, since repetitive text has far more anchors than its size suggests."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch([[sum(map(len, split_fn(batches)))]], names=["segments"])

    return (
        pending.mapInArrow(count_partition, "segments long")
        .agg(F.sum("segments"))
        .first()[0]
        or 0
    )


def _partition_and_search(
    segments: DataFrame, n_segments: int, min_bytes: int, bucket_rows: int
) -> DataFrame:
    """Range-partition segments by suffix on Spark's sampled bounds and search each bucket."""
    n_buckets = math.ceil(n_segments / bucket_rows)
    suffix = F.substr("data", F.col("anchor") + 1)
    n_partitions = min(
        n_buckets, max(_MOST_TASKS, get_shuffle_partitions(segments.sparkSession))
    )
    if n_buckets <= 1:
        partitioned = segments.repartition(1)
    else:
        partitioned = segments.repartitionByRange(n_partitions, suffix, "key", "start")
    if is_multi_bucket := n_partitions < n_buckets:
        partitioned = partitioned.sortWithinPartitions(suffix)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in _buckets(batches, bucket_rows if is_multi_bucket else math.inf):
            yield from _search_bucket(bucket, min_bytes)

    return partitioned.mapInArrow(search_partition, segments.schema)


def _buckets(
    batches: Iterator[pa.RecordBatch], target_rows: float
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], min_bytes: int, reach: int
) -> Iterator[pa.RecordBatch]:
    """Split data into segments, collapsing the consecutive duplicates that periodic text yields."""
    for chunk in (chunk for batch in batches for chunk in slices(batch, "data")):
        texts = as_bytes(chunk["data"])
        offsets = chunk["start"].to_pylist()
        rows = []
        starts = []
        stops = []
        anchors = []
        segments = []
        for row, first, last, anchor in _anchored_windows(texts, min_bytes, reach):
            data = texts[row][first : last + min_bytes]
            if first and data == segments[-1]:
                stops[-1] = offsets[row] + last + min_bytes
                continue
            rows.append(row)
            starts.append(offsets[row] + first)
            stops.append(starts[-1])
            anchors.append(anchor - first)
            segments.append(data)
        yield _build_segment_batch(
            chunk["key"].take(rows), starts, stops, anchors, segments
        )


def _anchored_windows(
    texts: list[bytes], min_bytes: int, reach: int
) -> Iterator[tuple]:
    """Yield (text index, first window, last window, anchor) for each run that shares an anchor."""
    joined = b"".join(texts)
    bounds = counts_to_offsets([len(text) for text in texts])
    n_windows = len(joined) - min_bytes + 1
    for base in range(0, n_windows, _WINDOWS_PER_CHUNK):
        count = min(_WINDOWS_PER_CHUNK, n_windows - base)
        anchors = (
            base
            + _find_minimisers(joined[base : base + count + min_bytes - 1], reach)[
                :count
            ]
        )
        is_run_start = np.append(True, anchors[1:] != anchors[:-1])
        is_run_start[bounds[(bounds >= base) & (bounds < base + count)] - base] = True
        run_starts = base + np.flatnonzero(is_run_start)
        rows = np.searchsorted(bounds, run_starts, "right") - 1
        run_ends = np.minimum(
            np.append(run_starts[1:], base + count) - 1, bounds[rows + 1] - min_bytes
        )
        offsets = (
            np.stack([run_starts, run_ends, anchors[run_starts - base]]) - bounds[rows]
        )
        yield from zip(
            rows[run_starts <= run_ends].tolist(),
            *offsets[:, run_starts <= run_ends].tolist(),
        )


def _find_minimisers(data: bytes, reach: int) -> np.ndarray:
    """Find the leftmost offset with the lowest prefix hash in each range of ``reach`` offsets."""
    word_hashes = sliding_uint64_view(data) * GOLDEN_RATIO_64
    ranks = (
        ((word_hashes[:-8] ^ (word_hashes[:-8] >> 29)) + word_hashes[8:])
        * GOLDEN_RATIO_64
        >> 32
        << 32
    )
    ranks |= np.arange(len(ranks), dtype=np.uint64)
    width = 1
    while width < reach:
        step = min(width, reach - width)
        ranks = np.minimum(ranks[:-step], ranks[step:])
        width += step
    return ranks.view(np.int64) & 0xFFFFFFFF


def _search_bucket(bucket: pa.Table, min_bytes: int) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's duplicate spans, then reversed segments that may match in other buckets."""
    keys = bucket["key"].combine_chunks()
    segments = bucket["data"].to_numpy()
    starts, stops, anchors = (
        bucket[name].to_numpy() for name in ("start", "stop", "anchor")
    )
    suffixes = Strings.of(
        [data[anchor:] for data, anchor in zip(segments, anchors.tolist())]
    )
    order = multikey_quicksort(suffixes)

    left, right = _longest_matches(segments, anchors, suffixes, order, min_bytes)
    for begin, end in (
        (starts, stops),
        (starts + anchors - left, starts + anchors + right),
    ):
        rows = np.flatnonzero(begin < end)
        nulls = [None] * len(rows)
        yield _build_segment_batch(
            keys.take(rows), begin[rows], end[rows], nulls, nulls
        )

    all_rows = np.arange(len(order))
    lcp_with_first, lcp_with_last = (
        suffixes.common_prefix(all_rows, np.full_like(all_rows, boundary))
        for boundary in order[[0, -1]]
    )
    ends = anchors + np.maximum(lcp_with_first, lcp_with_last)
    # Identical segments were already emitted as duplicates above, so keep one representative.
    boundary_segments = {
        segments[row][: ends[row]]: row for row in np.flatnonzero(ends >= min_bytes)
    }
    rows = np.fromiter(boundary_segments.values(), np.int64)
    reversed_starts = -(starts + ends)[rows]
    reversed_anchors = (ends - anchors - _PREFIX_BYTES)[rows]
    reversed_data = [data[::-1] for data in boundary_segments]
    yield _build_segment_batch(
        keys.take(rows),
        reversed_starts,
        [None] * len(rows),
        reversed_anchors,
        reversed_data,
    )


def _longest_matches(
    segments: np.ndarray,
    anchors: np.ndarray,
    suffixes: Strings,
    order: np.ndarray,
    min_bytes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return how far matches of at least ``min_bytes`` extend left and right of each anchor."""
    lcp = np.append(0, suffixes.common_prefix(order[:-1], order[1:]))
    has_prefix_match = np.maximum(lcp, np.append(lcp[1:], 0)) >= _PREFIX_BYTES
    rows = order[has_prefix_match]
    reversed_prefixes = Strings.of(
        [segments[row][: anchors[row]][::-1] for row in rows.tolist()]
    )
    left_ranks = np.argsort(multikey_quicksort(reversed_prefixes))
    left, right = np.zeros((2, len(order)), np.int64)
    for first, second in iter_match_candidates(
        lcp[has_prefix_match], left_ranks, _PREFIX_BYTES
    ):
        left_lengths = reversed_prefixes.common_prefix(first, second)
        right_lengths = suffixes.common_prefix(rows[first], rows[second])
        is_match = left_lengths + right_lengths >= min_bytes
        for matched in (rows[first[is_match]], rows[second[is_match]]):
            np.maximum.at(left, matched, left_lengths[is_match])
            np.maximum.at(right, matched, right_lengths[is_match])
    return left, right


def _build_segment_batch(keys: pa.Array, *columns: Sequence) -> pa.RecordBatch:
    arrays = map(pa.array, columns, (pa.int64(), pa.int64(), pa.int32(), pa.binary()))
    return pa.record_batch(
        [keys, *arrays], names=["key", "start", "stop", "anchor", "data"]
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``spans`` array per document."""
    doc_window = Window.partitionBy("key").orderBy("start")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", F.col("start") > prev_max_stop)
        .withColumn("run", F.count_if("opens").over(doc_window))
        .groupBy("key", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "span"
            )
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the spans as strings, which Spark joins without decoding."""
    pieces = F.zip_with(
        F.array_prepend(spans["stop"], F.lit(0).cast("long")),
        F.array_append(spans["start"], F.length(data).cast("long")),
        lambda start, stop: F.substring(data, start + 1, stop - start).cast("string"),
    )
    return F.concat_ws("", pieces).cast("binary")
