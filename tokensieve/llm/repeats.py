"""Exact substring deduplication: remove all repeated passages in a corpus by suffix sorting with prefix-free parsing.

A *window* is a substring of ``min_bytes`` bytes. The suffix array of the corpus is built in independent partitions:

1. A window's *anchor* is its minimum rolling hash (minimizer), so equal windows have equal anchors. Consecutive windows
   with the same anchor form a *stretch*.
2. Anchors are counted first, without their text. An anchor that occurs once has no duplicate windows, so its text is
   excluded from later stages.
3. The remaining stretches are grouped by anchor, which gives each task highly repetitive text. Prefix-free parsing
   sorts its windows so that duplicates are adjacent.
4. Stretches with a skewed anchor are deduplicated and re-anchored on hashes of longer substrings, up to the whole
   window.

Hashes only determine partitioning; bytes are compared before anything is removed. Only the *unique* windows are joined
back to the documents, so a passage that appears in a third of all documents never takes part in that join.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    first,
    flatten,
    inline,
    least,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from tokensieve.llm import arrays
from tokensieve.llm.measures import let
from tokensieve.llm.prefix_free import PrefixFreeParse
from tokensieve.llm.rows import split_skewed_groups, row_struct, text_or_empty
from tokensieve.llm.workers import prepare_workers
from tokensieve.session import setting
from tokensieve.sources.scratch import materialize

MIN_BYTES = 400
GROUP_BYTES = 1 << 20
MAX_STRETCH_WINDOWS = 2048
MAX_PASSAGE_WINDOWS = 1 << 18
CHUNK_BYTES = 1 << 17

_RANGES = "array<struct<start: int, stop: int>>"
_NO_END = 2**31 - 1


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Add ``spans``, the maximal byte ranges ``(start, stop)`` of repeated passages, and ``kept``, the remaining bytes.

    A byte of the UTF-8 text is removed if it lies in a ``min_bytes`` window that also occurs elsewhere, including in
    the same document. Every occurrence is removed, so duplicate rows lose all their text, while null texts and texts
    shorter than ``min_bytes`` are kept intact. ``kept`` is binary because a span may end inside a multi-byte character.
    ``group_bytes`` limits how much text is sorted at once and does not affect the result.
    """
    prepare_workers(docs.sparkSession)
    key = struct("doc_id", xxhash64(text_or_empty()).alias("text_hash"))
    keyed_docs = docs.select(key.alias("key"), row_struct())
    content = coalesce("row.text", lit("")).cast("binary")
    texts = keyed_docs.select("key", content.alias("content")).where(
        length("content") >= min_bytes
    )

    candidate_counts = _anchor_choices(min_bytes)
    # Each stage is materialized, so its shuffle files can be deleted without waiting for garbage collection.
    with setting(
        docs.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        True,
    ):
        all_passages = _unresolved_passages(
            texts.withColumn("unique", lit(None)), min_bytes
        )
        unique_by_anchor = materialize(
            _collect_unique_ranges(
                _single_use_stretches(all_passages, min_bytes, candidate_counts[0])
            )
        )
        unresolved = _unresolved_passages(
            texts.join(unique_by_anchor, "key", "left"), min_bytes
        )
        unique_by_sort = _unique_by_suffix_order(
            _bounded_groups(unresolved, min_bytes, candidate_counts, group_bytes),
            min_bytes,
        )
        unique = materialize(
            _collect_unique_ranges(
                unique_by_anchor.select("key.*", inline("unique")).unionByName(
                    unique_by_sort
                )
            )
        )

    duplicate_ranges = transform(
        _unresolved_windows(content, min_bytes),
        lambda run: _range(run["start"], run["stop"] + (min_bytes - 1)),
    )
    segmented = keyed_docs.join(unique, "key", "left").select(
        "row", _gaps(duplicate_ranges, length(content)).alias("pieces")
    )
    kept_segments = let(
        content,
        lambda text: transform(
            "pieces", lambda span: _slice_content(text, span).cast("string")
        ),
    )
    row = col("row").withField("spans", _gaps(col("pieces"), length(content)))
    return segmented.select(
        row.withField("kept", concat_ws("", kept_segments).cast("binary")).alias("row")
    ).select("row.*")


def _anchor_choices(min_bytes: int) -> list[int]:
    """Return the number of candidate anchors per window at each level. Fewer candidates mean longer hashed strings."""
    candidate_counts = [max(3 * min_bytes // 4, 1)]
    while candidate_counts[-1] > 1:
        candidate_counts.append(max(candidate_counts[-1] // 8, 1))
    return candidate_counts


def _single_use_stretches(
    passages: DataFrame, min_bytes: int, num_candidates: int
) -> DataFrame:
    exploded = passages.withColumn(
        "found", explode(_stretches(min_bytes, num_candidates, with_content=False))
    )
    use_count = F.sum(col("found.periodic").cast("int") + 1).alias("uses")
    keys = (first(name).alias(name) for name in ("doc_id", "text_hash"))
    bounds = (
        first(col("start") + col("found")[name]).alias(name)
        for name in ("start", "stop")
    )
    return (
        exploded.groupBy("found.anchor")
        .agg(use_count, *keys, *bounds)
        .where("uses = 1")
    )


def _unresolved_passages(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return the text of windows not yet known to be ``unique``, split into passages of bounded length."""

    def split_run(text: Column, run: Column) -> Column:
        def slice_passage(start: Column) -> Column:
            num_windows = least(run["stop"] - start, lit(MAX_PASSAGE_WINDOWS))
            return struct(
                start, substring(text, start + 1, num_windows + (min_bytes - 1))
            )

        return transform(
            sequence(run["start"], run["stop"] - 1, lit(MAX_PASSAGE_WINDOWS)),
            slice_passage,
        )

    runs = let(
        col("content"),
        lambda text: transform(
            _unresolved_windows(text, min_bytes), partial(split_run, text)
        ),
    )
    copies = lit(1).cast("long").alias("copies")
    return texts.select(
        "key.*", copies, inline(flatten(runs)).alias("start", "content")
    )


def _bounded_groups(
    passages: DataFrame, min_bytes: int, candidate_counts: list[int], group_bytes: int
) -> DataFrame:
    """Group stretches into ``members`` arrays so that equal windows end up in the same row."""
    bounded_dfs = []
    for level, num_candidates in enumerate(candidate_counts):
        exploded = passages.withColumn(
            "found", explode(_stretches(min_bytes, num_candidates, with_content=True))
        )
        start = (col("start") + col("found.start")).alias("start")
        stretches = materialize(
            exploded.select(
                "found.anchor", "found.content", "copies", "doc_id", "text_hash", start
            )
        )
        if num_candidates == 1:
            bounded = _deduplicate_stretches(stretches)
            skewed = None
        else:
            bounded, skewed = split_skewed_groups(
                stretches, ["anchor"], length("content"), group_bytes
            )
        bounded_dfs.append(bounded.withColumn("level", lit(level)))
        if skewed is None:
            break
        passages = _deduplicate_stretches(skewed)

    members = collect_list(
        struct("content", "copies", "doc_id", "text_hash", "start")
    ).alias("members")
    groups = (
        reduce(DataFrame.unionByName, bounded_dfs)
        .repartition("anchor")
        .groupBy("anchor", "level")
    )
    return groups.agg(members).select("members")


def _deduplicate_stretches(stretches: DataFrame) -> DataFrame:
    """Merge identical stretches and sum their ``copies``. The retained position only matters for a single copy."""
    position_cols = (
        first(name).alias(name) for name in ("doc_id", "text_hash", "start")
    )
    return stretches.groupBy("anchor", "content").agg(
        F.sum("copies").alias("copies"), *position_cols
    )


def _unique_by_suffix_order(groups: DataFrame, min_bytes: int) -> DataFrame:
    def sort_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"]
            _, offsets = arrays.unpack_strings(members.flatten().field("content"))
            for chunk_slice in arrays.chunk_slices(
                offsets[arrays.list_offsets(members)], CHUNK_BYTES
            ):
                yield _unique_windows(members[chunk_slice].flatten(), min_bytes)

    id_type = (
        groups.schema["members"].dataType.elementType["doc_id"].dataType.simpleString()
    )
    return groups.mapInArrow(
        sort_groups, f"doc_id {id_type}, text_hash long, start int, stop int"
    )


def _unique_windows(stretches: pa.StructArray, min_bytes: int) -> pa.RecordBatch:
    """Return the runs of windows that occur exactly once among the stretches, as offsets into their documents."""
    content, offsets = arrays.unpack_strings(stretches.field("content"))
    window_counts = np.diff(offsets) - (min_bytes - 1)
    positions = arrays.concat_ranges(offsets[:-1], window_counts)
    is_duplicate = PrefixFreeParse(content, offsets, min_bytes).repeated(positions)
    unique = positions[
        ~is_duplicate
        & np.repeat(stretches.field("copies").to_numpy() == 1, window_counts)
    ]

    stretch_idx = np.searchsorted(offsets, unique, "right") - 1
    runs = arrays.run_offsets(
        arrays.changes(unique - np.arange(len(unique))) | arrays.changes(stretch_idx)
    )
    stretch_idx = stretch_idx[runs[:-1]]
    start = (
        unique[runs[:-1]]
        - offsets[stretch_idx]
        + stretches.field("start").to_numpy()[stretch_idx]
    )
    keys = {
        name: stretches.field(name).take(stretch_idx)
        for name in ("doc_id", "text_hash")
    }
    return pa.record_batch(
        keys
        | {
            "start": start.astype(np.int32),
            "stop": (start + np.diff(runs)).astype(np.int32),
        }
    )


def _stretches(min_bytes: int, num_candidates: int, with_content: bool) -> Column:
    fields = (
        "anchor: long, start: int, stop: int, periodic: boolean"
        + ", content: binary" * with_content
    )

    @arrow_udf(f"array<struct<{fields}>>")
    def extract_stretches(texts: pa.Array) -> pa.Array:
        chunks = (
            texts[chunk_slice]
            for chunk_slice in arrays.chunk_slices(
                arrays.unpack_strings(texts)[1], CHUNK_BYTES
            )
        )
        return pa.concat_arrays(
            [
                find_stretches(chunk, min_bytes, num_candidates, with_content)
                for chunk in chunks
            ]
        )

    return extract_stretches("content")


def find_stretches(
    texts: pa.Array, min_bytes: int, num_candidates: int, with_content: bool
) -> pa.ListArray:
    """Return, for each text, the runs ``[start, stop)`` of windows that share an ``anchor``.

    A stretch is ``periodic`` if its anchor moves from one occurrence of the hash to another. Only a periodic stretch
    can contain two equal windows.
    """
    content, offsets = arrays.unpack_strings(texts)
    hashes = min_hashes = (
        arrays.RollingHash(content)
        .windows(min_bytes - num_candidates + 1)
        .view(np.int64)
    )
    while (width := len(hashes) - len(min_hashes) + 1) < num_candidates and len(
        min_hashes
    ):
        step = min(width, num_candidates - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])

    is_new_anchor = arrays.changes(min_hashes)
    window_ends = np.maximum(offsets[1:] - (min_bytes - 1), offsets[:-1])
    bounds = np.unique(
        np.concatenate([np.flatnonzero(is_new_anchor), offsets, window_ends])
    )
    num_splits = -(-np.diff(bounds) // MAX_STRETCH_WINDOWS)
    starts = (
        np.repeat(bounds[:-1], num_splits)
        + arrays.concat_ranges(np.zeros_like(num_splits), num_splits)
        * MAX_STRETCH_WINDOWS
    )
    stops = np.append(starts, len(content))[1:]
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    within_text = starts < window_ends[text_idx]
    starts = starts[within_text]
    stops = stops[within_text]
    text_idx = text_idx[within_text]

    anchor_shifts = np.flatnonzero(
        (hashes[: len(min_hashes)] == min_hashes)[:-1] & ~is_new_anchor[1:]
    )
    fields = {
        "anchor": min_hashes[starts],
        "start": (starts - offsets[text_idx]).astype(np.int32),
        "stop": (stops - offsets[text_idx]).astype(np.int32),
        "periodic": np.searchsorted(anchor_shifts, starts)
        < np.searchsorted(anchor_shifts, stops - 1),
    }
    if with_content:
        byte_ranges = zip(
            starts.tolist(), (stops + (min_bytes - 1)).tolist(), strict=True
        )
        fields["content"] = pa.array(
            [content.data[start:end] for start, end in byte_ranges], pa.binary()
        )
    return arrays.pack_lists(
        arrays.pack_records(**fields),
        np.searchsorted(text_idx, np.arange(len(offsets))),
    )


def _collect_unique_ranges(windows: DataFrame) -> DataFrame:
    """Aggregate the ``unique`` windows of each document ``key`` into sorted, merged ranges."""
    ranges = sort_array(collect_list(struct("start", "stop")))
    merged = _gaps(_gaps(ranges, lit(_NO_END)), lit(_NO_END))
    return windows.groupBy(struct("doc_id", "text_hash").alias("key")).agg(
        merged.alias("unique")
    )


def _unresolved_windows(content: Column, min_bytes: int) -> Column:
    return _gaps(
        coalesce("unique", array().cast(_RANGES)), length(content) - (min_bytes - 1)
    )


def _gaps(ranges: Column, end: Column) -> Column:
    """Return the complement of ``ranges`` within ``[0, end)``. Starts and stops must both be ascending."""

    def build_gaps(sorted_ranges: Column) -> Column:
        return zip_with(
            array_prepend(sorted_ranges["stop"], 0),
            concat(sorted_ranges["start"], array(end)),
            _range,
        )

    return F.filter(let(ranges, build_gaps), lambda gap: gap["start"] < gap["stop"])


def _range(start: Column, stop: Column) -> Column:
    return struct(start.alias("start"), stop.alias("stop"))


def _slice_content(content: Column, span: Column) -> Column:
    return substring(content, span["start"] + 1, span["stop"] - span["start"])
