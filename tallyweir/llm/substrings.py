"""Exact substring deduplication: remove long word sequences that occur earlier in the corpus.

Each shard builds an FM-index and queries it for matching statistics. Querying every shard with every
document would be quadratic, so the corpus is sharded by content:

1. A window's *anchor* (minimizer) is its n-gram of `anchor_words` words with the smallest hash. Consecutive
   windows with the same anchor form a *passage*. Identical windows have identical anchors, so sharding
   passages by anchor co-locates them, and passages with a unique anchor can be skipped.
2. Each shard indexes its distinct passages in corpus order, queries the index with all its passages,
   and emits the intervals that match earlier text for at least a full window.
3. Frequent anchors are salted into *pieces* across several shards. The first occurrence of a window in
   each piece is checked again in another round, this time sharded by the window's full text.

Hashes are only used for partitioning. Matching compares the words themselves, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tallyweir.llm.batches import (
    WordSpans,
    lengths_to_offsets,
    concat_ranges,
    splitmix64_finalize,
    slice_batches,
    to_utf8_bytes,
)
from tallyweir.llm.documents import document_key
from tallyweir.llm.fm_index import FMIndex
from tallyweir.llm.scratch import stored
from tallyweir.operators.lookup import LookupTable
from tallyweir.operators.shaping import union_all
from tallyweir.operators.skew import compute_salt_counts, salted_join
from tallyweir.session import materialize, ship_package, get_shuffle_partition_count

_DOC_KEY_COLUMNS = ["doc_id", "text_hash"]
_ORIGIN_SCHEMA = "doc_id bigint, text_hash bigint, start int"


@dataclass(frozen=True)
class SubstringDedupSettings:
    """Settings for substring deduplication.

    `window` is the minimum duplicate length in words. The other fields affect the execution plan, not the result.
    """

    window: int = 20
    anchor_words: int = 8
    shard_passages: int = 32_768
    piece_passages: int = 8_192

    def __post_init__(self):
        if not 1 <= self.anchor_words <= self.window or self.piece_passages < 2:
            raise ValueError(
                "An anchor must fit in a window, and a piece must hold at least two passages"
            )


def remove_duplicate_substrings(
    docs: DataFrame, search: SubstringDedupSettings = SubstringDedupSettings()
) -> DataFrame:
    """Remove the `repeated_spans` and their trailing whitespace from each text, leaving the rest unchanged.

    Returns doc_id, text, n_words, n_removed and spans for each input row. A null text stays null and has
    no words. Long texts are not truncated and other columns are ignored. Empty input produces empty output.
    """
    span_lookup = LookupTable(repeated_spans(docs, search), ["doc"], stored=True)
    docs_with_spans = span_lookup.join(docs.select(document_key(), "text"))
    docs_with_spans = docs_with_spans.select(
        "doc.doc_id", "text", coalesce("spans", array()).alias("spans")
    )
    schema = "doc_id bigint, text string, n_words bigint, n_removed bigint, spans array<struct<start: int, end: int>>"
    return docs_with_spans.mapInArrow(_cut_spans, schema)


@stored
def repeated_spans(
    docs: DataFrame, search: SubstringDedupSettings = SubstringDedupSettings()
) -> DataFrame:
    """Return `doc` and the `spans` (word offsets, end exclusive) covered by windows that also occur earlier.

    Occurrences are ordered by document id (nulls last), then text hash, then position in the document.
    Rows with the same id and text are treated as one document.
    """
    ship_package(docs.sparkSession)
    passages = _find_candidate_passages(
        docs.select(document_key(), "text").select("doc.*", "text"), search
    )
    intervals = []
    while (n_passages := passages.count()) or not intervals:
        round_results = materialize(_search_shards(passages, n_passages, search))
        intervals.append(
            round_results.filter(col("end").isNotNull()).select(
                *_DOC_KEY_COLUMNS, "start", "end"
            )
        )
        passages = round_results.filter(col("end").isNull()).withColumn(
            "route", xxhash64("words")
        )
    return _merge_intervals(union_all(intervals))


@stored
def _find_candidate_passages(
    texts: DataFrame, search: SubstringDedupSettings
) -> DataFrame:
    """Return the passages, with their `words`, that may contain a duplicate or its first occurrence."""
    # Sort by position so the overlapping text of adjacent passages compresses well.
    sorted_passages = sort_array(
        collect_set(struct("start", "n_windows", "route", "pieces"))
    ).alias("passages")
    doc_key = struct(*_DOC_KEY_COLUMNS).alias("doc")
    # Repartition first: a document's passages are spread across all tasks, so map-side aggregation would not help.
    passages_by_doc = (
        _with_shared_anchors(texts, search)
        .select(doc_key, "*")
        .repartition("doc")
        .groupBy("doc")
        .agg(sorted_passages)
    )
    docs_with_passages = (
        texts.select(doc_key, "text")
        .dropDuplicates(["doc"])
        .join(passages_by_doc.hint("merge"), "doc")
    )
    return docs_with_passages.select("doc.*", "text", "passages").mapInArrow(
        lambda batches: _cut_passages(batches, search),
        f"{_ORIGIN_SCHEMA}, route bigint, pieces bigint, words binary",
    )


@stored
def _with_shared_anchors(texts: DataFrame, search: SubstringDedupSettings) -> DataFrame:
    """Return the positions of passages whose anchor hash (`route`) is not unique, with its salt count (`pieces`)."""
    schema = f"{_ORIGIN_SCHEMA}, n_windows int, route bigint"
    passages = materialize(
        texts.mapInArrow(lambda batches: _find_passages(batches, search), schema)
    )
    anchor_counts = passages.groupBy("route").count().filter(col("count") > 1)
    shared_anchors = materialize(
        anchor_counts.select(
            "route", ceil(col("count") / search.piece_passages).alias("pieces")
        )
    )
    return salted_join(
        passages,
        shared_anchors.hint("merge"),
        ["route"],
        compute_salt_counts(passages, ["route"]),
        "inner",
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_passages(
    batches: Iterator[pa.RecordBatch], search: SubstringDedupSettings
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = WordSpans(to_utf8_bytes(batch["text"]))
        window_starts = concat_ranges(
            words.first[:-1], (np.diff(words.first) - search.window + 1).clip(0)
        )
        if not len(window_starts):
            continue
        word_hashes = words.hashes()
        ngram_hashes = np.zeros(len(word_hashes) - search.anchor_words + 1, np.uint64)
        for offset in range(search.anchor_words):
            ngram_hashes = (
                ngram_hashes * np.uint64(1_000_003)
                + word_hashes[offset : offset + len(ngram_hashes)]
            )
        ngram_hashes = splitmix64_finalize(ngram_hashes)
        # Pack the position into the low 32 bits so the minimum identifies the leftmost n-gram with the smallest hash.
        packed_hashes = ngram_hashes << np.uint64(32) | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        anchor_positions = _sliding_minimum(
            packed_hashes, search.window - search.anchor_words + 1
        )[window_starts].astype(np.uint32)
        first_window_idx = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
        row_idx = (
            np.searchsorted(words.first, window_starts[first_window_idx], "right") - 1
        )
        yield pa.record_batch(
            {
                **{name: batch[name].take(row_idx) for name in _DOC_KEY_COLUMNS},
                "start": (
                    window_starts[first_window_idx] - words.first[row_idx]
                ).astype(np.int32),
                "n_windows": np.diff(
                    first_window_idx, append=len(window_starts)
                ).astype(np.int32),
                "route": ngram_hashes[anchor_positions[first_window_idx]].view(
                    np.int64
                ),
            }
        )


def _cut_passages(
    batches: Iterator[pa.RecordBatch], search: SubstringDedupSettings
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words, passages = (
            WordSpans(to_utf8_bytes(batch["text"])),
            batch["passages"].flatten(),
        )
        row_idx = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch["passages"]).to_numpy()
        )
        first_word_idx = words.first[row_idx] + passages.field("start").to_numpy()
        last_word_idx = (
            first_word_idx + passages.field("n_windows").to_numpy() + search.window - 2
        )
        byte_ranges = zip(
            words.starts[first_word_idx].tolist(), words.ends[last_word_idx].tolist()
        )
        yield pa.record_batch(
            {
                **{name: batch[name].take(row_idx) for name in _DOC_KEY_COLUMNS},
                **{name: passages.field(name) for name in ("start", "route", "pieces")},
                "words": pa.array(
                    [words.data[start:end] for start, end in byte_ranges], pa.binary()
                ),
            }
        )


def _search_shards(
    passages: DataFrame, n_passages: int, search: SubstringDedupSettings
) -> DataFrame:
    """Run one search round. Rows with a non-null `end` are duplicate intervals; the rest are windows for the next round."""
    n_partitions = get_shuffle_partition_count(passages.sparkSession)
    n_shards = max(
        math.ceil(n_passages / search.shard_passages),
        min(n_partitions, n_passages // search.piece_passages),
        1,
    )
    salt = pmod(xxhash64(*_DOC_KEY_COLUMNS, "start"), col("pieces"))
    shard_id = pmod(xxhash64("route", salt), lit(n_shards)).cast("int")
    sharded_passages = passages.select(
        *_DOC_KEY_COLUMNS, "start", "pieces", "words", shard_id.alias("shard")
    )
    shards = sharded_passages.repartitionById(
        min(n_partitions, n_shards), "shard"
    ).groupBy("shard")
    return shards.applyInArrow(
        lambda shard: _search_shard(shard, search),
        f"{_ORIGIN_SCHEMA}, end int, pieces bigint, words binary",
    )


def _search_shard(passages: pa.Table, search: SubstringDedupSettings) -> pa.Table:
    passages = passages.sort_by(
        [(name, "ascending") for name in (*_DOC_KEY_COLUMNS, "start")]
    )
    encoded_passages = passages["words"].combine_chunks().dictionary_encode()
    passage_ids = encoded_passages.indices.to_numpy()
    word_lists = pc.ascii_split_whitespace(
        encoded_passages.dictionary.view(pa.string())
    )
    symbols = word_lists.values.dictionary_encode().indices.to_numpy()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)

    # A first occurrence can match only passages indexed before it. Later copies can also match it, and share one query.
    is_duplicate = np.diff(np.maximum.accumulate(passage_ids), prepend=-1) == 0
    query_keys, query_idx = np.unique(
        2 * passage_ids + is_duplicate, return_inverse=True
    )
    query_lengths = np.diff(offsets)[query_keys // 2]
    query_symbols = symbols[concat_ranges(offsets[query_keys // 2], query_lengths)]
    query_offsets = lengths_to_offsets(query_lengths)
    match_lengths = FMIndex(symbols, offsets).matching_statistics(
        query_symbols, query_offsets, (query_keys + 1) // 2, search.window
    )

    n_windows = query_lengths[query_idx] - search.window + 1
    row_idx = np.repeat(np.arange(len(passage_ids)), n_windows)
    window_offsets = concat_ranges(np.zeros_like(n_windows), n_windows)
    is_repeated = (
        match_lengths[
            query_offsets[query_idx[row_idx]] + window_offsets + search.window - 1
        ]
        > 0
    )
    window_starts = (passages["start"].to_numpy()[row_idx] + window_offsets).astype(
        np.int32
    )
    is_continuation = is_repeated & np.roll(is_repeated, 1) & (window_offsets > 0)
    is_interval_start = is_repeated & ~is_continuation
    is_interval_end = is_repeated & ~np.roll(is_continuation, -1)
    doc_keys = passages.select(_DOC_KEY_COLUMNS)
    intervals = doc_keys.take(row_idx[is_interval_start]).append_column(
        "start", [window_starts[is_interval_start]]
    )
    intervals = intervals.append_column(
        "end", [window_starts[is_interval_end] + search.window]
    )

    salt_counts = passages["pieces"].to_numpy()[row_idx]
    pending_idx = np.flatnonzero(~is_repeated & (salt_counts > 1))
    window_lengths = np.full(len(pending_idx), search.window)
    words = word_lists.values.take(
        concat_ranges(
            offsets[passage_ids[row_idx[pending_idx]]] + window_offsets[pending_idx],
            window_lengths,
        )
    )
    window_texts = pc.binary_join(
        pa.ListArray.from_arrays(lengths_to_offsets(window_lengths), words), " "
    )
    pending_windows = doc_keys.take(row_idx[pending_idx]).append_column(
        "start", [window_starts[pending_idx]]
    )
    # Each salt bucket emits at most one copy of a window, so the next round needs far fewer buckets.
    pending_windows = pending_windows.append_column(
        "pieces", [-(-salt_counts[pending_idx] // search.piece_passages)]
    )
    pending_windows = pending_windows.append_column(
        "words", window_texts.cast(pa.binary())
    )
    return pa.concat_tables([intervals, pending_windows], promote_options="default")


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy(*_DOC_KEY_COLUMNS).orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flags = intervals.withColumn(
        "opens", col("start") > coalesce(prev_max_end, lit(-1))
    )
    with_span_ids = with_start_flags.withColumn(
        "span", count_if("opens").over(window_spec)
    )
    spans = with_span_ids.groupBy(*_DOC_KEY_COLUMNS, "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    spans_by_doc = spans.groupBy(*_DOC_KEY_COLUMNS).agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )
    return spans_by_doc.select(struct(*_DOC_KEY_COLUMNS).alias("doc"), "spans")


def _cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        texts = to_utf8_bytes(batch["text"])
        words = WordSpans(texts)
        n_removed = np.zeros(len(texts), np.int64)
        text_offsets = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        for row_idx, spans in enumerate(batch["spans"].to_pylist()):
            if spans:
                text = texts[row_idx]
                word_starts = np.append(
                    words.starts[words.first[row_idx] : words.first[row_idx + 1]]
                    - text_offsets[row_idx],
                    len(text),
                )
                boundaries = [
                    0,
                    *(
                        word_starts[span[field]]
                        for span in spans
                        for field in ("start", "end")
                    ),
                    len(text),
                ]
                texts[row_idx] = b"".join(
                    text[start:end]
                    for start, end in zip(boundaries[0::2], boundaries[1::2])
                )
                n_removed[row_idx] = sum(span["end"] - span["start"] for span in spans)
        null_mask = batch["text"].is_null().to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pa.array(texts, pa.binary(), mask=null_mask).view(pa.string()),
                "n_words": np.diff(words.first),
                "n_removed": n_removed,
                "spans": batch["spans"],
            }
        )
