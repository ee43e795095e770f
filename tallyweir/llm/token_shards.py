"""Write a corpus as binary token shards, pre-shuffled into training order.

Documents are tokenized and concatenated into one stream, which is split into fixed-length sequences. A keyed
Feistel permutation assigns each sequence a slot in the training order, and each shard holds one range of
slots at a fixed stride. A trainer reads the shards sequentially and can resume with a single seek.

    layout.json          metadata needed to read the shards; written last as the commit marker
    shard-000000.bin     little-endian token ids, `sequence_length` per slot
    index/               Parquet, one row per slot: its location, document ids and checksum
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    make_valid_utf8,
    spark_partition_id,
    xxhash64,
)

from tallyweir.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
    to_utf8_bytes,
)
from tallyweir.llm.feistel import FeistelPermutation
from tallyweir.llm.scratch import workspace
from tallyweir.llm.tokenizer import Vocabulary, encoder_for
from tallyweir.session import materialize, ship_package, get_shuffle_partition_count
from tallyweir.sources import storage

INDEX_SCHEMA = "slot bigint, sequence bigint, shard int, byte_offset bigint, n_tokens int, doc_ids array<bigint>, crc32 bigint"
_LAYOUT_FILE = "layout.json"
# Sorted documents are assigned round-robin to this many stream segments (lanes), so duplicates do not share a sequence.
_LANES = 8
_ENCODE_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class ShardingSettings:
    """`key` seeds the training order. Shards are written in `waves` passes, each shuffling only its own tokens."""

    key: str = "epoch-0"
    sequence_length: int = 2048
    shard_sequences: int = 4096
    waves: int = 3


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read a set of token shards."""

    key: str
    sequence_length: int
    shard_sequences: int
    n_tokens: int
    dtype: str
    end_id: int
    vocabulary_sha256: str

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """The size of one slot in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def order(self) -> FeistelPermutation:
        """The permutation that maps a sequence's index in the stream to its slot."""
        return FeistelPermutation(self.n_sequences, self.key)


def shard_path(shard_dir: str, shard: int) -> str:
    return f"{shard_dir}/shard-{shard:06d}.bin"


def write_token_shards(
    docs: DataFrame,
    shard_dir: str,
    vocabulary: Vocabulary,
    settings: ShardingSettings = ShardingSettings(),
) -> DataFrame:
    """Tokenize `docs`, write the shards to `shard_dir` and return the shard index.

    Each row is one document, including duplicates. A null or empty text produces only the end token, long
    texts span multiple sequences, and the last sequence is padded with end tokens. Null ids stay null in the
    index, other columns are ignored, and empty input produces no shards. The bytes depend only on the rows
    and the settings, so an interrupted run is safe to retry. Completed output is never overwritten.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shard_dir = storage.qualify_path(spark, shard_dir)
    if storage.exists(spark, f"{shard_dir}/{_LAYOUT_FILE}"):
        raise FileExistsError(f"{shard_dir} already holds finished shards")
    index_dir = storage.make_folder(spark, f"{shard_dir}/index/{uuid.uuid4().hex}")
    with workspace(spark):
        tokens_df = materialize(_tokenize(docs, vocabulary))
        lane_offsets, n_tokens = _compute_lane_offsets(tokens_df)
        layout = ShardLayout(
            settings.key,
            settings.sequence_length,
            settings.shard_sequences,
            n_tokens,
            vocabulary.dtype,
            vocabulary.end_id,
            vocabulary.sha256,
        )
        for wave, shards in enumerate(
            np.array_split(np.arange(layout.n_shards), settings.waves)
        ):
            if len(shards):
                _write_wave(
                    tokens_df,
                    lane_offsets,
                    layout,
                    shard_dir,
                    range(shards[0], shards[-1] + 1),
                ).write.parquet(f"{index_dir}/wave-{wave}")
    metadata = {**asdict(layout), "index": index_dir.removeprefix(f"{shard_dir}/")}
    storage.write_atomically(
        spark, f"{shard_dir}/{_LAYOUT_FILE}", json.dumps(metadata, indent=2).encode()
    )
    return (
        spark.read.schema(INDEX_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(storage.escape_glob(index_dir))
    )


def read_layout(shard_dir: str) -> ShardLayout:
    """Read the layout metadata of a completed output."""
    filesystem, path = storage.resolve_arrow_path(f"{shard_dir}/{_LAYOUT_FILE}")
    with filesystem.open_input_stream(path) as stream:
        return ShardLayout(
            **{
                name: value
                for name, value in json.load(stream).items()
                if name != "index"
            }
        )


def read_sequences(shard_dir: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at `first_slot`. Does not require Spark."""
    layout = read_layout(shard_dir)
    first_shard, slot_in_shard = divmod(first_slot, layout.shard_sequences)
    for shard in range(
        first_shard, layout.n_shards if first_slot < layout.n_sequences else 0
    ):
        filesystem, path = storage.resolve_arrow_path(shard_path(shard_dir, shard))
        with filesystem.open_input_file(path) as stream:
            stream.seek(slot_in_shard * layout.stride if shard == first_shard else 0)
            while content := stream.read(layout.stride):
                yield np.frombuffer(content, layout.dtype)


def _tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document and assign it a `lane` within its partition and a token `offset` within that lane."""
    # The source partition breaks ties, so even heavily duplicated rows are split across several range partitions.
    sort_keys = [
        xxhash64("doc_id", "text").alias("draw"),
        spark_partition_id().alias("source"),
    ]
    sorted_df = docs.select(
        *sort_keys, col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )
    sorted_df = sorted_df.repartitionByRange(
        get_shuffle_partition_count(docs.sparkSession), "draw", "doc_id", "source"
    )
    sorted_df = sorted_df.sortWithinPartitions("draw", "doc_id")
    sorted_df = sorted_df.select("doc_id", "text", spark_partition_id().alias("part"))
    itemsize = np.dtype(vocabulary.dtype).itemsize

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lane_sizes, n_rows = [0] * _LANES, 0
        for batch in slice_batches(batches, size=_ENCODE_BATCH_BYTES):
            tokens = encoder_for(vocabulary).encode(to_utf8_bytes(batch["text"]))
            lanes = (n_rows + np.arange(len(tokens))) % _LANES
            sizes = (pc.binary_length(tokens).to_numpy() // itemsize).tolist()
            offsets = []
            for lane, size in zip(lanes, sizes):
                offsets.append(lane_sizes[lane])
                lane_sizes[lane] += size
            n_rows += len(tokens)
            lanes = lanes + batch["part"].to_numpy() * _LANES
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lane": lanes,
                    "offset": offsets,
                    "size": sizes,
                    "tokens": tokens,
                }
            )

    return sorted_df.mapInArrow(
        tokenize,
        "doc_id bigint, lane bigint, offset bigint, size bigint, tokens binary",
    )


def _compute_lane_offsets(tokens_df: DataFrame) -> tuple[np.ndarray, int]:
    """Return the stream offsets of each partition's lanes and the total token count. Collects one row per lane."""
    totals = (
        tokens_df.groupBy("lane")
        .agg(count("*").alias("n_rows"), F.sum("size").alias("size"))
        .toArrow()
    )
    lanes = totals["lane"].to_numpy()
    n_rows, sizes = np.zeros(
        (2, (lanes.max(initial=0) // _LANES + 1) * _LANES), np.int64
    )
    n_rows[lanes], sizes[lanes] = totals["n_rows"].to_numpy(), totals["size"].to_numpy()
    # Continue the round-robin assignment from the previous partition, so the stream is independent of partitioning.
    row_offsets = lengths_to_offsets(n_rows.reshape(-1, _LANES).sum(axis=1))[:-1]
    lane_order = np.argsort(
        ((row_offsets[:, None] + np.arange(_LANES)) % _LANES).ravel(), kind="stable"
    )
    lane_offsets = np.empty_like(sizes)
    lane_offsets[lane_order] = lengths_to_offsets(sizes[lane_order])[:-1]
    return lane_offsets, int(sizes.sum())


def _write_wave(
    tokens_df: DataFrame,
    lane_offsets: np.ndarray,
    layout: ShardLayout,
    shard_dir: str,
    shards: range,
) -> DataFrame:
    """Split documents at sequence boundaries and shuffle the chunks that belong to `shards` to their writer tasks."""
    seq_len = layout.sequence_length
    itemsize = np.dtype(layout.dtype).itemsize

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "tokens"):
            start = lane_offsets[batch["lane"].to_numpy()] + batch["offset"].to_numpy()
            end = start + batch["size"].to_numpy()
            n_chunks = (end - 1) // seq_len - start // seq_len + 1
            rows = np.repeat(np.arange(len(batch)), n_chunks)
            sequences = concat_ranges(start // seq_len, n_chunks)
            shard, slot_in_shard = np.divmod(
                layout.order.apply(sequences), layout.shard_sequences
            )
            in_wave = (shard >= shards.start) & (shard < shards.stop)
            rows, offset_in_doc = (
                rows[in_wave],
                sequences[in_wave] * seq_len - start[rows[in_wave]],
            )
            content = batch["tokens"].to_pylist()
            bounds = zip(
                rows,
                offset_in_doc.clip(0) * itemsize,
                (offset_in_doc + seq_len) * itemsize,
            )
            yield pa.record_batch(
                {
                    "shard": shard[in_wave].astype(np.int32),
                    "position": slot_in_shard[in_wave] * seq_len
                    + (-offset_in_doc).clip(0),
                    "doc_id": batch["doc_id"].take(rows),
                    "tokens": pa.array(
                        [content[row][low:high] for row, low, high in bounds],
                        pa.binary(),
                    ),
                }
            )

    chunks_df = tokens_df.mapInArrow(
        split_documents, "shard int, position bigint, doc_id bigint, tokens binary"
    )
    # Slots are contiguous, so partitioning by shard id is balanced without sampling.
    by_shard = chunks_df.repartitionById(
        min(len(shards), get_shuffle_partition_count(tokens_df.sparkSession)), "shard"
    ).groupBy("shard")
    return by_shard.applyInArrow(
        lambda chunks: _write_shard(chunks, layout, shard_dir), INDEX_SCHEMA
    )


def _write_shard(chunks: pa.Table, layout: ShardLayout, shard_dir: str) -> pa.Table:
    shard = chunks["shard"][0].as_py()
    seq_len = layout.sequence_length
    slots = np.arange(
        shard * layout.shard_sequences,
        min((shard + 1) * layout.shard_sequences, layout.n_sequences),
    )
    content = np.full(len(slots) * seq_len, layout.end_id, layout.dtype)
    positions = chunks["position"].to_numpy()
    for position, chunk in zip(positions, chunks["tokens"]):
        ids = np.frombuffer(chunk.as_buffer(), layout.dtype)
        content[position : position + len(ids)] = ids

    # Each attempt writes its own temporary file and renames it, so a task retry replaces the shard with identical bytes.
    filesystem, path = storage.resolve_arrow_path(shard_path(shard_dir, shard))
    temp_path = storage.resolve_arrow_path(f"{shard_dir}/.{uuid.uuid4().hex}")[1]
    with filesystem.open_output_stream(temp_path) as stream:
        stream.write(content.data)
    filesystem.move(temp_path, path)

    order = np.argsort(positions)
    sequences = layout.order.invert(slots)
    chunk_offsets = np.searchsorted(
        positions[order], np.arange(len(slots) + 1) * seq_len
    )
    return pa.table(
        {
            "slot": slots,
            "sequence": sequences,
            "shard": np.full(len(slots), shard, np.int32),
            "byte_offset": np.arange(len(slots)) * layout.stride,
            "n_tokens": np.minimum(
                layout.n_tokens - sequences * seq_len, seq_len
            ).astype(np.int32),
            "doc_ids": pa.ListArray.from_arrays(
                chunk_offsets, chunks["doc_id"].take(order).combine_chunks()
            ),
            "crc32": [
                zlib.crc32(sequence) for sequence in content.reshape(-1, seq_len)
            ],
        }
    )
