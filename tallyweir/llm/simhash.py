"""Near-duplicate document detection using SimHash and pivot distance tables.

A distance table holds each fingerprint's Hamming distances to a set of reference fingerprints (pivots).
By the triangle inequality, the largest difference between two fingerprints' pivot distances is a lower
bound on their distance, so most pairs are pruned before the exact comparison.

Pivots prune pairs but cannot partition the work. For that, the bits are split into `max_distance + 1`
blocks: near duplicates match on at least one block and so share a bucket. Oversized buckets are split
again on the bits that still vary within them, which bounds group size without losing any edges.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_or,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tallyweir.llm.batches import slice_batches, to_utf8_bytes
from tallyweir.llm.components import component_roots
from tallyweir.llm.documents import KEY_TYPE, replicate_documents, document_key
from tallyweir.llm.scratch import stored
from tallyweir.operators.lookup import LookupTable, lookup_join
from tallyweir.operators.shaping import union_all
from tallyweir.session import materialize, ship_package, get_shuffle_partition_count

_HASH_SEED = 42
_TABLE_ROWS = 50_000


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for SimHash deduplication.

    `shingle_words` is the shingle size and `max_distance` is the maximum Hamming distance for a match.
    The other fields only affect the execution plan.
    """

    shingle_words: int = 3
    max_distance: int = 3
    n_pivots: int = 32
    bucket_rows: int = 4096

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.n_pivots < 1
            or not 1 <= 2**self.max_distance <= self.bucket_rows
        ):
            raise ValueError(
                "Shingles and pivots must not be empty, and a bucket must hold 2 ** max_distance rows"
            )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's signed 64-bit SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lower-cased and the text is split on ASCII whitespace. A text with fewer than
    `shingle_words` words is treated as a single shingle. Returns 0 if there are no words.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


@stored
def near_duplicate_groups(
    docs: DataFrame, simhash: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's `doc`, `fingerprint` and `leader`, the first document in its connected component.

    Documents are ordered by id (nulls last), then by text hash. Null and empty texts have fingerprint 0 and
    are matched like any other text. Long texts are not truncated, duplicate rows are preserved, and other
    columns are ignored. Empty input produces empty output.
    """
    ship_package(docs.sparkSession)

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            fingerprints = [
                fingerprint(text, simhash.shingle_words)
                for text in to_utf8_bytes(batch["text"])
            ]
            yield pa.record_batch(
                {"doc": batch["doc"], "node": pa.array(fingerprints, pa.int64())}
            )

    doc_fingerprints = materialize(
        docs.select(document_key(), "text").mapInArrow(
            compute_fingerprints, f"doc {KEY_TYPE}, node bigint"
        )
    )
    sort_key = struct(col("doc.doc_id").isNull().alias("unnamed"), "doc")
    nodes = materialize(
        doc_fingerprints.groupBy("node").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("n_rows")
        )
    )
    root_lookup = LookupTable(
        component_roots(build_fingerprint_edges(nodes.select("node"), simhash)),
        ["node"],
        stored=True,
    )
    node_roots = root_lookup.join(nodes, unique_keys=True).withColumn(
        "root", coalesce("root", "node")
    )
    components = node_roots.groupBy("root").agg(
        F.min("first")["doc"].alias("leader"), F.sum("n_rows").alias("size")
    )
    node_leaders = lookup_join(
        node_roots, components.filter(col("size") > 1).drop("size"), ["root"], "inner"
    ).select("node", "leader")
    return lookup_join(doc_fingerprints, node_leaders, ["node"]).select(
        "doc",
        col("node").alias("fingerprint"),
        coalesce("leader", "doc").alias("leader"),
    )


def drop_near_duplicates(
    docs: DataFrame, simhash: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row, with all its columns, for each group leader from `near_duplicate_groups`."""
    leaders = near_duplicate_groups(docs, simhash).filter(col("doc") == col("leader"))
    copy_counts = leaders.groupBy("doc").agg(
        F.count("*").alias("n_rows"), lit(1).alias("copies")
    )
    return replicate_documents(docs, document_key(), materialize(copy_counts))


def build_fingerprint_edges(
    nodes: DataFrame, simhash: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return (node, other) edges between the distinct fingerprints in column `node`.

    The edges give the same connected components as the full set of pairs within `max_distance`.
    """
    ship_package(nodes.sparkSession)
    pivots = np.array(
        [row.node for row in nodes.orderBy(xxhash64("node")).take(simhash.n_pivots)],
        np.int64,
    )
    n_blocks = simhash.max_distance + 1
    masks = np.array(
        [
            sum(1 << bit for bit in range(first_bit, 64, n_blocks))
            for first_bit in range(n_blocks)
        ],
        np.uint64,
    )
    initial_masks = lit(masks.view(np.int64).tolist()).cast("array<bigint>")
    pending_nodes = nodes.select(
        "node", lit(0).alias("bucket"), initial_masks.alias("blocks")
    )
    n_pending = nodes.count()
    final_buckets, n_rows = [], 0
    while n_pending or not final_buckets:
        bucketed_nodes = pending_nodes.select(
            "node", "bucket", explode("blocks").alias("block")
        )
        bucket_key = xxhash64("bucket", "block", col("node").bitwiseAND(col("block")))
        bucketed_nodes = materialize(
            bucketed_nodes.select("node", bucket_key.alias("bucket"))
        )
        varying_bits = bit_or("node").bitwiseXOR(bit_and("node"))
        bucket_stats = bucketed_nodes.groupBy("bucket").agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized_buckets = bucket_stats.filter(col("size") > simhash.bucket_rows)
        oversized_buckets = LookupTable(
            oversized_buckets.select(
                "bucket", "size", _split_bit_mask("varying", n_blocks).alias("blocks")
            ),
            ["bucket"],
        )
        final_buckets.append(oversized_buckets.join(bucketed_nodes, "left_anti"))
        n_rows += n_pending * n_blocks
        pending_nodes = oversized_buckets.join(bucketed_nodes, "inner")
        n_pending = oversized_buckets.rows.agg(F.sum("size")).first()[0]

    n_tables = max(
        math.ceil(n_rows / _TABLE_ROWS),
        nodes.sparkSession.sparkContext.defaultParallelism,
    )
    tables = union_all(final_buckets).withColumn(
        "table", pmod("bucket", lit(n_tables)).cast("int")
    )
    tables = tables.repartitionById(
        min(n_tables, get_shuffle_partition_count(nodes.sparkSession)), "table"
    ).groupBy("table")
    return tables.applyInArrow(
        lambda group: _link_by_pivots(group, pivots, simhash.max_distance),
        "node bigint, other bigint",
    )


def _split_bit_mask(mask_col: str, n_blocks: int) -> Column:
    """Distribute the set bits of `mask_col` round-robin across `n_blocks` masks."""
    set_bits = expr(
        f"filter(transform(sequence(0, 63), place -> shiftleft(1L, place)), bit -> (bit & {mask_col}) != 0)"
    )
    return transform(
        sequence(lit(0), lit(n_blocks - 1)),
        lambda block: aggregate(
            F.filter(set_bits, lambda _, i: i % n_blocks == block),
            lit(0).cast("bigint"),
            lambda acc, bit: acc.bitwiseOR(bit),
        ),
    )


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).view(np.int8)


def _link_by_pivots(
    bucketed_nodes: pa.Table, pivots: np.ndarray, max_distance: int
) -> pa.Table:
    """Return a spanning forest of the fingerprint pairs that share a bucket and are within `max_distance`."""
    nodes, node_idx = np.unique(bucketed_nodes["node"].to_numpy(), return_inverse=True)
    pivot_distances = _hamming_distance(nodes[:, None], pivots)
    # Sort by distance to the first pivot, with buckets spaced far apart, so each row's candidates follow it contiguously.
    sort_keys = (
        np.unique(bucketed_nodes["bucket"].to_numpy(), return_inverse=True)[1] * 256
        + pivot_distances[node_idx, 0]
    )
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    node_idx = node_idx[order]
    n_candidates = (
        np.searchsorted(sort_keys, sort_keys + max_distance, "right")
        - np.arange(len(sort_keys))
        - 1
    )
    roots = np.arange(len(nodes))
    active_rows = np.arange(len(sort_keys))
    for offset in count(1):
        active_rows = active_rows[n_candidates[active_rows] >= offset]
        if not len(active_rows):
            break
        left = node_idx[active_rows]
        right = node_idx[active_rows + offset]
        is_disconnected = roots[left] != roots[right]
        left = left[is_disconnected]
        right = right[is_disconnected]
        passes_pivot_filter = (
            np.abs(pivot_distances[left] - pivot_distances[right]).max(axis=1)
            <= max_distance
        )
        left = left[passes_pivot_filter]
        right = right[passes_pivot_filter]
        is_match = _hamming_distance(nodes[left], nodes[right]) <= max_distance
        roots = _union_trees(roots, left[is_match], right[is_match])
    non_root_idx = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table({"node": nodes[non_root_idx], "other": nodes[roots[non_root_idx]]})


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's union-find trees. On input and output, every node points directly to its tree's smallest node."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
