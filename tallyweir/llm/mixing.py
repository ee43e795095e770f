"""Resample a corpus so that each source contributes a target number of words.

Entropy balancing (Hainmueller, 2012) finds the document sampling rates closest to 1 in relative entropy that
meet all word targets. Its dual has one multiplier per source, and a document of `size` words gets the rate
`min(max_copies, exp(multiplier * size))`. This changes as few documents as possible, so long ones change most.
Each Newton step computes the dual's gradient and Hessian in one aggregation and collects only one row per source.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    count,
    exp,
    floor,
    least,
    lit,
    split,
    struct,
    when,
    xxhash64,
)

from tallyweir.llm.documents import replicate_documents, document_key
from tallyweir.llm.scratch import stored
from tallyweir.operators.lookup import lookup_join
from tallyweir.operators.numbering import with_index
from tallyweir.session import materialize, ship_package

_WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]"
_TOLERANCE = 1e-6
_MAX_STEPS = 100
# Low enough for the sampling rate to underflow to exactly 0.
_ZERO_SHARE_MULTIPLIER = -1000.0


@dataclass(frozen=True)
class MixtureSettings:
    """Configuration for the target data mixture.

    `weights` maps each source to its weight (0 if missing), or is a function that takes all sources, sorted by
    code point with null last, and returns their weights. The target word count is `share` times that of the
    corpus. Each document is sampled at most `max_copies` times, and any resulting shortfall in a source is
    redistributed to the others. Sampling rates are exponentially tilted by `size ** length_tilt`; with 0, all
    documents in a source have the same rate.
    """

    weights: (
        Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]
    )
    share: float = 1.0
    max_copies: int = 3
    length_tilt: float = 1.0
    seed: int = 0

    def targets(self, sources: Sequence[str | None], sizes: np.ndarray) -> np.ndarray:
        """Return the target word count for each source."""
        raw_weights = (
            self.weights(sources)
            if callable(self.weights)
            else [self.weights.get(name, 0) for name in sources]
        )
        weights = np.array(raw_weights, float)
        limits = float(self.max_copies) * sizes
        if (weights < 0).any() or self.share < 0:
            raise ValueError("Weights and share must not be negative")
        targets = np.zeros(len(sizes))
        uncapped = weights > 0
        while uncapped.any():
            targets[uncapped] = (
                (self.share * sizes.sum() - targets[~uncapped].sum())
                * weights[uncapped]
                / weights[uncapped].sum()
            )
            over_limit = targets > limits
            if not over_limit.any():
                break
            targets[over_limit], uncapped = limits[over_limit], uncapped & ~over_limit
        return targets


@stored
def plan_mix(docs: DataFrame, mixture: MixtureSettings) -> DataFrame:
    """Return the sampling plan per row: doc, size, its source's source_size and target, rate and `copies`.

    `copies` is the rate rounded down or up to an integer. Null or empty text has size 0 and rate 1, or rate 0 if
    its source has no target. Long text is not truncated. A null source is treated as a regular source. Duplicate
    rows count separately, and ties are broken by a seeded hash, so results are deterministic under any
    partitioning. Other columns are ignored, and empty input gives empty output.
    """
    ship_package(docs.sparkSession)
    word_count = F.size(
        array_remove(split(coalesce("text", lit("")), _WHITESPACE_PATTERN), "")
    ).cast("bigint")
    doc_sizes = materialize(
        docs.select(document_key("source"), word_count.alias("size"))
    )
    cell = struct(col("doc.source").cast("string").alias("source"), "size").alias(
        "cell"
    )
    hashed = doc_sizes.select(
        "doc", cell, xxhash64(lit(mixture.seed), "doc").alias("draw")
    )
    ranked = with_index(hashed, ["cell", "draw"])
    # Documents with the same source and size share a rate, so the remaining steps work on aggregated counts.
    cells = ranked.groupBy("cell.source", "cell.size").agg(
        count("*").alias("n"), F.min("index").alias("first")
    )
    cells = materialize(cells)
    rates = _join_sources(cells, _solve_dual(cells, mixture)).withColumn(
        "rate", _rate(mixture)
    )
    rounded = rates.groupBy("source").applyInArrow(
        _round_source_rates, rates.withColumn("raised", col("first")).schema
    )
    rounded = rounded.withColumn("cell", struct("source", "size")).drop(
        "source", "size", "n", "multiplier"
    )
    copies = floor("rate") + (col("index") - col("first") < col("raised")).cast("int")
    return lookup_join(ranked, rounded, ["cell"]).select(
        "doc", "cell.size", "source_size", "target", "rate", copies.alias("copies")
    )


def mix_sources(docs: DataFrame, mixture: MixtureSettings) -> DataFrame:
    """Replicate each row as many times as `plan_mix` specifies, preserving all columns."""
    quotas = (
        plan_mix(docs, mixture)
        .groupBy("doc")
        .agg(count("*").alias("n_rows"), F.sum("copies").alias("copies"))
    )
    return replicate_documents(docs, document_key("source"), materialize(quotas))


def _length_weight(mixture: MixtureSettings) -> Column:
    return F.pow("size", mixture.length_tilt)


def _rate(mixture: MixtureSettings) -> Column:
    rate = least(
        exp(col("multiplier") * _length_weight(mixture)), lit(float(mixture.max_copies))
    )
    return when(col("target") > 0, rate).otherwise(0.0)


def _join_sources(cells: DataFrame, sources: pa.Table) -> DataFrame:
    """Join the per-source parameters to `cells` with a null-safe join.

    Spark knows the exact size of a local table and broadcasts it only if it is below the broadcast threshold.
    """
    sources_df = cells.sparkSession.createDataFrame(sources)
    return cells.join(sources_df, col("source").eqNullSafe(col("name"))).drop("name")


def _solve_dual(cells: DataFrame, mixture: MixtureSettings) -> pa.Table:
    """Solve the dual problem and return each source's name, source_size, target and multiplier.

    Each document belongs to one source, so the Hessian is diagonal. The rate cap makes the gradient non-smooth,
    so a Newton step that would leave a multiplier's known bounds falls back to their geometric mean.
    """
    word_count = col("n") * col("size")
    totals = (
        cells.groupBy("source")
        .agg(
            F.sum(word_count),
            F.sum(word_count * _length_weight(mixture)),
            F.max(_length_weight(mixture)),
        )
        .collect()
    )
    totals.sort(key=lambda row: (row.source is None, row.source))
    names = [row.source for row in totals]
    sizes = np.array([row[1] for row in totals], np.int64)
    moments, max_weights = (
        np.array([max(row[column], 1) for row in totals], float) for column in (2, 3)
    )
    targets = mixture.targets(names, sizes)
    columns = {
        "name": pa.array(names, pa.string()),
        "source_size": sizes,
        "target": targets,
    }

    unconverged = (targets > 0) & (targets < mixture.max_copies * sizes)
    log_ratio = np.log(np.where(unconverged, targets / sizes.clip(1), 1))
    low = np.minimum(log_ratio, log_ratio / max_weights)
    high = np.maximum(log_ratio, log_ratio / max_weights)
    boundary_multipliers = np.where(
        targets > 0, math.log(mixture.max_copies) + 1, _ZERO_SHARE_MULTIPLIER
    )
    multipliers = np.where(
        unconverged, log_ratio * sizes / moments, boundary_multipliers
    )
    for _ in range(_MAX_STEPS):
        sources = pa.table({**columns, "multiplier": multipliers})
        if not unconverged.any():
            return sources
        sampled_words = word_count * _rate(mixture)
        derivative = when(
            _rate(mixture) < mixture.max_copies, sampled_words * _length_weight(mixture)
        ).otherwise(0.0)
        sums = (
            _join_sources(cells, sources)
            .groupBy("source")
            .agg(F.sum(sampled_words), F.sum(derivative))
            .collect()
        )
        sums_by_source = {row.source: row[1:] for row in sums}
        # Round to float32 to drop the low-order bits of each sum, which depend on partitioning.
        sampled_totals, hessian = (
            np.array([sums_by_source[name] for name in names], np.float32)
            .astype(float)
            .T
        )
        gradient = sampled_totals - targets
        unconverged &= np.abs(gradient) > _TOLERANCE * targets
        low = np.where(gradient < 0, multipliers, low)
        high = np.where(gradient > 0, multipliers, high)
        newton = multipliers - gradient / hessian.clip(1e-30)
        updated = np.where(
            (low < newton) & (newton < high),
            newton,
            np.sign(log_ratio) * np.sqrt(np.abs(low * high)),
        )
        multipliers = np.where(unconverged, updated, multipliers)
    raise ArithmeticError(
        f"The rates did not reach their targets in {_MAX_STEPS} Newton steps"
    )


def _round_source_rates(cells: pa.Table) -> pa.Table:
    """Add `raised`, the number of documents of each size whose rate is rounded up.

    Sizes are processed in descending order, and each compensates for the accumulated rounding error in the word
    count. The task holds one row per distinct document length, not per document.
    """
    cells = cells.sort_by([("size", "descending")])
    round_up_counts, residual_words = [], 0.0
    for size, n, rate in zip(
        *(cells[name].to_pylist() for name in ("size", "n", "rate"))
    ):
        expected_count = n * (rate % 1)
        adjusted_count = (
            expected_count + residual_words / size
            if size and expected_count
            else expected_count
        )
        round_up_counts.append(min(max(round(adjusted_count), 0), n))
        residual_words += (expected_count - round_up_counts[-1]) * size
    return cells.append_column("raised", pa.array(round_up_counts, pa.int64()))
