"""Detect PII with regex patterns and a trained character-level tagger.

The tagger is trained on labelled spans; an unlabelled corpus is labelled by the patterns. Training data is
augmented with format variants, so the tagger detects values the patterns miss, such as `name [at] host [dot] org`.
Inference covers the full text with overlapping windows, whose predictions are then reconciled per document.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, struct
from xxhash import xxh64_intdigest

from tallyweir.llm.batches import lengths_to_offsets, concat_ranges, slice_batches
from tallyweir.llm.lstm_crf import LstmCrf, LstmSettings, encode
from tallyweir.llm.pii_patterns import (
    PII_KINDS,
    Span,
    generate_non_pii_number,
    is_plausible,
    find_pattern_spans,
    generate_format_variant,
)
from tallyweir.session import ship_package

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
_ARROW_EXCERPT_TYPE = pa.struct(
    {
        "topic": pa.int32(),
        "slot": pa.int64(),
        "draw": pa.int64(),
        "text": pa.string(),
        "spans": _ARROW_SPANS_TYPE,
    }
)
_PII_CANDIDATE_PATTERN = re.compile(r"[0-9@][^\s]*")
_TRAINING_WIDTH = 72
_DECODE_BATCH_SIZE = 4608
_TAGGING_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class TaggerSettings:
    """Training and inference settings for the PII tagger.

    The tagger processes `window` characters at a time, and consecutive windows share `overlap` characters.
    Training uses at most `max_examples` excerpts per stratum: one stratum for each of `kinds`, one for
    unlabelled numbers and one for plain text.
    """

    kinds: tuple[str, ...] = PII_KINDS
    network: LstmSettings = LstmSettings()
    max_examples: int = 1000
    window: int = 512
    overlap: int = 64

    def __post_init__(self):
        if not 0 < self.overlap < self.window:
            raise ValueError("Windows must overlap, by less than their length")


def find_pii(
    docs: DataFrame,
    tagger: LstmCrf | None = None,
    settings: TaggerSettings = TaggerSettings(),
) -> DataFrame:
    """Return doc_id, `matched` (pattern spans) and `tagged` (spans found only by the tagger) for each row.

    A span is (kind, start, end) in code points, end exclusive. If `tagger` is omitted, one is trained on `docs`.
    Null and empty texts have no spans, and long texts are not truncated. Rows are processed independently, so
    null ids and duplicate rows pass through. Other columns are ignored, and empty input gives empty output.
    """
    ship_package(docs.sparkSession)
    tagger = tagger or train_tagger(docs, settings=settings)

    def detect_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, size=_TAGGING_BATCH_BYTES):
            texts = batch["text"].fill_null("").to_pylist()
            matched, predictions = [
                find_pattern_spans(text) for text in texts
            ], _decode_windows(texts, tagger, settings)
            tagged = [
                reconcile(text, predictions[row], matched[row])
                for row, text in enumerate(texts)
            ]
            spans = {
                "matched": pa.array(matched, _ARROW_SPANS_TYPE),
                "tagged": pa.array(tagged, _ARROW_SPANS_TYPE),
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **spans})

    texts = docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        detect_spans, f"doc_id bigint, matched {_SPANS_TYPE}, tagged {_SPANS_TYPE}"
    )


def train_tagger(
    docs: DataFrame,
    label_col: str | None = None,
    settings: TaggerSettings = TaggerSettings(),
) -> LstmCrf:
    """Fit a tagger on a bounded sample of excerpts from all of `docs`.

    `label_col` names the column holding each text's spans, where null means no spans. If it is omitted, the
    patterns provide the labels.
    """
    ship_package(docs.sparkSession)
    span_cols = [col(label_col).alias("spans")] if label_col else []
    texts = docs.select(make_valid_utf8("text").alias("text"), *span_cols).filter(
        col("text") != ""
    )
    schema = f"topic int, slot bigint, draw bigint, text string, spans {_SPANS_TYPE}"
    excerpts = texts.mapInArrow(
        lambda batches: _sample_excerpts(batches, settings), schema
    )
    sample = (
        excerpts.groupBy("topic", "slot")
        .agg(F.min(struct("draw", "text", "spans")))
        .collect()
    )
    strata = defaultdict(list)
    for stratum, _, excerpt in sorted(sample):
        strata[stratum].append((excerpt.text, [Span(*span) for span in excerpt.spans]))
    tagger = LstmCrf(len(settings.kinds), settings.network)
    has_spans = any(stratum >= 0 for stratum in strata)
    return (
        tagger.fit(_iter_training_batches(list(strata.values()), settings))
        if has_spans
        else tagger
    )


def _sample_excerpts(
    batches: Iterator[pa.RecordBatch], settings: TaggerSettings
) -> Iterator[pa.RecordBatch]:
    """Hash excerpts into `max_examples` buckets per stratum (`topic`), keeping the lowest-hash excerpt in each."""
    samples = {}
    for batch in slice_batches(batches):
        for row in batch.to_pylist():
            text = row["text"]
            spans = (
                [Span(**span) for span in row["spans"] or () if span]
                if "spans" in row
                else find_pattern_spans(text)
            )
            for stratum, *excerpt in _extract_excerpts(text, spans, settings.kinds):
                priority, bucket = divmod(
                    xxh64_intdigest(repr(excerpt).encode()) >> 1, settings.max_examples
                )
                candidate = (stratum, bucket, priority, *excerpt)
                samples[stratum, bucket] = min(
                    samples.get((stratum, bucket), candidate), candidate
                )
    yield pa.RecordBatch.from_struct_array(
        pa.array(samples.values(), _ARROW_EXCERPT_TYPE)
    )


def _extract_excerpts(
    text: str, labels: Sequence[Span], kinds: Sequence[str]
) -> Iterator[tuple[int, str, list[tuple]]]:
    """Yield (stratum, text, spans) excerpts around each span, each unlabelled number and the text's midpoint.

    The stratum is the kind's index for a span, -1 for an unlabelled number and -2 for the midpoint. Labels that
    are incomplete, out of bounds or overlap an earlier label are ignored.
    """
    spans = []
    for span in sorted(
        (span for span in labels if None not in span),
        key=lambda span: (span.start, -span.end),
    ):
        if span.kind in kinds and (
            spans[-1].end if spans else 0
        ) <= span.start < span.end <= len(text):
            spans.append(span)
    ends = [span.end for span in spans]
    centres = [(kinds.index(span.kind), (span.start + span.end) // 2) for span in spans]
    centres += [
        (-1, match.start()) for match in _PII_CANDIDATE_PATTERN.finditer(text)
    ] + [(-2, len(text) // 2)]
    for stratum, centre in centres:
        low, high = max(centre - _TRAINING_WIDTH, 0), centre + _TRAINING_WIDTH
        first_idx = bisect_right(ends, low)
        overlapping = [
            span
            for span in spans[first_idx : first_idx + 2 * _TRAINING_WIDTH]
            if span.start < high
        ]
        if stratum >= 0 or not overlapping:
            relative_spans = [
                (kind, max(start - low, 0), min(end, high) - low)
                for kind, start, end in overlapping
            ]
            yield stratum, text[low:high], relative_spans


def _iter_training_batches(
    strata: Sequence[Sequence], settings: TaggerSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (codes, tags) indefinitely, sampling all strata with equal probability."""
    rng = Random(settings.network.seed)
    while True:
        excerpts = [
            rng.choice(rng.choice(strata))
            for _ in range(settings.network.batch_windows)
        ]
        texts, tags = zip(
            *(_augment_excerpt(*excerpt, settings.kinds, rng) for excerpt in excerpts)
        )
        yield encode("".join(texts)).reshape(len(texts), -1).T, np.array(tags).T


def _augment_excerpt(
    excerpt: str, spans: Sequence[Span], kinds: Sequence[str], rng: Random
) -> tuple[str, list[int]]:
    """Return a random crop of an excerpt and its tags, possibly with reformatted values or an added non-PII number."""
    text, tags, cursor = "", [], 0
    for kind, start, end in spans:
        value = (
            generate_format_variant(kind, excerpt[start:end], rng)
            if rng.random() < 0.7
            else excerpt[start:end]
        )
        begin_tag = 2 * kinds.index(kind) + 1
        text += excerpt[cursor:start] + value
        tags += (
            [0] * (start - cursor) + [begin_tag] + [begin_tag + 1] * (len(value) - 1)
        )
        cursor = end
    trailing_words = excerpt[cursor:].split(" ")
    if rng.random() < 0.4:
        trailing_words.insert(
            rng.randint(1, len(trailing_words)), generate_non_pii_number(rng)
        )
    text = (text + " ".join(trailing_words)).ljust(_TRAINING_WIDTH)
    tags += [0] * (len(text) - len(tags))
    start = round(rng.triangular(0, len(text) - _TRAINING_WIDTH))
    return text[start : start + _TRAINING_WIDTH], tags[start : start + _TRAINING_WIDTH]


@dataclass(frozen=True)
class WindowSpan:
    """A span predicted in one window. `cut` is true if it touches a window boundary that is not a text boundary."""

    span: Span
    score: float
    cut: bool = False


def _decode_windows(
    texts: Sequence[str], tagger: LstmCrf, settings: TaggerSettings
) -> list[list[WindowSpan]]:
    sizes = np.array([len(text) for text in texts])
    stride = settings.window - settings.overlap
    n_windows = np.maximum(-(-(sizes - settings.overlap) // stride), sizes > 0)
    rows = np.repeat(np.arange(len(texts)), n_windows)
    starts = stride * concat_ranges(np.zeros_like(sizes), n_windows)
    lengths = np.minimum(sizes[rows] - starts, settings.window)
    codes = np.concatenate([*map(encode, texts), np.zeros(settings.window, np.uint8)])
    all_windows = np.lib.stride_tricks.sliding_window_view(codes, settings.window)
    text_offsets = lengths_to_offsets(sizes)
    predictions = [[] for _ in texts]
    length_order = np.argsort(lengths, kind="stable")
    for batch_start in range(0, len(length_order), _DECODE_BATCH_SIZE):
        batch = length_order[batch_start : batch_start + _DECODE_BATCH_SIZE]
        window_codes = all_windows[
            text_offsets[rows[batch]] + starts[batch], : lengths[batch].max()
        ]
        tags, margins = tagger.decode(window_codes.T, lengths[batch])
        for window_idx in np.flatnonzero(tags.any(axis=0)):
            row, offset, length = (
                int(values[batch[window_idx]]) for values in (rows, starts, lengths)
            )
            for kind, start, end in _tags_to_spans(tags[:length, window_idx]):
                is_truncated = (start == 0 and offset > 0) or (
                    end == length and offset + length < sizes[row]
                )
                span = Span(settings.kinds[kind], offset + start, offset + end)
                predictions[row].append(
                    WindowSpan(
                        span, float(margins[start:end, window_idx].sum()), is_truncated
                    )
                )
    return predictions


def _tags_to_spans(tags: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Convert a sequence of BIO tags to (kind, start, end) spans."""
    kinds = (tags + 1) // 2
    boundaries = [
        *np.flatnonzero((np.diff(kinds, prepend=-1) != 0) | (tags % 2 == 1)).tolist(),
        len(tags),
    ]
    return (
        (kinds[start] - 1, start, end)
        for start, end in zip(boundaries, boundaries[1:])
        if kinds[start]
    )


def reconcile(
    text: str, predictions: Sequence[WindowSpan], fixed: Sequence[Span] = ()
) -> list[Span]:
    """Select the plausible spans with the highest total score that overlap neither each other nor `fixed`.

    A prediction truncated at a window boundary counts only after it is merged with its other part, since
    otherwise the adjacent window covered that region in full. Ties go to the earlier candidate.
    """
    if not predictions:
        return []
    merged: list[WindowSpan] = []
    for pred in sorted(
        (pred for pred in predictions if pred.cut), key=lambda pred: pred.span
    ):
        if (
            merged
            and merged[-1].span.kind == pred.span.kind
            and pred.span.start < merged[-1].span.end
        ):
            span = merged[-1].span._replace(end=max(merged[-1].span.end, pred.span.end))
            merged[-1] = WindowSpan(span, merged[-1].score + pred.score)
        else:
            merged.append(pred)
    fixed_mask = np.zeros(len(text), bool)
    for _, start, end in fixed:
        fixed_mask[start:end] = True

    def is_candidate(pred: WindowSpan) -> bool:
        kind, start, end = pred.span
        return (
            not pred.cut
            and not fixed_mask[start:end].any()
            and is_plausible(kind, text[start:end])
        )

    # Weighted interval scheduling: best_scores[i] is the maximum total score using the first i candidates.
    candidates = sorted(
        filter(is_candidate, [*predictions, *merged]), key=lambda pred: pred.span.end
    )
    ends = [pred.span.end for pred in candidates]
    best_scores = [0.0]
    for pred in candidates:
        best_scores.append(
            max(
                best_scores[-1],
                best_scores[bisect_right(ends, pred.span.start)]
                + max(pred.score, 1e-3),
            )
        )
    selected, n_remaining = [], len(candidates)
    while n_remaining:
        if best_scores[n_remaining] > best_scores[n_remaining - 1]:
            selected.append(candidates[n_remaining - 1].span)
            n_remaining = bisect_right(ends, selected[-1].start)
        else:
            n_remaining -= 1
    return selected[::-1]
