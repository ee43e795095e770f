"""Detect credentials in text using known patterns and Shannon entropy.

The scan is a single projection of built-in functions, so it needs no shuffle or Python workers.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_repeat,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    get,
    instr,
    least,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_VALUE_LENGTH = 6
# Known secret patterns: an assignment to a credential keyword, an AWS access key id, and a long hexadecimal string.
PATTERNS = {
    "assign": _ASSIGNMENT_PATTERN,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
SECRET_KINDS = (*PATTERNS, "entropy")
# Common false positives of the entropy check: plain words, identifiers, numbers, UUIDs and placeholders.
ALLOWLIST_PATTERNS = (
    r"^[A-Z]?[a-z_/+-]*$",
    r"^[A-Z_/+-]*$",
    r"^(?:[_/-]*+[A-Z]?[a-z]{2,}+)++[_/-]*$",
    r"^[0-9_/+-]*$",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"(?i:example|sample|placeholder|dummy|abcdefgh|0123456789)",
)
_PREFIX_SUM_BLOCK_SIZE = 256


@dataclass(frozen=True)
class CharacterClass:
    """Entropy threshold for strings over `alphabet`.

    A string is flagged if any substring of length `window` has at least `min_bits` of entropy per character.
    """

    alphabet: str
    window: int
    min_bits: float


# Hexadecimal, upper-case alphanumeric and Base64. Each threshold is slightly below a typical random string's entropy.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, 20, 3.0),
    CharacterClass(string.ascii_uppercase + string.digits, 20, 3.5),
    CharacterClass(string.ascii_letters + string.digits + "+/_-", 20, 3.8),
)


def find_secrets(
    docs: DataFrame,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
) -> DataFrame:
    """Return `doc_id` and the `secret_spans` of the text for each input row.

    Null and empty texts have no spans, and long texts are not truncated. Rows are scanned independently, so
    null ids and duplicate rows are preserved. Other columns are ignored. Empty input produces empty output.
    """
    # Wrap the expression in a generator so downstream projections reuse the spans instead of recomputing them.
    return docs.select(
        "doc_id",
        explode(array(secret_spans(col("text"), char_classes, allowed))).alias("spans"),
    )


def secret_spans(
    text: Column,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: Sequence[str] = ALLOWLIST_PATTERNS,
) -> Column:
    """Return an array of (kind, start, end, bits) structs, sorted by start and then in `SECRET_KINDS` order.

    Offsets are zero-based code points, end exclusive. Every match of `PATTERNS` is reported. An `entropy`
    span is a run of characters from `char_classes` that meets the threshold of the first class whose alphabet
    covers it and contains no match for any `allowed` regex. Its peak entropy is reported in `bits`.
    """
    text = coalesce(text, lit(""))
    matches_by_kind = {
        kind: _find_matches(text, pattern) for kind, pattern in PATTERNS.items()
    }
    matches_by_kind["assign"] = F.filter(
        matches_by_kind["assign"],
        lambda match: length(regexp_extract(match["value"], _ASSIGNMENT_PATTERN, 2))
        >= _MIN_ASSIGNED_VALUE_LENGTH,
    )
    matches_by_kind["entropy"] = _find_high_entropy_strings(text, char_classes, allowed)

    def build_sortable_spans(kind: str) -> Column:
        return transform(
            matches_by_kind[kind],
            lambda match: struct(
                match["start"].alias("start"),
                lit(SECRET_KINDS.index(kind)).alias("order"),
                struct(
                    lit(kind).alias("kind"),
                    match["start"].alias("start"),
                    (match["start"] + length(match["value"])).alias("end"),
                    (
                        match["bits"] if kind == "entropy" else lit(None).cast("double")
                    ).alias("bits"),
                ).alias("span"),
            ),
        )

    return sort_array(concat(*map(build_sortable_spans, SECRET_KINDS)))["span"]


def peak_entropy(value: Column, alphabet: str, window_size: int) -> Column:
    """Return the maximum sliding-window Shannon entropy, in bits per character, of a string over `alphabet`.

    The window advances one character at a time. Each step changes two character counts, so only two terms
    in the sum of n log n need updating. Returns 0 for strings shorter than `window_size`.
    """
    n_log_n = [n * math.log2(n) if n else 0.0 for n in range(window_size + 2)]
    deltas = lit([after - before for before, after in zip(n_log_n, n_log_n[1:])])

    def advance_window(state: Column, step: Column) -> Column:
        entering = step["entering"]
        leaving = step["leaving"]
        counts = state["counts"]
        decrement = when(leaving >= 0, get(deltas, get(counts, leaving) - 1)).otherwise(
            0.0
        )
        total = (
            state["total"]
            - decrement
            + get(deltas, get(counts, entering) - (entering == leaving).cast("int"))
        )
        return struct(
            transform(
                counts,
                lambda n, i: n
                + (i == entering).cast("int")
                - (i == leaving).cast("int"),
            ).alias("counts"),
            total.alias("total"),
            least(state["least"], when(step["full"], total)).alias("least"),
        )

    def build_steps(char_codes: Column) -> Column:
        return transform(
            char_codes,
            lambda code, i: struct(
                code.alias("entering"),
                coalesce(get(char_codes, i - window_size), lit(-1)).alias("leaving"),
                (i >= window_size - 1).alias("full"),
            ),
        )

    char_codes = transform(
        split(value, ""), lambda character: instr(lit(alphabet), character) - 1
    )
    initial_state = struct(
        array_repeat(lit(0), len(alphabet)).alias("counts"),
        lit(0.0).alias("total"),
        lit(n_log_n[window_size]).alias("least"),
    )
    return aggregate(
        _let(char_codes, build_steps),
        initial_state,
        advance_window,
        lambda state: math.log2(window_size) - state["least"] / window_size,
    )


def _find_high_entropy_strings(
    text: Column, char_classes: Sequence[CharacterClass], allowed: Sequence[str]
) -> Column:
    characters = "".join(char_class.alphabet for char_class in char_classes)
    min_length = min(char_class.window for char_class in char_classes)
    candidates = _find_matches(
        text,
        f"(?<!{_char_class_pattern(characters)}){_char_class_pattern(characters)}{{{min_length},}}",
    )
    if allowed:
        allowlist_pattern = "|".join(f"(?:{pattern})" for pattern in allowed)
        candidates = F.filter(
            candidates, lambda match: ~match["value"].rlike(allowlist_pattern)
        )

    def score_entropy(value: Column, char_class: CharacterClass) -> Column:
        bits = _let(
            peak_entropy(value, char_class.alphabet, char_class.window),
            lambda peak: when(peak >= char_class.min_bits, peak),
        )
        return when(
            value.rlike(f"^{_char_class_pattern(char_class.alphabet)}+$"),
            coalesce(bits, lit(0.0)),
        )

    def add_entropy(match: Column) -> Column:
        return match.withField(
            "bits",
            coalesce(
                *(
                    score_entropy(match["value"], char_class)
                    for char_class in char_classes
                )
            ),
        )

    return F.filter(transform(candidates, add_entropy), lambda match: match["bits"] > 0)


def _char_class_pattern(characters: str) -> str:
    return f"[{re.escape(''.join(sorted(set(characters))))}]"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would otherwise recompute it on every use."""
    return get(transform(array(value), body), 0)


def _find_matches(text: Column, pattern: str) -> Column:
    """Return (start, value) for the leftmost non-overlapping matches, with offsets from cumulative gap and match lengths."""

    def add_offsets(values: Column) -> Column:
        segment_lengths = zip_with(
            split(text, pattern), values, lambda gap, value: length(gap) + length(value)
        )
        end_offsets = when(
            size(values) > 0, _running_totals(array_compact(segment_lengths))
        ).otherwise(array())
        return zip_with(
            values,
            end_offsets,
            lambda value, end: struct(
                (end - length(value)).alias("start"), value.alias("value")
            ),
        )

    return _let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _running_totals(numbers: Column) -> Column:
    """Return the prefix sums of an array, computed in blocks because every append copies the array."""

    def append_total(totals: Column, number: Column) -> Column:
        return concat(totals, array(element_at(totals, -1) + number))

    def accumulate_blocks(values: Column) -> Column:
        def append_block(totals: Column, start: Column) -> Column:
            block_totals = aggregate(
                F.slice(values, start, _PREFIX_SUM_BLOCK_SIZE),
                F.slice(totals, -1, 1),
                append_total,
            )
            return concat(totals, F.slice(block_totals, 2, _PREFIX_SUM_BLOCK_SIZE))

        totals = aggregate(
            sequence(lit(1), size(values), lit(_PREFIX_SUM_BLOCK_SIZE)),
            array(lit(0)),
            append_block,
        )
        return F.slice(totals, 2, size(values))

    return _let(numbers, accumulate_blocks)
