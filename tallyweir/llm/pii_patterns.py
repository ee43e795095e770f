"""PII detection patterns, validation checks and format variants for training data augmentation."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from random import Random
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMERIC_PII_PATTERNS = {
    # The lookbehind anchors a match to the start of a digit run, which keeps the search linear on long runs.
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_LENIENT_EMAIL_PATTERN = re.compile(
    r"\S+ ?(?:@|\[at\]|\(at\)) ?[\w-]+(?:(?:\.| ?\[dot\] ?| ?\(dot\) ?)[\w-]+)+"
)
# Replacements for "@" and ".", used to generate obfuscated emails that the standard patterns miss.
_EMAIL_SEPARATORS = (
    (" [at] ", " [dot] "),
    ("[at]", "[dot]"),
    (" (at) ", "."),
    ("(at)", "(dot)"),
    (" @ ", "."),
    ("@", "."),
)
# Templates for phone numbers and non-PII numbers, where # is a digit placeholder.
_PHONE_FORMATS = (
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "+## ## #### ####",
    "+###########",
)
_NON_PII_FORMATS = (
    "####-##-##",
    "##/##/####",
    "##:##:##",
    "#.##.#",
    "#,###,###.##",
    "####",
    "####-####",
    "(####)",
)


class Span(NamedTuple):
    """A labelled text span in code point offsets, from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def _passes_luhn(digits: str) -> bool:
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted_digits) % 10 == 0


def is_plausible(kind: str, value: str) -> bool:
    """Return whether `value` is plausible for `kind`, in any format. Kinds outside `PII_KINDS` always pass."""
    digit_groups = re.findall(r"[0-9]+", value)
    digits = "".join(digit_groups)
    if kind == "email":
        return _LENIENT_EMAIL_PATTERN.fullmatch(value) is not None
    if kind == "ip":
        return len(digit_groups) == 4 and all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in digit_groups
        )
    if kind == "card":
        return 13 <= len(digits) <= 19 and _passes_luhn(digits)
    return kind != "phone" or 9 <= len(digits) <= 15


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by scanning left from each @domain match, to avoid testing every word as a local part."""
    min_start = 0
    for domain_match in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain_match.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain_match.start():
            yield Span("email", start, domain_match.end())
        min_start = (
            domain_match.end() if start < domain_match.start() else domain_match.start()
        )


def find_pattern_spans(text: str) -> list[Span]:
    """Return standard-format PII spans, ordered by kind and start. Matches of one kind are leftmost and non-overlapping."""
    matches = (
        (kind, match)
        for kind, pattern in _NUMERIC_PII_PATTERNS.items()
        for match in pattern.finditer(text)
    )
    return [
        *_find_emails(text),
        *(
            Span(kind, *match.span())
            for kind, match in matches
            if is_plausible(kind, match[0])
        ),
    ]


def generate_format_variant(kind: str, value: str, rng: Random) -> str:
    """Generate a random format variant of a PII value for tagger training. Letters and digits may be replaced."""
    if kind == "email" and "@" in value:
        at_separator, dot_separator = rng.choice(_EMAIL_SEPARATORS)
        if rng.random() < 0.6:
            local_part, domain = (
                ["x" * rng.randint(2, 9) for _ in range(rng.randint(n, n + 1))]
                for n in (1, 2)
            )
            value = f"{'.'.join(local_part)}@{'.'.join(domain)}"
        local_part, _, domain = re.sub(
            "[a-z]", lambda _: rng.choice(string.ascii_lowercase), value
        ).partition("@")
        return local_part + at_separator + domain.replace(".", dot_separator)
    if kind == "ip":
        return value.replace(".", rng.choice(("[.]", "(.)")))
    if kind == "card":
        return (
            rng.choice(" -./").join(
                re.findall(r"[0-9]{1,4}", re.sub(r"[^0-9]", "", value))
            )
            or value
        )
    return rng.choice(_PHONE_FORMATS).replace("#", "0") if kind == "phone" else value


def generate_non_pii_number(rng: Random) -> str:
    """Generate a zero-filled date, time, version or amount as a negative example for tagger training."""
    return rng.choice(_NON_PII_FORMATS).replace("#", "0")
