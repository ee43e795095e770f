"""Brute-force reference implementations of the corpus operators, over lists of rows."""

import hashlib
import math
import re
import string
from fractions import Fraction

import xxhash

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def remove_repeated_passages(docs, window=20):
    """Remove repeated word n-grams and yield each document's id, word count, removed count and cleaned text hash.

    `docs` must be (doc_id, text) pairs with unique ids.
    """
    seen = set()
    for doc_id, text in sorted(docs, key=lambda doc: (doc[0] is None, doc[0])):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        yield doc_id, len(words), len(removed), sha256(
            " ".join(w for i, w in enumerate(words) if i not in removed)
        )


def _summarize_spans(doc_id, spans, kinds):
    counts = [sum(span[0] == kind for span in spans) for kind in kinds]
    return (
        doc_id,
        *counts,
        sha256(",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)),
    )


def detect_pii(docs):
    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def is_luhn_valid(value):
        reversed_digits = extract_digits(value)[::-1]
        return (
            sum(reversed_digits[0::2])
            + sum(sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    for doc_id, text in docs:
        matches = [
            (kind, match)
            for kind, (pattern, _) in rules.items()
            for match in re.finditer(pattern, text or "")
        ]
        yield _summarize_spans(
            doc_id,
            [
                (kind, *match.span())
                for kind, match in matches
                if rules[kind][1](match[0])
            ],
            rules,
        )


def detect_secrets(docs):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (assignment_pattern, 2, 6),
        "access": (r"AKIA[A-Z0-9]+", 0, 20),
        "hex": (r"[0-9a-f]+", 0, 24),
    }
    for doc_id, text in docs:
        spans = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in rules.items()
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        ]
        yield _summarize_spans(doc_id, sorted(spans, key=lambda span: span[1]), rules)


def extract_terms(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def detect_contamination(docs, benchmark_items, window=10):
    item_ids_by_ngram = {}
    for item_id, text in benchmark_items:
        terms = extract_terms(text)
        for start in range(max(len(terms) - window + 1, 1) if terms else 0):
            item_ids_by_ngram.setdefault(
                tuple(terms[start : start + window]), set()
            ).add("" if item_id is None else str(item_id))
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in docs:
        terms = extract_terms(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(terms) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(terms[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(terms), len(hit_positions), len(matched_ids), sha256(
            ",".join(sorted(matched_ids))
        ), bool(hit_positions)


def compute_mix_targets(sizes):
    """Return each source's target size, cycling through weights 5, 2, 1 and capping at three times its size."""
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: (5, 2, 1)[i % 3] for i, name in enumerate(sources)}, {}
    while True:
        uncapped = [name for name in sources if name not in capped]
        remaining_budget = Fraction(sum(sizes.values()) - sum(capped.values()))
        targets = {
            name: remaining_budget
            * weights[name]
            / sum(weights[other] for other in uncapped)
            for name in uncapped
        }
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if targets[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return {name: float(target) for name, target in (targets | capped).items()}
        capped |= newly_capped


def top_inner_products(rows, query_stride=100, k=10):
    quantized = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    for query_id, query in dict(sorted(quantized, reverse=True)).items():
        if query_id % query_stride == 0:
            scores = sorted(
                (-sum(a * b for a, b in zip(query, vector)), other_id)
                for other_id, vector in quantized
                if other_id != query_id
            )
            yield from (
                (query_id, rank, vec_id, -score)
                for rank, (score, vec_id) in enumerate(scores[:k], 1)
            )


def compute_simhash(text, shingle_words=3):
    words = split_words((text or "").translate(_LOWER))
    starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(words[i : i + shingle_words]).encode(), 42):064b}"
        for i in starts
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def connected_components(nodes, has_edge):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {}
    for node in nodes:
        if node not in component_by_node:
            component = component_by_node[node] = {node}
            stack = [node]
            while stack:
                current = stack.pop()
                for other in nodes:
                    if other not in component_by_node and has_edge(current, other):
                        component_by_node[other] = component
                        component.add(other)
                        stack.append(other)
    return component_by_node


def simhash_groups(docs, max_distance=3):
    fingerprints = [(doc_id, compute_simhash(text)) for doc_id, text in docs]
    components = connected_components(
        {simhash for _, simhash in fingerprints},
        lambda a, b: (a ^ b).bit_count() <= max_distance,
    )
    for doc_id, simhash in fingerprints:
        member_ids = [
            other_id
            for other_id, other_hash in fingerprints
            if other_id is not None and other_hash in components[simhash]
        ]
        yield doc_id, f"{simhash:016x}", min(member_ids, default=None)


def apply_url_rules(pages, rules):
    """Yield (page_id, host, path, rule, verdict) for each page, using the longest matching rule."""
    for page_id, url in pages:
        host_and_path = re.split(r"[?#]", (url or "").partition("://")[2])[0]
        host, slash, path = host_and_path.partition("/")
        host, path = host.translate(_LOWER), slash + path
        matching_rules = [
            r
            for r in rules
            if (host == r.host or host.endswith("." + r.host))
            and path.startswith(r.path)
        ]
        rule = max(matching_rules, key=lambda r: len(r.host + r.path), default=None)
        yield page_id, host, path, rule and rule.host + rule.path, rule and rule.verdict
