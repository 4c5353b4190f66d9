"""Brute-force reference implementations of the operators. Texts are given in corpus order."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations

BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def tokenize(text: str) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text))


def shingle_set(text: str, width: int = 5) -> set[tuple[str, ...]]:
    tokens = tokenize(re.sub("[A-Z]+", lambda match: match[0].lower(), text))
    return {
        tokens[i : i + width] for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def flag_duplicate_windows(texts: Iterable[Sequence], window: int) -> list[list[bool]]:
    """Flag each window of each text that duplicates an earlier window in the corpus."""
    seen, flags = set(), []
    for text in texts:
        flags.append([])
        for i in range(len(text) - window + 1):
            flags[-1].append(text[i : i + window] in seen)
            seen.add(text[i : i + window])
    return flags


def find_duplicate_spans(
    texts: Iterable[Sequence], window: int
) -> list[list[tuple[int, int]]]:
    """Return the maximal token spans covered by duplicate windows in each text."""
    spans = []
    for flags in flag_duplicate_windows(texts, window):
        covered = bytearray(len(flags) + window)
        for start in (i for i, is_duplicate in enumerate(flags) if is_duplicate):
            covered[start : start + window] = b"x" * window
        spans.append([match.span() for match in re.finditer(b"x+", covered)])
    return spans


def remove_spans(tokens: Sequence, spans: Iterable[tuple[int, int]]) -> list:
    removed_indices = {i for start, end in spans for i in range(start, end)}
    return [token for i, token in enumerate(tokens) if i not in removed_indices]


def connected_components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    roots = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        if low != high:
            roots = [low if root == high else root for root in roots]
    return roots


def similar_pairs(
    sets: Sequence[set], threshold_pct: int = 75
) -> list[tuple[int, int]]:
    """Return index pairs of sets with Jaccard similarity of at least ``threshold_pct`` percent."""
    inverted_index = defaultdict(list)
    for i, members in enumerate(sets):
        for member in members:
            inverted_index[member].append(i)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    return [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 100 * overlap >= threshold_pct * (len(sets[a]) + len(sets[b]) - overlap)
    ]


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def find_base_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if _is_well_formed(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def _is_well_formed(kind: str, span_text: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", span_text)]
    if kind == "ip":
        return all(float(octet) <= 255 for octet in span_text.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15
