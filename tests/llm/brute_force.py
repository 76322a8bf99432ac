"""Brute-force Python reference implementations of the operators. Input rows are ``(id, text)`` pairs."""

import re
from collections import Counter, defaultdict

import xxhash


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def spans(positions: set[int]) -> list[dict]:
    starts = sorted(position for position in positions if position - 1 not in positions)
    ends = sorted(
        position + 1 for position in positions if position + 1 not in positions
    )
    return [
        {"start": start, "end": end} for start, end in zip(starts, ends, strict=True)
    ]


def windows(sequence, size: int) -> list:
    return [sequence[start : start + size] for start in range(len(sequence) - size + 1)]


def fingerprint(text: str | None) -> int:
    tokens = words(lower_ascii(text))
    shingles = windows(tokens, min(3, len(tokens))) if tokens else []
    hash_counts = Counter(
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    )
    bit_counts = [
        sum(count for value, count in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(shingles))


def hamming_groups(fingerprints: set[int], distance: int) -> set[frozenset[int]]:
    groups, unvisited = set(), set(fingerprints)
    while unvisited:
        group = [unvisited.pop()]
        for member in group:
            neighbors = {
                other
                for other in unvisited
                if ((member ^ other) % (1 << 64)).bit_count() <= distance
            }
            unvisited -= neighbors
            group += neighbors
        groups.add(frozenset(group))
    return groups


def duplicate_word_positions(rows: list[tuple], size: int) -> list[set[int]]:
    ngrams_per_doc = [
        windows(tuple(words(text)), size) if doc_id is not None else []
        for doc_id, text in rows
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    return [
        _covered_positions(
            [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1], size
        )
        for ngrams in ngrams_per_doc
    ]


def duplicate_byte_positions(rows: list[tuple], size: int) -> list[set[int]]:
    rows = [
        (doc_id, windows((text or "").encode(), size) if doc_id is not None else [])
        for doc_id, text in rows
    ]
    min_doc_id = {}
    for doc_id, ngrams in sorted(
        (row for row in rows if row[1]), key=lambda row: -row[0]
    ):
        min_doc_id.update(dict.fromkeys(ngrams, doc_id))
    return [
        _covered_positions(
            [i for i, ngram in enumerate(ngrams) if min_doc_id[ngram] < doc_id], size
        )
        for doc_id, ngrams in rows
    ]


def contamination(
    texts: list[str | None], items: list[tuple], size: int
) -> list[tuple[int, set[int], list[str]]]:
    """Return the word count, matched word positions and matched benchmark item IDs for each text."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        for ngram in (
            windows(tokenize(text), min(size, len(tokenize(text))))
            if tokenize(text)
            else []
        ):
            ngram_index[ngram].add(item_id)
    results = []
    for tokens in map(tokenize, texts):
        lengths = set(map(len, ngram_index))
        matches = [
            (i, ngram)
            for length in lengths
            for i, ngram in enumerate(windows(tokens, length))
            if ngram in ngram_index
        ]
        hit_positions = {
            start + offset for start, ngram in matches for offset in range(len(ngram))
        }
        item_ids = {
            str(item_id)
            for _, ngram in matches
            for item_id in ngram_index[ngram]
            if item_id is not None
        }
        results.append((len(tokens), hit_positions, sorted(item_ids)))
    return results


def _covered_positions(starts: list[int], size: int) -> set[int]:
    ends = [
        min(start + size, next_start)
        for start, next_start in zip(starts, [*starts[1:], float("inf")])
    ]
    return {
        position
        for start, end in zip(starts, ends, strict=True)
        for position in range(start, end)
    }
