"""Brute-force reference implementations of the exact corpus operators."""

import re
import string
from collections import Counter
from hashlib import blake2b
from itertools import combinations

from folkscope.llm.arrays import MULTIPLIERS
from tests.llm.corpus import split_words


def find_repeated_positions(sequences, width, keep_first=False):
    """Return, for each sequence, the positions covered by a window of ``width`` items that also occurs elsewhere."""
    windows = [
        [items[i : i + width] for i in range(len(items) - width + 1)]
        for items in sequences
    ]
    counts = Counter(
        window for sequence_windows in windows for window in sequence_windows
    )
    seen = set()
    covered = []
    for sequence_windows in windows:
        covered.append(set())
        for start, window in enumerate(sequence_windows):
            if window in seen if keep_first else counts[window] > 1:
                covered[-1].update(range(start, start + width))
            seen.add(window)
    return covered


def compute_quality_metrics(text):
    words = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    (repeated_positions,) = find_repeated_positions([words], 8)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def shingles(text):
    words = split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    return (
        {" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def smallest_in_component(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def find_near_duplicates(texts: dict, threshold_percent: int):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}

    def is_similar(a, b):
        passes_size_filter = 100 * min(len(a), len(b)) >= threshold_percent * max(
            len(a), len(b)
        )
        return (
            a
            and passes_size_filter
            and 100 * len(a & b) >= threshold_percent * len(a | b)
        )

    roots = smallest_in_component(
        shingle_sets,
        [
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if is_similar(shingle_sets[a], shingle_sets[b])
        ],
    )
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    )


def find_validated_pii_spans(text):
    def extract_digits(value):
        return [int(c) for c in value if c.isdigit()]

    def passes_luhn(digits):
        return (
            sum(
                sum(divmod(n * (1 + i % 2), 10)) for i, n in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_ngram_buckets(text, bits):
    """Yield the hash buckets of word unigrams and bigrams and character 2- and 4-grams, using Python integers."""

    def mix(value):
        for shift, multiplier in ((30, MULTIPLIERS[1]), (27, MULTIPLIERS[2]), (31, 1)):
            value = (value % 2**64 ^ value % 2**64 >> shift) * multiplier
        return value

    def hash_word(word):
        state = 0
        for start in range(0, len(word), 8):
            state = mix(state ^ int.from_bytes(word[start : start + 8], "little"))
        if len(word) > 64:
            state = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return mix(state + len(word))

    def get_ngram_bucket(ngram):
        state = len(ngram)
        for char in ngram:
            state = (
                ((state ^ state >> 15) + ord(char))
                * (MULTIPLIERS[len(ngram) % 3] >> 32)
                % 2**32
            )
        return state >> (32 - bits)

    word_hashes, text = [
        hash_word(word.encode()) for word in split_words(text)
    ], text or ""
    yield [word_hash >> (64 - bits) for word_hash in word_hashes]
    yield [
        mix(second - first) >> (64 - bits)
        for first, second in zip(word_hashes, word_hashes[1:])
    ]
    for width in (2, 4):
        yield [
            get_ngram_bucket(text[start : start + width])
            for start in range(len(text) - width + 1)
        ]
