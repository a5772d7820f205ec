"""Brute-force reference implementations of the corpus operators, for small inputs."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache


def words(text: str | None, pattern: bytes = rb"[^\x20\x09-\x0D]+") -> list[bytes]:
    return re.findall(pattern, (text or "").encode().lower())


def windows(items: list, size: int) -> list[tuple]:
    """Return all sliding windows of ``size`` items. A shorter, non-empty list is one window."""
    return [
        tuple(items[n : n + size])
        for n in range(max(len(items) - size + 1, bool(items)))
    ]


def quality_counts(text: str | None) -> tuple:
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = windows(tokens, 5)
    counts = Counter(ngrams)
    num_repeated = len(
        {n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)}
    )
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        num_repeated,
        len(tokens) < 10 or 100 * num_repeated > 20 * len(tokens),
    )


def repeated_spans(
    texts: dict[int, str | None], length: int
) -> dict[int, list[tuple[int, int]]]:
    seen, spans = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                duplicate_mask[start : start + length] = b"x" * length
            seen.add(window)
        spans[doc_id] = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
    return spans


def near_copy_groups(texts: dict[int, str | None], percent: int = 75) -> list[tuple]:
    """Return each document's ID, shingle count and the lowest ID in its near-duplicate cluster."""
    shingle_sets = {
        doc_id: set(windows(words(text), 5)) for doc_id, text in texts.items()
    }
    clusters, postings = {doc_id: {doc_id} for doc_id in texts}, defaultdict(list)
    for a, shingles in shingle_sets.items():
        for b, overlap in Counter(
            b for shingle in shingles for b in postings[shingle]
        ).items():
            if 100 * overlap >= percent * (
                len(shingles) + len(shingle_sets[b]) - overlap
            ):
                if clusters[a] is not clusters[b]:
                    clusters |= dict.fromkeys(
                        merged := clusters[a] | clusters[b], merged
                    )
        for shingle in shingles:
            postings[shingle].append(a)
    return [
        (doc_id, len(shingle_sets[doc_id]), min(clusters[doc_id])) for doc_id in texts
    ]


def benchmark_overlap(
    texts: dict, benchmark_items: list[tuple], size: int = 13
) -> list[tuple]:
    """Return each document's ID, word count, matched word count, item IDs and contamination flag."""
    pattern = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    items_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        for ngram in windows(words(text, pattern), size):
            items_by_ngram[ngram].add(item_id)
    rows, lengths = [], set(map(len, items_by_ngram))
    for doc_id, text in texts.items():
        tokens = words(text, pattern)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if (ngram := tuple(tokens[start : start + length])) in items_by_ngram:
                    hit_positions.update(range(start, start + length))
                    item_ids.update(items_by_ngram[ngram])
        sorted_ids = sorted(map(str, item_ids - {None}))
        rows.append(
            (
                doc_id,
                len(tokens),
                len(hit_positions),
                sorted_ids,
                20 * len(hit_positions) >= max(len(tokens), 1),
            )
        )
    return rows


def earliest_deadline_first(shares: dict[str, int], num_slots: int) -> list[str]:
    """Return the source assigned to each slot by earliest-deadline-first scheduling."""
    weights = {
        name: Fraction(share, sum(shares.values())) for name, share in shares.items()
    }
    slot_counts, schedule = Counter(), []
    for slot in range(num_slots):
        eligible = [
            name
            for name in shares
            if math.floor(slot_counts[name] / weights[name]) <= slot
        ]
        earliest = min(
            (math.ceil((slot_counts[s] + 1) / weights[s]), -shares[s], s)
            for s in eligible
        )
        slot_counts[earliest[2]] += 1
        schedule.append(earliest[2])
    return schedule


class KatzBackoffModel:
    """An in-memory Katz backoff model. The empty token is both start padding and end-of-text."""

    def __init__(self, texts: list[str | None], order: int, limit: int = 5):
        self.order, self.limit = order, limit
        self.following = defaultdict(Counter)
        for text in texts:
            for ngram in self.grams(text):
                for n in range(order):
                    self.following[ngram[n:-1]][ngram[-1]] += 1
        self.spectrum = Counter(
            (len(context), count)
            for context, counts in self.following.items()
            for count in counts.values()
        )
        self.seen, self.weight = cache(self._seen), cache(self._weight)

    def grams(self, text: str | None) -> list[tuple]:
        return windows([b""] * (self.order - 1) + words(text) + [b""], self.order)

    def discounted(self, context_length: int, count: int) -> float:
        if count > self.limit:
            return count
        n_singletons, n_at_count, n_at_next_count, n_at_cutoff = (
            self.spectrum[context_length, r]
            for r in (1, count, count + 1, self.limit + 1)
        )
        correction = (
            (self.limit + 1) * n_at_cutoff / n_singletons if n_singletons else 1
        )
        good_turing_ratio = (count + 1) * n_at_next_count / (count * n_at_count)
        discount = (
            (good_turing_ratio - correction) / (1 - correction) if correction < 1 else 0
        )
        return count * discount if 0 < discount < 1 else count - 0.5

    def probability(self, context: tuple, word: bytes) -> float:
        if word in self.seen(context):
            return self.seen(context)[word]
        return self.weight(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def score(self, text: str | None) -> float:
        return sum(
            math.log10(self.probability(ngram[:-1], ngram[-1]))
            for ngram in self.grams(text)
        )

    def _seen(self, context: tuple) -> dict[bytes, float]:
        counts = self.following.get(context, {})
        total = sum(counts.values()) + all(
            count > self.limit for count in counts.values()
        )
        return {
            word: self.discounted(len(context), n) / total for word, n in counts.items()
        }

    def _weight(self, context: tuple) -> float:
        lower_order_mass = sum(
            self.probability(context[1:], word)
            for word in self.seen(context)
            if context
        )
        return (1 - sum(self.seen(context).values())) / (1 - lower_order_mass)
