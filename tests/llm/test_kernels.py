"""The steps inside a task, against brute force on many random inputs."""

from cProfile import Profile
from itertools import chain, pairwise
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from isopleth.llm.captures import loser_tree_merge
from isopleth.llm.kernels import arrays
from isopleth.llm.kernels.anchors import find_anchor_runs
from isopleth.llm.kernels.fm_index import FMIndex
from isopleth.llm.kernels.minhash import MinHash
from isopleth.llm.kernels.suffixes import doubling_sort, induced_sort, permuted_lcp
from isopleth.llm.kernels.words import split_words
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text


def random_texts(count):
    random, fibonacci = Random(0), [[1], [1, 2]]
    while len(fibonacci[-1]) < 300:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    yield from ([], [7] * 90, [255, 1] * 40, fibonacci[-1])
    for _ in range(count):
        yield random.choices(
            range(1, random.choice([2, 3, 5, 200])), k=random.randrange(120)
        )


@pytest.mark.parametrize("dtype", [np.uint8, np.int32])
def test_suffixes_and_their_common_prefixes(dtype):
    for symbols in random_texts(150):
        text, plain = np.array([*symbols, 0], dtype), bytes([*symbols, 0])
        order = sorted(range(len(plain)), key=lambda start: plain[start:])
        assert induced_sort(text).tolist() == doubling_sort(text).tolist() == order
        shared = [len(commonprefix([plain[a:], plain[b:]])) for a, b in pairwise(order)]
        assert permuted_lcp(text, np.array(order))[order[1:]].tolist() == shared


def test_long_runs_of_a_symbol_are_sorted_in_few_steps():
    random = np.random.default_rng(0)
    text = np.append(
        np.repeat(random.integers(1, 5, 40), random.integers(1, 5000, 40)), 0
    )
    with Profile() as profile:
        suffixes = induced_sort(text)
    assert np.array_equal(suffixes, doubling_sort(text))
    assert sum(entry.callcount for entry in profile.getstats()) < 30_000


def test_the_index_locates_every_occurrence_of_a_phrase():
    random = Random(1)
    for symbols in random_texts(40):
        index = FMIndex(np.array(symbols, int), 256, sample_every=5)
        phrases = [
            random.choices(symbols or [1], k=random.randint(1, 3)) for _ in range(8)
        ]
        firsts, counts = index.search(
            np.array([[0] * (3 - len(p)) + p for p in phrases])
        )
        for phrase, first, count in zip(phrases, firsts, counts, strict=True):
            expected = [
                n for n in range(len(symbols)) if symbols[n : n + len(phrase)] == phrase
            ]
            assert sorted(index.locate(np.arange(first, first + count))) == expected


def test_words_hash_alike_exactly_when_they_are_equal():
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(Random(0), 3000),
        " ".join("a" * n + "\0" * (n % 3) for n in range(40)),
    ]
    plain = [brute_force.words(text) for text in texts]
    words = split_words(pa.array(["left out", *texts])[1:])
    assert words.counts.tolist() == list(map(len, plain))
    pairs = set(zip(chain(*plain), words.hashes().tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({value for _, value in pairs})
    )


@pytest.mark.parametrize(("length", "width"), [(1, 1), (6, 2), (20, 11), (20, 20)])
def test_every_window_is_in_one_piece_and_equal_windows_share_an_anchor(length, width):
    texts = [*EDGE_CASE_TEXTS, generate_text(Random(0), 9000, "a b")]
    encoded = [(text or "").encode() for text in texts]
    anchors = {}
    seen = []
    for row, start, count, anchor, _ in zip(
        *find_anchor_runs(pa.array(texts), length, width)
    ):
        for n in range(start, start + count):
            seen.append((row, n))
            assert anchors.setdefault(encoded[row][n : n + length], anchor) == anchor
    assert seen == [
        (row, n) for row, t in enumerate(encoded) for n in range(len(t) - length + 1)
    ]


@pytest.mark.parametrize("bits", [1, 2, 8])
@pytest.mark.parametrize("common", [0, 100, 180])
def test_the_corrected_estimate_is_unbiased(bits, common):
    minhash = MinHash(shingle_words=1, bits=bits)
    starts = [1000 * pair + shift for pair in range(60) for shift in (0, 200 - common)]
    texts = pa.array(" ".join(map(str, range(start, start + 200))) for start in starts)
    signatures = minhash.signatures(minhash.minima(*minhash.shingles(texts)))
    assert signatures[0].nbytes == 256 * bits // 8
    estimates = minhash.estimate(signatures[::2], signatures[1::2])
    assert estimates.mean() == pytest.approx(common / (400 - common), abs=0.025)


def test_pairs_at_the_threshold_become_candidates_and_pass_the_estimate():
    minhash = MinHash(shingle_words=1)
    texts = pa.array(
        f"a{n} b{n} c{n} {more}" for n in range(3000) for more in ("", f"d{n}")
    )
    minima = minhash.minima(*minhash.shingles(texts))
    bands = minhash.bands(minima)
    signatures = minhash.signatures(minima)
    assert (bands[::2] == bands[1::2]).any(axis=1).all()
    assert minhash.may_match(signatures[::2], signatures[1::2]).all()


@pytest.mark.parametrize("ways", [0, 1, 2, 3, 8, 13])
def test_a_loser_tree_merges_any_number_of_runs(ways):
    random = Random(ways)
    runs = [
        sorted((random.randrange(9),) for _ in range(random.randrange(7)))
        for _ in range(ways)
    ]
    assert list(loser_tree_merge(runs)) == sorted(chain(*runs))


@pytest.mark.parametrize(("rows", "sizes"), [(1, [1, 7, 2, 1]), (3, [8, 3])])
def test_regrouping_never_splits_a_key(rows, sizes):
    batches = pa.table({"k": [1] + [2] * 7 + [3, 3, 4]}).to_batches(max_chunksize=2)
    assert list(map(len, arrays.rebatch_by_key(batches, "k", rows))) == sizes


@pytest.mark.parametrize("shape", [(0,), (5,), (0, 3), (1, 3), (7, 3)])
def test_packed_arrays_come_back_unchanged(shape):
    values = np.random.default_rng(0).integers(2**32, size=shape, dtype=np.uint32)
    assert np.array_equal(
        arrays.unpack(arrays.pack(values), np.uint32, *shape[1:]), values
    )
