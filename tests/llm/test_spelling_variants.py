"""Spelling variants against plain versions that compare all words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from quarry.llm.acceptor import Acceptor
from quarry.llm.spelling_variants import DAMAGED, checksums, group_variants, variant_pairs
from quarry.session import RunTables


def _near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _plain_forms(words: dict[str, int], ratio: int = 5) -> list[tuple]:
    near = {w: [v for v in words if _near(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= ratio * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items())


def _random_words(seed: int, n: int, letters: str, shortest: int, longest: int) -> dict[str, int]:
    rng = random.Random(seed)
    return {"".join(rng.choices(letters, k=rng.randint(shortest, longest))): rng.randint(5, 99) for _ in range(n)}


def test_composition_finds_each_pair_once():
    words = sorted(_random_words(1, 400, "abc", 1, 6))
    groups = np.array([i % 3 for i in range(len(words))])
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8).astype(np.int64) - 97
    lengths = np.array([len(w) for w in words])
    acceptor, numbers = Acceptor.build(groups, letters, np.cumsum(lengths) - lengths, lengths)
    assert sorted(numbers) == list(range(len(words)))
    assert len(acceptor.final) < lengths.sum() / 4  # equal endings are merged
    word = dict(zip(numbers.tolist(), range(len(words))))
    a, b, _ = acceptor.one_edit_pairs()
    found = Counter(frozenset((word[x], word[y])) for x, y in zip(a.tolist(), b.tolist()))
    assert found == Counter(frozenset((i, j)) for i in range(len(words)) for j in range(i)
                            if groups[i] == groups[j] and _near(words[i], words[j]))


@pytest.mark.parametrize("largest_group", [2, 20_000])
def test_near_words_equal_a_comparison_of_all(spark, largest_group):
    words = _random_words(2, 500, "abñ", 2, 9) | {"a" * 300: 7, "a" * 301: 50, "a" * 150 + "b" + "a" * 149: 9}
    df = spark.createDataFrame(list(words.items()), "word string, n long")
    got = variant_pairs(df, RunTables(spark, "test"), 2, largest_group, words_a_task=700)
    plain = {w: [v for v in words if _near(w, v)] for w in words}
    expected = [(w, len(v), words[min(v, key=lambda x: (-words[x], x))], min(v, key=lambda x: (-words[x], x)))
                for w, v in plain.items() if v]
    assert sorted(map(tuple, got.select("word", "near", "best_n", "best").collect())) == sorted(expected)


def test_variants_of_texts_equal_the_plain_version(spark):
    rng = random.Random(3)
    base = [w for w in _random_words(4, 60, "abcdeéÀ÷", 6, 8)]
    base += [w[:2] + w[3:] for w in base[:20] if len(w) > 6] + [w + "x" for w in base[:10]] + ["SHORT", "Ĉirkaŭ"]
    weights = [rng.choice([1, 3, 30, 200]) for _ in base] + [900, 60, 3]
    base += ["stations", "station", "xtation"]
    texts = [(i, rng.choice([" ", "-", "1"]).join(rng.choices(base, weights, k=rng.randint(0, 300)))) for i in range(120)]
    texts += [(900, None), (901, ""), (902, "x" * 5000), (903, texts[0][1]), (903, texts[0][1]), (None, texts[1][1])]
    counts: Counter = Counter()
    for i, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            counts[run if h % DAMAGED else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    expected = _plain_forms(words)
    assert any(row[1] and row[1] != row[2] for row in expected), "the texts hold a chain of forms"
    df = spark.createDataFrame([(i, t, "clash", "clash", 1) for i, t in texts],
                               "doc_id long, text string, word string, form string, n int").repartition(4)
    assert sorted(map(tuple, group_variants(df).collect())) == expected


def test_no_texts(spark):
    result = group_variants(spark.createDataFrame([], "doc_id long, text string"))
    assert result.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert result.count() == 0


def test_checksums_continue_from_a_prefix():
    data = np.frombuffer(b"one three seventy " + b"long" * 40, np.uint8)
    starts, lengths = np.array([0, 4, 10, 18]), np.array([3, 5, 7, 160])
    prefixes = np.array([zlib.crc32(p) for p in (b"1:", b"22:", b"", b"-3:")], np.uint32)
    expected = [zlib.crc32(p + data[s : s + n].tobytes()) for p, s, n in zip((b"1:", b"22:", b"", b"-3:"), starts, lengths)]
    assert checksums(data, starts, lengths, prefixes).tolist() == expected
