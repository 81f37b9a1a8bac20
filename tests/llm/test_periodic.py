"""Periodic runs against a search that tries every period."""

import hashlib
import random
import re
from fractions import Fraction

import numpy as np
import pytest

from strata.llm.periodic import find_runs, inverse_transform, periodic_runs, transform
from strata.llm.text import mix

COLUMNS = ["doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256"]


def runs_of(words):
    """(start, length, period) of all runs, by walking along the text once for each period."""
    least = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j - i >= max(2 * period, 24 - period):
                least.setdefault((i, j + period - i), period)
            i = j + 1
    return sorted((*stretch, period) for stretch, period in least.items())


def described(doc_id, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = runs_of(words)
    best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None, None, None))
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    return (doc_id, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
            digest("".join(f"{s},{length},{p}\n" for s, length, p in runs)),
            digest(" ".join(w for i, w in enumerate(words) if i not in dropped)))


def made_up_words(rng, n, letters):
    """Random words; in most cases they begin to repeat somewhere."""
    words = [rng.randrange(letters) for _ in range(n)]
    if n > 30 and rng.random() < 0.7:
        start, period = rng.randrange(n), rng.randrange(1, n // 3)
        words = [words[i if i < start else start + (i - start) % period] for i in range(n)]
    return words


@pytest.mark.parametrize("letters", [1, 2, 3, 60])
def test_texts_side_by_side_keep_their_own_runs(letters):
    rng = random.Random(letters)
    for _ in range(150):
        texts = [made_up_words(rng, rng.randrange(160), letters) for _ in range(3)]
        bounds = np.cumsum([0, *map(len, texts)])
        want = [(s + int(first), length, p) for words, first in zip(texts, bounds) for s, length, p in runs_of(words)]
        found = find_runs(mix(np.array(sum(texts, []), np.uint64) + np.uint64(1000)), bounds)
        assert [tuple(r) for r in found.tolist()] == want


def test_long_texts_of_one_word_or_two(spark):
    """Every distance repeats here, yet the search must neither slow down nor report multiples of a period."""
    many = np.zeros(100_000, np.uint64)
    assert find_runs(many, np.array([0, len(many)])).tolist() == [[0, 100_000, 1]]
    many[9999::10_000] = 7
    assert [0, 100_000, 10_000] in find_runs(many, np.array([0, len(many)])).tolist()


def test_documents_match_a_plain_search(spark, corpus):
    rng = random.Random(1)
    texts = [(row[0], row[1]) for row in corpus if row[0] != 106]  # its 9,000 equal words take the plain search too long
    texts += [(200 + i, " ".join(f"w{x}" for x in made_up_words(rng, 300, 40))) for i in range(40)]
    texts += [(300, "Word word " * 20), (301, "a b c " * 8 + "a b"), (302, "a b c " * 7 + "a b"), (303, "é\x85   " * 30)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    found = periodic_runs(docs)
    assert sorted(map(tuple, found.select(*COLUMNS).collect()), key=str) == sorted((described(*t) for t in texts), key=str)
    collapsed = {r.doc_id: r.collapsed for r in found.collect()}
    assert collapsed[300] == "Word word" and collapsed[301] == "a b c" and collapsed[103] is None


def test_an_empty_table_has_no_rows(empty):
    assert periodic_runs(empty).collect() == []


def test_transform_is_exact():
    rows = np.random.default_rng(0).integers(0, 15 << 27, (3, 64), np.uint64)
    assert (inverse_transform(transform(rows)) == rows).all()
