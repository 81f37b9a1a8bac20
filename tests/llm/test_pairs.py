"""Near-duplicate operators against brute-force comparison of all pairs."""

import itertools
import math
import re

import numpy as np
import pyarrow as pa
import pytest

from strata.llm.components import connected_components
from strata.llm.forest import grow, near_duplicates
from strata.llm.ngram_join import RUN, _refined, _run_links, linked_pairs, ngram_components, signatures, sketches


def closure(nodes, links):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def shingles(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_ngram_components_match_all_pairs(documents, corpus):
    sets = {row[0]: shingles(row[1]) for row in corpus if row[0] is not None}
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    assert len(links) > 20
    want = closure(sets, links)
    found = ngram_components(documents).collect()
    assert len(found) == len(corpus)
    for doc_id, n, component in found:
        if doc_id is None:
            assert component is None
        else:
            assert (n, component) == (len(sets[doc_id]), want[doc_id])


def test_ngram_components_of_an_empty_table(empty):
    assert ngram_components(empty).collect() == []


@pytest.mark.parametrize("union", [40, 300, 1000])
def test_pages_of_one_template_still_meet(union):
    """Pairs at the threshold whose only common signature is a very common one keep a refined key in common."""
    rng, pairs, common = np.random.default_rng(union), 20_000 * 40 // (40 + union // 10), int(np.ceil(0.75 * union))
    items = rng.integers(0, 1 << 52, (pairs, union), np.uint64)
    keys = []
    for extra in (items[:, common:common + (union - common) // 2], items[:, common + (union - common) // 2:]):
        sets = np.sort(np.concatenate([items[:, :common], extra], axis=1), axis=1)
        cells = sketches(sets.ravel(), np.arange(pairs + 1) * sets.shape[1])
        rows = pa.record_batch([pa.array(np.arange(pairs)), pa.array([c.tobytes() for c in cells]), pa.array(np.zeros(pairs, np.int64))],
                               ["doc_id", "sketch", "key"])
        keys.append(np.concatenate([b.column("key").to_numpy() for b in _refined(iter([rows]))]).reshape(pairs, -1))
    assert (keys[0] == keys[1]).any(axis=1).all()


def test_sets_at_the_threshold_share_a_signature():
    rng = np.random.default_rng(0)
    for size in (3, 4, 8, 30, 100, 1000):
        for _ in range(30):
            items = rng.integers(0, 1 << 52, size + max(1, size // 3), np.uint64)
            small, large = np.sort(items[:size]), np.sort(items)
            if size / len(items) >= 0.75:
                keys, bounds = signatures(np.concatenate([small, large]), np.array([0, size, size + len(items)]))
                assert set(keys[:bounds[1]].tolist()) & set(keys[bounds[1]:].tolist())


def test_linked_pairs_counts_intersections_exactly():
    base = np.arange(100, dtype=np.int64)
    sets = [base, np.concatenate([base[:86], 1000 + base[:14]]), np.concatenate([base[:85], 2000 + base[:15]]), base[:0]]
    left, right = linked_pairs(np.concatenate(sets), np.array([len(s) for s in sets]))
    assert {(int(a), int(b)) for a, b in zip(left, right, strict=True)} == {(0, 1)}  # 86 / 114 and 85 / 115


def test_a_run_too_long_to_compare_is_connected_as_a_whole():
    n = RUN + 10
    links = _run_links(np.zeros(n, np.int64), np.arange(n), np.zeros((n, 64), np.uint8), None)
    assert len(links) == n - 1


def test_connected_components_of_chains_cycles_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(201, 200), (202, 201), (200, 202)]
    links += [(5, 5), (100, 130)]
    nodes = {n for pair in links for n in pair}
    found = dict(connected_components(spark.createDataFrame([*links, (None, 3)], "a long, b long")).collect())
    want = closure(nodes, links)
    assert found == {n: c for n, c in want.items() if n != c}
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 16))
    rows = [(i, (centres[i % 60] + rng.normal(size=16) * (0.05 + 0.2 * (i % 3))).tolist()) for i in range(900)]
    rows += [(900 + i, rows[0][1]) for i in range(50)]
    return rows + [(1000, None), (1001, []), (1002, [0.0] * 16), (1003, [math.nan] * 16), (1004, [None, 1.0]),
                   (1005, [1.0, 2.0]), (1006, [math.inf] * 16), (None, rows[0][1]), (1007, [2 * x for x in rows[0][1]])]


def test_near_duplicates_match_all_pairs(spark, vectors):
    found = {r.vec_id: r for r in near_duplicates(spark.createDataFrame(vectors, "vec_id long, embedding array<double>")).collect()}
    assert len(found) == len(vectors)
    usable = [(i, v) for i, v in vectors if i is not None and v is not None and len(v) == 16
              and all(map(math.isfinite, v)) and any(v)]
    units = np.array([v for _, v in usable])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = np.triu(units @ units.T >= 0.95, 1)
    ids = [i for i, _ in usable]
    links = [(ids[a], ids[b]) for a, b in zip(*np.nonzero(near), strict=True)]
    counted = sum(found[i].n_links for i in ids) / 2
    assert 0.98 * len(links) <= counted <= len(links)
    want = closure(ids, links)
    assert np.mean([found[i].component_id == want[i] for i in ids]) > 0.98
    for i in (1000, 1001, 1002, 1003, 1004, 1005, 1006):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)
    assert found[None].component_id is None


def test_a_dense_group_is_neither_parted_nor_copied_over_and_over():
    """A third of the vectors lie close together, so that any split of theirs goes through their middle."""
    rng = np.random.default_rng(3)
    centre = rng.normal(size=64)
    units = np.concatenate([centre / np.linalg.norm(centre) + rng.normal(size=(4000, 64)) * 0.028, rng.normal(size=(8000, 64))])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked, together, copies = units[:1000] @ units[:1000].T >= 0.95, np.zeros((1000, 1000), bool), 0
    for seed in range(6):
        rows, leaves = grow(units[::3], 12, 0.95, seed).leaves(units)
        copies += np.mean(np.bincount(rows)[:4000])
        leaves, rows = leaves[rows < 1000], rows[rows < 1000]
        order = np.argsort(leaves)
        for held in np.split(rows[order], np.flatnonzero(np.diff(leaves[order])) + 1):
            together[np.ix_(held, held)] = True
    assert together[linked].all() and copies < 40  # 460 copies, and 1 % of the links missed, if all nodes are split


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
