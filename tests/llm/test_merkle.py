"""The stored hash trees against trees built in plain Python."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import merkle
from strata.llm.merkle import address, build_manifest, size, verify_documents


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    values = ["" if v is None else str(v) for v in row]
    return digest(*["-" if v is None else f"{len(s.encode())}:{s}" for v, s in zip(row, values)])


def climb(nodes):
    """The root of some nodes, and each node's siblings up to it."""
    places, proofs, layer = list(range(len(nodes))), [[] for _ in nodes], list(nodes)
    while len(layer) > 1:
        for i, place in enumerate(places):
            run = place // 16 * 16
            proofs[i] += layer[run:place] + layer[place + 1:run + 16]
            places[i] = place // 16
        layer = [digest(*layer[i:i + 16]) for i in range(0, len(layer), 16)]
    return layer[0], proofs


def expected(rows):
    """(doc_id, leaf, subroot, root, hash of the siblings) of rows (doc_id, source, lang, n_chars, text)."""
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(row)))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [climb([x[2] for x in sorted(sources[s])]) for s in names]
    root, above = climb([subroot for subroot, _ in trees])
    return sorted((x[1] if x[0] else -1, x[2], subroot, root, digest(*own, *upper))
                  for name, (subroot, proofs), upper in zip(names, trees, above)
                  for x, own in zip(sorted(sources[name]), proofs))


def found(result):
    return sorted((-1 if r.doc_id is None else r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in result)


COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def test_odd_rows_match_a_plain_tree(documents, corpus):
    rows = [(r[0], r[3], r[2], r[4], r[1]) for r in corpus]
    result = verify_documents(build_manifest(documents), documents).collect()
    assert found(result) == expected(rows)
    assert all(r.verified and r.folded_root == r.root for r in result)


@pytest.mark.parametrize("n, sources", [(1, 1), (2, 2), (17, 1), (600, 40), (4097, 1), (9000, 2)])
def test_every_size_matches_a_plain_tree(spark, n, sources):
    """The larger ones need several stored subtrees for one source."""
    docs = spark.range(n).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % sources).alias("source"),
                                 F.lit(None).cast("string").alias("lang"), F.lit(1).alias("n_chars"), F.lit("é").alias("text"))
    rows = [(i, f"s{i % sources}", None, 1, "é") for i in range(n)]
    assert found(verify_documents(build_manifest(docs), docs).collect()) == expected(rows)


def test_changed_and_missing_documents_do_not_verify(documents):
    changed = documents.where("doc_id IS NULL OR doc_id != 7").withColumn(
        "text", F.when(F.col("doc_id") == 3, "other").otherwise(F.col("text")))
    result = verify_documents(build_manifest(documents), changed).collect()
    assert {r.doc_id for r in result if not r.verified} == {3, 7}
    assert all((r.folded_root is None) == (r.doc_id == 7) for r in result)


def test_an_empty_table_has_no_root(empty):
    manifest = build_manifest(empty)
    assert manifest.root is None
    assert verify_documents(manifest, empty).collect() == []


@pytest.mark.parametrize("levels", [1, 2, 3, 4, 5])
def test_each_node_has_its_own_address(levels):
    found = np.concatenate([address(d, np.arange(merkle.FANOUT**d), levels) for d in range(levels)])
    assert sorted(found) == list(range(size(levels)))
