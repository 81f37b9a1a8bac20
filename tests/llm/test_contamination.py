"""Benchmark passages found by the join, against a search through all words."""

import hashlib
import re

from strata.llm.contamination import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def searched(documents, items):
    """(n_words, n_hit, n_items, items_sha256) of each document, by comparing every place with every passage."""
    passages = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            passages.setdefault(tuple(w[i:i + 10]), set()).add(item or "")
    sizes = {len(p) for p in passages}
    for doc_id, text in documents:
        w, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if (p := tuple(w[i:i + size])) in passages:
                    hit.update(range(i, i + size))
                    found |= passages[p]
        yield doc_id, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()


def result(spark, documents, items):
    docs = documents if not isinstance(documents, list) else spark.createDataFrame(documents, "doc_id long, text string")
    rows = find_contamination(docs, spark.createDataFrame(items, "item_id string, text string")).collect()
    assert all(r.contaminated == (r.n_hit > 0) for r in rows)
    return sorted(((r.doc_id, r.n_words, r.n_hit, r.n_items, r.items_sha256) for r in rows), key=str)


def test_made_up_items_match_a_plain_search(spark, documents, corpus):
    texts = [r[1] for r in corpus if r[1]]
    items = [(f"i{k}", " ".join(texts[k].split()[5:5 + n])) for k, n in enumerate([1, 2, 3, 4, 9, 10, 11, 25, 60, 12] * 3)]
    items += [("none", None), ("empty", " ."), (None, texts[9]), ("i4", "other words of the same item"),
              ("word", "word"), ("words", "word " * 12), ("é", "é" * 50 + "\x85x \U0001f600"), ("i0", items[0][1])]
    got = result(spark, documents, items)
    assert got == sorted(searched([r[:2] for r in corpus], items), key=str)
    assert sum(r[2] > 0 for r in got) > 20


def test_a_passage_must_fit_into_the_text(spark):
    """Made-up passages that are cut at the start or end of a text, or run on into the next one."""
    w = [f"w{i}" for i in range(30)]
    docs = [(1, " ".join(w[1:12])), (2, " ".join(w[:9])), (3, w[9]), (4, " ".join(w[:10])), (5, " ".join(["x", *w, "y"])),
            (6, ", ".join(w[5:16]).upper())]
    items = [("a", " ".join(w[:10])), ("b", " ".join(w[2:14])), ("c", " ".join(w[28:])), ("d", " ".join(w[4:15]))]
    assert result(spark, docs, items) == sorted(searched(docs, items), key=str)


def test_empty_tables(spark, documents, empty):
    assert {r[2:4] for r in result(spark, documents, [])} == {(0, 0)}
    assert result(spark, empty, [("a", "some words")]) == []
