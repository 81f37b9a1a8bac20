"""Packing, fingerprints, mixing, line removal, URL rules and classifiers on made-up rows."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from strata.llm.fingerprints import fingerprint_edits
from strata.llm.importance import importance_sample, kth_largest
from strata.llm.language import identify_languages, train
from strata.llm.lines import drop_site_boilerplate
from strata.llm.mixing import STRETCH, mix_sources, stretch_turns, tempered_weights
from strata.llm.packing import fullest, pack_documents, pack_in_order, plan_sequences
from strata.llm.toxicity import learn_toxicity, score_toxicity
from strata.llm.urls import judge_urls


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packing_is_an_exact_round_trip(documents, corpus, tokenizer):
    from tokenizers import Tokenizer

    coder = Tokenizer.from_file(tokenizer)
    want = Counter()
    for row in corpus:
        ids = coder.encode(row[1] or "", add_special_tokens=False).ids + [1]
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = np.array(ids[start:start + 4096], "<u4")
            want[row[0], piece, start, len(part), zlib.crc32(part.tobytes())] += 1
    found = pack_documents(documents, tokenizer).collect()
    assert Counter(tuple(r[:5]) for r in found) == want
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(sequences) == math.ceil(sum(r.length for r in found) / 4096)


def test_packing_an_empty_table(empty, tokenizer):
    assert pack_documents(empty, tokenizer).collect() == []
    assert pack_in_order(empty, empty.selectExpr("doc_id", "1L AS slot"), tokenizer).collect() == []


def test_packing_in_order_places_every_piece_once(documents, tokenizer):
    slots = documents.select("doc_id", F.coalesce(F.col("doc_id") * 16, F.lit(0)).alias("slot")).distinct()
    found = pack_in_order(documents, slots, tokenizer, run_tokens=3000).collect()
    assert Counter(tuple(r[:5]) for r in found) == Counter(tuple(r[:5]) for r in pack_documents(documents, tokenizer).collect())
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length, r.doc_id or 0))
    assert sorted(sequences) == list(range(len(sequences))) and len(sequences) > 5
    for places in sequences.values():
        ends = [offset + length for offset, length, _ in sorted(places)]
        assert [offset for offset, _, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 4096
    first = [min(i for *_, i in sequences[s]) // 4 for s in sorted(sequences)]
    assert first[0] == 0 and first[-1] > 20


def test_fullest_combination_is_the_best_there_is():
    rng = random.Random(1)
    for _ in range(60):
        left = {rng.randrange(1, 40): rng.randrange(1, 4) for _ in range(6)}
        lengths = sorted(left, reverse=True)
        sums = {lengths[0]}
        for size, n in left.items():
            for _ in range(n - (size == lengths[0])):
                sums |= {s + size for s in sums if s + size <= 50}
        pattern = fullest(lengths, left, 50)
        assert sum(size * n for size, n in pattern.items()) == max(sums)
        assert all(n <= left[size] for size, n in pattern.items())


def test_plan_places_every_piece_once():
    histogram = {4096: 7, 3000: 5, 1000: 9, 96: 40, 1: 3}
    plan = plan_sequences(histogram, 4096)
    filled = Counter()
    for size, n in histogram.items():
        rows = [r for r in plan.tolist() if r[0] == size]
        for rank in range(n):
            _, first, sequence, each, _ = [r for r in rows if r[1] <= rank][-1]
            filled[sequence + (rank - first) // each] += size
    assert max(filled.values()) <= 4096
    assert len(filled) == math.ceil(sum(size * n for size, n in histogram.items()) / 4096)


def test_fingerprints_and_edits(documents, corpus):
    rows = [(i, t or "") for i, t, *_ in corpus if i is not None]
    rows = sorted(dict(rows).items(), reverse=True)
    found = defaultdict(list)
    for r in fingerprint_edits(documents.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])).collect():
        found[r.doc_id].append(r)
    def split(text):
        passages = re.split(r"(?<=[.!?])\s+|(?<=[\u3002\uff01\uff1f\u0964])|\n", text)
        cut = lambda p: " ".join(w + "\n" * (xxhash.xxh64_intdigest(w.encode(), 42) % 8 == 0) for w in p.split(" ")).split("\n")
        return {piece for p in passages for piece in (cut(p) if len(p) >= 300 else [p]) if piece}

    share = lambda a, b: len(a & b) / len(a | b) if a | b else 1.0
    prints = {}
    for k, (doc_id, text) in enumerate(rows):
        following = rows[(k + 1) % len(rows)][1]
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        [r] = found[doc_id]
        assert r.n_chars == len(text)
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert r.near_edited == pytest.approx(share(split(text), split(edited)))
        assert r.near_next == pytest.approx(share(split(text), split(following)))
        assert prints.setdefault(text, r.fingerprint) == r.fingerprint
        assert prints.setdefault(edited, r.edited_fingerprint) == r.edited_fingerprint


def test_half_a_text_without_sentences_is_still_known(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(4000)]
    texts = [(i, " ".join(rng.choices(words, k=120))) for i in range(200)]
    found = fingerprint_edits(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert min(r.near_edited for r in found) > 0.1 and max(r.near_next for r in found) < 0.1


def test_fingerprints_with_null_ids_repeats_and_no_rows(documents, empty, corpus):
    assert fingerprint_edits(documents).count() == len(corpus)
    assert fingerprint_edits(empty).collect() == []


@pytest.mark.parametrize("weights", [[1], [3, 1], [5, 3, 2, 2, 1], [997, 1, 1, 1], [7] * 9, [314159, 271828, 141421, 57721, 9],
                                     [10**9 + 7, 10**9 + 6, 998244353, 123456789, 1], [20011 - 97 * i for i in range(120)]])
def test_sources_stay_within_one_block_for_a_million_slots(weights):
    """Each stretch is worked out alone, yet they fit together and no rounding adds up."""
    total, served = sum(weights), [0] * len(weights)
    for number in range(1_000_000 // STRETCH):
        turns = list(stretch_turns(number, weights, [10**12] * len(weights)))
        assert [slot for slot, *_ in turns] == list(range(sum(served), sum(served) + len(turns)))
        for slot, i, k in turns:
            assert k == served[i]
            served[i] += 1
            # block k comes within its window, which keeps the count within one of the exact share
            assert k * total // weights[i] <= slot < -(-(k + 1) * total // weights[i])


def test_mix_places_all_documents_in_proportion(spark):
    rows = [(i, "a" * 10, "big" if i % 3 else "small") for i in range(1200)] + [(2000, None, None), (2001, "", "big")]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"),
                        {"big": 2, "small": 1}, block_chars=100).collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    assert all(r.release <= r.slot < r.deadline for r in found)
    blocks = {(r.source, r.block): r.slot for r in found if r.source}
    assert len(set(blocks.values())) == len(blocks)
    for slot in range(4, 120, 7):
        before = Counter(source for (source, _), s in blocks.items() if s < slot)
        assert abs(before["big"] - slot / 2) < 1 and abs(before["small"] - slot / 4) < 1


def test_many_small_sources_take_turns(spark):
    """A third of the text has no source; the rest is from 600 equal sources with three blocks each."""
    rows = [(i, "a" * 100, f"s{i % 600}") for i in range(1800)] + [(2000 + i, "a" * 100, None) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix_sources(docs, tempered_weights(docs), block_chars=100).collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    assert all(r.release <= r.slot < r.deadline for r in found)
    assert len({r.slot for r in found}) == len(found)
    order = sorted(found, key=lambda r: r.slot)
    assert {r.block for r in order if r.source and r.slot < 600} == {0}
    share = 900**0.5 / (900**0.5 + 600 * 3**0.5)
    for slot in range(100, 1800, 100):
        assert abs(sum(r.source is None for r in order[:slot]) - slot * share) < 2
    served = Counter(r.source for r in order[:1240] if r.source)
    assert len(served) == 600 and max(served.values()) - min(served.values()) <= 1


def test_mix_with_odd_rows(documents, empty, corpus):
    assert mix_sources(documents, tempered_weights(documents)).count() == len(corpus)
    assert mix_sources(empty, tempered_weights(empty)).collect() == []


def test_site_boilerplate_is_dropped_but_once(spark):
    rows = [(i, f"menu\n\ntext {i}\nmenu\nnotice {i % 12}", "a", "x") for i in range(100)]
    rows += [(200 + i, "menu\nother", "b", "x") for i in range(3)] + [(300, None, "a", "x"), (None, "menu\nlast", "a", "x")]
    pages = spark.createDataFrame(rows, "doc_id long, text string, source string, line string")
    found = drop_site_boilerplate(pages)
    assert found.columns == [*pages.columns, "dropped_lines"]
    got = {r.doc_id: r for r in found.collect()}
    assert got[0].text == rows[0][1] and got[0].dropped_lines == 0
    assert got[5].text == "\ntext 5\nnotice 5" and got[5].dropped_lines == 2
    assert got[50].text == "\ntext 50"  # each notice is on 8 of 102 pages
    assert got[201].text == "menu\nother" and got[300].text is None and got[None].text == "last"


def test_site_boilerplate_with_odd_rows(documents, empty, corpus):
    assert drop_site_boilerplate(documents).count() == len(corpus)
    assert drop_site_boilerplate(empty).collect() == []


RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def test_url_rules_and_verdicts(spark):
    cases = {"http://A.Example.ORG/es/5": ("a.example.org", "/es/5", "example.org/es/"),
             "https://example.org/en/17?x=1": ("example.org", "/en/17", "example.org/en/1"),
             "https://example.org/en/27#a": ("example.org", "/en/27", "org/"), "http://notexample.org": ("notexample.org", "", None),
             "http://x.com/de/": ("x.com", "/de/", "com/de/"), "http://x.com?u=http://y.org/es/": ("x.com", "", None),
             "mailto:a@b.org/": ("", "", None), None: ("", "", None), "": ("", "", None), "x://É.COM/fr/é": ("É.com", "/fr/é", "com/fr/")}
    rows = [(i, url, "s") for i, url in enumerate(cases)]
    rows += [(100 + i, f"https://w{i % 7}.shop.com/de/{i}", "s") for i in range(80)]
    rows += [(300 + i, f"https://w{i % 7}.club.org/page/{i}", "s") for i in range(80)]
    rows += [(500, "https://w1.shop.com/item/5", "s"), (501, "https://w1.club.org", "s")]
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, score string"), RULES).collect()}
    assert len(found) == len(rows)
    for i, want in enumerate(cases.values()):
        assert (found[i].host, found[i].path, found[i].rule) == want
        if want[2]:
            assert found[i].verdict == RULES[want[2]]
    assert (found[500].verdict, found[501].verdict) == ("block", "allow")


def test_hosts_outside_the_training_urls_are_known(spark, monkeypatch):
    monkeypatch.setattr("strata.llm.urls.TRAINING_URLS", 200)
    rows = [(i, f"https://x{1000 + i % 600}.com/{'de' if i % 2 else 'fr'}/{1000 + i}") for i in range(2400)]
    rows += [(5000 + i, f"https://x{1000 + i}.com/at/{1000 + i}") for i in range(600)]
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string"), RULES).collect()}
    right = [found[5000 + i].verdict == ("block" if i % 2 else "allow") for i in range(600)]
    assert found[5000].rule is None and np.mean(right) > 0.99


def test_urls_without_examples(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    assert judge_urls(pages, RULES).first().verdict == "allow"
    assert judge_urls(pages.where("false"), RULES).collect() == []


def test_toxicity_finds_held_out_insults(spark):
    """Made-up words: a text is toxic if it has a word that starts with "zark"."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice(["ba", "do", "ki", "lu", "me", "sa"]) for _ in range(rng.randrange(1, 5)))
    rows = []
    for i in range(900):
        words = [word() for _ in range(rng.choice([5, 60, 300]))]
        if i % 4 == 0:
            words[rng.randrange(len(words))] = "zark" + word()
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    rows += [(1000, None, 1), (1001, "", 0), (None, "ba", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = learn_toxicity(table, table, F.col("doc_id") < 700)
    found = {r.doc_id: r for r in score_toxicity(table, model).collect()}
    assert len(found) == len(rows)
    assert np.mean([found[i].predicted == toxic for i, _, toxic in rows[700:900]]) > 0.95
    assert found[1000].score == found[1001].score == 0


def test_toxicity_without_labels_or_rows(documents, empty):
    labels = documents.select("doc_id", F.lit(None).cast("int").alias("toxic"))
    assert learn_toxicity(documents, labels, F.lit(True)) is None
    assert {r.score for r in score_toxicity(documents, None).collect()} == {0.0}
    assert score_toxicity(empty, None).collect() == []


def test_language_of_held_out_texts(spark):
    rng = random.Random(5)
    parts = {"xx": ["ka", "to", "ri", "mu"], "yy": ["schl", "ung", "eit", "ver"], "zz": ["œu", "ê", "ai", "que"]}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(rng.choice([2, 40]))), lang)
            for i in range(600) for lang in [rng.choice(list(parts))]]
    rows += [(1000, None, "xx"), (1001, "12 !?", "xx"), (1002, "", None), (None, "kato", None)]
    found = {r.doc_id: r for r in identify_languages(
        spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.col("doc_id") < 400).collect()}
    assert np.mean([found[i].lang_pred == lang for i, _, lang in rows[400:600]]) > 0.97
    assert [found[i].lang_pred for i in (1000, 1001, 1002)] == ["und"] * 3


def test_language_depends_on_the_text_alone():
    """A batch gives the answers of its texts taken one by one, in any order, down to a single letter."""
    rng = random.Random(8)
    texts = ["".join(rng.choices("abcdé ", k=rng.choice([0, 1, 2, 3, 9, 300]))) for _ in range(200)]
    model = train([t for t in texts if t] * 2, ["xx" if "é" in t else "yy" for t in texts if t] * 2)

    def scores(batch):
        data = [t.encode() for t in batch]
        return model.scores(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))

    alone = np.concatenate([scores([t]) for t in texts])
    assert np.allclose(scores(texts), alone) and np.allclose(scores(texts[::-1]), alone[::-1])
    assert scores(["é"])[0, 0] > 0.5 > scores(["a"])[0, 0]


def test_language_with_odd_rows(documents, empty, corpus):
    assert {r.lang_pred for r in identify_languages(documents, F.lit(True)).collect()} == {"aa", "und"}
    assert {r.lang_pred for r in identify_languages(documents, F.lit(False)).collect()} == {"und"}
    assert identify_languages(empty, F.lit(True)).collect() == []


def test_sample_prefers_texts_like_the_target(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices(["good", "fine", "clear", "also"] if i % 2 else ["buy", "now", "cheap", "also"], k=30)))
            for i in range(400)]
    table = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    found = importance_sample(table, table.where("doc_id < 100 AND doc_id % 2 = 1").select("doc_id"), 0.5).collect()
    chosen = [r.doc_id for r in found if r.selected]
    assert len(found) == 402 and len(chosen) == 201
    assert sum(i % 2 for i in chosen) >= 198


def test_sample_with_odd_rows(documents, empty, corpus):
    assert importance_sample(documents, documents.select("doc_id")).count() == len(corpus)
    assert importance_sample(empty, empty.select("doc_id")).collect() == []


def test_kth_largest_matches_sorting(spark):
    values = [random.Random(7).gauss(0, 1) for _ in range(3000)] + [0.5] * 500
    table = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 700, 1100, 3500):
        assert kth_largest(table, "v", k, direct=50) == sorted(values, reverse=True)[k - 1]
