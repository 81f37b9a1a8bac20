"""One local session for the corpus operators, and made-up documents with the odd rows that real tables hold."""

import random

import pytest

from strata.session import build_session


@pytest.fixture(scope="session")
def spark():
    return build_session("llm-tests", master="local[4]", shuffle_partitions=4, extra={"spark.driver.memory": "4g"})


@pytest.fixture(scope="session")
def corpus():
    """Made-up rows (doc_id, text, lang, source, n_chars, score): copies, edits, odd white space, nulls, repeats."""
    rng = random.Random(4)
    words = [a + b + c for a in ("ka", "lo", "mi", "ru") for b in ("n", "st", "v") for c in ("e", "o", "ai", "ur")]
    text = lambda n: " ".join(rng.choice(words) + rng.choice(["", "", "", ".", ",", "\n"]) for _ in range(n))
    rows = [[i, text(rng.choice([3, 20, 60, 200])), "aa", f"s{i % 4}"] for i in range(60)]
    for i in range(60, 100):
        edited = rows[rng.randrange(60)][1].split(" ")
        for _ in range(rng.randrange(4)):
            edited[rng.randrange(len(edited))] = rng.choice(words)
        rows.append([i, " ".join(edited), "aa", "s0"])
    rows += [[100, None, "aa", "s1"], [101, "", None, None], [102, " \n\t ", "aa", "s1"], [103, "ONE Two", "aa", "s1"],
             [104, "one\ttwo", "aa", "s1"], [105, "é" * 50 + "\x85x \U0001f600 y", "aa", None], [106, "word " * 9000, "aa", "s2"],
             [107, "x" * 30000, "aa", "s2"], [None, rows[0][1], "aa", "s1"], [103, "ONE Two", "aa", "s1"]]
    return [(*row, len(row[1] or ""), "clash") for row in rows]


@pytest.fixture(scope="session")
def documents(spark, corpus):
    return spark.createDataFrame(
        corpus, "doc_id long, text string, lang string, source string, n_chars long, score string").repartition(3)


@pytest.fixture(scope="session")
def empty(documents):
    return documents.where("false")
