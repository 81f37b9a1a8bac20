"""Language identification with averaged hashed subword embeddings and a linear softmax.

A text is the average of the embeddings of its byte n-grams; a linear layer on top gives the languages' scores.
Both are trained together by stochastic gradient descent. As the layer is linear, each n-gram's contribution to
every language is worked out once after training, and scoring a text is a sum of table rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.text import segment_sum, text_chunks

BUCKETS, WIDTH = 1 << 15, 16
ORDERS = (2, 3, 4)  # bytes per subword
TRAINING_TEXTS = 4000  # about as many labelled texts are used for training
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # what each n-gram bucket adds to each language's score
    bias: np.ndarray
    sharpness: float  # calibrates scores to the accuracy seen on texts kept from training
    least_score: float  # texts below this are rejected as uncertain

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of each language for each text."""
        total, n = np.zeros((len(offsets) - 1, len(self.languages))), np.zeros(len(offsets) - 1)
        for grams, bounds in subwords(data, offsets):
            table = self.table[grams]
            total += segment_sum(table, bounds)
            n += np.diff(bounds)
        return softmax(self.sharpness * (total / np.maximum(n, 1)[:, None] + self.bias))


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def subwords(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, the buckets of the texts' byte n-grams and each text's offsets; A-Z are lower-cased.

    A text is taken with a space before and after it, so even a single letter has n-grams; none spans two texts.
    """
    lengths = np.diff(offsets)
    code = np.full(len(data) + 2 * len(lengths), ord(" "), np.uint32)
    code[np.arange(len(data)) + np.repeat(2 * np.arange(len(lengths)) + 1, lengths)] = (
        data | ((data >= 65) & (data <= 90)).astype(np.uint8) << 5)
    ends = np.cumsum(lengths + 2)
    inside, rolled = np.ones(len(code), bool), code.copy()
    for n in range(2, max(ORDERS) + 1):
        if len(code) < n:
            break
        rolled = rolled[:-1] * np.uint32(257) + code[n - 1:]
        inside[ends - n + 1] = False  # an n-gram from here on would run into the next text
        if n in ORDERS:
            hashed = (rolled * np.uint32(2654435761) + np.uint32(n)) >> np.uint32(32 - 15)
            yield hashed[inside[:len(rolled)]], np.concatenate([[0], np.cumsum(np.maximum(lengths + 3 - n, 0))])


def train(texts: list[str], labels: list[str], seed: int = 11, epochs: int = 8, excerpt: int = 400) -> LanguageModel:
    """Fit embeddings and layer; a fifth of the texts calibrates the scores.

    Every step draws new n-grams from all over each whole text.
    """
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    label = np.array([languages.index(x) for x in labels])
    grams = []
    for text in texts:
        data = np.frombuffer(text.encode(), np.uint8)
        grams.append(np.concatenate([g for g, _ in subwords(data, np.array([0, len(data)]))]).astype(np.uint16))
    usable = np.array([i for i in rng.permutation(len(texts)) if len(grams[i])], int)
    kept, learned = usable[:len(usable) // 5], usable[len(usable) // 5:]
    embedding = rng.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    layer, bias = np.zeros((WIDTH, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    layer += rng.normal(0, 0.1, layer.shape)
    for epoch in range(epochs):
        rate = 1 - epoch / epochs
        for batch in np.array_split(rng.permutation(learned), max(1, len(learned) // 32)):
            drawn = [rng.choice(grams[i], excerpt) for i in batch]
            flat = np.concatenate(drawn) if drawn else np.zeros(0, int)
            if not len(flat):
                continue
            mean = embedding[flat].reshape(len(batch), excerpt, WIDTH).mean(axis=1)
            error = softmax(mean @ layer + bias)
            error[np.arange(len(batch)), label[batch]] -= 1
            error /= len(batch)
            back = np.repeat(error @ layer.T / excerpt, excerpt, axis=0)
            layer -= 2 * rate * mean.T @ error
            bias -= 0.2 * rate * error.sum(axis=0)
            order = np.argsort(flat, kind="stable")
            heads = np.flatnonzero(np.concatenate([[True], np.diff(flat[order].astype(np.int64)) != 0]))
            embedding[flat[order][heads]] -= 200 * rate * np.add.reduceat(back[order], heads)
    model = LanguageModel(languages, (embedding @ layer).astype(np.float32), bias, 1.0, 0.0)
    return _calibrated(model, [texts[i] for i in kept], label[kept])


def _calibrated(model: LanguageModel, texts: list[str], label: np.ndarray) -> LanguageModel:
    """Choose the sharpness of least log loss, and reject below the score that 99% of right answers exceed."""
    if not texts:
        return model
    data = [t.encode() for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(d) for d in data])])
    joined = np.frombuffer(b"".join(data), np.uint8)
    options = []
    for sharpness in 2.0 ** np.arange(-2, 5):
        model.sharpness = float(sharpness)
        scores = model.scores(joined, offsets)
        options.append((-np.log(scores[np.arange(len(label)), label] + 1e-9).mean(), model.sharpness, scores))
    _, model.sharpness, scores = min(options, key=lambda x: x[0])
    right = scores.max(axis=1)[scores.argmax(axis=1) == label]
    model.least_score = float(np.quantile(right, 0.01)) if len(right) else 0.0
    return model


def identify_languages(documents: DataFrame, may_learn: Column) -> DataFrame:
    """Predict each text's language: (doc_id, lang_pred, score, rejected), one row per input row.

    The model learns from about ``TRAINING_TEXTS`` texts with a known ``lang`` among the rows where ``may_learn``
    holds, drawn by a hash of doc_id. ``score`` is the calibrated probability of the predicted language and
    ``rejected`` marks predictions too uncertain to rely on. A text that is null or has no letter is ``und`` with
    score 0, and so is every text when there is nothing to learn from.
    """
    labelled = documents.where(may_learn & F.col("lang").isNotNull() & F.col("text").isNotNull())
    part = int(min(1.0, TRAINING_TEXTS / max(1, labelled.select("lang").count())) * 1_000_000)
    sample = (labelled.where(F.pmod(F.xxhash64(F.lit("lang"), "doc_id"), F.lit(1_000_000)) < part)
              .select("doc_id", "text", F.col("lang").cast("string"))
              .toPandas().sort_values(["doc_id", "text"]))
    model = train(sample["text"].tolist(), sample["lang"].tolist()) if len(sample) else None
    letters = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False))
    return documents.select("doc_id", F.when(letters, F.col("text")).alias("text")).mapInArrow(
        lambda batches: _predict(batches, model), "doc_id long, lang_pred string, score double, rejected boolean")


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        known = batch.column("text").is_valid().to_numpy(zero_copy_only=False) & (model is not None)
        for first, end, data, offsets in text_chunks(batch.column("text")):
            use = known[first:end]
            scores = model.scores(data, offsets) if model else np.zeros((end - first, 1))
            names = np.array(model.languages if model else [UNDETERMINED], object)
            best = np.where(use, scores.max(axis=1), 0.0)
            yield pa.record_batch([
                batch.column("doc_id").slice(first, end - first),
                pa.array(np.where(use, names[scores.argmax(axis=1)], UNDETERMINED), pa.string()),
                pa.array(best), pa.array(~use | (best < (model.least_score if model else 1)))],
                ["doc_id", "lang_pred", "score", "rejected"])
