"""Toxicity scoring with a bidirectional gated recurrent network and attention pooling, trained in numpy.

The network reads a text in overlapping windows of words. A word enters as what its characters and the word as a
whole say about toxicity: the log odds, over the labelled training texts, of its byte n-grams and of its hash.
The network weighs these signals in context; attention picks the words that matter in a window, and a text is as
toxic as its worst window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import settle, small_side
from strata.llm.text import segment_max, text_chunks, word_hashes, word_starts

WINDOW, STRIDE = 64, 48  # words
HIDDEN = 8
BUCKETS = 1 << 19
ORDERS = (4, 5)  # bytes per character n-gram
INPUTS = len(ORDERS) + 2
TRAINING_TEXTS = 8000  # about as many labelled texts are used for training
BATCH = 2048


def signal_ids(data: np.ndarray, offsets: np.ndarray) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """For each input kind, table buckets and each word's offsets in them; then each text's offsets in the words."""
    words, bounds = word_hashes(data, offsets)
    starts = word_starts(data, offsets)
    low = data | ((data >= 65) & (data <= 90)).astype(np.uint8) << 5
    blank = np.flatnonzero((low == 32) | ((low >= 9) & (low <= 13)))
    stop = np.append(starts[1:], len(data))
    found = []
    rolled = low.astype(np.uint32)
    for n in range(2, max(ORDERS) + 1):
        if len(low) < n:
            rolled = rolled[:0]
        else:
            rolled = rolled[:-1] * np.uint32(65599) + low[n - 1:]
        if n not in ORDERS:
            continue
        inside = np.ones(len(rolled), bool)
        for back in range(n):  # an n-gram that holds white space or runs into the next word is none
            at = blank - back
            inside[at[(at >= 0) & (at < len(rolled))]] = False
            at = starts[1:] - back if back else starts[:0]
            inside[at[(at >= 0) & (at < len(rolled))]] = False
        kept = np.cumsum(np.concatenate([[0], inside]))
        buckets = (rolled[inside] * np.uint32(2654435761)) >> np.uint32(32 - 19)
        edges = np.minimum(np.append(starts, len(rolled)), len(rolled))
        found.append((buckets.astype(np.int32), kept[edges]))
    found.append(((words >> np.uint64(45)).astype(np.int32), np.arange(len(words) + 1)))
    return found, bounds


def word_inputs(data: np.ndarray, offsets: np.ndarray, odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The network's inputs for each word (signals, then 1 for a real word), and each text's word offsets."""
    found, bounds = signal_ids(data, offsets)
    inputs = np.ones((INPUTS, bounds[-1]), np.float32)
    for row, (buckets, edges) in enumerate(found):
        inputs[row] = segment_max(odds[row][buckets], edges)
    return inputs, bounds


def log_odds(texts: list[str], toxic: np.ndarray) -> np.ndarray:
    """How much more often toxic texts contain each bucket than the average text, smoothed towards no difference."""
    counts = np.zeros((2, INPUTS - 1, BUCKETS), np.float32)
    row = 0
    for first, end, data, offsets in text_chunks(pa.array(texts, pa.string())):
        found, bounds = signal_ids(data, offsets)
        for kind, (buckets, edges) in enumerate(found):
            owner = np.repeat(np.arange(end - first), np.diff(edges[bounds]))
            once = np.unique(owner.astype(np.int64) * BUCKETS + buckets)
            for label in (0, 1):
                chosen = toxic[first:end][once // BUCKETS] == label
                counts[label, kind] += np.bincount(once[chosen] % BUCKETS, minlength=BUCKETS)
        row = end
    share = np.clip(toxic.mean() if row else 0.5, 0.01, 0.99)
    rate = (counts[1] + 2 * share) / (counts.sum(axis=0) + 2)
    return (np.log(rate / (1 - rate)) - np.log(share / (1 - share))).astype(np.float32)


def windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of every window, and each text's offsets in the windows.

    Windows start every ``STRIDE`` words; a text's last one ends with the text unless the text is shorter.
    """
    lengths = np.diff(bounds)
    counts = np.where(lengths > 0, 1 + np.maximum(0, -(-(lengths - WINDOW) // STRIDE)), 0)
    ends = np.concatenate([[0], np.cumsum(counts)])
    turn = np.arange(ends[-1]) - np.repeat(ends[:-1], counts)
    latest = np.repeat(np.maximum(lengths - WINDOW, 0), counts)
    return np.repeat(bounds[:-1], counts) + np.minimum(turn * STRIDE, latest), ends


def cut(inputs: np.ndarray, starts: np.ndarray, text_end: np.ndarray) -> np.ndarray:
    """Inputs of the given windows as (word, input, window); places beyond the text's end are all 0."""
    at = starts + np.arange(WINDOW)[:, None]
    inside = at < text_end
    values = inputs[:, np.where(inside, at, 0)] * inside
    return np.ascontiguousarray(values.transpose(1, 0, 2))


class Network:
    """Gated recurrent units in both directions, attention over their states and a logistic output."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.normal(0, 0.3, shape)).astype(np.float32)
        self.weights = {"u": draw(2, 3 * HIDDEN, INPUTS), "w": draw(2, 3 * HIDDEN, HIDDEN), "b": draw(2, 3 * HIDDEN, 1),
                        "attend": draw(2, HIDDEN), "out": draw(2, HIDDEN), "bias": np.zeros(1, np.float32)}

    def states(self, x: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """States after each word, as (word, direction, unit, window); direction 1 reads from the end."""
        u, w, b = (self.weights[k] for k in "uwb")
        steps, _, n = x.shape
        h = np.zeros((2, HIDDEN, n), np.float32)
        out, saved = np.empty((steps, 2, HIDDEN, n), np.float32), []
        for t in range(steps):
            both = np.stack([x[t], x[steps - 1 - t]])
            given, past = u @ both + b, w @ h
            gates = 1 / (1 + np.exp(-(given[:, :2 * HIDDEN] + past[:, :2 * HIDDEN])))
            stay, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(given[:, 2 * HIDDEN:] + reset * past[:, 2 * HIDDEN:])
            if keep:
                saved.append((both, h, stay, reset, new, past[:, 2 * HIDDEN:]))
            h = new + stay * (h - new)
            out[t, 0], out[steps - 1 - t, 1] = h[0], h[1]
        return out, saved

    def pool(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Attention weights, pooled state and logit of each window."""
        attention = np.einsum("dh,tdhn->tn", self.weights["attend"], states)
        attention = np.exp(attention - attention.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = np.einsum("tn,tdhn->dhn", attention, states)
        return attention, pooled, np.einsum("dh,dhn->n", self.weights["out"], pooled) + self.weights["bias"]

    def logits(self, x: np.ndarray) -> np.ndarray:
        return self.pool(self.states(x)[0])[2]

    def gradients(self, x: np.ndarray, label: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weighted log loss, by backpropagation through time."""
        k, steps = self.weights, len(x)
        states, saved = self.states(x, keep=True)
        attention, pooled, logit = self.pool(states)
        error = ((1 / (1 + np.exp(-logit)) - label) * weight / weight.sum()).astype(np.float32)
        d_pooled = k["out"][:, :, None] * error
        relevance = np.einsum("dhn,tdhn->tn", d_pooled, states)
        d_attention = attention * (relevance - (attention * relevance).sum(axis=0))
        d_states = attention[:, None, None] * d_pooled + d_attention[:, None, None] * k["attend"][:, :, None]
        grad = {name: np.zeros_like(value) for name, value in k.items()}
        grad["out"], grad["bias"] = pooled @ error, error.sum(keepdims=True)
        grad["attend"] = np.einsum("tn,tdhn->dh", d_attention, states)
        dh = np.zeros_like(saved[0][1])
        for t in reversed(range(steps)):
            both, before, stay, reset, new, past = saved[t]
            dh = dh + np.stack([d_states[t, 0], d_states[steps - 1 - t, 1]])
            d_new = dh * (1 - stay) * (1 - new * new)
            d_stay = dh * (before - new) * stay * (1 - stay)
            d_reset = d_new * past * reset * (1 - reset)
            d_given = np.concatenate([d_stay, d_reset, d_new], axis=1)
            d_past = np.concatenate([d_stay, d_reset, d_new * reset], axis=1)
            grad["u"] += d_given @ both.transpose(0, 2, 1)
            grad["w"] += d_past @ before.transpose(0, 2, 1)
            grad["b"] += d_given.sum(axis=2, keepdims=True)
            dh = dh * stay + k["w"].transpose(0, 2, 1) @ d_past
        return grad

    def fit(self, x: np.ndarray, label: np.ndarray, weight: np.ndarray, steps: int = 400, rate: float = 0.02) -> None:
        """Adam over shuffled batches, in as many passes as the steps take."""
        rng = np.random.default_rng(1)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        while step < steps:
            for batch in np.array_split(rng.permutation(len(label)), max(1, len(label) // 256)):
                step += 1
                for k, g in self.gradients(x[:, :, batch], label[batch], weight[batch]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    change = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)
                    self.weights[k] -= rate * change.astype(np.float32)


@dataclass
class ToxicityModel:
    odds: np.ndarray
    network: Network
    slope: float = 1.0
    shift: float = 0.0

    def worst(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The highest window logit of each text; minus infinity without words."""
        inputs, bounds = word_inputs(data, offsets, self.odds)
        starts, ends = windows(bounds)
        text_end = np.repeat(bounds[1:], np.diff(ends))
        logits = [self.network.logits(cut(inputs, starts[i:i + BATCH], text_end[i:i + BATCH]))
                  for i in range(0, len(starts), BATCH)]
        return segment_max(np.concatenate([np.zeros(0, np.float32), *logits]), ends, -np.inf)

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Calibrated probability that each text is toxic; 0 without words."""
        worst = self.worst(data, offsets).astype(float)
        score = 1 / (1 + np.exp(-np.clip(self.slope * worst + self.shift, -500, 500)))
        return np.where(np.isfinite(worst), score, 0.0)


def train(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Fit the network on one window of each toxic text, its most suspicious, and two of each clean one.

    The signals of one half of the texts come from the other half, so the network learns how far to trust them
    on texts that it has not seen.
    """
    rng = np.random.default_rng(2)
    half = rng.permutation(len(texts)) % 2
    x, label, parts = [], [], []
    for fold in (0, 1):
        rows = np.flatnonzero(half == fold)
        odds = log_odds([texts[i] for i in np.flatnonzero(half != fold)], toxic[half != fold])
        for first, end, data, offsets in text_chunks(pa.array([texts[i] for i in rows], pa.string())):
            inputs, bounds = word_inputs(data, offsets, odds)
            starts, ends = windows(bounds)
            loudest = np.concatenate([inputs[:-1].max(axis=0), np.zeros(WINDOW, np.float32)])
            text_end = np.repeat(bounds[1:], np.diff(ends))
            heat = np.array([loudest[s:min(s + WINDOW, e)].max() for s, e in zip(starts, text_end, strict=True)])
            for i in range(end - first):
                if ends[i] == ends[i + 1]:
                    continue
                chosen = [ends[i] + int(heat[ends[i]:ends[i + 1]].argmax())]
                if not toxic[rows[first + i]]:
                    chosen.append(int(rng.integers(ends[i], ends[i + 1])))
                x.append(cut(inputs, starts[chosen], text_end[chosen]))
                label += [toxic[rows[first + i]]] * len(chosen)
            parts.append((data, offsets, odds, toxic[rows[first:end]]))
    network = Network()
    label = np.array(label, np.float32)
    if len(label) and 0 < label.mean() < 1:
        network.fit(np.concatenate(x, axis=2), label, np.where(label == 1, 0.25 / label.mean(), 1).astype(np.float32))
    worst = np.concatenate([ToxicityModel(odds, network).worst(data, offsets) for data, offsets, odds, _ in parts])
    slope, shift = calibrate(worst, np.concatenate([part[3] for part in parts]))
    return ToxicityModel(log_odds(texts, toxic), network, slope, shift)


def calibrate(logit: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn the worst window's logit into a text's probability, by Newton's method."""
    usable = np.isfinite(logit)
    x, y = np.stack([logit[usable], np.ones(usable.sum())]).astype(float), label[usable]
    if not len(y) or not 0 < y.mean() < 1:
        return 1.0, 0.0
    theta = np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(theta @ x, -30, 30)))
        slope = x @ (y - p) - 0.1 * (theta - [1, 0])
        theta = theta + np.clip(np.linalg.solve((x * (p * (1 - p))) @ x.T + 0.1 * np.eye(2), slope), -1, 1)
    return max(0.05, float(theta[0])), float(theta[1])


def learn_toxicity(documents: DataFrame, labels: DataFrame, may_learn: Column) -> ToxicityModel | None:
    """Train on about ``TRAINING_TEXTS`` labelled texts; None if no text is labelled.

    ``labels`` holds (doc_id, toxic); only rows where ``may_learn`` holds for the doc_id are used. They are drawn by
    a hash of doc_id, so a rerun learns the same.
    """
    usable = labels.where(may_learn & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    part = int(min(1.0, TRAINING_TEXTS / max(1, usable.count())) * 1_000_000)
    chosen = small_side(settle(
        usable.where(F.pmod(F.xxhash64(F.lit("toxic"), "doc_id"), F.lit(1_000_000)) < part)
        .groupBy(F.col("doc_id").alias("labelled")).agg(F.max("toxic").alias("toxic")), "toxicity-labels"))
    sample = (documents.select("doc_id", "text").where("text IS NOT NULL")
              .join(chosen, F.col("doc_id") == F.col("labelled")).select("doc_id", "text", "toxic")
              .toPandas().sort_values(["doc_id", "text"]))
    return train(sample["text"].tolist(), (sample["toxic"] > 0).to_numpy().astype(int)) if len(sample) else None


def score_toxicity(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Score whole texts: (doc_id, score, predicted), one row per input row.

    ``score`` is the probability that the text is toxic and ``predicted`` is 1 from 0.5 on. A text that is null or
    has no word scores 0, and so does every text without a model.
    """
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        lambda batches: _score(batches, model), "doc_id long, score double, predicted int")


def _score(batches: Iterator[pa.RecordBatch], model: ToxicityModel | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in text_chunks(batch.column("text")):
            score = model.scores(data, offsets) if model else np.zeros(end - first)
            yield pa.record_batch([batch.column("doc_id").slice(first, end - first), pa.array(score),
                                   pa.array((score >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])
