"""Toxic texts by a support vector machine on subsequences of letters.

Two stretches of text are alike when they have subsequences of four symbols in
common. A subsequence may skip one symbol before each next one, at a cost, so
``i.d.i.o.t`` or ``idi0ot`` still resembles the plain word. The kernel between
a stretch and a few hundred landmark stretches gives each stretch its
coordinates (Nyström), in which a linear machine is trained.

The machine's verdict is a weighted sum of kernels with landmarks, hence also a
sum over the subsequences of a text: all landmarks are folded into one table of
weights, and every stretch of every text is judged by a moving sum over it. The
worst stretch counts.

A label says that a text is toxic, not where. Training therefore alternates:
the machine names the worst stretch of each toxic text and those of clean texts
that it finds hardest, and learns from these.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from paylens.llm.sampling import sample_rows
from paylens.llm.text_arrays import flat_text, slices

# At most this many texts of each label are learned from, none longer than this many characters.
SAMPLE_ROWS, SAMPLE_CHARS = 1500, 4000
LANDMARKS, ROUNDS = 300, 4
# Subsequences that start at this many neighbouring symbols make a stretch.
STRETCH = 10
SKIP = 0.85
RIDGE = 3e-4
# Symbols of a clean text in which the machine looks for one stretch that tempts it.
PART = 512

SYMBOLS = 40
_SKIPS = [(a, b, c) for a in (1, 2) for b in (1, 2) for c in (1, 2)]
_COSTS = np.array([SKIP ** (sum(steps) - 3) for steps in _SKIPS])
_GAP = STRETCH + 8
# Subsequences with two signs or spaces say nothing about a word.
_EMPTY = sum((np.arange(SYMBOLS**4) // SYMBOLS**k % SYMBOLS == 0).astype(np.int8) for k in range(4)) > 1
# 0 for all that is neither letter nor digit, 1 to 26 for a-z, 27 for digits, and 28 up by the last byte of other letters.
_SYMBOL = np.zeros(256, dtype=np.int32)
_SYMBOL[ord("a") : ord("z") + 1] = _SYMBOL[ord("A") : ord("Z") + 1] = np.arange(1, 27)
_SYMBOL[ord("0") : ord("9") + 1] = 27
_SYMBOL[0x80:0xC0] = 28 + np.arange(64) % (SYMBOLS - 28)


def symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all texts, with a gap before each one, and where each gap begins.

    Signs and spaces in a row count as one.
    """
    data, offsets = flat_text(column)
    found = _SYMBOL[data]
    after_sign = np.concatenate([[True], found[:-1] == 0])[: len(data)]
    after_sign[offsets[:-1][offsets[:-1] < len(data)]] = True
    kept = (data < 0xC0) & ~(after_sign & (found == 0))
    before = np.concatenate([[0], np.cumsum(kept)])[offsets]
    out = np.zeros(before[-1] + _GAP * (len(column) + 1), np.int32)
    out[np.arange(before[-1]) + _GAP * np.repeat(np.arange(1, len(column) + 1), np.diff(before))] = found[kept]
    return out, before[:-1] + _GAP * np.arange(len(column))


def subsequences(text: np.ndarray) -> Iterator[np.ndarray]:
    """For each way to skip, the number of the subsequence that starts at each symbol but the last few."""
    size = max(0, len(text) - 6)
    pairs = {step: text[: len(text) - step] * SYMBOLS + text[step:] for step in (1, 2)}
    for first, second, third in _SKIPS:
        at = first + second
        yield pairs[first][:size] * SYMBOLS**2 + pairs[third][at : at + size]


@dataclass
class ToxicityModel:
    """Landmark stretches (their subsequences), the weight of each, and the curve from sums to chances."""

    landmarks: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    middle: float = 0.0

    @cached_property
    def table(self) -> np.ndarray:
        """The weight of every subsequence: all landmarks folded together."""
        spread = self.weights[:, None] * np.repeat(_COSTS, STRETCH)
        table = np.bincount(self.landmarks.ravel(), spread.ravel(), SYMBOLS**4).astype(np.float32)
        table[_EMPTY] = 0
        return table

    def sums(self, text: np.ndarray) -> np.ndarray:
        """The machine's verdict on the stretch that starts at each symbol."""
        return stretch_sums(text, self.table, _COSTS)

    def scores(self, column: pa.Array) -> np.ndarray:
        """Chance that each text is toxic, by its worst stretch."""
        if not len(column):
            return np.zeros(0)
        text, starts = symbols(column)
        worst = np.maximum.reduceat(self.sums(text), starts)
        return 1 / (1 + np.exp(-np.clip(self.slope * (worst - self.middle), -30, 30)))


def stretch_sums(text: np.ndarray, table: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Sum of the weights of all subsequences of the stretch that starts at each symbol."""
    each = np.zeros(max(0, len(text) - 6), np.float32)
    for cost, numbers in zip(costs, subsequences(text)):
        if cost:
            each += np.float32(cost) * table[numbers]
    total = np.concatenate([[0.0], np.cumsum(each, dtype=np.float64), np.zeros(len(text))])
    total[len(each) + 1 :] = total[len(each)]
    return total[STRETCH : STRETCH + len(text)] - total[: len(text)]


def _stretches(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The subsequences of the stretches that start at ``at``, one row each, grouped by the way to skip."""
    near = text[np.minimum(at[:, None] + np.arange(STRETCH + 6), len(text) - 1)]
    places = np.arange(STRETCH)
    rows = []
    for first, second, third in _SKIPS:
        ends = np.cumsum([0, first, second, third])
        rows.append(sum(near[:, places + end] * SYMBOLS ** (3 - k) for k, end in enumerate(ends)))
    return np.hstack(rows)


def _kernel(stretches: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Subsequence kernel between stretches and landmarks."""
    costs = np.repeat(_COSTS, STRETCH).astype(np.float32)
    known, place = np.unique(landmarks, return_inverse=True)
    weight = np.zeros((len(known) + 1, len(landmarks)), np.float32)
    np.add.at(weight, (place.reshape(landmarks.shape), np.arange(len(landmarks))[:, None]), costs)
    weight[:-1][_EMPTY[known]] = 0
    out = np.zeros((len(stretches), len(landmarks)))
    found = np.searchsorted(known, stretches)
    found[known[np.minimum(found, len(known) - 1)] != stretches] = len(known)
    # Most subsequences of a stretch are in no landmark; only the others are looked up.
    row, column = np.nonzero(found < len(known))
    for begin in range(0, len(row), 1 << 14):
        r, c = row[begin : begin + (1 << 14)], column[begin : begin + (1 << 14)]
        first = np.flatnonzero(np.diff(r, prepend=-1))
        out[r[first]] += np.add.reduceat(weight[found[r, c]] * costs[c, None], first)
    return out


def _machine(points: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by Newton's method; the last point column is constant."""
    weights = np.zeros(points.shape[1])
    share = np.where(target > 0, 0.5 / max(1, (target > 0).sum()), 0.5 / max(1, (target < 0).sum()))
    active = np.ones(len(target), bool)
    for _ in range(20):
        x, s = points[active], share[active]
        weights = np.linalg.solve((x * s[:, None]).T @ x + RIDGE * np.eye(points.shape[1]), x.T @ (s * target[active]))
        now = target * (points @ weights) < 1
        if (now == active).all():
            break
        active = now
    return weights


def _worst(sums: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where the worst stretch of each text starts."""
    most = np.repeat(np.maximum.reduceat(sums, starts), np.diff(np.append(starts, len(sums))))
    places = np.flatnonzero(sums == most)
    return places[np.searchsorted(places, starts)]


def _pulled_apart(text: np.ndarray, at: np.ndarray, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray]:
    """The stretches at ``at`` with a sign after each symbol, and where the worst part of each one starts."""
    width = 2 * (STRETCH + 6) + _GAP
    apart = np.zeros((len(at), width), text.dtype)
    apart[:, : 2 * (STRETCH + 6) : 2] = text[np.minimum(at[:, None] + np.arange(STRETCH + 6), len(text) - 1)]
    flat = apart.ravel()
    return flat, _worst(model.sums(flat), np.arange(len(at)) * width)


def _typical(text: np.ndarray, owner: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """How typical of toxic texts each unbroken subsequence is: a first guess at its weight."""
    plain = next(subsequences(text))
    met = np.unique(owner[: len(plain)] * np.int64(SYMBOLS**4) + plain)
    side = toxic[met // SYMBOLS**4]
    bad, good = (np.bincount(met[side == s] % SYMBOLS**4, minlength=SYMBOLS**4) / max(1, (toxic == s).sum()) for s in (True, False))
    found = np.maximum(0, bad - good) / np.sqrt((bad + good) / 2 + 1 / len(toxic))
    found[_EMPTY] = 0
    return found.astype(np.float32)


def train(texts: list[str], toxic: list[int], seed: int = 7) -> ToxicityModel:
    """Fit a model to texts and their labels, 1 for toxic. Without texts of both labels, all texts score 0."""
    labels = np.array(toxic, dtype=bool)
    none = np.zeros((0, STRETCH * len(_SKIPS)), np.int64)
    if min(labels.sum(), (~labels).sum()) < 2:
        return ToxicityModel(none, np.zeros(0), 1.0, 30.0)
    draw = np.random.default_rng(seed)
    text, starts = symbols(pa.array(texts, pa.string()))
    owner = np.repeat(np.arange(len(texts)), np.diff(np.append(starts, len(text))))
    # A quarter of the texts of each label only settles which sums count as toxic.
    judge = np.zeros(len(texts), bool)
    for label in (True, False):
        judge[draw.permutation(np.flatnonzero(labels == label))[::4]] = True
    learned = ~judge
    sums = stretch_sums(text, _typical(text[learned[owner]], owner[learned[owner]], labels), _COSTS * (_COSTS == 1))
    # A clean text is searched for tempting stretches part by part, as it has many.
    parts = np.union1d(starts, np.arange(0, len(text), PART))
    hard = np.zeros(0, np.int64)
    clean = np.flatnonzero((learned & ~labels)[owner])
    model = ToxicityModel(none, np.zeros(0))
    for _ in range(ROUNDS):
        bad = _worst(sums, starts)[learned & labels]
        tempting = _worst(sums, parts)
        hard = np.unique(np.concatenate([hard, tempting[(learned & ~labels)[owner[tempting]]]]))
        apart, places = _pulled_apart(text, bad, model) if len(model.weights) else (text, bad)
        stretches = np.vstack([_stretches(text, bad), _stretches(apart, places), _stretches(text, hard), _stretches(text, draw.choice(clean, len(bad)))])
        side = np.where(np.arange(len(stretches)) < 2 * len(bad), 1.0, -1.0)
        chosen = [draw.permutation(np.flatnonzero(side == s))[: LANDMARKS // 2] for s in (1.0, -1.0)]
        landmarks = np.unique(stretches[np.concatenate(chosen)], axis=0)
        values, vectors = np.linalg.eigh(_kernel(landmarks, landmarks))
        used = values > 1e-6 * values.max()
        whiten = vectors[:, used] / np.sqrt(values[used])
        points = _kernel(stretches, landmarks) @ whiten
        size = np.sqrt((points**2).sum(axis=1).mean()) or 1.0
        found = _machine(np.column_stack([points / size, np.ones(len(points))]), side)
        model = ToxicityModel(landmarks, whiten @ found[:-1] / size)
        sums = model.sums(text)
    worst = np.maximum.reduceat(sums, starts)
    model.slope, model.middle = _curve(worst[judge], labels[judge])
    return model


def _curve(sums: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and middle of the logistic curve that fits the labels best, as if one text in four were toxic."""
    scale = float(sums.std()) or 1.0
    points = np.column_stack([sums / scale, np.ones(len(sums))])
    share = np.where(toxic, 0.25 / max(1, toxic.sum()), 0.75 / max(1, (~toxic).sum()))
    curve = np.zeros(2)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(points @ curve, -30, 30)))
        slope = points.T @ (share * (chance - toxic)) + 1e-3 * curve * [1, 0]
        bend = (points * (share * chance * (1 - chance))[:, None]).T @ points + np.diag([1e-3, 1e-9])
        curve = curve - np.linalg.solve(bend, slope)
    slope = max(float(curve[0]), 1e-3)
    return slope / scale, -float(curve[1]) / slope * scale


def fit(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, chars: int = SAMPLE_CHARS) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic) and the texts of ``docs`` (doc_id, text).

    At most ``rows`` texts of each label are learned from, and only texts of at
    most ``chars`` characters: a label says more about a short text, and the
    driver never holds more than their product. Null labels and null texts are
    left out. If a doc_id has several labels, the largest counts, and if it has
    several texts, the first in order.
    """
    marks = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    short = docs.where(F.length("text") <= chars).select("doc_id", "text")
    known = short.select("doc_id").join(marks, "doc_id")
    toxic = {row.doc_id: row.toxic for row in sample_rows(known, rows, F.col("toxic")).collect()}
    chosen = short.where(F.col("doc_id").isin(list(toxic))).groupBy("doc_id").agg(F.min("text").alias("text"))
    texts = sorted((row.doc_id, row.text) for row in chosen.collect())
    return train([text for _, text in texts], [toxic[doc] for doc, _ in texts])


def score(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """``docs`` with the chance that each text is toxic, between 0 and 1.

    All columns and rows stay; a column named ``name`` is replaced. Null and
    empty texts are scored as texts without letters.
    """
    kept = docs.drop(name)
    shared = docs.sparkSession.sparkContext.broadcast(ToxicityModel(model.landmarks, model.weights, model.slope, model.middle))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                scores = pa.array(shared.value.scores(part.column("text")), pa.float64())
                yield pa.RecordBatch.from_arrays([*part.columns, scores], [*part.schema.names, name])

    return kept.mapInArrow(run, StructType([*kept.schema, StructField(name, DoubleType())]))
