"""Document quality by attention over passages.

A label says that a document is bad, not where. Every passage of a document is
therefore encoded on its own, a gated attention layer learns from the labels of
whole documents which passages matter, and the weighted sum of the encodings is
scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from paylens.llm.sampling import sample_rows
from paylens.llm.text_arrays import Words, flat_text, slices

SAMPLE_ROWS = 2500
PASSAGE_WORDS = 48
HIDDEN, ATTENTION = 16, 8
EPOCHS, RATE, DECAY = 200, 0.03, 1e-4

# Kinds of bytes whose shares describe a passage; kind 0 is all that is not listed.
_KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b"!?", b"#*$%&<>", b"|", b".,;:", bytes(range(0x80, 0x100)))
_KIND = np.zeros(256, dtype=np.uint8)
for _number, _members in enumerate(_KINDS, 1):
    _KIND[list(_members)] = _number
FEATURES = len(_KINDS) + 1 + 6


def passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of each text, and the number of the first passage of each text.

    A passage is PASSAGE_WORDS words with what stands between them; the last
    one may be shorter. A text without words has one passage of zeros.
    """
    data, offsets = flat_text(column)
    words = Words(data, offsets, lower=False)
    count = np.diff(words.first)
    parts = np.maximum(1, -(-count // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(parts)])
    features = np.zeros((first[-1], FEATURES))
    if not len(words.starts):
        return features, first[:-1]
    owner = np.repeat(np.arange(len(count)), count)
    place = np.arange(len(owner)) - words.first[owner]
    passage = first[owner] + place // PASSAGE_WORDS
    begins = np.flatnonzero(np.diff(passage, prepend=-1))
    filled = passage[begins]
    n_words = np.diff(np.append(begins, len(passage))).astype(float)
    ends = words.ends[np.append(begins[1:], len(passage)) - 1]
    starts = words.starts[begins]
    kinds = _KIND[data]
    size = (ends - starts).astype(float)
    for kind in range(len(_KINDS) + 1):
        totals = np.concatenate([[0], np.cumsum(kinds == kind, dtype=np.int64)])
        features[filled, kind] = (totals[ends] - totals[starts]) / size
    at = len(_KINDS) + 1
    features[filled, at] = np.log1p(n_words)
    features[filled, at + 1] = np.log(size / n_words)
    for lag, column_number in ((1, at + 2), (2, at + 3), (3, at + 4)):
        same = np.zeros(len(passage))
        same[lag:] = (words.hashes[lag:] == words.hashes[:-lag]) & (passage[lag:] == passage[:-lag])
        features[filled, column_number] = np.add.reduceat(same, begins) / n_words
    features[:, at + 5] = np.log1p(np.repeat(parts, parts))
    return features, first[:-1]


@dataclass
class QualityModel:
    """Weights of the encoder, the gated attention and the score, and the scale of the features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, features: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """All layers for passages ``features``, whose documents begin at ``first``."""
        w = self.weights
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        hidden = np.tanh(x @ w["encode"] + w["encode_bias"])
        content, gate = np.tanh(hidden @ w["content"]), 1 / (1 + np.exp(-hidden @ w["gate"]))
        energy = (content * gate) @ w["attend"]
        owner = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(features))))
        share = np.exp(energy - np.maximum.reduceat(energy, first)[owner])
        share /= np.add.reduceat(share, first)[owner]
        document = np.add.reduceat(share[:, None] * hidden, first)
        logit = document @ w["score"] + w["score_bias"]
        return {"x": x, "hidden": hidden, "content": content, "gate": gate, "owner": owner, "share": share, "document": document, "score": 1 / (1 + np.exp(-logit))}

    def gradients(self, layers: dict[str, np.ndarray], first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean cross-entropy."""
        w, hidden, share, owner = self.weights, layers["hidden"], layers["share"], layers["owner"]
        error = (layers["score"] - labels) / len(labels)
        to_document = error[:, None] * w["score"]
        to_hidden = share[:, None] * to_document[owner]
        to_share = (hidden * to_document[owner]).sum(axis=1)
        to_energy = share * (to_share - np.add.reduceat(share * to_share, first)[owner])
        mixed = layers["content"] * layers["gate"]
        to_mixed = to_energy[:, None] * w["attend"]
        to_content = to_mixed * layers["gate"] * (1 - layers["content"] ** 2)
        to_gate = to_mixed * mixed * (1 - layers["gate"])
        to_hidden += to_content @ w["content"].T + to_gate @ w["gate"].T
        to_input = to_hidden * (1 - hidden**2)
        return {
            "encode": layers["x"].T @ to_input,
            "encode_bias": to_input.sum(axis=0),
            "content": hidden.T @ to_content,
            "gate": hidden.T @ to_gate,
            "attend": mixed.T @ to_energy,
            "score": layers["document"].T @ error,
            "score_bias": error.sum(),
        }

    def scores(self, column: pa.Array) -> np.ndarray:
        """Chance that each text is good."""
        features, first = passages(column)
        return self.forward(features, first)["score"] if len(first) else np.zeros(0)


def train(texts: list[str], labels: list[int], seed: int = 7) -> QualityModel:
    """Fit a model to whole texts and their labels, 1 for good and 0 for bad."""
    # A hundred texts at a time, as passages() needs many times their size for a moment.
    parts = [passages(pa.array(texts[i : i + 100], pa.string())) for i in range(0, max(1, len(texts)), 100)]
    before = np.cumsum([0, *(len(features) for features, _ in parts)])
    first = np.concatenate([begin + at for (_, begin), at in zip(parts, before)])
    features = np.concatenate([features for features, _ in parts])
    draw = np.random.default_rng(seed)
    shapes = {
        "encode": (FEATURES, HIDDEN), "encode_bias": (HIDDEN,), "content": (HIDDEN, ATTENTION), "gate": (HIDDEN, ATTENTION),
        "attend": (ATTENTION,), "score": (HIDDEN,), "score_bias": (),
    }
    weights = {name: draw.normal(0, 0.3, shape) for name, shape in shapes.items()}
    if not len(first):
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), weights)
    model = QualityModel(features.mean(axis=0), features.std(axis=0) + 1e-3, weights)
    target = np.array(labels, dtype=float)
    slope = {name: np.zeros(shape) for name, shape in shapes.items()}
    square = {name: np.zeros(shape) for name, shape in shapes.items()}
    for step in range(1, EPOCHS + 1):
        for name, g in model.gradients(model.forward(features, first), first, target).items():
            g = g + DECAY * weights[name]
            slope[name] = 0.9 * slope[name] + 0.1 * g
            square[name] = 0.999 * square[name] + 0.001 * g * g
            change = slope[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8)
            weights[name] = weights[name] - RATE * change
    return model


def fit(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality) and the texts of ``docs`` (doc_id, text).

    At most ``rows`` labelled documents are used, with their whole texts. Rows
    without a label are left out. Without any, the model is untrained and its
    scores mean nothing.
    """
    known = labels.where(F.col("quality").isNotNull())
    sample = {row.doc_id: row.quality for row in sample_rows(known, rows).select("doc_id", "quality").collect()}
    found = docs.where(F.col("doc_id").isin(list(sample))).select("doc_id", "text").dropDuplicates(["doc_id"]).collect()
    found.sort(key=lambda row: row.doc_id)
    return train([row.text or "" for row in found], [sample[row.doc_id] for row in found])


def score(docs: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """``docs`` with the chance that each text is good, between 0 and 1.

    All columns and rows stay; a column named ``name`` is replaced. Null and
    empty texts are scored as texts without words.
    """
    kept = docs.drop(name)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                scores = pa.array(shared.value.scores(part.column("text")), pa.float64())
                yield pa.RecordBatch.from_arrays([*part.columns, scores], [*part.schema.names, name])

    return kept.mapInArrow(run, StructType([*kept.schema, StructField(name, DoubleType())]))
