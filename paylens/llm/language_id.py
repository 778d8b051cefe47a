"""Language identification by cross-parsing against labelled text.

For each language, a suffix automaton holds every substring of some labelled
text. A document is cut into the longest phrases that occur there, one after
the other. The better the language fits, the longer the phrases and the fewer
of them; each costs about the logarithm of the labelled text's length in bits,
and the language with the fewest bits wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from paylens.llm.sampling import sample_rows
from paylens.llm.text_arrays import flat_text, slices

UNKNOWN = "und"
SAMPLE_ROWS = 48
SAMPLE_CHARS = 1500
# Texts are parsed in stretches of so many letters, many stretches at a time.
STRETCH = 256

# Symbols of lower-case UTF-8: 0 for all that separates words, then a-z, then the bytes above ASCII in 64 classes.
_SYMBOLS = np.zeros(256, dtype=np.uint8)
_SYMBOLS[ord("a") : ord("z") + 1] = np.arange(1, 27)
_SYMBOLS[0x80:] = 27 + np.arange(128) % 64
ALPHABET = 27 + 64


def _symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Texts as symbols, with one separator between words, and the offsets of the texts."""
    data, offsets = flat_text(pc.utf8_lower(column.cast(pa.large_string())))
    symbols = _SYMBOLS[data]
    kept = symbols != 0
    kept[1:] |= symbols[:-1] != 0
    places = np.concatenate([[0], np.cumsum(kept)])
    return symbols[kept], places[offsets]


def automaton(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix automaton of a text: the column of each symbol, and next states by (state, column).

    The next state is -1 where no substring goes on. Column 0 is shared by all
    symbols that the text lacks.
    """
    edges: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for symbol in symbols.tolist():
        new = len(edges)
        edges.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at != -1 and symbol not in edges[at]:
            edges[at][symbol] = new
            at = link[at]
        if at != -1:
            target = edges[at][symbol]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(edges)
                edges.append(dict(edges[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at != -1 and edges[at].get(symbol) == target:
                    edges[at][symbol] = copy
                    at = link[at]
                link[target] = link[new] = copy
        last = new
    used = np.unique(symbols)
    columns = np.zeros(ALPHABET, dtype=np.int64)
    columns[used] = np.arange(1, len(used) + 1)
    table = np.full((len(edges), len(used) + 1), -1, dtype=np.int32)
    for state, steps in enumerate(edges):
        if steps:
            table[state, columns[list(steps)]] = list(steps.values())
    return columns, table


def count_phrases(symbols: np.ndarray, table: np.ndarray, begin: np.ndarray, size: np.ndarray, goes_on: np.ndarray) -> np.ndarray:
    """How many phrases end within each stretch of symbols, parsed greedily with an automaton.

    A stretch that ``goes_on`` takes up the phrase that the stretch before it
    left open. All are first parsed as if none did, and again from where that
    phrase stands; as parses soon meet, few need a third time.
    """
    first, steps = np.maximum(table[0], 0), table.ravel()
    entered, left, ended = (np.zeros(len(begin), dtype=np.int64) for _ in range(3))
    again = np.arange(len(begin))
    while len(again):
        again = again[np.argsort(-size[again], kind="stable")]
        active = np.searchsorted(-size[again], -np.arange(size[again[0]]), side="left")
        at, state, count = begin[again], entered[again], np.zeros(len(again), dtype=np.int64)
        for place, n in enumerate(active.tolist()):
            symbol = symbols[at[:n] + place]
            reached = steps[state[:n] * table.shape[1] + symbol]
            stops = reached < 0
            count[:n] += stops
            state[:n] = np.where(stops, first[symbol], reached)
        left[again], ended[again] = state, count
        before = np.where(goes_on, np.roll(left, 1), 0)
        again = np.flatnonzero(before != entered)
        entered = before
    return ended


@dataclass(frozen=True)
class LanguageModel:
    """The languages, their automata and the bits that a phrase of each costs."""

    languages: list[str]
    automata: list[tuple[np.ndarray, np.ndarray]]
    bits: np.ndarray

    def costs(self, column: pa.Array) -> np.ndarray:
        """Bits for each text (row) in each language (column)."""
        symbols, offsets = _symbols(column)
        lengths = np.diff(offsets)
        stretches = -(-lengths // STRETCH)
        owner = np.repeat(np.arange(len(lengths)), stretches)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        begin, size = offsets[owner] + number * STRETCH, np.minimum(STRETCH, lengths[owner] - number * STRETCH)
        totals = np.zeros((len(lengths), len(self.languages)))
        for language, (columns, table) in enumerate(self.automata):
            phrases = count_phrases(columns[symbols], table, begin, size, number > 0)
            totals[:, language] = (np.bincount(owner, phrases, len(lengths)) + (lengths > 0)) * self.bits[language]
        return totals

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score of each text."""
        if not self.languages:
            return [UNKNOWN] * len(column), np.zeros(len(column))
        costs = self.costs(column)
        best = costs.argmin(axis=1)
        score = 1 / np.exp2(np.clip(costs.min(axis=1, keepdims=True) - costs, -60, 0)).sum(axis=1)
        plain = pc.fill_null(pc.match_substring_regex(column, "[A-Za-z]"), False).to_numpy(zero_copy_only=False)
        for i in np.flatnonzero(~plain).tolist():
            plain[i] = any(map(str.isalpha, column[i].as_py() or ""))
        names = [self.languages[i] if letters else UNKNOWN for i, letters in zip(best.tolist(), plain.tolist())]
        return names, np.where(plain, score, 0.0)


def fit(labelled: DataFrame, rows: int = SAMPLE_ROWS, chars: int = SAMPLE_CHARS) -> LanguageModel:
    """Learn the languages of ``labelled`` (doc_id, text, lang).

    The model is fitted on a sample of bounded size: the whole texts of
    ``rows`` documents per language, of those that have at most ``chars``
    characters. Rows without language or text teach nothing; without any, every
    text is of unknown language.
    """
    usable = labelled.where(F.col("lang").isNotNull() & (F.length("text") <= chars))
    sample = sample_rows(usable, rows, F.col("lang")).select("doc_id", "lang", "text")
    texts: dict[str, list[str]] = {}
    for row in sorted(sample.collect()):
        texts.setdefault(row.lang, []).append(row.text)
    languages = sorted(texts)
    learned = [_symbols(pa.array([" ".join(texts[language])]))[0] for language in languages]
    bits = np.array([np.log2(len(symbols) + 2) for symbols in learned])
    return LanguageModel(languages, [automaton(symbols) for symbols in learned], bits)


def identify(docs: DataFrame, model: LanguageModel, language: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with the language of each text and a score between 0 and 1.

    All columns and rows of ``docs`` stay; columns named like the two new ones
    are replaced. The language is ``und``, with score 0, if the text is null or
    has no letter. The score is the share of the chosen language when the bits
    of all languages are read as probabilities.
    """
    kept = docs.drop(language, score)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                names, scores = shared.value.predict(part.column("text").cast(pa.string()))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                    [*part.schema.names, language, score],
                )

    added = [StructField(language, StringType()), StructField(score, DoubleType())]
    return kept.mapInArrow(run, StructType([*kept.schema, *added]))
