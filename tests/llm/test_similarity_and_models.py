"""Similarity against brute force, and models by held-out accuracy. All texts are made up for these tests."""

from __future__ import annotations

import random
import re

import corpus_pipeline
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paylens.llm import jaccard_join, language_id, order_minhash, quality_model
from paylens.llm.components import connect
from paylens.llm.queries import fold
from paylens.llm.tables import read_table

from .conftest import ODD_TEXTS


def brute_groups(texts: dict[int, str | None], share: int = 85, words: int = 4) -> dict[int, int]:
    sets = {}
    for doc, text in texts.items():
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc] = {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
    group = {doc: doc for doc in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= share * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {doc: low if g == high else g for doc, g in group.items()}
    return group


def edited_copies() -> dict[int, str]:
    """Chains of edits, so that some members of a group are linked only through others."""
    draw = random.Random(3)
    texts = {}
    for base in range(6):
        words = [f"w{draw.randrange(4000)}" for _ in range(draw.choice([9, 40, 150, 400]))]
        for _ in range(25):
            texts[len(texts)] = " ".join(words)
            for _ in range(draw.randrange(1 + len(words) // 60 + base % 2)):
                words[draw.randrange(len(words))] = f"w{draw.randrange(4000)}"
    return texts


def test_groups_equal_brute_force(spark, odd, empty):
    texts = edited_copies()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {row.doc_id: row.component_id for row in jaccard_join.join(docs).collect()}
    assert found == brute_groups(texts)
    rows = jaccard_join.join(odd).collect()
    expected = brute_groups(dict(enumerate(ODD_TEXTS)))
    assert len(rows) == len(ODD_TEXTS) + 1 and all(row.component_id == expected[row.doc_id] for row in rows)
    assert jaccard_join.join(empty).count() == 0


def near_misses() -> dict[int, str]:
    """Texts that lack the threshold by little, with lines and passages that nearly all of them share."""
    draw = random.Random(5)
    line, texts = " ".join(f"c{i}" for i in range(12)), {}
    for size in (30, 120, 700):
        base = [f"v{size}x{i}" for i in range(size)]
        for changes in (size // 50, size // 45, size // 40) * 8:
            words = list(base)
            for _ in range(changes + 1):
                words[draw.randrange(size)] = f"u{draw.randrange(10**6)}"
            texts[len(texts)] = line + " " + " ".join(words)
    for _ in range(40):
        texts[len(texts)] = line + " " + " ".join(f"s{draw.randrange(10**6)}" for _ in range(draw.choice([2, 20])))
    return texts


@pytest.mark.parametrize("common, block", [(1000, 1 << 22), (5, 4000)])
def test_groups_just_below_the_threshold_equal_brute_force(spark, monkeypatch, common, block):
    """Also with n-grams too common to count one by one, and with families cut into blocks."""
    monkeypatch.setattr(jaccard_join, "COMMON", common)
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    texts = near_misses()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    assert {row.doc_id: row.component_id for row in jaccard_join.join(docs).collect()} == brute_groups(texts)


def test_links_of_a_family_are_fewer_than_its_sets():
    draw = np.random.default_rng(1)
    base = draw.integers(0, 2**63, 300, dtype=np.uint64)
    family = [np.unique(np.append(base[i // 2 :], draw.integers(0, 2**63, i // 2, dtype=np.uint64))) for i in range(40)]
    links = list(jaccard_join.links_between(family, np.ones(40, bool), 85))
    assert len(links) == 39


def test_an_id_on_two_texts_loses_only_the_copy(spark):
    a, b = "one two three four five six seven", "quite another text that has no copy at all"
    rows = [(3, a), (5, a), (5, b), (5, b), (None, a), (None, b + " but ends otherwise"), (9, None)]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, row string, document int")
    kept = corpus_pipeline.one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([(3, a), (5, b), (None, b + " but ends otherwise"), (9, None)], key=str)


def phrases_by_hand(text: str, learned: str) -> int:
    """Greedy parse of a text into the longest pieces that occur in what was learned."""
    count, at = 0, 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at : end + 1] in learned:
            end += 1
        count, at = count + 1, end
    return count


def test_phrases_equal_a_plain_parse(monkeypatch):
    """Texts of up to 3,000 letters, so that phrases run on over the ends of stretches."""
    monkeypatch.setattr(language_id, "STRETCH", 16)
    draw = random.Random(8)
    learned = "".join(draw.choice("abc") for _ in range(400))
    texts = ["".join(draw.choice("abc") for _ in range(n)) for n in (1, 15, 16, 17, 100, 3000)] + [learned[50:350], ""]
    symbols = language_id._symbols(pa.array([learned]))[0]
    model = language_id.LanguageModel(["x"], [language_id.automaton(symbols)], np.ones(1))
    assert model.costs(pa.array(texts))[:, 0].tolist() == [phrases_by_hand(t, learned) for t in texts]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (7, 7)], "a long, b long")
    assert {row.node: row.root for row in connect(links).collect()} == {i: 0 for i in range(1, 41)} | {100: 99}


def test_fingerprints_notice_order_and_edits(spark, odd, empty):
    draw = random.Random(2)
    parts = [" ".join(f"w{draw.randrange(900)}" for _ in range(60)) for _ in range(6)]
    whole, moved = order_minhash.fingerprint("".join(parts).encode()), order_minhash.fingerprint("".join(parts[::-1]).encode())
    edited = order_minhash.fingerprint(("".join(parts) + " end").encode())
    assert order_minhash.likeness(whole, edited) > 0.9 > order_minhash.likeness(whole, moved) > 0
    rows = sorted(order_minhash.compare_with_edits(odd.dropDuplicates(["doc_id"])).collect())
    for i, row in enumerate(rows):
        text, after = ODD_TEXTS[i] or "", ODD_TEXTS[(i + 1) % len(rows)] or ""
        cut = len(text) // 4
        assert (row.n_chars, row.edited) == (len(text), text[: len(text) - cut] + after[:cut])
        assert 0 <= row.near_edited <= 1 and (row.near_next == 1) == ((ODD_TEXTS[i] or "") == after)
    assert order_minhash.compare_with_edits(empty).count() == 0
    assert order_minhash.fingerprints(odd).count() == len(ODD_TEXTS) + 1


def test_languages_of_held_out_documents(spark, data_root, odd, empty):
    docs = read_table(spark, f"{data_root}/sf0.01", "documents")
    model = language_id.fit(docs.where(fold(4) != 2))
    found = language_id.identify(docs.where(fold(4) == 2), model)
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count()
    rows = {row.doc_id: row for row in language_id.identify(odd, model).collect()}
    assert [rows[i].lang_pred for i in range(4)] == ["und"] * 4 and rows[5].lang_pred != "und"
    nothing = language_id.fit(empty.withColumn("lang", F.lit(None).cast("string")))
    assert {row.lang_pred for row in language_id.identify(odd, nothing).collect()} == {"und"}


def test_quality_of_held_out_documents(spark, data_root, odd):
    docs = read_table(spark, f"{data_root}/sf0.1", "documents")
    labels = read_table(spark, f"{data_root}/sf0.1", "labels")
    model = quality_model.fit(docs, labels.where(fold(5) != 0), rows=800)
    found = quality_model.score(docs.join(labels.where(fold(5) == 0), "doc_id"), model).select("quality", "score").toPandas()
    assert ((found.score >= 0.3) == (found.quality == 1)).mean() > 0.95
    assert all(0 <= row.score <= 1 for row in quality_model.score(odd, model).collect())


def test_gradients_of_the_quality_model():
    texts, labels = ["good words here " * 30, "# # #", "", "A A A A B"], np.array([1.0, 0, 1, 0])
    model = quality_model.train(texts, labels.tolist())
    features, first = quality_model.passages(pa.array(texts))
    slopes = model.gradients(model.forward(features, first), first, labels)

    def loss() -> float:
        score = model.forward(features, first)["score"]
        return float(-(labels * np.log(score) + (1 - labels) * np.log(1 - score)).mean())

    for name in ("encode", "content", "gate", "attend", "score"):
        weights = model.weights[name]
        at = np.unravel_index(np.abs(slopes[name]).argmax(), weights.shape)
        before, step = weights[at], 1e-5
        weights[at] = before + step
        up = loss()
        weights[at] = before - step
        assert abs((up - loss()) / (2 * step) - slopes[name][at]) < 1e-6
        weights[at] = before


def test_pipeline_keeps_the_columns_of_documents(spark, data_root):
    tables = f"{data_root}/sf0.001"
    docs = read_table(spark, tables, "documents")
    odd_rows = docs.limit(2).union(docs.limit(1)).union(docs.limit(1).withColumn("text", F.lit(None).cast("string")))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, odd_rows, tables).columns == docs.columns
        assert stage(spark, docs.limit(0), tables).count() == 0
    pieces = corpus_pipeline.run(spark, tables)
    assert 0 < pieces.select("doc_id").distinct().count() < docs.count()
