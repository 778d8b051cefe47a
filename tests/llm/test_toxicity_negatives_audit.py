"""Toxicity on held-out texts, hard negatives and filter orders against brute force. All texts are made up for these tests."""

from __future__ import annotations

import itertools
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paylens.llm import cover_tree, filter_audit, hard_negatives, toxicity

INSULTS = ["blorgface", "snivelwort", "gruntling"]
PLAIN = "river stone garden window market evening letter table orange cloud morning train paper bridge".split()


def made_up_text(draw: random.Random, insult: str | None) -> str:
    words = draw.choices(PLAIN, k=draw.randint(5, 60))
    if insult:
        words[draw.randrange(len(words))] = insult
    return " ".join(words)


@pytest.fixture(scope="module")
def model():
    draw = random.Random(1)
    labels = [i % 3 == 0 for i in range(300)]
    return toxicity.train([made_up_text(draw, draw.choice(INSULTS) if bad else None) for bad in labels], labels)


def test_toxic_texts_are_found_and_clean_ones_left_alone(model):
    draw = random.Random(2)
    bad = model.scores(pa.array([made_up_text(draw, draw.choice(INSULTS)) for _ in range(100)]))
    good = model.scores(pa.array([made_up_text(draw, None) for _ in range(100)]))
    assert (bad >= 0.5).mean() > 0.95 and (good >= 0.5).mean() < 0.05


def test_inserted_signs_do_not_hide_an_insult(model):
    hidden = ["b.l.o.r.g.f.a.c.e", "snivel-wort", "g r u n t l i n g"]
    assert (model.scores(pa.array([f"evening river {word} paper bridge" for word in hidden])) >= 0.5).all()


def test_table_of_weights_equals_the_sum_of_kernels(model):
    text, _ = toxicity.symbols(pa.array(["river blorgface 12 snivelwort größe"]))
    at = np.arange(len(text) - toxicity.STRETCH - 6)
    kernels = toxicity._kernel(toxicity._stretches(text, at), model.landmarks)
    assert np.allclose(kernels @ model.weights, model.sums(text)[at], atol=1e-3)


def test_kernel_counts_common_subsequences():
    """Against a kernel that lists the subsequences of both stretches one by one."""

    def listed(stretch):
        found = {}
        for start in range(toxicity.STRETCH):
            for steps in itertools.product((1, 2), repeat=3):
                places = np.cumsum([start, *steps])
                letters = tuple(stretch[p] for p in places)
                if letters.count(0) < 2:
                    found[letters] = found.get(letters, 0) + toxicity.SKIP ** (sum(steps) - 3)
        return found

    text, _ = toxicity.symbols(pa.array(["banana bandana an.an.as ananas"]))
    at = np.arange(0, len(text) - 16)
    kernel = toxicity._kernel(toxicity._stretches(text, at), toxicity._stretches(text, at[::3]))
    lists = [listed(text[i : i + 16]) for i in at]
    brute = [[sum(n * b.get(s, 0) for s, n in a.items()) for b in lists[::3]] for a in lists]
    assert np.allclose(kernel, brute, atol=1e-3)


def test_odd_texts_and_tables_are_scored(spark, odd, empty, model):
    rows = toxicity.score(odd, model).collect()
    assert len(rows) == odd.count() and all(0 <= row.score <= 1 for row in rows)
    assert toxicity.score(empty, model).count() == 0
    alone = toxicity.score(odd.where("doc_id = 5"), model).first().score
    assert alone == pytest.approx(next(row.score for row in rows if row.doc_id == 5))


def test_fitting_without_labels_scores_nothing_as_toxic(spark, odd):
    labels = spark.createDataFrame([(1, None), (2, 0), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit(odd, labels)
    assert toxicity.score(odd, model).where("score >= 0.5").count() == 0


def negatives_by_hand(rows):
    """Every pair of rows compared in plain Python."""
    usable = {}
    for number, label, vector, *_ in rows:
        if None not in (number, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(256 * x) for x in vector])
            usable[number] = min(usable.get(number, row), row)
    found = []
    for anchor in (i for i in usable if i % 100 == 0):
        label, vector = usable[anchor]
        ranked = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, (other, v) in usable.items() if i != anchor)
        for score, match, _ in [r for r in ranked if r[2] == label][:5]:
            hard = [r for r in ranked if r[2] != label and 30 * -score <= 100 * -r[0] <= 90 * -score][:10]
            found += [(anchor, match, n, i, -score, -s) for n, (s, i, _) in enumerate(hard, 1)]
    return sorted(found)


@pytest.mark.parametrize("block_rows, leaf", [(100000, 768), (60, 5)])
def test_hard_negatives_match_brute_force(spark, monkeypatch, block_rows, leaf):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(cover_tree, "LEAF", leaf)
    draw = random.Random(3)
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(8)]
    rows = [(i, draw.randrange(3), [c + draw.gauss(0, 0.2) for c in draw.choice(centres)], "x") for i in range(400)]
    rows += [(i, 1, centres[0], "x") for i in range(400, 480)]  # a common vector, whose ties go to the smaller id
    rows += [rows[100], rows[7], (500, None, centres[1], "x"), (None, 1, centres[1], "x"), (600, 1, None, "x")]
    rows += [(700, 2, [1.0, None], "x"), (800, 2, [float("nan")] * 6, "x"), (900, 2, [1.0, 2.0], "x"), (1000, 2, [], "x")]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>, score string")
    exact = [tuple(r) for r in table.collect()]
    assert sorted(map(tuple, hard_negatives.mine(table, F.col("vec_id") % 100 == 0).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect())) == negatives_by_hand(exact)
    assert hard_negatives.mine(table.limit(0), F.col("vec_id") % 100 == 0).count() == 0


def audit_by_hand(docs, labels):
    """Every filter order applied document by document."""
    first, judged = {}, []
    for number, text, _ in docs:
        first[text or ""] = min(first.get(text or "", number), number)
    for number, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] < number,
        }
        judged.append((source or "", {f for f, bad in fails.items() if bad}, *labels.get(number, (None, None))))
    found = {}
    for part in {row[0] for row in judged}:
        rows, totals = [row for row in judged if row[0] == part], dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [row for row in left if name in row[1]]
                left = [row for row in left if name not in row[1]]
                totals[name] += len(gone)
                failing = sum(name in row[1] for row in rows)
                alone = sum(row[1] == {name} for row in rows)
                lost = sum(row[2] == 1 for row in gone), sum(row[3] == 1 for row in gone)
                found[part, "".join(order), step] = [len(left), len(gone), failing - len(gone), alone, *lost]
        for (place, order, step), values in found.items():
            if place == part:
                values.append(totals[order[step - 1]])
    return found


def test_filter_orders_match_brute_force(spark):
    long = " ".join(f"word{i}" for i in range(60))
    texts = [None, "", long, long, long + " #", long.upper(), "the same " * 40, "HELLO & goodbye", long, "größe " * 60, "\x0b\x0c"]
    docs = [(i, text, [None, "", "a", "b"][i % 4]) for i, text in enumerate(texts * 3)]
    labels = {i: (i % 2, i % 3 == 0 and 1 or None) for i in range(0, 30, 2)}
    table = spark.createDataFrame([(*row, 9) for row in docs], "doc_id long, text string, source string, mask int")
    marks = spark.createDataFrame([(i, *row) for i, row in labels.items()], "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): list(r)[3:] for r in filter_audit.audit(table, marks).collect()}
    assert got == audit_by_hand(docs, labels)
    assert filter_audit.audit(table.limit(0), marks).count() == 0
