"""Importance resampling, hard negatives and toxicity against plain Python, on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from rowsmith.llm import hard_negatives, importance, toxicity
from rowsmith.llm.toxicity_grammar import GRAMMAR, INSULT, NEGATION, OTHER, SPEECH, TARGET, THREAT

ASCII_LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def runs(text: str | None) -> tuple[int, list[int]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))
    return len(words), [zlib.crc32(f.encode()) % importance.BUCKETS for f in [*words, *map(" ".join, zip(words, words[1:]))]]


def test_resampling_equals_brute_force(spark):
    rng = random.Random(1)
    words = ["alpha", "Beta", "é", "ΣΑΣ", "x1", "ÀB", "the"]
    texts = [" -".join(rng.choice(words) for _ in range(rng.choice([3, 25, 60]))) for _ in range(60)]
    texts += [None, "", "!?", "the " * 70_000, texts[0], texts[0]]
    target = ["alpha beta " * 5, None]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, key string, rank int")
    found = importance.resample(docs.repartition(3), spark.createDataFrame([(t,) for t in target], "text string"))

    corpus, wanted = (Counter(b for t in part for b in runs(t)[1]) for part in (texts, target))
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + 10000) / ((corpus[b] + 1) * (wanted.total() + 10000))))
            for b in range(importance.BUCKETS)}
    rows = {}
    for i, text in enumerate(texts):
        size, buckets = runs(text)
        weight = sum(gain[b] for b in buckets) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = (len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), size)
    order = sorted((i for i in rows if rows[i][3] >= 20), key=lambda i: (-rows[i][2], i))
    ranks = {i: n for n, i in enumerate(order[: 25 * len(order) // 100], 1)}
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in found.collect()} == {
        i: (*row[:3], ranks.get(i)) for i, row in rows.items()}
    assert importance.resample(docs.limit(0), docs).count() == 0


def test_resampling_with_null_and_repeated_keys(spark):
    docs = spark.createDataFrame([(None, "a " * 30), (None, "a " * 30), (1, "b " * 30), (1, "b " * 30)], "doc_id long, text string")
    rows = importance.resample(docs, docs.limit(0), percent=100).collect()
    assert sorted(r["rank"] for r in rows) == [1, 2, 3, 4]


def brute_negatives(rows: list[tuple], anchors: set[int]) -> set[tuple]:
    found = set()
    for a, a_label, a_vec in rows:
        if a not in anchors:
            continue
        others = sorted((-int(np.dot(a_vec, v)), i, label) for i, label, v in rows if i != a)
        for s, p, _ in [o for o in others if o[2] == a_label][:5]:
            near = [o for o in others if o[2] != a_label and 50 * -s <= 100 * -o[0] <= 95 * -s]
            found |= {(a, p, n, i, -s, -score) for n, (score, i, _) in enumerate(near[:3], 1)}
    return found


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 16)
    monkeypatch.setattr(hard_negatives, "SAMPLE_ROWS", 20)
    monkeypatch.setattr(hard_negatives, "DIRECTIONS", 6)
    monkeypatch.setattr(hard_negatives, "ANCHORS_SENT", 7)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, 6))
    rows = [(i, int(rng.integers(3)), (centres[i % 5] + rng.normal(size=6) / 3).tolist()) for i in range(400)]
    rows += [(400 + i, i % 3, rows[0][2]) for i in range(60)] + [(470, 1, [0.0] * 6), (471, 1, [1e-4] * 6), (472, 7, [0.5] * 6)]
    odd = [(900, None, [1.0] * 6), (901, 1, None), (902, 1, [1.0, None] * 3), (903, 1, [math.nan] * 6), (904, 1, [1.0]), (None, 1, [1.0] * 6)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, embedding array<double>, cell string")
    anchors = {i for i, *_ in rows if i % 10 == 0 or i >= 470}
    asked = spark.createDataFrame([(i,) for i in [*anchors, 900, 901, 5000]], "vec_id long")
    whole = [(i, label, np.floor(256 * np.array(v))) for i, label, v in rows]
    found = hard_negatives.mine_hard_negatives(table, asked).collect()
    assert {tuple(r) for r in found} == brute_negatives(whole, anchors) and len(found) > 300
    assert hard_negatives.mine_hard_negatives(table.limit(0), asked).count() == 0


def test_grammar_weighs_clauses():
    def weight(*symbols: int) -> float:
        return GRAMMAR.best([(s, 1.0) for s in symbols])

    assert weight(OTHER, INSULT) == 1.0
    assert weight(TARGET, OTHER, INSULT) == weight(INSULT, OTHER, TARGET) == 1.5
    assert weight(NEGATION, OTHER, INSULT) == 0.25
    assert weight(NEGATION, OTHER, OTHER, OTHER, INSULT) == 1.0
    assert weight(SPEECH, TARGET, INSULT) == 0.5
    assert (weight(THREAT), weight(THREAT, TARGET), weight(OTHER, TARGET)) == (0.0, 2.0, 0.0)


def test_composed_grammar_equals_its_parts_one_after_another():
    from rowsmith.llm import toxicity_grammar as G

    def outputs(machine, symbols):
        paths = {(0, ()): None}
        for symbol in symbols:
            paths = {(after, (*out, written)): None for state, out in paths for after, written, _ in machine.arcs[state, symbol]}
        return {out for state, out in paths if state in machine.final}

    for clause in itertools.product(range(6), repeat=4):
        texts = {clause}
        for part in (G.denials(), G.reports(), G.aims()):
            texts = {out for text in texts for out in outputs(part, text)}
        assert GRAMMAR.best([(s, 1.0) for s in clause]) == max(sum(G.CLAUSE_WEIGHTS.get(s, 0) for s in text) for text in texts)


def test_toxicity_is_learned_from_labels(spark):
    rng = random.Random(4)
    # Made-up words; two of them mark the texts labelled toxic.
    plain = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(200)]

    def text(toxic: bool) -> str:
        words = rng.choices(plain, k=60)
        for at in rng.sample(range(60), 4 if toxic else 0):
            words[at] = rng.choice(["zorkling", "Zorkish", "wuggo"])
        return " ".join(words) + "."

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(900, None, "x"), (901, "", "x"), (None, rows[0][1], "x"), (0, rows[0][1], "x")],
                                 "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows if i % 5] + [(None, 1), (1, None)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(docs, labels).collect()
    assert len(found) == 404
    score = {r.doc_id: r for r in found if r.doc_id is not None}
    held_out = [(score[i].predicted, toxic) for i, _, toxic in rows if i % 5 == 0]
    assert sum(p == t for p, t in held_out) >= 78
    assert score[900].predicted == score[901].predicted == 0 and all(0 <= r.score <= 1 for r in found)
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0
    assert all(not r.predicted for r in toxicity.score_toxicity(docs, labels.limit(0)).collect())
