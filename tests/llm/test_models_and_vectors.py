"""Chat windows, vector searches, language identification and quality on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest

from rowsmith.llm import byte_gru, chat, language, neighbour_graph, ngram_model, quality, selection, top_products
from rowsmith.llm.neighbour_graph import nearest_neighbours
from rowsmith.llm.top_products import top_inner_products


def test_chat_windows_restore_every_turn_once(spark):
    # Made-up chat turns, some imitating the template's own markers.
    texts = ["<|turn|>user<|text|>x<|end|>", "\\<|", "<\\|", "<", "|end|>", "plain words here", "", None, "\\\\", "a\nb"]
    rng = random.Random(2)
    rows = [(c, t, "system" if t == 0 and c % 2 else rng.choice(["user", "assistant", None]), rng.choice(texts), "x")
            for c in range(12) for t in range(c * 3 + 1)]
    rows += [rows[-1], (None, 1, "assistant", "no conversation", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, window string")
    windows = chat.format_conversations(turns, budget=40, history=6)
    found = {r.conv_id: r for r in chat.summarize_windows(windows).collect()}
    assert windows.where("window > 0").count() > 0
    for conversation in {r[0] for r in rows}:
        own = sorted((t, r or "", x or "") for c, t, r, x, _ in rows if c == conversation)
        learned = "".join(x for _, r, x in own if r == "assistant")
        got = found[conversation]
        assert got.turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in own).encode()).hexdigest()
        assert (got.n_turns, got.loss_chars) == (len(own), len(learned))
        assert got.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert chat.format_conversations(turns.limit(0)).count() == 0


def vectors(spark, count: int = 600):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.integers(-9, 10, 8)]) for i in range(count)]
    rows += [(count + i, rows[0][1]) for i in range(30)]
    odd = [(9001, None), (9002, [1.0, None] * 4), (9003, [math.nan] * 8), (9004, [math.inf] * 8), (9005, [1.0]), (None, [1.0] * 8)]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), dict(rows)


@pytest.mark.parametrize("block_rows", [top_products.BLOCK_ROWS, 7])
def test_top_products_equal_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(top_products, "BLOCK_ROWS", block_rows)
    table, rows = vectors(spark)
    found = {}
    for r in top_inner_products(table, table.where("vec_id % 50 = 0"), 5).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.id, r.score))
    for query in (q for q in rows if q % 50 == 0):
        best = sorted((-float(np.dot(rows[query], v)), i) for i, v in rows.items() if i != query)[:5]
        assert sorted(found[query]) == [(n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert top_inner_products(table.limit(0), table, 5).count() == 0


def test_neighbour_graph_finds_most_neighbours(spark):
    table, rows = vectors(spark)
    found: dict = {}
    for r in nearest_neighbours(table, table.where("vec_id % 50 = 0"), 10).collect():
        found.setdefault(r.query_id, {})[r.id] = r.score
    hits = 0
    for query, near in found.items():
        best = sorted((math.dist(rows[query], v), i) for i, v in rows.items() if i != query)[:10]
        assert all(math.isclose(s, math.dist(rows[query], rows[i])) for i, s in near.items())
        hits += len(near.keys() & {i for _, i in best})
    assert hits >= 0.9 * 10 * len([q for q in rows if q % 50 == 0])


def share_found(spark, rows: dict, queries: dict, k: int) -> float:
    """Share of the k nearest rows of each query that the graph search finds."""
    tables = [spark.createDataFrame([(i, [float(x) for x in v]) for i, v in part.items()], "vec_id long, embedding array<double>")
              for part in (rows, queries)]
    found: dict = {}
    for r in nearest_neighbours(*tables, k).collect():
        found.setdefault(r.query_id, set()).add(r.id)
    best = {q: {i for _, i in sorted((math.dist(w, v), i) for i, v in rows.items() if i != q)[:k]} for q, w in queries.items()}
    return sum(len(found.get(q, set()) & near) for q, near in best.items()) / (k * len(queries))


def test_one_huge_vector_does_not_hide_the_others(spark):
    rows = dict(enumerate(np.random.default_rng(6).normal(size=(600, 8)) / 10))
    assert share_found(spark, rows | {1000: np.full(8, 1e6)}, {i: rows[i] for i in range(0, 600, 50)}, 10) >= 0.9


def test_separate_groups_are_reached_without_an_entry_node(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "ENTRY_NODES", 4)
    rng = np.random.default_rng(7)
    rows = dict(enumerate((rng.normal(size=(40, 1, 8)) * 50 + rng.normal(size=(40, 40, 8))).reshape(-1, 8)))
    queries = {i: rows[i] for i in range(0, 1600, 80)} | {5000 + i: rows[i] + 0.1 for i in range(40, 1600, 80)}
    assert share_found(spark, rows, queries, 10) >= 0.9


def test_network_gradients_equal_differences():
    weights = {k: v.astype(np.float64) for k, v in byte_gru.new_weights(3, 4, 3).items()}
    segments, labels = np.array([[65, 66, 67, 256], [70, 71, 256, 256], [1, 2, 3, 4]]), np.array([0, 1, 2])

    def loss() -> float:
        found = byte_gru.position_probabilities(weights, segments)
        return -(np.log(found[np.arange(3), :, labels]) * (segments < 256)).sum() / (segments < 256).sum()

    for name, gradient in byte_gru.gradients(weights, segments, labels).items():
        for at in ((0, 0), (2, 1)):
            kept = weights[name][at]
            weights[name][at] = kept + 1e-3
            above = loss()
            weights[name][at] = kept - 1e-3
            assert abs((above - loss()) / 2e-3 - gradient[at]) < 1e-5
            weights[name][at] = kept


def invented_words(letters: str, count: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(count))


def test_language_and_quality_of_invented_languages(spark):
    rows = [(i, invented_words("abcde" if i % 2 else "vwxyz", 60, i), "aa" if i % 2 else "zz", 1.0) for i in range(200)]
    odd = [(900, None, "aa", 1.0), (901, "", "aa", 1.0), (902, "123 !?", None, 1.0), (903, "### $$$ %%% " * 30, "aa", 1.0),
           (904, invented_words("abcde", 60, 7), None, 1.0), (None, "abc", "aa", 1.0)]
    docs = spark.createDataFrame(rows + odd + rows[:1], "doc_id long, text string, lang string, score double")
    found = {r.doc_id: r for r in language.identify_languages(docs, docs.where("doc_id % 5 > 0")).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang, _ in rows if i % 5 == 0) >= 39
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3

    verdicts = quality.classify_quality(docs, docs.where("doc_id < 200"))
    kept = {r.doc_id: r.keep for r in verdicts.collect()}
    assert verdicts.count() == docs.count()
    assert all(kept[i] for i in range(200)) and kept[904]
    assert not any(kept[i] for i in (900, 901, 903))
    left = selection.keep_accepted(docs, verdicts, verdicts["keep"])
    assert left.columns == docs.columns and left.count() == docs.count() - sum(not k for i, k in kept.items() if i is not None)
    untrained = quality.classify_quality(docs, docs.limit(0)).collect()
    assert all(r.keep for r in untrained if r.doc_id in range(200))


def plain_kneser_ney(texts: list[str], size: int):
    """Probability of a character after a context, by interpolated modified Kneser-Ney over strings."""
    levels = {size: Counter(text[i : i + size] for text in texts for i in range(len(text) - size + 1))}
    for n in range(size - 1, 0, -1):
        levels[n] = Counter(gram[1:] for gram in levels[n + 1])
    discount = {}
    for n, counts in levels.items():
        having = Counter(counts.values())
        share = having[1] / (having[1] + 2 * having[2]) if having[1] and having[2] else 0.5
        discount[n] = [0] + [min(max(i - (i + 1) * share * having[i + 1] / having[i], 0.05), i - 0.05) if having[i] else 0.5 * i
                             for i in (1, 2, 3)]

    def chance(gram: str) -> float:
        if not gram:
            return 1 / ngram_model.ALPHABET
        counts, off = levels[len(gram)], discount[len(gram)]
        after = {g: n for g, n in counts.items() if g[:-1] == gram[:-1]}
        if not after:
            return chance(gram[1:])
        taken = {g: off[min(n, 3)] for g, n in after.items()}
        total = sum(after.values())
        return (after.get(gram, 0) - taken.get(gram, 0)) / total + sum(taken.values()) / total * chance(gram[1:])

    return chance


def test_surprise_equals_plain_kneser_ney_and_shards_add_up(spark):
    trained = [invented_words("abcé", 40, seed) for seed in range(5)] + ["日本 日本 a", "", None]
    model = ngram_model.train_model(spark.createDataFrame([("aa", t) for t in trained], "lang string, text string"))
    lead = " " * (ngram_model.ORDER - 1)
    chance = plain_kneser_ney([lead + t + " " for t in trained[:5]] + [lead + "".join(
        chr(ord(c) % 4095 + 1) if ord(c) > 4095 else c for c in trained[5]) + " "], ngram_model.ORDER)
    texts = ["abc cab  zab", "é", "", None, " \n", "a" * 50, trained[0], "#$ %"]
    want = []
    for text in texts:
        whole = lead + " ".join((text or "").split()) + " "
        want.append(-sum(math.log(chance(whole[i : i + 5])) for i in range(len(whole) - 4)) if (text or "").split() else 0)
    docs = spark.createDataFrame([(i, "aa", t) for i, t in enumerate(texts)] + [(0, "aa", texts[0]), (20, None, texts[0])],
                                 "key long, lang string, text string")
    for grams in (10**6, model.count() // 3):
        rows = quality.surprise(docs, model, shard_grams=grams).collect()
        assert len(rows) == len(texts) + 2
        found = {r.key: r for r in rows}
        assert [found[i].surprise for i in range(len(texts))] == [pytest.approx(w, rel=1e-5, abs=1e-6) for w in want]
        assert math.isclose(found[20].surprise, want[0], rel_tol=1e-5) and found[20].lang == "aa"


def test_rare_languages_are_learned_from_large_tables(spark, monkeypatch):
    monkeypatch.setattr(language, "TRAINING_DOCUMENTS", 60)
    monkeypatch.setattr(language, "TRAINING_STEPS", 1)
    rows = [(invented_words("abcde", 9, i), "aa") for i in range(6000)] + [(invented_words("vwxyz", 9, i), "zz") for i in range(3)]
    examples = spark.createDataFrame([*rows, ("  ", "blank"), (None, "blank")], "text string, lang string")
    assert language.learn_languages(examples)[0] == ["aa", "zz"]


def test_texts_of_a_language_without_trusted_ones_are_kept(spark):
    rows = [(i, invented_words("abcde", 60, i), "aa") for i in range(100)]
    rows += [(200, invented_words("жзийк", 60, 1), "ru"), (201, invented_words("жзийк", 60, 1), None), (202, " ", "ru")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in quality.classify_quality(docs, docs.where("doc_id < 100")).collect()}
    assert [found[i].keep for i in (200, 201, 202)] == [True, False, False]
    assert found[200].perplexity is None and found[200].model_lang is None


def test_ngrams_stay_within_their_text():
    grams, sizes = ngram_model.text_grams(["ab c", None, "", "d"])
    assert sizes.tolist() == [5, 0, 0, 2]
    assert ["".join(chr(g >> shift & 4095) for shift in (48, 36, 24, 12, 0)) for g in grams.tolist()] == [
        "    a", "   ab", "  ab ", " ab c", "ab c ", "    d", "   d "]
    assert ngram_model.text_grams([None])[0].tolist() == []


def test_one_usual_word_repeated_is_no_good_text(spark):
    rng = random.Random(1)
    # Made-up sentences in which a name is always followed by a verb.
    rows = [(i, " ".join(f"{rng.choice(['anna', 'otto', 'emil'])} {rng.choice(['runs', 'sits', 'gets'])}" for _ in range(60)), "aa")
            for i in range(100)]
    docs = spark.createDataFrame([*rows, (200, "anna " * 120, "aa")], "doc_id long, text string, lang string")
    kept = {r.doc_id: r.keep for r in quality.classify_quality(docs, docs.where("doc_id < 100")).collect()}
    assert all(kept[i] for i in range(100)) and not kept[200]
