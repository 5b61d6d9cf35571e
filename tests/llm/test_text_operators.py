"""The text operators against direct use of the tokenizer libraries and brute force, on small made-up rows."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from rowsmith.llm import byte_bpe, packing, simhash, token_counts, token_files
from rowsmith.llm.corpus_jobs import vocabulary
from rowsmith.llm.huffman import SEGMENT_IDS, HuffmanCoder, code_lengths
from rowsmith.llm.pieces import TextEncoder, read_vocabulary

if not os.environ.get("TOKENIZER_DIR"):
    pytest.skip("TOKENIZER_DIR is not set", allow_module_level=True)

SIGNS = " \n\t\x85\xa0 \x1c\x0b\raAbéß1²'s!.<|>_中Σ́"


def odd_texts() -> list[str | None]:
    rng = random.Random(3)
    texts = ["".join(rng.choice(SIGNS) for _ in range(rng.randint(0, 14))) for _ in range(300)]
    return [*texts, None, "", " ", "word " * 3000, "x" * 6000, "a \n<|endoftext|> b", "a \n<|endoftext|> b"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts with repeated rows, a null id, and columns named like those the operators make."""
    rows = [(i, t, "x", 1) for i, t in enumerate(odd_texts())]
    rows += [rows[5], (None, "no id", "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, n_tokens int").repartition(3)


def pairs(frame, *columns) -> list[str]:
    rows = (tuple(bytes(r[c]) if isinstance(r[c], bytearray) else r[c] for c in columns) for r in frame.collect())
    return sorted(map(repr, rows))


def test_token_counts_equal_the_library(odd_docs):
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    expected = []
    for r in odd_docs.collect():
        n = len(library.encode(r.text or "", add_special_tokens=False).ids)
        expected.append(repr((r.doc_id, len((r.text or "").encode()), n, n > 512)))
    counted = token_counts.count_tokens(odd_docs, vocabulary("byte_bpe_50k.json"))
    assert pairs(counted, "doc_id", "n_bytes", "n_tokens", "over_limit") == sorted(expected)
    assert token_counts.count_tokens(odd_docs.limit(0), vocabulary("byte_bpe_50k.json")).count() == 0


@pytest.mark.parametrize("block_chars, kept_words", [(byte_bpe.BLOCK_CHARS, byte_bpe.KEPT_WORDS), (50, 40)])
def test_bpe_equals_the_library_and_decodes(odd_docs, monkeypatch, block_chars, kept_words):
    monkeypatch.setattr(byte_bpe, "BLOCK_CHARS", block_chars)
    monkeypatch.setattr(byte_bpe, "KEPT_WORDS", kept_words)
    ranks = byte_bpe.read_ranks(vocabulary("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    coded = byte_bpe.encode_documents(odd_docs, ranks)
    coded = coded.withColumn("bytes", byte_bpe.decode_ids(coded["ids"], ranks))
    expected = [repr((r.doc_id, library.encode_ordinary(r.text or ""), (r.text or "").encode())) for r in odd_docs.collect()]
    assert pairs(coded, "doc_id", "ids", "bytes") == sorted(expected)


def test_bpe_folds_frequent_words_once(spark, monkeypatch):
    monkeypatch.setattr(byte_bpe, "BLOCK_CHARS", 50)
    monkeypatch.setattr(byte_bpe, "KEPT_WORDS", 40)
    rows = [(i, f"the cat and the dog saw {chr(97 + i // 26) * 3}{chr(97 + i % 26)} run away from home") for i in range(200)]
    docs = spark.createDataFrame(rows, "key int, text string").coalesce(1)
    sent = [word for block in byte_bpe.word_blocks(docs, "int").collect() for word in block.words]
    assert sent.count(" cat") == sent.count(" dog") == 1 and len(set(sent)) > 200


def test_bpe_folds_each_of_many_words_once(spark):
    words = ["".join(chr(97 + i // 26**k % 26) for k in range(7)) for i in range(250_000)]
    texts = [" " + " ".join(words[i : i + 1000]) for i in range(0, len(words), 1000)]
    docs = spark.createDataFrame(list(enumerate(texts * 2)), "key int, text string").coalesce(1)
    assert sum(len(block.words) for block in byte_bpe.word_blocks(docs, "int").select("words").collect()) == len(words)


def test_token_files_round_trip(spark, odd_docs, tmp_path):
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    path = str(tmp_path / "ids")
    token_files.write_token_files(odd_docs, vocabulary("byte_bpe_50k.json"), path)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    before = 0
    for row in rows:
        assert (row.start, row.n_tokens) == (before, len(row.ids))
        before += row.n_tokens
    assert [r.key for r in rows] == sorted((r.key for r in rows), key=lambda k: (k is not None, k))
    expected = [repr((r.doc_id, [*library.encode(r.text or "", add_special_tokens=False).ids, 2])) for r in odd_docs.collect()]
    assert sorted(repr((r.key, r.ids)) for r in rows) == sorted(expected)


@pytest.mark.parametrize(("symbols", "size"), [(50_000, 100_000), (1, 10), (2, 5), (300, 1), (200_000, 400_000)])
def test_huffman_round_trip(symbols, size):
    ids = np.minimum(np.random.default_rng(0).pareto(0.7, size).astype(np.int64), symbols - 1)
    ids = np.append(ids, np.arange(symbols)) if symbols > 1 << 16 else ids
    size = len(ids)
    lengths = code_lengths(np.bincount(ids, minlength=symbols))
    assert lengths.max() <= (16 if symbols <= 1 << 16 else 19)
    coder = HuffmanCoder(lengths)
    payload, bits = coder.encode(ids)
    sizes = np.full(len(bits), SEGMENT_IDS)
    sizes[-1] = size - (len(bits) - 1) * SEGMENT_IDS
    assert (coder.decode(payload, np.cumsum(bits.astype(int)) - bits, sizes) == ids).all()


def test_packing_places_every_token_once(odd_docs):
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    rows = packing.pack_documents(odd_docs.dropDuplicates(["doc_id"]), vocabulary("word_bpe_49k.json"), window=64).collect()
    documents: dict = {}
    sequences: dict = {}
    for r in rows:
        documents.setdefault(r.doc_id, []).append((r.start, r.ids))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
    for r in odd_docs.dropDuplicates(["doc_id"]).collect():
        ids = [i for _, part in sorted(documents[r.doc_id]) for i in part]
        assert ids == [*library.encode(r.text or "", add_special_tokens=False).ids, 2]
    for parts in sequences.values():
        filled = 0
        for offset, length in sorted(parts):
            assert offset == filled
            filled += length
        assert filled == 64 or filled & (filled - 1) == 0


def near_texts() -> list[str | None]:
    rng = random.Random(5)
    base = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 5) for _ in range(400)) for _ in range(20)]
    edited = []
    for text in base[:8]:
        for _ in range(12):
            words = text.split()
            words[rng.randrange(len(words))] = "new"
            edited.append(" ".join(words))
    return [*base, *edited, base[0], None, "", " \t", "One word", "ONE  WORD"]


def test_simhash_groups_equal_brute_force(spark):
    texts = near_texts()
    found = simhash.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    prints = []
    for text in texts:
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        prints.append(sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes)))
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(texts))]
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {
        i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}


def test_long_runs_link_like_short_ones():
    rng = np.random.default_rng(1)
    values = np.unique(rng.integers(0, 1 << 12, 300).astype(np.uint64))
    a, b = simhash.run_links(np.zeros(len(values), int), values, 2)
    group = {int(v): int(v) for v in values}
    for _ in values:
        for x, y in zip(a.tolist(), b.tolist()):
            group[x] = group[y] = min(group[x], group[y])
    expected = {int(v): int(v) for v in values}
    for _ in range(20):
        expected = {v: min(expected[w] for w in expected if (v ^ w).bit_count() <= 2) for v in expected}
    assert group == expected


def test_words_encoded_together_equal_whole_texts():
    # Made-up texts of awkward characters: separators, special tokens, odd white space.
    parts = ["a", "b", "'s", " ", "  ", "\n", "\t", "~", "|", "é", "　", "\x1c", "\x85", "<|endoftext|>", "9", ".", "日本",
             "Ab", "ÉÀß", "İ", "ŉ", "ǅ", "ĳ", "ſ", "e\u0301", "ª"]
    pick = random.Random(5)
    texts = [None, "", *("".join(pick.choices(parts, k=pick.randrange(40))) for _ in range(3000))]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder = TextEncoder(read_vocabulary(vocabulary(name)))
        whole = encoder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
        assert encoder.plain.fullmatch("word")
        assert encoder.encode_all(texts) == [np.array(e.ids, "<u4").tobytes() for e in whole]


def test_empty_tables_give_empty_results(spark, odd_docs, tmp_path):
    none = odd_docs.limit(0)
    assert simhash.near_duplicate_groups(none).count() == 0
    assert byte_bpe.encode_documents(none, byte_bpe.read_ranks(vocabulary("byte_bpe_multi_50k.tiktoken"))).count() == 0
    assert packing.pack_documents(none, vocabulary("word_bpe_49k.json")).count() == 0
    token_files.write_token_files(none, vocabulary("byte_bpe_50k.json"), f"{tmp_path}/none")
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0
