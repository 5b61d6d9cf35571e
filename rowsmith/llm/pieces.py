"""Exact tokenization through a cache of short text pieces.

A vocabulary file for the `tokenizers` library splits a text into pre-tokens that never run
from visible characters into white space. So a text can be cut after every word and the
words encoded one by one, with the result of encoding it whole. Words repeat, which makes a
per-worker cache many times faster than encoding each text. Of the words that the cache
lacks, those of Latin letters go straight to the vocabulary's merging model, since nothing
would split or rewrite them but for their case. The others are encoded many at a time, with a
separator between them whose token marks where each ends.

Texts holding a special token's string are encoded whole, since the library cuts at those
strings first.
"""

from __future__ import annotations

import json
import re
import struct

import numpy as np
from tokenizers import Tokenizer

SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Latin letters that stay one character in lower case.
LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f"
# Pre-tokens end with a run of letters, so a sign after a word can stand alone. A letter of
# another kind or a combining mark would go on with the word.
ENDS_HERE = r"(?![^\W\d_]|[\u0300-\U0010ffff])"
# A word with the one space before it, or a run of white space without the space that the
# next word takes.
SPACED_WORDS = re.compile(f" ?[{LATIN}]++{ENDS_HERE}| ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
# Vocabularies that drop white space need the words alone.
BARE_WORDS = re.compile(f"[{LATIN}]++{ENDS_HERE}|[^\t-\r ]+")

PLAIN_WORD = re.compile(f" ?[{LATIN}]+")
PLAIN_SAMPLES = ["a", " a", "Word", " Words", " ÀÉîøß", "naïveté", " LONGERWORDS", " pneumonoultramicroscopic"]

CACHED_PIECES = 700_000
CACHED_PIECE_CHARS = 64
WORDS_PER_CALL = 500
CHARS_PER_GROUP = 1 << 21


def byte_characters() -> dict[int, str]:
    """The printable characters by which byte-level vocabularies write the 256 bytes."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}


def drops_white_space(tokenizer_json: str) -> bool:
    """True if the vocabulary encodes words without the white space between them."""
    return bool(json.loads(tokenizer_json)["model"].get("end_of_word_suffix"))


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class PieceCache(dict):
    """Maps a piece to a value computed once; emptied when full, so memory stays bounded."""

    def __init__(self, compute, limit: int = CACHED_PIECES):
        super().__init__()
        self.compute = compute
        self.limit = limit

    def __missing__(self, piece: str):
        value = self.compute(piece)
        if len(piece) <= CACHED_PIECE_CHARS:
            if len(self) >= self.limit:
                self.clear()
            self[piece] = value
        return value


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit token ids; a null text is empty."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = BARE_WORDS if drops_white_space(tokenizer_json) else SPACED_WORDS
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or r"(?!)", re.IGNORECASE)
        self.cache = PieceCache(self.encode_whole)
        # A separate pre-token in any text, which no joined word holds.
        self.mark, self.separator = ("~", " ~ ") if drops_white_space(tokenizer_json) else ("\n", "\n")
        self.separator_id = self.tokenizer.encode(self.mark, add_special_tokens=False).ids
        self.model, self.characters = self.tokenizer.model, byte_characters()
        self.lowers = "Lowercase" in json.dumps(json.loads(tokenizer_json).get("normalizer"))
        samples = [w.strip() if self.words is BARE_WORDS else w for w in PLAIN_SAMPLES]
        agrees = all(self.encode_plain(w) == self.encode_whole(w) for w in samples)
        self.plain = PLAIN_WORD if agrees else re.compile(r"(?!)")

    def encode_plain(self, word: str) -> bytes:
        """`encode_whole` of a PLAIN_WORD by the merging model alone."""
        word = (word.lower() if self.lowers else word).encode().decode("latin-1").translate(self.characters)
        return pack_ids([token.id for token in self.model.tokenize(word)])

    def encode_whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def pieces(self, text: str) -> list[str]:
        """Pieces whose encodings, joined, are the encoding of the text."""
        if "<" in text and self.special.search(text):
            return [text]
        return self.words.findall(text)

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.cache.__getitem__, self.pieces(text or "")))

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """`encode` of each text; a bounded number of characters is split into words at a time."""
        encoded: list[bytes] = []
        group: list[list[str]] = []
        chars = 0
        for text in texts:
            group.append(self.pieces(text or ""))
            chars += len(text or "")
            if chars >= CHARS_PER_GROUP:
                encoded += self.encode_group(group)
                group, chars = [], 0
        return encoded + self.encode_group(group)

    def encode_group(self, texts: list[list[str]]) -> list[bytes]:
        words = set().union(*texts)
        new = [w for w in words if w not in self.cache]
        if len(self.cache) + len(new) > self.cache.limit:
            self.cache.clear()
            new = list(words)
        plain = self.plain.fullmatch
        self.cache.update((w, self.encode_plain(w)) for w in new if len(w) <= CACHED_PIECE_CHARS and plain(w))
        # White space, long words and texts with special tokens are left to the cache's own way.
        new = [w for w in new if w not in self.cache and len(w) <= CACHED_PIECE_CHARS and "<" not in w and self.mark not in w
               and not w.isspace()]
        for start in range(0, len(new), WORDS_PER_CALL):
            self.cache_words(new[start : start + WORDS_PER_CALL])
        return [b"".join(map(self.cache.__getitem__, pieces)) for pieces in texts]

    def cache_words(self, words: list[str]) -> None:
        """Encode the words in one call and cache each one's ids."""
        joined = self.tokenizer.encode_batch_fast([self.separator.join(words)], add_special_tokens=False)
        ids = np.array(joined[0].ids, "<u4")
        cuts = np.flatnonzero(ids == self.separator_id[0])
        if len(self.separator_id) != 1 or len(cuts) != len(words) - 1:
            return
        data = ids.tobytes()
        starts, ends = [0, *(4 * cuts + 4).tolist()], [*(4 * cuts).tolist(), len(data)]
        self.cache.update(zip(words, (data[a:b] for a, b in zip(starts, ends))))


_encoders: dict[int, TextEncoder] = {}


def worker_encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder of this Python worker, kept between tasks for its warm cache."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(tokenizer_json)
    return _encoders[key]


def read_vocabulary(path: str) -> str:
    """The vocabulary file's text, read once on the driver and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()
