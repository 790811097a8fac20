"""Encode texts with a word-based byte-pair tokenizer, and decode them again.

A word's merges are found without merging. The result of byte-pair encoding is the one sequence of
tokens in which every two neighbours are compatible: merging the two by themselves gives them back. So the
encoder takes the longest token at each place, found by an Aho-Corasick automaton, checks it against the
one before in a table of compatible pairs, and steps back where no token fits. Each place in a word is given
up at most once, which keeps the time linear.

Decoding copies the tokens' text out of one long string with a table of offsets.

Null texts count as empty and have no tokens. Texts are encoded whole. The ids depend on the text alone.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

#: Words whose tokens are remembered, about 250 bytes each. From that number on, the memory starts anew with
#: the next text.
MAX_REMEMBERED = 1_000_000
WORD_END = "</w>"

DIGEST = StructType([StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType())])


class _Memory(dict):
    """Looks up what is remembered, and has `make` find the rest."""

    def __init__(self, make: Callable[[str], bytes]):
        super().__init__()
        self.make = make

    def __missing__(self, key: str) -> bytes:
        return self.make(key)


class WordTokenizer:
    """The tokenizer described by a `tokenizers` file with byte-pair merges and word ends.

    Texts are composed (NFC) and put in lower case; the file's pattern finds the words.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocabulary: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._words = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        # The file writes bytes as printable characters. Here byte b is chr(b), or chr(256 + b) at a word's end.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}

        def symbols(token: str) -> str:
            ends = token.endswith(WORD_END)
            codes = [byte_of[c] for c in (token.removesuffix(WORD_END) if ends else token)]
            return "".join(map(chr, codes[:-1])) + chr(codes[-1] + 256 * ends)

        self._id = {symbols(t): i for t, i in vocabulary.items() if t not in self.special}
        merges = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self._rank = {(symbols(a), symbols(b)): i for i, (a, b) in enumerate(merges)}
        self._automaton = ahocorasick.Automaton()
        for token in self._id:
            self._automaton.add_word(token, token)
        self._automaton.make_automaton()
        self._compatible: dict[tuple[str, str], bool] = {}
        self._known = _Memory(self._encode_run)
        # split() also parts text at four control characters that are no white space.
        self._gaps = regex.compile(r"\p{White_Space}+")
        self._odd_gaps = re.compile("[\x1c-\x1f]").search
        texts = [b""] * (max([*vocabulary.values(), *self.special.values()], default=-1) + 1)
        for token, i in [*vocabulary.items(), *self.special.items()]:
            texts[i] = token.encode() + b" "
        self._text = np.frombuffer(b"".join(texts), np.uint8)
        self._offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])

    def _merge(self, symbols: str) -> list[str]:
        """Plain byte-pair encoding, for the few symbols of two tokens."""
        parts = list(symbols)
        while len(parts) > 1:
            ranks = [self._rank.get(pair, len(self._rank)) for pair in zip(parts, parts[1:], strict=False)]
            best = min(ranks)
            if best == len(self._rank):
                break
            at = ranks.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fits(self, before: str, token: str) -> bool:
        """Whether the two may be neighbours; before a word's first token stands ''."""
        key = (before, token)
        if (known := self._compatible.get(key)) is None:
            known = self._compatible[key] = self._merge(before + token) == ([before, token] if before else [token])
        return known

    def encode_word(self, word: str) -> list[int]:
        data = word.encode("utf-8", "surrogatepass")
        symbols = "".join(map(chr, data[:-1])) + chr(data[-1] + 256)
        # Mostly the longest token at each place fits.
        path = [token for _, token in self._automaton.iter_long(symbols)]
        if not all(map(self._fits, ["", *path], path)) or sum(map(len, path)) != len(symbols):
            path = self._step_back(symbols)
        return [self._id[t] for t in path]

    def _step_back(self, symbols: str) -> list[str]:
        """The compatible sequence of tokens, trying the longest token at each place first."""
        starting: list[list[str]] = [[] for _ in symbols]  # tokens at each place, the longest last
        for end, token in self._automaton.iter(symbols):
            starting[end + 1 - len(token)].append(token)
        path, at = [""], 0
        while at < len(symbols):
            options = starting[at]
            while options:
                token = options.pop()
                following = at + len(token)
                if (following == len(symbols) or starting[following]) and self._fits(path[-1], token):
                    path.append(token)
                    at = following
                    break
            else:
                # Only one path leads to this place, so it is given up for good.
                if len(path) == 1:
                    raise ValueError("the vocabulary lacks a byte")
                at -= len(path.pop())
        return path[1:]

    def _encode_run(self, run: str) -> bytes:
        """The ids of a run of text without white space. If it is a single word, they are remembered."""
        if run[:-1].isalpha() and run[-1] in ".,;:!?":  # a word before a punctuation mark needs no search
            return self._known[run[:-1]] + self._known[run[-1]]
        words = [run] if run.isalpha() else self._words.findall(run)
        if words == [run]:
            path = self.encode_word(run)
            ids = self._known[run] = struct.pack(f"<{len(path)}I", *path)
            return ids
        return b"".join(map(self._known.__getitem__, words))

    def _encode_plain(self, text: str) -> bytes:
        # Lower case is taken letter by letter, so a sigma at a word's end is an ordinary one.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if len(self._known) >= MAX_REMEMBERED:
            self._known.clear()
            self._compatible.clear()
        return b"".join(map(self._known.__getitem__, self._gaps.split(text) if self._odd_gaps(text) else text.split()))

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids as unsigned 32-bit integers. Special tokens written in a text count as such."""
        if not text:
            return np.empty(0, "<u4")
        if not self._special or not self._special.search(text):
            return np.frombuffer(self._encode_plain(text), "<u4")
        parts = self._special.split(text)
        return np.frombuffer(b"".join(
            np.array([self.special[p]], "<u4").tobytes() if i % 2 else self._encode_plain(p) for i, p in enumerate(parts)), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens' text in UTF-8 with a space between two tokens."""
        if not len(ids):
            return b""
        starts, lengths = self._offsets[ids], self._offsets[ids.astype(np.int64) + 1] - self._offsets[ids]
        ends = np.cumsum(lengths)
        return self._text[np.arange(ends[-1]) + np.repeat(starts - ends + lengths, lengths)][:-1].tobytes()


@lru_cache(maxsize=2)
def _tokenizer(tokenizer_json: str) -> WordTokenizer:
    """Kept between the tasks of one Python process, with the words it remembers."""
    return WordTokenizer(tokenizer_json)


def encode(tokenizer_json: str, text: Column) -> Column:
    """Token ids of each text."""
    @F.pandas_udf(ArrayType(IntegerType()))
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = _tokenizer(tokenizer_json)
        for texts in batches:
            yield pd.Series([tokenizer.encode(t).view(np.int32) for t in texts], dtype=object)

    return ids(text)


def decode(tokenizer_json: str, ids: Column) -> Column:
    """The text of each array of token ids."""
    @F.pandas_udf(StringType())
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = _tokenizer(tokenizer_json)
        for arrays in batches:
            yield pd.Series([None if a is None else tokenizer.decode(np.asarray(a, "<u4")).decode("utf-8") for a in arrays], dtype=object)

    return text(ids)


def round_trip_digest(tokenizer_json: str, text: Column) -> Column:
    """n_tokens, and SHA-256 of the ids and of their decoded text, to compare encoders without storing either."""
    @F.pandas_udf(DIGEST)
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(tokenizer_json)
        for texts in batches:
            rows = []
            for t in texts:
                ids = tokenizer.encode(t)
                rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(tokenizer.decode(ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=DIGEST.names)

    return digest(text)
