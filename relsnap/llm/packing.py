"""Pack tokenised examples into training sequences under several limits at once.

A sequence may hold so many tokens, so many segments, and so many tokens that bear loss. Examples are
placed by the dot-product heuristic for vector bin packing: the next one in a sequence is the one whose
demands, weighted by what the sequence has left of each kind, give the largest sum. What no whole example
fits into is filled with the beginning of one, whose rest is placed later, so little padding is left.

Every partition packs its own rows, so no rows move between machines, and a lost task is redone with the
same result. Only the last sequence of a partition may stay short.

A null text counts as empty. An example always has at least its closing token. Repeated rows are packed
once each. An empty table gives an empty result.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

MAX_TOKENS = 2048
#: Attention masks are built per segment, so their number is limited.
MAX_SEGMENTS = 256
#: Examples among which the next one is chosen. More give no better fill, but take more memory.
CHOICE = 256

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, loss_tokens long"


@dataclass
class Limits:
    tokens: int = MAX_TOKENS
    segments: int = MAX_SEGMENTS
    loss_tokens: int = MAX_TOKENS


class Packer:
    """Fills one sequence after another from a bounded stock of waiting examples.

    An example is (key, ids, loss), where loss marks the ids that bear loss. Placed pieces are
    (key, start, ids, loss, total, sequence, offset).
    """

    def __init__(self, limits: Limits, choice: int = CHOICE):
        self.capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.choice = choice
        self.waiting: list[tuple] = []
        self.demand = np.zeros((choice, 3))
        self.sequence = 0

    def add(self, key: object, ids: np.ndarray, loss: np.ndarray) -> Iterator[tuple]:
        self.demand[len(self.waiting)] = len(ids), 1, loss.sum()
        self.waiting.append((key, 0, ids, loss, len(ids)))
        while len(self.waiting) == self.choice:
            yield from self._fill()

    def finish(self) -> Iterator[tuple]:
        while self.waiting:
            yield from self._fill()

    def _fill(self) -> Iterator[tuple]:
        """One sequence. Ties go to the example that has waited longest."""
        demand = self.demand[:len(self.waiting)]
        share = demand / self.capacity
        left, offset = self.capacity.copy(), 0
        waits = np.ones(len(demand), bool)
        while left[0] >= 1 and left[1] >= 1 and waits.any():
            fits = waits & (demand[:, 0] <= left[0]) & (demand[:, 2] <= left[2])
            if fits.any():
                chosen = int(np.argmax(np.where(fits, share @ (left / self.capacity), -1.0)))
                key, start, ids, loss, total = self.waiting[chosen]
                length = len(ids)
                waits[chosen] = False
            else:
                # Cut the longest one; its rest waits on.
                chosen = int(np.argmax(np.where(waits, demand[:, 0], -1.0)))
                key, start, ids, loss, total = self.waiting[chosen]
                length = int(left[0])
                length = min(length, int(np.searchsorted(np.cumsum(loss[:length]), left[2], "right")))
                if not length:
                    break
                self.waiting[chosen] = (key, start + length, ids[length:], loss[length:], total)
                demand[chosen] -= length, 0, loss[:length].sum()
                share[chosen] = demand[chosen] / self.capacity
            yield key, start, ids[:length], loss[:length], total, self.sequence, offset
            offset += length
            left -= length, 1, loss[:length].sum()
        self.waiting = [w for w, still in zip(self.waiting, waits, strict=True) if still]
        self.demand[:len(self.waiting)] = demand[waits]
        self.sequence += 1


#: White space of at least so many characters in a row is too much for the fast library's pattern.
LONG_GAP = 100_000
_GAP = re.compile(r"\s+")
#: How byte-level tokenizers of this family split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level_encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a `tokenizers` file, for a library that encodes several times faster.

    The file writes bytes as printable characters: printable Latin-1 stands for itself, the other bytes
    for the characters from 256 on. Ids must rise in the order of the merges.
    """
    spec = json.loads(tokenizer_json)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


class ByteLevelEncoder:
    """Token ids of a text. The pattern of the fast library gives up on very long runs of white space;
    texts that hold one go to the `tokenizers` library, which is built when the first of them appears."""

    def __init__(self, tokenizer_json: str):
        self.content = tokenizer_json
        self.fast = byte_level_encoding(tokenizer_json)
        self.patient: Tokenizer | None = None

    def encode(self, text: str) -> np.ndarray:
        if len(text) < LONG_GAP or all(m.end() - m.start() < LONG_GAP for m in _GAP.finditer(text)):
            return self.fast.encode_to_numpy(text, allowed_special="all").view(np.int32)
        if self.patient is None:
            self.patient = Tokenizer.from_str(self.content)
            self.patient.no_truncation()
            self.patient.no_padding()
        return np.array(self.patient.encode(text, add_special_tokens=False).ids, np.int32)


def pack_documents(docs: DataFrame, tokenizer_json: str, closing_id: int, limits: Limits | None = None, digest: bool = False) -> DataFrame:
    """Pack docs(doc_id, text) as plain training text, where every token bears loss.

    tokenizer_json is the content of a `tokenizers` file of a byte-level tokenizer. Each document ends with closing_id. Returns a
    row for each piece: doc_id, start (the document's tokens before it), length, doc_tokens, sequence_id,
    offset in the sequence, loss_tokens and ids; with digest, ids_crc32 in place of the ids.
    """
    limits = limits or Limits()

    closing = np.array([closing_id], np.int32)

    def encode(encoder: ByteLevelEncoder, batch: pd.DataFrame) -> Iterator[tuple[object, np.ndarray, np.ndarray]]:
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            ids = np.concatenate([encoder.encode(text or ""), closing])
            yield None if pd.isna(doc_id) else int(doc_id), ids, np.ones(len(ids), np.int8)

    return pack_examples(docs.select("doc_id", "text"), lambda: ByteLevelEncoder(tokenizer_json), encode, limits, digest)


def pack_examples(rows: DataFrame, prepare: Callable, encode: Callable, limits: Limits, digest: bool = False) -> DataFrame:
    """Pack whatever encode(prepare(), batch) makes of the rows: (doc_id, ids, loss) for each example."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first_sequence = TaskContext.get().partitionId() << 32
        packer, state = Packer(limits), prepare()

        def table(pieces: list[tuple]) -> pd.DataFrame:
            return pd.DataFrame({
                "doc_id": pd.array([p[0] for p in pieces], "Int64"), "start": [p[1] for p in pieces], "length": [len(p[2]) for p in pieces],
                "doc_tokens": [p[4] for p in pieces], "sequence_id": [first_sequence + p[5] for p in pieces],
                "offset": [p[6] for p in pieces], "loss_tokens": [int(p[3].sum()) for p in pieces],
                **({"ids_crc32": [crc32(p[2].astype("<u4")) for p in pieces]} if digest else {"ids": [p[2] for p in pieces]}),
            })

        for batch in batches:
            pieces: list[tuple] = []
            for example in encode(state, batch):
                pieces.extend(packer.add(*example))
                if len(pieces) >= 4096:
                    yield table(pieces)
                    pieces = []
            if pieces:
                yield table(pieces)
        if pieces := list(packer.finish()):
            yield table(pieces)

    return rows.mapInPandas(pack, PIECES + (", ids_crc32 long" if digest else ", ids array<int>"))
