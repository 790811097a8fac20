import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from relsnap.llm import packing, word_bpe

TEXTS = [
    "", None, "It's  I'LL be\tthere, 123 times ½ ²!", "ΣΑΣ ΟΔΟΣ İstanbul ﬁ ẞ 漢字 😀👍🏽", "a<|endoftext|>B <|startoftext|> c", "x\x1cy z",
    "--- ### ***,,, ...", "zzzzzzqqqqqqxxxx" * 50,
]


def test_word_tokens_equal_the_library_s(tokenizer_file):
    content = tokenizer_file("word_bpe_49k.json")
    library, own = Tokenizer.from_str(content), word_bpe.WordTokenizer(content)
    rng = random.Random(5)
    made_up = ["".join(rng.choices("aeinorstlhdcu ABC.,'é1", k=300)) for _ in range(200)]
    for text in [*TEXTS, *made_up]:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert own.encode(text).tolist() == ids
        assert own.decode(np.array(ids, "<u4")).decode() == library.decode(ids, skip_special_tokens=False)


def test_very_long_white_space(tokenizer_file):
    content = tokenizer_file("byte_bpe_50k.json")
    library, encoder = Tokenizer.from_str(content), packing.ByteLevelEncoder(content)
    for text in (" " * 2_000_000, "a" + " " * 2_000_000 + "b", "word\n" * 30_000, "x" + "\n\t " * 70_000 + "y  z"):
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_packed_pieces_hold_every_token_once(documents, tokenizer_file):
    content = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_str(content)
    rows = [*enumerate([*TEXTS, "word and word " * 3000, *[f"short {i}" for i in range(300)]]), (2, "a repeated id")]
    limits = packing.Limits(tokens=256, segments=12, loss_tokens=256)
    pieces = packing.pack_documents(documents(rows).coalesce(1), content, 1, limits).collect()
    expected = sorted([*library.encode(t or "", add_special_tokens=False).ids, 1] for _, t in rows)
    parts, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        parts[p["doc_id"], p["doc_tokens"]].append((p["start"], p["ids"]))
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    assert sorted([i for _, ids in sorted(p) for i in ids] for p in parts.values()) == expected
    for held in sequences.values():
        held.sort()
        assert len(held) <= 12 and sum(n for _, n in held) <= 256
        assert [o for o, _ in held] == [sum(n for _, n in held[:i]) for i in range(len(held))]


def test_loss_limit():
    packer = packing.Packer(packing.Limits(tokens=100, segments=50, loss_tokens=30), choice=8)
    rng = np.random.default_rng(3)
    placed = []
    for i in range(60):
        n = int(rng.integers(1, 150))
        placed += packer.add(i, np.arange(n), (rng.random(n) < 0.4).astype(np.int8))
    placed += packer.finish()
    loss, tokens = defaultdict(int), defaultdict(int)
    for _, _, ids, marks, _, sequence, _ in placed:
        loss[sequence] += int(marks.sum())
        tokens[sequence] += len(ids)
    assert max(loss.values()) <= 30 and max(tokens.values()) <= 100


def test_empty_table(documents, tokenizer_file):
    assert packing.pack_documents(documents([]), tokenizer_file("byte_bpe_50k.json"), 1).count() == 0
