"""Ids put together from pieces equal those of whole texts. All texts are made up."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from routewise.llm import token_files
from routewise.llm.token_files import PieceEncoder, tokenizer_text


def test_pieces_give_the_ids_of_whole_texts(monkeypatch):
    monkeypatch.setattr(token_files, "_CACHE_PIECES", 3000)  # pieces are dropped and learned again
    vocabulary = tokenizer_text(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole = Tokenizer.from_str(vocabulary)
    whole.encode_special_tokens = True
    encoder = PieceEncoder(vocabulary)
    parts = [
        "don't", "I'll", "'s", "'", "'t", "'x", "it", "re", "ve", "é", "caf", "\u0301", "ª", "²", "½", "७", "ⅷ", "1", "23", "4th", "!", "...", "(", ")", "_",
        "\U0001f600", "中文", "\u0120", "<|endoftext|>", "\x00", "\x1f", "word", "Word", "sixteen", "\u00ad", "ß", "ǅ",
    ]
    spaces = [" "] * 12 + ["\n"] * 3 + [""] * 8 + ["  ", "\n\n", " \n", "\n ", "\n\n\n", "   "]
    rare = spaces + ["\t", "\r\n", "\u00a0", "\u2003", "\x1c", "\x85"]
    rng = random.Random(3)
    texts = ["", " ", "\n", " a", "a ", "a\n", "\na", "  ", "\n\n"]
    for i in range(6000):
        joints = (" ", "\n", "") if i % 3 == 0 else spaces if i % 3 == 1 else rare
        texts.append("".join(rng.choice(parts) + rng.choice(joints) for _ in range(rng.randint(1, 25))))
    for i in range(0, len(texts), 100):
        for text, ids in zip(texts[i : i + 100], encoder.encode(texts[i : i + 100]), strict=True):
            assert np.frombuffer(ids, encoder.dtype).tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_texts_met_before_need_no_tokenizer(monkeypatch):
    encoder = PieceEncoder(tokenizer_text(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    texts = ["one\ttwo, (three)\r\n\r\n  four\u00a0five", "six\u2003 seven 8.", "caf\u00e9 \u00a0  nine\n"]
    first = encoder.encode(texts)
    monkeypatch.setattr(encoder, "_tokenizer", None)
    assert encoder.encode(texts[::-1]) == first[::-1]
