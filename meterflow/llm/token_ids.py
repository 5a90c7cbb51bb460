"""Token ids of public BPE vocabularies, reusing the ids of text seen before in a task.

Both encoders give the ids of ``tokenizers.Tokenizer.encode(text,
add_special_tokens=False)`` for their vocabulary file; tiktoken does the merging.
Paths name a file every executor can open.
"""

from __future__ import annotations

import base64
import json
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
import regex
import tiktoken

from meterflow.llm.text_blocks import TextBlock

BYTE_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""
_END = b"\xff"  # stands for the end-of-word mark; never part of UTF-8


def _byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def byte_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level vocabulary file, its special tokens included."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    letters, special = _byte_letters(), {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in w): i for w, i in spec["model"]["vocab"].items() if w not in special}
    return tiktoken.Encoding(path, pat_str=BYTE_SPLIT, mergeable_ranks=ranks, special_tokens=special)


class WordEncoder:
    """Ids of a lower-casing vocabulary with word ends, by white-space separated word.

    White space never reaches a token, so a text's ids are those of its words in
    a row, and each distinct word is encoded once until the memory of
    ``keep`` words is full.
    """

    def __init__(self, path: str, keep: int = 300_000):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters, end = _byte_letters(), spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {}
        for word, i in spec["model"]["vocab"].items():
            if word not in self.special:
                closed = word.endswith(end) and word != end
                ranks[bytes(letters[c] for c in (word[:-len(end)] if closed else word)) + _END * closed] = i
        self.merge = tiktoken.Encoding(path, pat_str=WORD_SPLIT, mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_single_piece
        self.split = regex.compile(WORD_SPLIT)
        self.apart = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.known: dict[int, bytes] = {}
        self.keep = keep

    def encode(self, text: str) -> list[int]:
        if text.isascii() and text.isalpha():  # most words: one piece, nothing to normalise or split
            return self.merge(text.lower().encode() + _END)
        ids: list[int] = []
        for part in self.apart.split(text) if "<|" in text else [text]:
            if part in self.special:
                ids.append(self.special[part])
                continue
            part = unicodedata.normalize("NFC", part)
            part = part.lower() if part.isascii() else "".join(map(str.lower, part))
            for piece in self.split.findall(part):
                ids += self.merge(piece.encode() + _END)
        return ids

    def encode_block(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all rows in a row, number of ids of each row)."""
        hashes, where, inverse = np.unique(block.word_hashes(), return_index=True, return_inverse=True)
        if len(self.known) > self.keep:
            self.known.clear()
        raw, found = block.data.tobytes(), []
        spans = zip(hashes.tolist(), block.starts[where].tolist(), block.ends[where].tolist())
        for h, a, b in spans:
            ids = self.known.get(h)
            if ids is None:
                ids = self.known[h] = array("I", self.encode(raw[a:b].decode())).tobytes()
            found.append(ids)
        sizes = np.fromiter(map(len, found), np.int64, len(found))[inverse] // 4
        ids = np.frombuffer(b"".join(map(found.__getitem__, inverse.tolist())), np.uint32)
        return ids, np.bincount(block.word_row, weights=sizes, minlength=block.rows).astype(np.int64)


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder, with its memory of words, per Python worker."""
    return WordEncoder(path)
