"""Byte-level BPE over a corpus whose documents share passages: each shared chunk is encoded once per worker."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from meterflow.llm.text_blocks import TextBlock, map_text, slices
from meterflow.llm.token_ids import byte_encoding

WINDOW = 16


def chunk_starts(block: TextBlock, mean_spaces: int = 32) -> np.ndarray:
    """Where chunks begin: every row's start, and spaces before a word picked by the bytes that precede them.

    The pick depends on a rolling hash of the last WINDOW bytes only, so equal
    passages fall into equal chunks wherever they stand.
    """
    at = np.flatnonzero(block.data == 32)
    at = at[(at >= WINDOW) & (at + 1 < len(block.data))]
    at = at[block.filled[at - 1] & block.filled[at + 1]]
    at = at[block.spans(at - WINDOW, at) % np.uint64(mean_spaces) == 0]
    return np.union1d(block.offsets[:-1][np.diff(block.offsets) > 0], at)


class ChunkCodec:
    """Encodes and decodes chunks, remembering both results for up to ``keep`` bytes of text."""

    def __init__(self, path: str, keep: int = 32 << 20):
        self.encoding = byte_encoding(path)
        special = {i: s.encode() for s, i in self.encoding._special_tokens.items()}
        self.token = [special.get(i) or self.encoding.decode_single_token_bytes(i) for i in range(self.encoding.n_vocab)]
        self.known: dict[bytes, tuple[bytes, bytes]] = {}
        self.keep, self.size = keep, 0

    def ids(self, text: str) -> list[int]:
        return self.encoding.encode(text, allowed_special="all")

    def code(self, chunk: bytes) -> tuple[bytes, bytes]:
        """(ids as little-endian 32-bit integers, decoded bytes)."""
        found = self.known.get(chunk)
        if found is None:
            ids = self.ids(chunk.decode())
            found = np.array(ids, "<u4").tobytes(), b"".join(map(self.token.__getitem__, ids))
            if self.size > self.keep:
                self.known.clear()
                self.size = 0
            self.known[chunk] = found
            self.size += len(chunk)
        return found

    def agrees(self, left: bytes, right: bytes) -> bool:
        """Whether the words on both sides of a join have the same ids together as apart."""
        a = left[left.rfind(b" ", 0, -1) + 1:] if b" " in left[:-1] else left
        b = right[:right.find(b" ", 1)] if b" " in right[1:] else right
        a, b = a.decode(), b.decode()
        return self.ids(a + b) == self.ids(a) + self.ids(b)

    def document(self, chunks: list[bytes]) -> tuple[bytes, bytes]:
        """Ids and decoded bytes of a whole text; chunks that disagree at a join are merged and encoded anew."""
        whole: list[bytes] = []
        for chunk in chunks:
            while whole and not self.agrees(whole[-1], chunk):
                chunk = whole.pop() + chunk
            whole.append(chunk)
        coded = [self.code(c) for c in whole]
        return b"".join(c[0] for c in coded), b"".join(c[1] for c in coded)


def encode_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", keep_ids: bool = False) -> DataFrame:
    """Per row: n_tokens, ids_sha256 and decoded_sha256, with the ids themselves if asked for.

    The ids are those of the whole text; null and empty texts have none.  Chunks
    shared by documents are encoded and decoded once as long as a worker
    remembers them, and every join is checked.  Repeated rows are encoded again.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    columns = f"`{id_col}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids binary" * keep_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ChunkCodec(tokenizer)
        for batch in batches:
            for part in slices(batch):
                block = TextBlock(part.column(1))
                starts, raw = chunk_starts(block), block.data.tobytes()
                ends = np.append(starts[1:], len(raw))
                bounds = np.searchsorted(starts, block.offsets).tolist()
                spans = list(zip(starts.tolist(), ends.tolist()))
                coded = [codec.document([raw[a:b] for a, b in spans[i:j]]) for i, j in zip(bounds[:-1], bounds[1:])]
                out = [part.column(0), pa.array([len(ids) // 4 for ids, _ in coded], pa.int64()),
                       pa.array([hashlib.sha256(ids).hexdigest() for ids, _ in coded]),
                       pa.array([hashlib.sha256(text).hexdigest() for _, text in coded])]
                if keep_ids:
                    out.append(pa.array([ids for ids, _ in coded], pa.binary()))
                yield pa.RecordBatch.from_arrays(out, names=[id_col, "n_tokens", "ids_sha256", "decoded_sha256", "ids"][:len(out)])

    return map_text(docs.select(id_col, "text"), run, columns)


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's token count and digests."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer)
