"""Byte-level BPE ids of whole texts, cut into pieces that fit a sequence."""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: How the vocabulary splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The fast encoder steps back over white space on its stack, which overflows at nearly a million characters.
LONG_SPACE = 100_000
_long_space = re.compile(rf"(?<!\s)\s{{{LONG_SPACE}}}")


class Encoder:
    """Ids of texts; those that name a special token or hold very long white space take the tokenizer's own, slower way."""

    def __init__(self, ranks: bytes, tokenizer: str):
        import tiktoken

        table = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}
        self._core = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, special_tokens={}, mergeable_ranks=table)
        self._tokenizer = tokenizer
        self._exact = None
        self._special = [t["content"] for t in json.loads(tokenizer).get("added_tokens", [])]

    def encode(self, text: str) -> np.ndarray:
        """Ids of one text."""
        spacious = len(text) >= LONG_SPACE and _long_space.search(text)
        if not spacious and not any(s in text for s in self._special):
            return np.array(self._core.encode_ordinary(text), np.uint32)
        if self._exact is None:
            from tokenizers import Tokenizer

            self._exact = Tokenizer.from_str(self._tokenizer)
        return np.array(self._exact.encode(text, add_special_tokens=False).ids, np.uint32)


def token_pieces(docs: DataFrame, longest: int = 1024, end_id: int = 2, folder: str | None = None) -> DataFrame:
    """Every document's token ids, ended by ``end_id``, in pieces of at most ``longest``.

    Only longer documents are cut; their first piece may be shorter than the
    rest.  Null counts as the empty text, whose only id is ``end_id``.
    Returns doc_id, piece (from 0), start (ids before it), length and ids
    (little-endian unsigned 32-bit).  ``folder`` holds the vocabulary files;
    it defaults to the environment variable TOKENIZER_DIR.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as ranks, \
            open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as tokenizer:
        vocabulary = docs.sparkSession.sparkContext.broadcast((ranks.read(), tokenizer.read()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*vocabulary.value)
        for batch in batches:
            for at in range(0, len(batch), 256):
                columns: list[list] = [[], [], [], [], []]
                for doc_id, text in zip(batch["doc_id"].slice(at, 256), batch["text"].slice(at, 256), strict=True):
                    ids = np.append(encoder.encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                    edge, start, piece = len(ids) % longest or longest, 0, 0
                    while start < len(ids):
                        part = ids[start:edge]
                        for column, value in zip(columns, (doc_id.as_py(), piece, start, len(part), part.tobytes()), strict=True):
                            column.append(value)
                        start, edge, piece = edge, edge + longest, piece + 1
                types = pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                                 ["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")
