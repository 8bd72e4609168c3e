"""Packing documents into training sequences along a space-filling curve.

A document's word vector is projected to three numbers; their place on a
Hilbert curve is one key that keeps similar documents close.  Documents are
range-partitioned and sorted by that key and joined end to end; sequences are
cut from the stream.  So neighbours in a sequence are related, only the last
sequence of a partition needs padding, and equal keys are spread by document id.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm.corpus import documents
from tunestar.llm.words import split_words

SEQUENCE_TOKENS = 1024
AXES = 3
AXIS_BITS = 16
#: The split pattern of the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_BLANK = 100_000
_LONG_BLANK = re.compile(rf"\s{{{LONG_BLANK}}}")


def project(text: pa.Array) -> np.ndarray:
    """One point per text: for each axis, words pull up or down by a bit of their hash."""
    points = [np.zeros((0, AXES))]
    for words in split_words(text):
        pulls = [((words.hash >> np.uint64(7 * a + 3)) & np.uint64(1)).astype(np.float64) * 2 - 1 for a in range(AXES)]
        sums = np.stack([np.bincount(words.text, weights=p, minlength=words.texts) for p in pulls], axis=1)
        points.append(sums / np.sqrt(np.maximum(words.counts(), 1))[:, None])
    return np.concatenate(points)


def hilbert_key(points: np.ndarray, bits: int = AXIS_BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``points``, whose axes hold whole numbers below 2**bits."""
    x = [points[:, a].astype(np.int64) for a in range(points.shape[1])]
    level = 1 << (bits - 1)
    while level > 1:  # undo the turns of the curve, from the coarsest cell to the finest
        low = level - 1
        for a in range(len(x)):
            turned = (x[a] & level) != 0
            swap = np.where(turned, 0, (x[0] ^ x[a]) & low)
            x[0] = np.where(turned, x[0] ^ low, x[0] ^ swap)
            if a:
                x[a] = x[a] ^ swap
        level >>= 1
    for a in range(1, len(x)):
        x[a] = x[a] ^ x[a - 1]
    flip = np.zeros_like(x[0])
    level = 1 << (bits - 1)
    while level > 1:
        flip = np.where(x[-1] & level, flip ^ (level - 1), flip)
        level >>= 1
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | ((axis ^ flip) >> bit) & 1
    return key


def curve_position(text: pa.Array) -> pa.Array:
    """Hilbert key of each text; texts without words share the middle of the curve's cube."""
    squashed = 0.5 + np.arctan(project(text)) / np.pi
    return pa.array(hilbert_key(np.minimum(squashed * (1 << AXIS_BITS), (1 << AXIS_BITS) - 1)))


class ByteTokenizer:
    """Token ids of the byte-level vocabulary in ``folder``; with ``special``, special tokens written in a text count as such."""

    def __init__(self, folder: str, special: bool = True):
        import tiktoken
        from tokenizers import Tokenizer

        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, f)}
        self.fast = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.full = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        self.full.encode_special_tokens = not special
        self.special = special

    def encode(self, text: str) -> list[int]:
        # Only the full tokenizer knows special tokens, and the fast one fails in very long white space.
        if self.special and "<|endoftext|>" in text or len(text) > LONG_BLANK and _LONG_BLANK.search(text):
            return self.full.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)

    def token_bytes(self) -> list[bytes]:
        """The bytes of every ordinary token, by id."""
        return [self.fast.decode_single_token_bytes(i) for i in range(self.fast.n_vocab)]


def pack(docs: DataFrame, tokenizer_dir: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of at most ``length`` tokens.

    A document is its token ids and then id 0, so a null or empty text is the
    single id 0.  Sequences that are not full are padded by the reader.
    Columns other than doc_id and text are ignored.
    """
    position = F.arrow_udf(curve_position, "long")
    ordered = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("curve", position("text"))
        .repartitionByRange("curve", "doc_id")
        .sortWithinPartitions("curve", "doc_id", F.xxhash64("text"))
        .select("doc_id", "text")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(tokenizer_dir)
        sequence, filled = TaskContext.get().partitionId() << 40, 0
        for batch in batches:
            rows: list[int] = []
            pieces: list[tuple[int, int, int, int, int, int]] = []
            for row, text in enumerate(batch["text"]):
                ids = np.array([*tokenizer.encode(text.as_py()), 0], dtype="<u4")
                start = 0
                while start < len(ids):
                    size = min(len(ids) - start, length - filled)
                    rows.append(row)
                    pieces.append((start, size, zlib.crc32(ids[start : start + size].tobytes()), len(ids), sequence, filled))
                    start, filled = start + size, filled + size
                    if filled == length:
                        sequence, filled = sequence + 1, 0
            if rows:
                columns = [pa.array(c, pa.int64()) for c in zip(*pieces, strict=True)]
                yield pa.record_batch([batch["doc_id"].take(pa.array(rows)), *columns], names=names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    key = docs.schema["doc_id"].dataType.simpleString()
    return ordered.mapInArrow(cut, f"doc_id {key}, " + ", ".join(f"{n} long" for n in names[1:]))


def default_tokenizer_dir() -> str:
    """The folder with the tokenizer's files, from the environment variable TOKENIZER_DIR."""
    return os.environ["TOKENIZER_DIR"]


def packing_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole corpus packed into sequences of 1,024 tokens of the vocabulary in the folder TOKENIZER_DIR."""
    return pack(documents(spark, source_dir), default_tokenizer_dir())
