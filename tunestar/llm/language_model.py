"""Scoring texts with a backoff automaton over word pairs.

The model is a weighted automaton.  Its states are the words seen in
training.  A state's failure arc ends in the single-word model and weighs as
much as the state keeps for unseen words.  An arc leads from a state to a word
that followed it; it weighs the discounted share of that pair plus what the
word would get through the failure arc.  So the probabilities after a state add
up to one.  A text is scored in one traversal from left to
right that carries the state along.

The automaton of a large corpus fits on no machine.  So documents are dealt
into blocks of bounded size.  Each block asks for the counts of just the
words and pairs it holds, receives the totals over all blocks, and builds the
part of the automaton that its own texts can reach.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm.corpus import documents
from tunestar.llm.words import mix, split_words

BLOCK_BYTES = 8 << 20
UNSEEN_POWER = 0.9  # a state seen c times keeps the mass of c**0.9 unseen arrivals

_START, _END = mix(np.array([1, 2], dtype=np.uint64))
_PAIR = np.uint64(0x9E3779B97F4A7C15)


class Tokens(NamedTuple):
    """The tokens of a block in order: each text's words and then its end."""

    text: np.ndarray  # position of the token's text in the block
    word: np.ndarray  # even keys
    pair: np.ndarray  # odd keys: the token together with the one before it


def tokenize(texts: pa.ChunkedArray | pa.Array) -> Tokens:
    """Tokens of a text column; A-Z count as a-z, a null text is empty."""
    parts = []
    for words in split_words(texts):
        ends = np.cumsum(words.counts() + 1) - 1
        text = np.repeat(np.arange(words.texts), words.counts() + 1)
        word = np.full(len(text), _END)
        inner = np.ones(len(text), dtype=bool)
        inner[ends] = False
        word[inner] = words.hash
        before = np.concatenate([[_START], word[:-1]])
        before[np.concatenate([[0], ends[:-1] + 1])] = _START
        parts.append((text + words.first, word, before))
    text, word, before = (np.concatenate(p) for p in zip(*parts, strict=True))
    one = np.uint64(1)
    return Tokens(text, word & ~one, mix(word * _PAIR + before) | one)


def packed(values: np.ndarray) -> bytes:
    """The values' bytes, all lowest bytes first: the high bytes of small numbers are zeros that compress away."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def unpacked(data: bytes, dtype: type) -> np.ndarray:
    """The values that ``packed`` wrote."""
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def _borders(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where each part's share of the sorted keys begins, and the end of the last."""
    edges = np.array([(i << 64) // parts for i in range(1, parts)], dtype=np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])


class Automaton:
    """The part of the model that one block of texts reaches.

    ``keys`` are the sorted words and pairs whose counts it needs; ``word``,
    ``pair`` and ``state`` say where each token's own stand among them.
    """

    def __init__(self, tokens: Tokens):
        n = len(tokens.word)
        needed = np.concatenate([tokens.word, tokens.pair, np.array([_START & ~np.uint64(1)])])
        # with the inverse, numpy sorts; without it, it hashes, which takes twice as long here
        self.keys, place = np.unique(needed, return_inverse=True)
        self.word, self.pair, self.start = place[:n], place[n:-1], place[-1]
        begins = np.diff(tokens.text, prepend=-1) > 0
        self.state = np.where(begins, self.start, np.roll(self.word, 1))

    def traverse(self, counts: np.ndarray, divisor: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per token: its count, its log10 probability, and whether it took the failure arc.

        ``counts`` belong to ``keys``; ``divisor`` is the single-word model's:
        all training tokens, plus one for every word and for the unknown one.
        """
        counts = counts.astype(np.float64)
        word, pair, state = counts[self.word], counts[self.pair], counts[self.state]
        kept = np.maximum(state, 1.0) ** UNSEEN_POWER
        unseen = np.where(state > 0, kept / (state + kept), 1.0)
        arc = (1 - unseen) * pair / np.maximum(state, 1.0) + unseen * (word + 1) / divisor
        return word, np.log10(arc), pair == 0


def score_texts(docs: DataFrame, held_out: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score every row of ``docs`` by a model of the rows for which ``held_out`` is not true.

    ``base_score`` is the log10 probability under single-word counts plus one,
    ``score`` that of the automaton.  Null texts are empty: their only token is
    the end.  Columns other than doc_id and text are ignored.
    """
    size = docs.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    key_type = docs.schema["doc_id"].dataType.simpleString()
    dealt = docs.select(
        "doc_id",
        "text",
        F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block"),
    )

    def ask(table: pa.Table) -> pa.Table:
        tokens = tokenize(table["text"])
        automaton = Automaton(tokens)
        keys = automaton.keys
        training = ~table["held_out"].to_numpy()
        learned = training[tokens.text]
        counted = np.concatenate([automaton.word[learned], automaton.pair[learned]])
        counts = np.bincount(counted, minlength=len(keys)).astype(np.uint32)
        counts[automaton.start] = training.sum()
        cut = _borders(keys, blocks)
        filled = np.flatnonzero(np.diff(cut))
        gaps = [np.diff(keys[cut[i] : cut[i + 1]], prepend=np.uint64(0)) for i in filled]
        block = table["block"][0].as_py()
        return pa.table(
            {
                "part": pa.array(filled, pa.int32()),
                "block": pa.array(np.full(len(filled), block), pa.int32()),
                "gaps": pa.array([packed(g) for g in gaps], pa.binary()),
                "counts": pa.array([packed(counts[cut[i] : cut[i + 1]]) for i in filled], pa.binary()),
            }
        )

    def add_up(table: pa.Table) -> pa.Table:
        asked = [np.cumsum(unpacked(k, np.uint64)) for k in table["gaps"].to_pylist()]
        counts = np.concatenate([unpacked(c, np.uint32) for c in table["counts"].to_pylist()])
        keys, place = np.unique(np.concatenate(asked), return_inverse=True)
        totals = np.bincount(place, weights=counts, minlength=len(keys)).astype(np.uint64)
        words = (keys % np.uint64(2) == 0) & (keys != (_START & ~np.uint64(1)))
        answers = np.split(totals[place], np.cumsum([len(k) for k in asked])[:-1])
        rows = len(asked)
        return pa.table(
            {
                "part": table["part"],
                "block": table["block"],
                "totals": pa.array([packed(a) for a in answers], pa.binary()),
                "tokens": pa.array([int(totals[words].sum())] + [0] * (rows - 1), pa.int64()),
                "types": pa.array([int((totals[words] > 0).sum())] + [0] * (rows - 1), pa.int64()),
            }
        )

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        tokens = tokenize(left["text"])
        order = np.argsort(right["part"].to_numpy())
        answers = right["totals"].to_pylist()
        totals = np.concatenate([unpacked(answers[i], np.uint64) for i in order])
        divisor = right["divisor"][0].as_py()
        count, weight, failed = Automaton(tokens).traverse(totals, divisor)

        def total(values: np.ndarray) -> np.ndarray:
            return np.bincount(tokens.text, weights=values, minlength=left.num_rows)

        return pa.table(
            {
                "doc_id": left["doc_id"],
                "held_out": left["held_out"],
                "n_tokens": pa.array(total(np.ones(len(count))).astype(np.int64)),
                "n_known": pa.array(total(count > 0).astype(np.int64)),
                "n_failed": pa.array(total(failed).astype(np.int64)),
                "train_tokens": right["train_tokens"].slice(0, 1).take(np.zeros(left.num_rows, np.int64)),
                "base_score": pa.array(total(np.log10((count + 1) / divisor))),
                "score": pa.array(total(weight)),
            }
        )

    asked = dealt.groupBy("block").applyInArrow(ask, "part int, block int, gaps binary, counts binary")
    answered = asked.groupBy("part").applyInArrow(
        add_up, "part int, block int, totals binary, tokens long, types long"
    )
    # one row: the size of the training text
    corpus = answered.agg(
        F.coalesce(F.sum("tokens"), F.lit(0)).alias("train_tokens"),
        (F.coalesce(F.sum(F.col("tokens") + F.col("types")), F.lit(0)) + 1).cast("double").alias("divisor"),
    )
    return (
        dealt.groupBy("block")
        .cogroup(answered.join(F.broadcast(corpus)).groupBy("block"))
        .applyInArrow(
            score,
            f"doc_id {key_type}, held_out boolean, n_tokens long, n_known long, n_failed long, "
            "train_tokens long, base_score double, score double",
        )
        .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "n_failed")
    )


def language_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document; every seventh, by a checksum of its id, is held out of the training."""
    return score_texts(documents(spark, source_dir), "crc32(cast(cast(doc_id as string) as binary)) % 7 = 2")
