"""Token counts of a unigram tokenizer without building its tokens.

A unigram tokenizer cuts a word into the vocabulary pieces with the highest
sum of scores.  For a count only the best sum and its number of pieces have
to be kept at each position: an Aho-Corasick automaton names the pieces that
end there, and dynamic programming picks among them.  Ties go to the longest
piece, as in the tokenizers that use this model.  Characters in no piece cost
the lowest score less 10, and neighbouring ones count as one token.

Texts are cut before every space, the space belongs to what follows, and
pieces never span a cut.  So each distinct word is cut once per batch.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator, Sequence
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tunestar.llm.corpus import documents

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
SLICE_ROWS = 1000


def ranked_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces of a SentencePiece model file, scored by Zipf's law: minus the log of their rank."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    usable = (i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return [(model.id_to_piece(i), -math.log(rank)) for rank, i in enumerate(usable, start=2)]


class PieceCounter:
    """Counts the pieces of the best cut of a word."""

    def __init__(self, vocabulary: Sequence[tuple[str, float]]):
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece:
                self.pieces.add_word(piece, (len(piece), score))
        self.unknown = min((score for _, score in vocabulary), default=0.0) - UNKNOWN_PENALTY
        if len(self.pieces):
            self.pieces.make_automaton()

    def count(self, word: str) -> int:
        """Number of tokens of ``word``, whose spaces are written as SPACE."""
        matches = self.pieces.iter(word) if len(self.pieces) else ()
        score, count, unknown = [0.0], [0], [False]
        end, best, tokens, single = 0, -math.inf, 0, False
        # by end, and among equal ends longest first, so that the longest piece keeps a tie
        for at, (length, weight) in chain(matches, [(len(word), (1, 0.0))]):
            while end < at:  # all pieces that end here are known
                is_unknown = not single and score[end] + self.unknown > best
                if is_unknown:
                    best, tokens = score[end] + self.unknown, count[end] + (not unknown[end])
                score.append(best)
                count.append(tokens)
                unknown.append(is_unknown)
                end, best, tokens, single = end + 1, -math.inf, 0, False
            start = at + 1 - length
            if score[start] + weight > best:
                best, tokens = score[start] + weight, count[start] + 1
            single = single or length == 1
        return count[-1]


def count_tokens(docs: DataFrame, vocabulary: Sequence[tuple[str, float]]) -> DataFrame:
    """(doc_id, n_chars, n_tokens) of every row; null and empty texts have no tokens.

    Columns other than doc_id and text are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(vocabulary)
        for whole in batches:
            for first in range(0, whole.num_rows, SLICE_ROWS):
                batch = whole.slice(first, SLICE_ROWS)
                text = pc.fill_null(batch["text"].cast(pa.large_string()), "")
                words = pc.split_pattern(text, " ")
                coded = words.flatten().dictionary_encode()
                counts = np.array([counter.count(SPACE + word) for word in coded.dictionary.to_pylist()], np.int64)
                by_word = np.concatenate([[0], np.cumsum(counts[coded.indices.to_numpy()])])
                ends = np.cumsum(pc.list_value_length(words).to_numpy())
                totals = by_word[ends] - by_word[np.concatenate([[0], ends[:-1]])]
                # a text that is empty or starts with a space gets no space before it
                bare = pc.or_(pc.equal(text, ""), pc.starts_with(text, " ")).to_numpy(zero_copy_only=False)
                totals -= bare * counter.count(SPACE)
                yield pa.record_batch(
                    [batch["doc_id"], pc.utf8_length(text).cast(pa.int64()), pa.array(totals)],
                    names=["doc_id", "n_chars", "n_tokens"],
                )

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {key}, n_chars long, n_tokens long")


def token_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens per document under the 32k piece vocabulary in the folder TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(documents(spark, source_dir), ranked_vocabulary(path))
