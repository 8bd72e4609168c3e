"""Language identification, words first.

A known word speaks for each language by its frequency there.  An unknown
word is judged by its character 4-grams; where none of them is known, by its
3-grams, then 2-grams, then single letters.  A text's language is the one
with the highest sum over its words.

The model is fitted on a bounded number of labelled documents per language.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm.corpus import documents, words_of
from tunestar.llm.words import split_words

DOCS_PER_LANGUAGE = 1000
TRAINING_CHARS = 20_000  # of a longer text, the training sample takes a passage of this length
LONGEST = 4
UNKNOWN = "und"
CACHED_WORDS = 200_000


def letters_of(word: str) -> str:
    """The word's letters in lower case."""
    word = word.lower()
    return word if word.isalpha() else "".join(c for c in word if c.isalpha())


def grams_of(word: str, n: int) -> list[str]:
    """The word's n-grams; from two letters on, the word's ends count as letters."""
    marked = f" {word} " if n > 1 else word
    return [marked[i : i + n] for i in range(len(marked) - n + 1)]


class LanguageModel:
    """Log frequencies per language, a row of ``weights`` for each known word and n-gram.

    ``rows[0]`` finds the row of a word, ``rows[n]`` that of an n-gram.
    """

    def __init__(self, counts: list[tuple[str, str, int]]):
        self.languages = sorted({lang for lang, _, _ in counts})
        column = {lang: i for i, lang in enumerate(self.languages)}
        tables: list[dict[str, np.ndarray]] = [
            defaultdict(lambda: np.zeros(len(self.languages))) for _ in range(LONGEST + 1)
        ]
        for lang, word, n in counts:
            if n > 1:  # a word seen once is as good as unseen
                tables[0][word][column[lang]] += n
            for size in range(1, LONGEST + 1):
                for gram in grams_of(word, size):
                    tables[size][gram][column[lang]] += n
        self.rows: list[dict[str, int]] = []
        weights = [np.zeros((1, len(self.languages)))]  # row 0: what is unknown even by its letters
        for table in tables:
            total = sum(table.values(), np.zeros(len(self.languages))) + len(table) + 1
            first = sum(map(len, weights))
            self.rows.append({key: first + i for i, key in enumerate(table)})
            if table:
                weights.append(np.log((np.array(list(table.values())) + 0.5) / total))
        self.weights = np.concatenate(weights).astype(np.float32)

    def rows_of(self, word: str) -> list[int]:
        """Rows that speak for a word, given as its letters: its own, or those of its longest known n-grams."""
        known = self.rows[0].get(word)
        if known is not None:
            return [known]
        for size in range(LONGEST, 0, -1):
            rows = self.rows[size]
            found = [rows[gram] for gram in grams_of(word, size) if gram in rows]
            if found:
                return found
        return [0]

    def scores(self, words: list[str]) -> np.ndarray:
        """Log weight of each word for each language."""
        rows = [self.rows_of(word) for word in words]
        sizes = np.array([len(r) for r in rows])
        together = np.add.reduceat(self.weights[[row for r in rows for row in r]], np.cumsum(sizes) - sizes)
        return together / sizes[:, None]


def fit(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """A model from columns text and lang: per language about ``docs_per_language`` distinct texts, drawn by their hash."""
    usable = labelled.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("drawn"))
    sizes = usable.groupBy("lang").agg(F.approx_count_distinct("drawn").alias("texts"))
    first = F.pmod("drawn", F.greatest(F.length("text") - TRAINING_CHARS, F.lit(1))).cast("int") + 1
    sample = (
        usable.join(F.broadcast(sizes), "lang")
        .where(F.pmod("drawn", "texts") < docs_per_language)
        .select("lang", "drawn", F.col("text").substr(first, F.lit(TRAINING_CHARS)).alias("text"))
        .groupBy("lang", "drawn")
        .agg(F.min("text").alias("text"))
    )
    word = F.regexp_replace(F.lower("word"), r"[^\p{L}]+", "")
    counted = (
        sample.select("lang", F.explode(words_of(F.col("text"))).alias("word"))
        .groupBy("lang", word.alias("word"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("word") != "")
    )
    return LanguageModel([(r.lang, r.word, r.n) for r in counted.toLocalIterator()])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(every column of ``docs`` but text, lang_pred, score): the language of each text and its probability.

    ``und`` with score 0 stands for a text without letters, a null text, and
    every text when the model knows no language.  Equal sums go to the language
    that comes first in the alphabet.
    """
    kept = [c for c in docs.columns if c != "text"]
    languages = [*model.languages, UNKNOWN]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[int, int] = {}
        scores = np.zeros((CACHED_WORDS, len(model.languages) + 1), np.float32)  # the last column: has letters
        for batch in batches:
            best, sure = [], []
            for words in split_words(batch["text"]):
                distinct, first, place = np.unique(words.hash, return_index=True, return_inverse=True)
                if len(rows) + len(distinct) > len(scores):
                    rows.clear()
                    if len(distinct) > len(scores):
                        scores = np.zeros((len(distinct), scores.shape[1]), np.float32)
                data = words.data.tobytes()
                new = [(h, f) for h, f in zip(distinct.tolist(), first.tolist(), strict=True) if h not in rows]
                if new:
                    spelled = [letters_of(data[words.start[f] : words.end[f]].decode()) for _, f in new]
                    lettered = np.array([bool(word) for word in spelled])
                    added = slice(len(rows), len(rows) + len(new))
                    scores[added, :-1] = model.scores(spelled) * lettered[:, None]
                    scores[added, -1] = lettered
                    rows.update((h, added.start + i) for i, (h, _) in enumerate(new))
                at = np.fromiter((rows[h] for h in distinct.tolist()), np.int64, len(distinct))
                sums = np.zeros((words.texts, scores.shape[1]))
                by_word = scores[at[place]]
                for column in range(sums.shape[1]):
                    sums[:, column] = np.bincount(words.text, weights=by_word[:, column], minlength=words.texts)
                lettered = (sums[:, -1] > 0) & bool(model.languages)
                if model.languages:
                    chosen = sums[:, :-1].argmax(axis=1)
                    top = sums[:, :-1].max(axis=1, keepdims=True)
                    share = 1 / np.exp(sums[:, :-1] - top).sum(axis=1)
                else:
                    chosen = share = np.zeros(words.texts, np.int64)
                best.append(np.where(lettered, chosen, len(languages) - 1))
                sure.append(np.where(lettered, share, 0.0))
            if best:
                named = pa.array(languages).take(pa.array(np.concatenate(best)))
                yield pa.record_batch(
                    [*(batch[c] for c in kept), named, pa.array(np.concatenate(sure))], names=[*kept, "lang_pred", "score"]
                )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in kept)
    return docs.select(*kept, "text").mapInArrow(predict, f"{fields}, lang_pred string, score double")


def language_id_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document; every third, by a checksum of its id, is held out of the training."""
    held_out = F.coalesce(F.expr("crc32(cast(cast(doc_id as string) as binary)) % 3 = 1"), F.lit(False))
    docs = documents(spark, source_dir).withColumn("held_out", held_out)
    return identify(docs.select("doc_id", "held_out", "text"), fit(docs.where(~F.col("held_out"))))

