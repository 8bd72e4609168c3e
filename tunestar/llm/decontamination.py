"""Finding benchmark items in training texts, small edits included.

An item may differ from a passage by a budget of edits.  Cut into one piece
more than the budget, at least one of its pieces must occur unchanged.  One
automaton finds all pieces of a block of items in a single pass over a text;
around each hit Myers' bit-parallel algorithm computes the edit distance, first
for a few pieces around the hit and then for the item.  (Of all runs of four
pieces, one must have less than four edits and hold an unchanged piece.)

Texts are compared as lower-case words with single spaces between them.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm.corpus import documents

CHARS_PER_EDIT = 12
MIN_CHARS = 24  # a shorter item counts only where it stands unchanged, in whole words
MIN_WORDS = 3  # a short item of fewer words counts only where it is the whole text
BLOCK_ITEMS = 20_000
RUN_PIECES = 4

#: Vowel signs, accents and other marks that combine with a letter belong to its word.
_MARKS = "".join(c for c in map(chr, [*range(0x300, 0x20000), *range(0xE0100, 0xE01F0)]) if unicodedata.category(c)[0] == "M")
_WIDE_PUNCTUATION = re.compile(f"[^\\x00-\\x7f\\w{_MARKS}]")
_ASCII_PUNCTUATION = bytes(c if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))


def plain(text: str | None) -> str:
    """The text's words in lower case, joined by single spaces; punctuation marks are no part of words."""
    if not text:
        return ""
    text = text.lower()
    if not text.isascii():
        text = _WIDE_PUNCTUATION.sub(" ", text)
    return b" ".join(text.encode().translate(_ASCII_PUNCTUATION).split()).decode()


def edit_distance_within(item: str, text: str) -> int:
    """Fewest edits that turn ``item`` into some part of ``text``."""
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    best = distance
    for c in text:
        same = masks.get(c, 0)
        across = (((same & up) + up) ^ up) | same
        rise = down | ~(across | up) & full
        fall = up & across
        if rise & top:
            distance += 1
        elif fall & top:
            distance -= 1
            best = min(best, distance)
        rise, fall, vertical = rise << 1 & full, fall << 1 & full, same | down
        up, down = fall | ~(vertical | rise) & full, rise & vertical
    return best


class ItemIndex:
    """Finds the items of one block in texts."""

    def __init__(self, items: list[tuple[object, str]], chars_per_edit: int = CHARS_PER_EDIT):
        self.items = [(key, text, len(text) // chars_per_edit) for key, text in ((k, plain(t)) for k, t in items) if text]
        self.short: dict[str, list[int]] = {}
        pieces: dict[str, list[tuple[int, int, int, int, int]]] = {}
        for i, (_, text, budget) in enumerate(self.items):
            if len(text) < MIN_CHARS and text.count(" ") < MIN_WORDS - 1:
                self.short.setdefault(text, []).append(i)
                continue
            if len(text) < MIN_CHARS:
                pieces.setdefault(text, []).append((i, len(text), 0, len(text), 0))
                continue
            cuts = [len(text) * p // (budget + 1) for p in range(budget + 2)]
            for p in range(budget + 1):
                first = p - p % RUN_PIECES
                last = min(first + RUN_PIECES, budget + 1)
                place = (i, cuts[p + 1], cuts[first], cuts[last], last - first - 1)
                pieces.setdefault(text[cuts[p] : cuts[p + 1]], []).append(place)
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, places)
        if pieces:
            self.pieces.make_automaton()

    def find(self, text: str | None) -> dict[int, int]:
        """Position of each item found in the text -> its edit distance."""
        text = plain(text)
        found = dict.fromkeys(self.short.get(text, ()), 0)
        checked: dict[int, int] = {}
        if not len(self.pieces) or not text:
            return found
        for end, places in self.pieces.iter(text):
            for i, piece_end, run_start, run_end, run_budget in places:
                _, item, budget = self.items[i]
                start = end + 1 - piece_end  # where the item would start without edits before the piece
                if len(item) < MIN_CHARS:
                    if f" {item} " in f" {text[max(0, start - 1) : end + 2]} ":
                        found[i] = 0
                    continue
                if found.get(i) == 0 or checked.get(i) == start:
                    continue
                near = text[max(0, start + run_start - run_budget) : max(0, start + run_end + run_budget)]
                if edit_distance_within(item[run_start:run_end], near) > run_budget:
                    continue
                checked[i] = start
                distance = edit_distance_within(item, text[max(0, start - budget) : start + len(item) + budget])
                if distance <= min(budget, found.get(i, budget)):
                    found[i] = distance
        return found


def find_items(docs: DataFrame, items: DataFrame, item_key: str = "item_id", block_items: int = BLOCK_ITEMS) -> DataFrame:
    """(doc_id, item_id, distance): every pair of a document and a benchmark item that it contains.

    Items are the query set: they are taken in blocks of ``block_items``, each
    of which reads all documents once.  Items and texts that are null or hold no word match
    nothing; equal items each give a row.  Other columns are ignored.
    """
    key, item_type = docs.schema["doc_id"].dataType.simpleString(), items.schema[item_key].dataType
    schema = f"doc_id {key}, {item_key} {item_type.simpleString()}, distance int"

    def scan_for(block: list[tuple[object, str]]) -> DataFrame:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(block)
            for batch in batches:
                rows, keys, distances = [], [], []
                for row, text in enumerate(batch["text"]):
                    for i, distance in index.find(text.as_py()).items():
                        rows.append(row)
                        keys.append(index.items[i][0])
                        distances.append(distance)
                yield pa.record_batch(
                    [
                        batch["doc_id"].take(pa.array(rows, pa.int64())),
                        pa.array(keys, arrow_type),
                        pa.array(distances, pa.int32()),
                    ],
                    names=["doc_id", item_key, "distance"],
                )

        return docs.select("doc_id", "text").mapInArrow(scan, schema)

    arrow_type = items.select(item_key).limit(0).toArrow().schema.field(0).type
    blocks, block = [], []
    for row in items.where(F.col("text").isNotNull()).select(item_key, "text").toLocalIterator():
        block.append((row[0], row[1]))
        if len(block) == block_items:
            blocks.append(scan_for(block))
            block = []
    if block or not blocks:
        blocks.append(scan_for(block))
    return reduce(DataFrame.unionAll, blocks)


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain an item; all columns stay."""
    return docs.join(find_items(docs, items).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """The benchmark table: item_id, text."""
    return spark.read.parquet(f"{source_dir}/benchmark.parquet")


def benchmark_leaks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    return find_items(documents(spark, source_dir), benchmark(spark, source_dir))
