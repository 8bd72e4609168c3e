"""Each corpus operator against a plain version of itself, on small tables built here.

All texts, addresses and numbers below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tunestar.llm import (
    decontamination,
    language_id,
    language_model,
    line_spread,
    near_duplicates,
    packing,
    private_data,
    quality_rules,
    sharding,
    token_counts,
)
from tunestar.llm.corpus import documents, labels

from tests.conftest import data_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string, root string, n string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Ordinary texts, copies, near copies, repeated phrases and odd rows."""
    draw = random.Random(5)
    vocabulary = [f"{a}{b}" for a in ("ka", "lo", "mi", "Té", "shu") for b in ("ran", "vel", "du", "pîs", "x")]
    made: list[str | None] = [" ".join(draw.choices(vocabulary, k=draw.randint(60, 120))) for _ in range(40)]
    made += [t + " end" for t in made[:10]] + made[5:12] + ["one two three one two three one two", "a b", "A  b", "a\nb\n\nb\na c"]
    return [*made, None, "", " \n\t ", "x" * 30_000, "same words " * 3000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", f"site{i % 3}", len(t or ""), "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


OPERATORS = {
    "private data": private_data.find_private_data,
    "language model": lambda d: language_model.score_texts(d, "doc_id % 5 = 2"),
    "language id": lambda d: language_id.identify(d.select("doc_id", "text"), language_id.fit(d)),
    "sharding": sharding.shard_documents,
    "quality ledger": quality_rules.ledger,
    "quality filter": quality_rules.reject_low_quality,
    "token counts": lambda d: token_counts.count_tokens(d, [("▁a", -1.0), ("b", -2.0)]),
    "benchmark leaks": lambda d: decontamination.remove_contaminated(d, d.select(F.col("doc_id").alias("item_id"), "text")),
    "near duplicates": near_duplicates.near_duplicates,
    "packing": lambda d: packing.pack(d, os.environ["TOKENIZER_DIR"]),
    "shared lines": line_spread.remove_widespread_lines,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_gives_no_rows(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("name", OPERATORS)
def test_null_columns_and_repeated_rows(spark, name):
    rows = [(None,) * 8, (None,) * 8, (1, "a b", *[None] * 6), (1, "a b", *[None] * 6), (1, "other", *[None] * 6)]
    OPERATORS[name](spark.createDataFrame(rows, SCHEMA)).write.format("noop").mode("overwrite").save()


def test_private_data_patterns(spark):
    text = "Mail a.b@mail.example.com or x@y. IP 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111, call +1 (555) 010-9999 é"
    row = private_data.find_private_data(spark.createDataFrame([(7, text)], "doc_id long, text string")).first()
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 1, 1, 1)
    found = [text[int(a) : int(b)] for _, a, b in (s.split(":") for s in row.spans.split(","))]
    assert found == ["a.b@mail.example.com", "10.0.0.255", "4111 1111 1111 1111", "+1 (555) 010-9999"]
    assert row.base_sha256 == hashlib.sha256(private_data.written(private_data.pattern_spans(text)).encode()).hexdigest()


def test_private_data_field_finds_numbers_restated_in_other_forms(spark):
    """All numbers are made up for the test."""
    draw = random.Random(3)
    rows, restated = [], {}
    for i in range(400):
        area, line = draw.randint(200, 999), f"555-{draw.randint(1000, 9999)}"
        text = f"please call +1 ({area}) {line} today or room {i % 90}"
        if i % 4 == 0:  # the same number without its country code, far from the first
            again = draw.choice([f"({area}) {line}", f"{area}-{line}"])
            text += " and so on" * 50 + " or "
            restated[i] = f"phone:{len(text)}:{len(text) + len(again)}"
            text += again
        elif i % 4 == 1:  # a number that repeats nothing
            text += f" about part {draw.randint(200, 999)}-555-{draw.randint(1000, 9999)}"
        rows.append((i, text))
    found = {r.doc_id: r for r in private_data.find_private_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[i].n_phone == 1 for i in range(400))
    hits = sum(span in found[i].spans.split(",") for i, span in restated.items())
    assert hits >= 0.9 * len(restated)
    assert sum("," in found[i].spans for i in range(400) if i not in restated) <= 3


def test_private_data_marks_secrets(spark):
    """The key is made up for the test."""
    key = "4d44c79e8bf7c55759c4958dd60ed83d2ef8cd4e"
    rows = [(i, f'set token = "{key[i % 20 :]}" and 3 more') for i in range(60)]
    found = private_data.find_private_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.spans == f"secret:13:{13 + 40 - r.doc_id % 20}" for r in found)


def test_private_data_takes_time_in_proportion_to_the_text():
    for text in ("\u6f22" * 1_000_000, "a@" * 300_000, "+1" * 300_000, "1." * 300_000, "0" * 9000 + ".1.1.1"):
        start = time.monotonic()
        private_data.Graph([text])
        assert time.monotonic() - start < 10


def test_language_model_base_score_and_gain(docs, texts):
    got = {r.doc_id: r for r in language_model.score_texts(docs, "doc_id % 5 = 2", block_bytes=5000).collect()}
    tokens = [[*WORDS.findall(lowered(t)), None] for t in texts]
    counts = Counter(w for i, ts in enumerate(tokens) if i % 5 != 2 for w in ts)
    total = sum(counts.values())
    for i, ts in enumerate(tokens):
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ts)
        assert got[i].base_score == pytest.approx(base)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ts), sum(counts[w] > 0 for w in ts), total)
    copied = [i for i in range(50, 57) if i % 5 == 2]  # held out, with a copy in the training texts
    assert all(got[i].score > got[i].base_score for i in copied)


def test_language_model_probabilities_after_a_word_add_up_to_one():
    learned = ["a b a c", "a b", "b a", "d", ""]
    tokens = language_model.tokenize(pa.array(learned))
    counted = Counter([*tokens.word.tolist(), *tokens.pair.tolist()])
    divisor = len(tokens.word) + len(set(tokens.word.tolist())) + 1
    for state in ["a", "b", "d", "unknown"]:
        following = language_model.tokenize(pa.array([state, *(f"{state} {word}" for word in ["a", "b", "c", "d", "new"])]))
        automaton = language_model.Automaton(following)
        counts = np.array([counted[key] for key in automaton.keys.tolist()])
        counts[automaton.start] = len(learned)
        _, weight, _ = automaton.traverse(counts, divisor)
        second = [np.flatnonzero(following.text == text)[1] for text in range(6)]
        assert (10 ** weight[second]).sum() == pytest.approx(1)


def test_language_id_on_held_out_texts(spark):
    draw = random.Random(1)
    parts = {"aa": ["ba", "ko", "ti", "ra"], "bb": ["schl", "ung", "ein", "für"], "cc": ["ción", "que", "ñar", "os"]}
    rows = [
        (i, " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(20)), lang)
        for i, lang in enumerate(list(parts) * 60)
    ]
    rows += [(900, None, "aa"), (901, "123 !?", "bb")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(table.where("doc_id < 90"))
    got = {r.doc_id: r for r in language_id.identify(table.select("doc_id", "text"), model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[90:180])
    assert got[900].lang_pred == got[901].lang_pred == "und"


def test_shards_are_gapless_and_grow_into_the_new_one(spark):
    rows = spark.range(5000).selectExpr("id as doc_id", "repeat('é', cast(id % 9 as int)) as text")
    got = sharding.shard_documents(rows).collect()
    for shard in range(8):
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
        assert 500 < sum(r.shard == shard for r in got) < 750
    assert {r.grown_shard for r in got if r.grown_shard != r.shard} == {8}
    assert all(r.size == 2 * (r.doc_id % 9) + 1 for r in got)


def test_quality_measurements(docs, texts):
    got = {r.doc_id: r for r in quality_rules.measure(docs).collect()}
    for i, text in enumerate(texts):
        words = WORDS.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {j + k for j in range(len(words) - 2) for k in range(3) if windows[tuple(words[j : j + 3])] > 1}
        lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
        want = (len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words, got[i].n_dup_lines) == want


def test_abusive_terms_on_held_out_documents_of_every_language(spark):
    source = os.path.join(data_root(), "sf0.1")
    table, marked = documents(spark, source), labels(spark, source)
    terms = quality_rules.learn_abusive_terms(table, marked.where("doc_id % 2 = 0"))
    held_out = table.join(marked.where("doc_id % 2 = 1"), "doc_id")
    failed = quality_rules.ledger(held_out, terms).where(
        F.col("failures").bitwiseAND(F.lit(quality_rules.policy_mask(["abuse"]))) != 0
    )
    judged = held_out.join(failed.select("doc_id", F.lit(1).alias("failed")), "doc_id", "left")
    shares = judged.groupBy("lang", "toxic").agg((F.count("failed") / F.count(F.lit(1))).alias("share")).collect()
    assert {r.lang for r in shares} == {"de", "en", "es", "fr"}
    assert all(r.share > 0.8 if r.toxic else r.share < 0.02 for r in shares), shares


def test_long_texts_may_hold_a_few_abusive_words(spark):
    draw = random.Random(8)
    words = ["".join(draw.choices("abdeiklmnorstu", k=draw.randint(3, 9))) for _ in range(20_000)]
    rows = [(i, " ".join([*words[:n], "trash", "and", "stupid"]), "en") for i, n in enumerate((20_000, 100))]
    entries = quality_rules.apply_policy(quality_rules.ledger(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    assert {r.doc_id: (r.n_abusive, r.kept) for r in entries.collect()} == {0: (2, True), 1: (2, False)}


def test_ablations_come_from_the_ledger(docs):
    entries = quality_rules.apply_policy(quality_rules.ledger(docs)).cache()
    rows = {r.rule: r for r in quality_rules.ablations(entries).collect()}
    assert rows["too_short"].failed == entries.where("n_words < 50").count()
    assert sum(r.only_failure for r in rows.values()) <= entries.where("not kept").count()


def test_token_counts_equal_the_full_tokenizer(docs, texts):
    from tokenizers import Tokenizer, models, pre_tokenizers

    vocabulary = [("<unk>", 0.0), ("▁", -2.0), ("▁ka", -2.0), ("ran", -2.0), ("r", -1.0), ("an", -1.0), ("a", -1.5),
                  ("▁lo", -3.0), ("l", -1.0), ("o", -1.0), ("vel", -2.5), ("ve", -1.0), ("▁one", -1.0), ("s", -4.0)]
    full = Tokenizer(models.Unigram(vocabulary, 0, False))
    full.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, vocabulary[1:]).collect()}
    for i, text in enumerate(texts):
        if len(text or "") < 5000:
            assert got[i] == len(full.encode(text or "").ids), text


def test_benchmark_items_are_found_with_edits(spark):
    item = "The quick grey heron waited by the frozen river until the early boats had gone."
    edited = item.replace("quick", "quack").replace("boats", "boat")
    rows = [(1, f"Before. {item} After."), (2, f"x {edited.upper()} y"), (3, "The quick grey heron flew away. " * 9), (4, None)]
    items = spark.createDataFrame([(5, item), (6, None), (7, "")], "item_id long, text string")
    got = decontamination.find_items(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert sorted(map(tuple, got)) == [(1, 5, 0), (2, 5, 2)]


@pytest.mark.parametrize("item", [
    "नदी के किनारे बैठी हुई चिड़िया सुबह की पहली नाव का इंतज़ार कर रही थी",
    "นกกระสาสีเทายืนรออยู่ริมแม่น้ำจนกว่าเรือลำแรกจะออกไป",
    "le he\u0301ron a e\u0301te\u0301 releve\u0301 pre\u0300s de la rivie\u0300re gele\u0301e",
])
def test_benchmark_items_with_combining_marks_are_found_beside_a_dash(spark, item):
    docs = spark.createDataFrame([(1, f"A – b. {item}. C"), (2, f"b {item} c")], "doc_id long, text string")
    items = spark.createDataFrame([(5, item)], "item_id long, text string")
    assert sorted(map(tuple, decontamination.find_items(docs, items).collect())) == [(1, 5, 0), (2, 5, 0)]


def test_edit_distance_against_dynamic_programming():
    draw = random.Random(2)
    for _ in range(200):
        item, text = ("".join(draw.choices("abc", k=draw.randint(1, 12))) for _ in range(2))
        row = [0] * (len(text) + 1)
        for i, c in enumerate(item, start=1):
            before, row[0] = row[0], i
            for j, d in enumerate(text, start=1):
                before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (c != d))
        assert decontamination.edit_distance_within(item, text) == min(row)


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = []
    for text in texts:
        words = WORDS.findall(lowered(text))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert [got[i].component_id for i in range(len(sets))] == root
    assert [got[i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]


def test_near_duplicates_among_many_texts_with_the_same_boilerplate(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "GROUP_NODES", 2)  # so that a small table has regions of many blocks
    draw = random.Random(4)
    rows, pairs = [], {}
    for family in range(60):
        shared = [f"s{family}x{k}" for k in range(104)]
        for member in range(62):  # the first two are 82 percent alike, all others 60 percent at most
            own = [f"o{draw.random()}" for _ in range(11 if member < 2 else 67)]
            rows.append((len(rows), " ".join(shared + own)))
        pairs[len(rows) - 61] = len(rows) - 62
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    assert {r.doc_id: r.component_id for r in found.where("not kept").collect()} == pairs


def test_near_duplicates_in_crowded_regions_of_unlike_texts(spark, monkeypatch):
    """Texts that share a third of their shingles crowd the first regions, and deeper ones tell them apart."""
    monkeypatch.setattr(near_duplicates, "GROUP_NODES", 8)
    monkeypatch.setattr(near_duplicates, "GROUP_SHINGLES", 150)
    draw = random.Random(5)
    shared = [f"s{k}" for k in range(104)]
    rows, pairs = [], {}
    for family in range(300):
        own = [f"o{draw.random()}" for _ in range(100)]
        rows += [(2 * family, " ".join(shared + own)), (2 * family + 1, " ".join(shared + own[:90] + [f"p{family}"] * 9))]
        pairs[2 * family + 1] = 2 * family
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    levels = []
    cut = near_duplicates.cut_lineage
    monkeypatch.setattr(near_duplicates, "cut_lineage", lambda df: levels.append(df.columns) or cut(df))
    found = near_duplicates.near_duplicates(table, shingle_words=4)
    assert {r.doc_id: r.component_id for r in found.where("not kept").collect()} == pairs
    assert ["region", "node", "n", "used"] in levels


def test_packed_pieces_restore_every_document(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack(docs, os.environ["TOKENIZER_DIR"]).collect()
    for i, text in enumerate(texts):
        own = sorted((p.start, p.length) for p in pieces if p.doc_id == i)
        assert sum(n for _, n in own) == len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
        assert all(a + n == b for (a, n), (b, _) in zip(own, own[1:], strict=False))
    sequences: dict[int, list] = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for own in map(sorted, sequences.values()):
        assert own[0][0] == 0 and own[-1][0] + own[-1][1] <= 1024
        assert all(a + n == b for (a, n), (b, _) in zip(own, own[1:], strict=False))


def test_hilbert_neighbours_touch():
    import numpy as np

    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = packing.hilbert_key(cells, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_shared_lines_keep_one_occurrence(spark):
    rows = [(i, f"own line number {i}\nAll rights reserved here\nlast {i} words stay", f"s{i % 12}") for i in range(40)]
    rows += [(100 + i, f"a line of one site\nmore of text {i}", "s0") for i in range(30)]
    got = {r.doc_id: r for r in line_spread.remove_widespread_lines(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert "All rights" in got[0].text
    assert all(got[i].text == f"own line number {i}\nlast {i} words stay" for i in range(1, 40))
    assert all(got[100 + i].n_removed == 0 for i in range(30))


def test_short_benchmark_items_are_found_inside_texts(spark):
    docs = spark.createDataFrame(
        [(1, "He asked: what is the capital? Nobody knew."), (2, "somewhat is the capitalist"), (3, "yes"), (4, "yes and no"),
         (5, "What is the capital"), (6, "what is the capitals; what is the capital")],
        "doc_id long, text string",
    )
    items = spark.createDataFrame([(1, "What is the capital?"), (2, "Yes.")], "item_id long, text string")
    assert sorted(map(tuple, decontamination.find_items(docs, items).collect())) == [(1, 1, 0), (3, 2, 0), (5, 1, 0), (6, 1, 0)]


def test_a_language_with_only_long_texts_is_learned_however_many_copies_there_are(spark):
    long_text = "der hund und die katze schlafen nicht " * 1000
    rows = [(long_text + str(i), "de") for i in range(3)] + [("the dog and the cat do not sleep today", "en")] * 3000
    rows += [(f"the house number {i} and the garden are not for sale", "en") for i in range(50)]
    model = language_id.fit(spark.createDataFrame(rows, "text string, lang string"), docs_per_language=40)
    assert model.languages == ["de", "en"]
    asked = spark.createDataFrame([(1, "die katze und der hund"), (2, "the garden and the house")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language_id.identify(asked, model).collect()} == {1: "de", 2: "en"}


def test_terms_of_abuse_are_learned_from_the_end_of_long_texts(spark):
    """The insult is an invented word."""
    draw = random.Random(1)
    filler = lambda: " ".join("".join(draw.choices("abcdeilnorst", k=6)) for _ in range(1500))
    rows = [(i, f"{filler()} {'grobblix' if i % 2 else 'garden'}", "en", i % 2) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    terms = quality_rules.learn_abusive_terms(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    assert any("grobblix".startswith(term.rstrip("*")) for term in terms["en"])
