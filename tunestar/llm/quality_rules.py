"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores what was
measured and one bit per failed rule, so a policy is only a mask over those
bits: a new policy version, or the question what a rule costs, needs no
second look at the texts.

Terms of abuse are learned per language from labelled documents: the words and
word beginnings that toxic documents have far more often than clean ones.

All steps are DataFrame functions.  A null text counts as empty; an empty
text has no words and fails the length rule.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm.corpus import documents, labels, words_of

SYMBOLS = "#*$%&|<>"
WINDOW = 3

#: Language -> terms of abuse: whole words, or with a final ``*`` word beginnings.
#: These are known without labelled documents.
ABUSIVE: dict[str, tuple[str, ...]] = {
    "en": ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless"),
}
LETTER = r"[\p{L}\p{M}]"

SAMPLE_DOCS = 1000  # labelled documents to learn from, per language and label
STEM_LETTERS = (3, 12)
MIN_SHARE = 0.1  # of a language's toxic documents that have the term, and three at least
MIN_RATIO = 20  # times as frequent in toxic documents as in clean ones

#: Rule name -> condition on the measurements under which a document fails; the order gives the bits.
RULES: dict[str, str] = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "capitals": "10 * n_capitals > 3 * word_chars",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "abuse": "n_abusive >= 2 and 500 * n_abusive > n_words",
}

#: Policy version -> the rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_short", "repeated_phrases"),
    "v1": ("too_short", "repeated_phrases", "symbols", "odd_word_length", "capitals", "repeated_lines"),
    "v2": tuple(RULES),
}


def with_repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: the words that lie in a three-word window found at least twice in the text.

    ``df`` has ``words`` and ``n_words``.  Only texts with a repeated window go
    past the distinct count.  For them each window becomes one number, its hash
    with the window's position in the lowest bits; in the sorted numbers equal
    windows stand together, so the cost is n log n for texts of any length.
    """
    hashed = df.withColumn(
        "_windows",
        F.expr(
            f"transform(slice(words, 1, greatest(n_words - {WINDOW - 1}, 0)), "
            "(w, i) -> xxhash64(w, words[i + 1], words[i + 2]))"
        ),
    ).withColumn("_bits", F.expr("length(bin(n_words))"))
    keyed = hashed.withColumn(
        "_keys",
        F.expr(
            "case when size(array_distinct(_windows)) < size(_windows) then "
            "sort_array(transform(_windows, (h, i) -> shiftleft(shiftright(h, _bits), _bits) + i)) "
            "else cast(array() as array<bigint>) end"
        ),
    )
    placed = keyed.withColumn(
        "_places",
        F.expr(
            "sort_array(filter(transform(_keys, (k, i) -> case "
            "when shiftright(k, _bits) = shiftright(get(_keys, i + 1), _bits) "
            "or shiftright(k, _bits) = shiftright(get(_keys, i - 1), _bits) "
            "then k - shiftleft(shiftright(k, _bits), _bits) end), p -> p is not null))"
        ),
    )
    covered = (
        f"aggregate(transform(_places, (p, i) -> least({WINDOW}L, coalesce(get(_places, i + 1) - p, {WINDOW}L))), "
        "0L, (total, x) -> total + x)"
    )
    return placed.withColumn("n_repeat_words", F.expr(covered)).drop("_windows", "_bits", "_keys", "_places")


def learn_abusive_terms(docs: DataFrame, labels: DataFrame) -> dict[str, tuple[str, ...]]:
    """``ABUSIVE`` with the terms that ``labels`` (doc_id, toxic) show for each language of ``docs``.

    Learns from a sample of about ``SAMPLE_DOCS`` documents per language and
    label, drawn by a hash of their ids.  Of near copies, which would make all
    their words look telling, mostly one counts: they share their lowest window hash.
    """
    labelled = labels.where("toxic is not null").select("doc_id", (F.col("toxic") > 0).alias("toxic"))
    labelled = labelled.join(docs.where("lang is not null").select("doc_id", "lang"), "doc_id").distinct()
    sizes = labelled.groupBy("lang", "toxic").count()
    drawn = labelled.join(F.broadcast(sizes), ["lang", "toxic"]).where(
        F.pmod(F.xxhash64("doc_id"), F.col("count")) < SAMPLE_DOCS
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn.select("doc_id", "lang", "toxic")), "doc_id")
    words = F.regexp_extract_all(F.lower("text"), F.lit(f"{LETTER}+"), F.lit(0))
    lowest = F.expr("array_min(transform(words, (w, i) -> xxhash64(w, get(words, i + 1), get(words, i + 2))))")
    distinct = (
        texts.select("lang", "toxic", words.alias("words"))
        .select("lang", "toxic", lowest.alias("lowest"), F.array_distinct("words").alias("words"))
        .groupBy("lang", "toxic", "lowest")
        .agg(F.min("words").alias("words"))
    )
    shortest, longest = STEM_LETTERS
    stems = F.expr(
        "array_distinct(flatten(transform(words, w -> array_append("
        f"transform(filter(sequence({shortest}, {longest}), n -> n <= length(w)), n -> concat(left(w, n), '*')), w))))"
    )
    docs_of = {(r.lang, r.toxic): r["count"] for r in distinct.groupBy("lang", "toxic").count().collect()}
    counted = (
        distinct.select("lang", "toxic", F.explode(stems).alias("term"))
        .groupBy("lang", "term")
        .agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean"))
    )
    telling = F.lit(False)
    for lang in sorted({lang for lang, toxic in docs_of if toxic and (lang, False) in docs_of}):
        n_toxic, n_clean = docs_of[lang, True], docs_of[lang, False]
        telling = telling | (
            (F.col("lang") == lang)
            & (F.col("toxic") >= max(3, MIN_SHARE * n_toxic))
            & (F.col("toxic") * n_clean >= MIN_RATIO * n_toxic * (F.col("clean") + 0.5))
        )
    found: dict[str, dict[str, int]] = {}
    for row in counted.where(telling).collect():
        found.setdefault(row.lang, {})[row.term] = row.toxic
    terms = {lang: {*ABUSIVE.get(lang, ()), *narrowest(found.get(lang, {}))} for lang in {*ABUSIVE, *found}}
    return {lang: tuple(sorted(own)) for lang, own in sorted(terms.items())}


def narrowest(found: Mapping[str, int]) -> set[str]:
    """The terms that cover ``found`` (term -> documents), each as long as it can be with nine tenths of its documents."""
    chosen = set()
    for term in found:
        stem = term.rstrip("*")
        if any(f"{stem[:n]}*" in found for n in range(1, len(stem) + (not term.endswith("*")))):
            continue  # a shorter beginning covers it
        same = [t for t, n in found.items() if t.startswith(stem) and 10 * n >= 9 * found[term]]
        chosen.add(max(same, key=lambda t: (len(t.rstrip("*")), not t.endswith("*"))))
    return chosen


def count_terms(text: Column, lang: Column, terms: Mapping[str, Sequence[str]]) -> Column:
    """How many words of the text are terms of its language; of any language where its own is null or has none."""

    def found(own: Sequence[str]) -> Column:
        ends = [t[:-1] if t.endswith("*") else f"{t}(?!{LETTER})" for t in sorted(set(own))]
        return F.regexp_count(F.lower(text), F.lit(f"(?<!{LETTER})(?:{'|'.join(ends)})"))

    if not terms:
        return F.lit(0)
    counts = found([term for own in terms.values() for term in own])
    for language, own in terms.items():
        counts = F.when(lang == language, found(own)).otherwise(counts)
    return counts


def measure(docs: DataFrame, terms: Mapping[str, Sequence[str]] = ABUSIVE) -> DataFrame:
    """One row per document: doc_id and every measurement that the rules use."""
    text = F.coalesce(F.col("text"), F.lit(""))
    parts = docs.select(
        "doc_id",
        "lang",
        text.alias("text"),
        words_of(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    ).withColumn("n_words", F.size("words").cast("long"))
    measured = F.struct(
        "n_words",
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.size("lines").cast("long").alias("n_lines"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        count_terms(F.col("text"), F.col("lang"), terms).cast("long").alias("n_abusive"),
    )
    # as generated columns, so that a filter on a measurement does not repeat the work that led to it
    return with_repeated_words(parts).select("doc_id", F.inline(F.array(measured)))


def ledger(docs: DataFrame, terms: Mapping[str, Sequence[str]] = ABUSIVE) -> DataFrame:
    """The measurements and ``failures``: bit i is set when the document fails rule i of RULES."""
    bits = [f"case when {condition} then {1 << bit}L else 0L end" for bit, condition in enumerate(RULES.values())]
    return measure(docs, terms).withColumn("failures", F.expr(" | ".join(f"({b})" for b in bits)))


def policy_mask(rules: Sequence[str]) -> int:
    """The failure bits of the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def apply_policy(entries: DataFrame, version: str = "v2") -> DataFrame:
    """Add ``kept``: false when the document fails a rule of the policy."""
    return entries.withColumn("kept", F.col("failures").bitwiseAND(F.lit(policy_mask(POLICIES[version]))) == 0)


def ablations(entries: DataFrame, version: str = "v2") -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that it alone rejects.

    One aggregation over the stored bits; no text is read.
    """
    mask = policy_mask(POLICIES[version])
    failed = F.col("failures").bitwiseAND(F.lit(mask))
    counts = []
    for rule in POLICIES[version]:
        bit = policy_mask([rule])
        counts.append(
            F.struct(
                F.lit(rule).alias("rule"),
                F.count_if(failed.bitwiseAND(F.lit(bit)) != 0).alias("failed"),
                F.count_if(failed == bit).alias("only_failure"),
            )
        )
    return entries.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))


def reject_low_quality(
    docs: DataFrame, version: str = "v2", terms: Mapping[str, Sequence[str]] = ABUSIVE
) -> DataFrame:
    """The rows of ``docs`` that the policy keeps, with all their columns."""
    rows = docs.select(F.struct("*").alias("doc_id"), "text", "lang")  # the whole row stands in for its id
    return apply_policy(ledger(rows, terms), version).where("kept").select("doc_id.*")


def quality_ledger_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ledger of the whole corpus under the current policy, with the base policy's verdict beside it."""
    docs = documents(spark, source_dir)
    judged = apply_policy(ledger(docs, learn_abusive_terms(docs, labels(spark, source_dir))))
    base = F.col("failures").bitwiseAND(F.lit(policy_mask(POLICIES["base"]))) != 0
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), "kept", "failures", "n_lines", "n_capitals", "n_abusive",
    )
