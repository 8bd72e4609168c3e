"""Typing raw JSON text into staging rows, with a reason for every reject.

Each input row holds one JSON document as text (a log line or a whole
catalog file).  The text is parsed once into a VARIANT and every declared
column is read from it by exact key name.  Numbers may be JSON numbers or
quoted; ``""`` and ``null`` give null.  A document is rejected, with the
first reason that applies, when it is

* ``blank``       empty or white space only,
* ``not_json``    not exactly one JSON object (including cut-off text),
* ``bad_number``  a numeric key holds something that is not a number,
* ``too_long``    a text is longer than its declared width in UTF-8 bytes.

Every input row lands in exactly one of the two outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar.functions.text import byte_length
from tunestar.specs import STG_EVENTS, STG_SONGS, TableSpec

REASON = "_reason"
_PARSE_DECIMAL = "decimal(38,18)"


def _typed(raw: Column, type_name: str) -> Column:
    """Convert a raw numeric text; null when it is null or ''."""
    num = F.when(raw.isNotNull() & (raw != ""), raw.try_cast(_PARSE_DECIMAL))
    if type_name == "decimal(18,0)":
        return F.round(num, 0).try_cast(type_name)
    return num.try_cast(type_name)


def default_paths(spec: TableSpec) -> list[str]:
    """One top-level key per column, named like the column, in table order."""
    return [f"$['{c.name}']" for c in spec.columns]


def parse_documents(
    df: DataFrame, text_col: str, spec: TableSpec, keep: list[str], paths: list[str] | None = None
) -> DataFrame:
    """Parse JSON text into the columns of ``spec`` plus a reject reason.

    ``paths`` maps the document to the columns by position: one JSON path
    per column of ``spec`` (dot, bracket and array-index forms, such as
    ``$.user.id`` or ``$['tags'][0]``).  By default each column takes the
    top-level key of its own name.  Returns ``keep`` columns, the typed
    columns of ``spec`` and ``_reason`` (null for a loaded row).  The work is split into successive projections
    (parse, pick keys, convert, decide) so every expensive expression is
    evaluated once per row; all of them still run in one generated stage.
    """
    paths = paths or default_paths(spec)
    if len(paths) != len(spec.columns):
        raise ValueError(f"{len(paths)} JSON paths for {len(spec.columns)} columns of {spec.name}")
    keep_cols = [F.col(k) for k in keep]
    text = F.col(text_col)
    # Of a repeated key the last value counts, as in most JSON readers.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after the first value.  So the text is the first element
    # of a list that ends with a hash of the text, which no text can foresee:
    # only if nothing but one value stands before it is it the second and last element.
    parsed = df.select(
        *keep_cols,
        text.alias("_text"),
        F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text), F.lit("]"))).alias("_doc"),
    )
    docs = parsed.select(
        *keep_cols,
        (F.col("_text").isNull() | F.col("_text").rlike(r"^\s*$")).alias("_blank"),
        (
            F.col("_text").rlike(r"^\s*\{")
            & F.col("_doc").isNotNull()
            & F.coalesce(F.try_variant_get("_doc", "$[1]", "bigint") == F.xxhash64("_text"), F.lit(False))
            & F.try_variant_get("_doc", "$[2]", "variant").isNull()
        ).alias("_object"),
        F.try_variant_get("_doc", "$[0]", "variant").alias("_obj"),
    )
    raws = docs.select(
        *keep_cols,
        "_blank",
        "_object",
        *[F.try_variant_get("_obj", p, "string").alias(f"_r_{c.name}") for c, p in zip(spec.columns, paths)],
    )
    typed_cols: list[Column] = []
    bad_number: Column = F.lit(False)
    too_long: Column = F.lit(False)
    for c in spec.columns:
        raw = F.col(f"_r_{c.name}")
        if c.type == "string":
            typed_cols.append(raw.alias(c.name))
            if c.width is not None:
                too_long = too_long | F.coalesce(byte_length(raw) > c.width, F.lit(False))
        else:
            typed_cols.append(_typed(raw, c.type).alias(c.name))
    converted = raws.select(*keep_cols, "_blank", "_object", *typed_cols, *[f"_r_{c.name}" for c in spec.columns])
    for c in spec.columns:
        if c.type != "string":
            raw = F.col(f"_r_{c.name}")
            bad_number = bad_number | (raw.isNotNull() & (raw != "") & F.col(c.name).isNull())
    reason = (
        F.when(F.col("_blank"), F.lit("blank"))
        .when(~F.col("_object"), F.lit("not_json"))
        .when(bad_number, F.lit("bad_number"))
        .when(too_long, F.lit("too_long"))
    )
    decided = converted.select(*keep_cols, *[F.col(n) for n in spec.names], reason.alias(REASON))
    # Rejected rows carry no typed values.  The row is passed through a
    # one-element inline: a later filter on the reason stops here instead
    # of being pushed into the parse, where it would be evaluated again.
    final = [*keep_cols, *[F.when(F.col(REASON).isNull(), F.col(n)).alias(n) for n in spec.names], F.col(REASON)]
    return decided.select(F.inline(F.array(F.struct(*final))))


def parse_log_lines(lines: DataFrame, paths: list[str] | None = None) -> DataFrame:
    """log lines (path, line_no, line) -> stg_events columns + path, line_no, line, _reason."""
    return parse_documents(lines, "line", STG_EVENTS, ["path", "line_no", "line"], paths)


def parse_song_bodies(files: DataFrame) -> DataFrame:
    """catalog files (path, body) -> stg_songs columns + path, body, _reason."""
    return parse_documents(files, "body", STG_SONGS, ["path", "body"])


def loaded_rows(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    return parsed.where(F.col(REASON).isNull()).select(*spec.names)


def rejected_rows(parsed: DataFrame, keep: list[str]) -> DataFrame:
    return parsed.where(F.col(REASON).isNotNull()).select(*keep, F.col(REASON).alias("reason"))


def load_log_events(lines: DataFrame) -> DataFrame:
    """Typed stg_events rows from the valid log lines."""
    return loaded_rows(parse_log_lines(lines), STG_EVENTS)


def quarantine_log_lines(lines: DataFrame) -> DataFrame:
    """The rejected log lines with path, line_no, line and reason."""
    return rejected_rows(parse_log_lines(lines), ["path", "line_no", "line"])


def load_song_files(files: DataFrame) -> DataFrame:
    """Typed stg_songs rows from the valid catalog files."""
    return loaded_rows(parse_song_bodies(files), STG_SONGS)


def quarantine_song_files(files: DataFrame) -> DataFrame:
    """The rejected catalog files with path, body and reason."""
    return rejected_rows(parse_song_bodies(files), ["path", "body"])


# The log load maps these top-level keys, one per stg_events column.
MAPPED_LOG_KEYS = STG_EVENTS.names


def log_key_drift(lines: DataFrame) -> DataFrame:
    """Keys the log mapping ignores ('extra') and mapped keys lines lack ('missing').

    Counts lines per key and gives the smallest path among them.  Only lines
    holding one JSON object take part.
    """
    parsed = parse_documents(lines, "line", STG_EVENTS, ["path", "line"])
    valid = parsed.where(F.col(REASON).isNull() | (F.col(REASON) != "blank") & (F.col(REASON) != "not_json"))
    keyed = valid.select("path", F.array_distinct(F.json_object_keys("line")).alias("keys"))
    mapped = F.array(*[F.lit(k) for k in MAPPED_LOG_KEYS])
    extra = keyed.select("path", F.explode(F.array_except("keys", mapped)).alias("key_name")).withColumn(
        "kind", F.lit("extra")
    )
    missing = keyed.select("path", F.explode(F.array_except(mapped, "keys")).alias("key_name")).withColumn(
        "kind", F.lit("missing")
    )
    return (
        extra.unionByName(missing)
        .groupBy("key_name", "kind")
        .agg(F.count("*").alias("lines"), F.min("path").alias("first_path"))
    )
