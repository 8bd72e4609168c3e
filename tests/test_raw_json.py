"""The JSON staging load against a plain-Python reading of the same rules."""

from __future__ import annotations

import json
import os
import re
import tempfile
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from tunestar.sources import files, raw_json
from tunestar.specs import STG_EVENTS, STG_SONGS

_WS = re.compile(r"[ \t\n\x0b\f\r]*")
_INT_RANGE = {"int": 2**31, "bigint": 2**63}


def _reject_constant(_):
    raise ValueError("not JSON")


def brute_parse(text, spec):
    """(typed row, None) for a loaded document, (None, reason) for a rejected one."""
    if text is None or _WS.fullmatch(text):
        return None, "blank"
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return None, "not_json"
    if not isinstance(obj, dict):
        return None, "not_json"
    row, bad, long_ = [], False, False
    for c in spec.columns:
        v = obj.get(c.name)
        if c.type == "string":
            if v is not None and not isinstance(v, str):
                v = json.dumps(v)
            if v is not None and c.width is not None and len(v.encode("utf-8")) > c.width:
                long_ = True
            row.append(v)
            continue
        if v is None or v == "":
            row.append(None)
            continue
        if isinstance(v, bool) or isinstance(v, (dict, list)):
            bad = True
            row.append(None)
            continue
        try:
            d = Decimal(v.strip()) if isinstance(v, str) else Decimal(str(v))
            if not d.is_finite():
                raise InvalidOperation
        except InvalidOperation:
            bad = True
            row.append(None)
            continue
        if c.type == "decimal(18,0)":
            q = d.quantize(Decimal(1), rounding=ROUND_HALF_UP)
            if abs(q) >= Decimal(10) ** 18:
                bad = True
                q = None
            row.append(q)
        else:
            i = int(d)
            if not -_INT_RANGE[c.type] <= i < _INT_RANGE[c.type]:
                bad = True
                i = None
            row.append(i)
    if bad:
        return None, "bad_number"
    if long_:
        return None, "too_long"
    return tuple(row), None


def _norm(row):
    return tuple(float(v) if isinstance(v, Decimal) else v for v in row)


def _check(spark, lines_rows, text_key, keep, spec, parse):
    df = spark.createDataFrame(lines_rows) if lines_rows and isinstance(lines_rows[0], dict) else lines_rows
    parsed = parse(df).cache()
    got_loaded = Counter(_norm(tuple(r)) for r in raw_json.loaded_rows(parsed, spec).collect())
    got_rejected = Counter(
        (*(r[k] for k in keep), r["reason"]) for r in raw_json.rejected_rows(parsed, keep).collect()
    )
    want_loaded, want_rejected = Counter(), Counter()
    for r in (lines_rows if isinstance(lines_rows, list) else [x.asDict() for x in df.collect()]):
        typed, reason = brute_parse(r[text_key], spec)
        if reason is None:
            want_loaded[_norm(typed)] += 1
        else:
            want_rejected[(*(r[k] for k in keep), reason)] += 1
    assert got_rejected == want_rejected
    assert got_loaded == want_loaded


def _table_rows(path, limit=None):
    rows = pq.read_table(path).to_pylist()
    return rows if limit is None else rows[:limit]


def test_log_lines_match_python_reading(spark, sf001):
    rows = _table_rows(os.path.join(sf001, "log_files.parquet"))
    df = spark.createDataFrame(rows, "path string, line_no int, line string")
    _check(spark, rows, "line", ["path", "line_no", "line"], STG_EVENTS, raw_json.parse_log_lines)
    assert df.count() == len(rows)


def test_song_files_match_python_reading(spark, sf001):
    rows = _table_rows(os.path.join(sf001, "song_files.parquet"))
    _check(spark, rows, "body", ["path", "body"], STG_SONGS, raw_json.parse_song_bodies)


def test_odd_log_lines(spark, odd_dir):
    rows = _table_rows(os.path.join(odd_dir, "log_files.parquet"))
    _check(spark, rows, "line", ["path", "line_no", "line"], STG_EVENTS, raw_json.parse_log_lines)


# Made-up log lines for the test, one per rule.
HANDMADE = [
    '{"userId": "7", "ts": "1704070000", "length": 150.5, "song": "S\\u00e9"}',
    '{"userId": "", "ts": 1704070000, "length": ""}',
    '{"itemInSession": "n/a"}',
    '{"sessionId": true}',
    '{"status": 3.7, "registration": 1685493021835.0}',
    '   ',
    '',
    '{"artist": "cut off',
    '{"a": 1} {"b": 2}',
    '[{"a": 1}]',
    '{"a": 1} trailing',
    '{"gender": "FF"}',
    '{"song": "' + "é" * 128 + '"}',
    '{"song": "' + "é" * 127 + '"}',
    '{"location": "' + "x" * 513 + '"}',
    '{"UserId": 5, "userId": 6, "appVersion": "2"}',
    '{\n  "ts": -1.5,\n  "level": "paid"\n}',
]


@pytest.mark.parametrize("line", HANDMADE)
def test_handmade_lines(spark, line):
    rows = [{"path": "log_data/x.json", "line_no": 1, "line": line}]
    df = spark.createDataFrame(rows, "path string, line_no int, line string")
    _check(spark, df, "line", ["path", "line_no", "line"], STG_EVENTS, raw_json.parse_log_lines)


def test_json_path_mapping(spark):
    # A made-up nested log line mapped by explicit paths.
    line = '{"who": {"id": "9", "name": ["Ann", "Bo"]}, "when": 1704070000, "what": "NextSong"}'
    df = spark.createDataFrame([("p", 1, line)], "path string, line_no int, line string")
    paths = raw_json.default_paths(STG_EVENTS)
    names = STG_EVENTS.names
    paths[names.index("userId")] = "$.who.id"
    paths[names.index("firstName")] = "$.who.name[0]"
    paths[names.index("ts")] = "$['when']"
    paths[names.index("page")] = "$.what"
    row = raw_json.parse_log_lines(df, paths).first()
    assert (row.userId, row.firstName, int(row.ts), row.page, row._reason) == (9, "Ann", 1704070000, "NextSong", None)
    with pytest.raises(ValueError):
        raw_json.parse_log_lines(df, paths[:3])


def test_key_drift_matches_python_reading(spark, sf001):
    rows = _table_rows(os.path.join(sf001, "log_files.parquet"))
    mapped = set(STG_EVENTS.names)
    want: dict[tuple[str, str], list] = {}
    for r in rows:
        typed, reason = brute_parse(r["line"], STG_EVENTS)
        if reason in ("blank", "not_json"):
            continue
        keys = set(json.loads(r["line"]))
        for k in keys - mapped:
            want.setdefault((k, "extra"), []).append(r["path"])
        for k in mapped - keys:
            want.setdefault((k, "missing"), []).append(r["path"])
    df = spark.createDataFrame(rows, "path string, line_no int, line string")
    got = {(r.key_name, r.kind): (r.lines, r.first_path) for r in raw_json.log_key_drift(df).collect()}
    assert got == {k: (len(v), min(v)) for k, v in want.items()}


@pytest.mark.parametrize(
    ("line", "reason"),
    [
        ('{"ts": 1}] junk', "not_json"),
        ('{"ts": 1}, {"ts": 2}', "not_json"),
        ('{"ts": 1},11', "not_json"),  # ends with its own length
        ('{"ts": 1} {"ts": 2}', "not_json"),
        ('{"ts": 1, "ts": 2}', None),  # the last of a repeated key counts
        ('  {"ts": 2}  ', None),
    ],
)
def test_exactly_one_object_per_line(spark, line, reason):
    parsed = raw_json.parse_log_lines(spark.createDataFrame([("f", 1, line)], "path string, line_no int, line string"))
    row = parsed.first()
    assert row["_reason"] == reason
    assert row["ts"] == (None if reason else 2)


def test_file_cut_off_inside_a_letter_is_set_aside(spark, tmp_path):
    (tmp_path / "good.json").write_text('{"song_id": "S1", "title": "é"}', encoding="utf-8")
    (tmp_path / "cut.json").write_bytes('{"title": "é'.encode()[:-1])
    parsed = raw_json.parse_song_bodies(files.read_song_bodies(spark, str(tmp_path)))
    assert {r["path"].rsplit("/", 1)[1]: r["_reason"] for r in parsed.collect()} == {"good.json": None, "cut.json": "not_json"}


def test_text_after_the_object_is_rejected_even_if_it_holds_the_texts_length(spark):
    rows = [("p", 1, '{"ts":1},13]x'), ("p", 2, '{"ts":1} {"ts":2}'), ("p", 3, ' {"ts":1} ')]
    parsed = raw_json.parse_log_lines(spark.createDataFrame(rows, "path string, line_no int, line string"))
    assert {r.line_no: r._reason for r in parsed.collect()} == {1: "not_json", 2: "not_json", 3: None}


def test_lines_of_a_split_file_keep_their_numbers(spark):
    """Made-up log files, one of which is cut into many splits."""
    root = tempfile.mkdtemp(prefix="tunestar-lines-")
    texts = {"large.json": [f"line {i} é" * (i % 9) for i in range(5000)], "small.json": ["a", "", "b\r", ""], "empty.json": []}
    for name, lines in texts.items():
        with open(os.path.join(root, name), "w", newline="") as fh:
            fh.write("".join(line + "\n" for line in lines))
    with open(os.path.join(root, "open.json"), "wb") as fh:
        fh.write(b"x\ncut \xc3")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        read = files.read_log_lines(spark, root)
        assert spark.read.text(root).rdd.getNumPartitions() > 5
        got = {(r.path.rsplit("/")[-1], r.line_no): r.line for r in read.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = {(name, i): line.rstrip("\r") for name, lines in texts.items() for i, line in enumerate(lines, start=1)}
    assert got == want | {("open.json", 1): "x", ("open.json", 2): "cut \ufffd"}
