"""Declared warehouse tables: columns, types, widths, required columns, keys.

One spec per table drives the DDL, the typing of loaded data, the quality
checks and the storage layout.  Widths are limits in UTF-8 bytes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

STRING = "string"
INT = "int"
BIGINT = "bigint"
SMALLINT = "smallint"
WHOLE = "decimal(18,0)"
TS = "timestamp_ntz"


@dataclass(frozen=True)
class Col:
    name: str
    type: str = STRING
    width: int | None = None
    required: bool = False


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Col, ...]
    primary_key: str | None = None
    sort_by: str | None = None
    distribute_by: str | None = None
    references: tuple[tuple[str, str, str], ...] = field(default_factory=tuple)
    by_load: bool = False  # stored in one partition per load, so that a repeated load replaces its own rows

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{c.name}` {c.type}" for c in self.columns)

    @property
    def schema(self) -> T.StructType:
        return T._parse_datatype_string(self.ddl)

    def widths(self) -> list[tuple[str, int]]:
        return [(c.name, c.width) for c in self.columns if c.width is not None]

    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]


STG_EVENTS = TableSpec(
    "stg_events",
    (
        Col("artist", width=255),
        Col("auth", width=255),
        Col("firstName", width=255),
        Col("gender", width=1),
        Col("itemInSession", INT),
        Col("lastName", width=255),
        Col("length", WHOLE),
        Col("level", width=20),
        Col("location", width=512),
        Col("method", width=10),
        Col("page", width=255),
        Col("registration", WHOLE),
        Col("sessionId", BIGINT),
        Col("song", width=255),
        Col("status", INT),
        Col("ts", WHOLE),
        Col("userAgent", width=256),
        Col("userId", BIGINT),
    ),
    by_load=True,
)

STG_SONGS = TableSpec(
    "stg_songs",
    (
        Col("num_songs", INT),
        Col("artist_id", width=255),
        Col("artist_latitude", WHOLE),
        Col("artist_longitude", WHOLE),
        Col("artist_location", width=512),
        Col("artist_name", width=1024),
        Col("song_id", width=255),
        Col("title", width=1024),
        Col("duration", WHOLE),
        Col("year", INT),
    ),
    by_load=True,
)

TIME = TableSpec(
    "time",
    (
        Col("start_time", TS, required=True),
        Col("hour", SMALLINT, required=True),
        Col("day", SMALLINT, required=True),
        Col("week", SMALLINT, required=True),
        Col("month", SMALLINT, required=True),
        Col("year", INT, required=True),
        Col("weekday", SMALLINT, required=True),
    ),
    primary_key="start_time",
    sort_by="start_time",
)

ARTISTS = TableSpec(
    "artists",
    (
        Col("id", width=255, required=True),
        Col("name", width=1024, required=True),
        Col("location", width=512),
        Col("latitude", WHOLE),
        Col("longitude", WHOLE),
    ),
    primary_key="id",
    sort_by="id",
)

SONGS = TableSpec(
    "songs",
    (
        Col("id", width=255, required=True),
        Col("title", width=1024, required=True),
        Col("artist_id", width=256, required=True),
        Col("year", INT, required=True),
        Col("duration", WHOLE, required=True),
    ),
    primary_key="id",
    sort_by="id",
    references=(("artist_id", "artists", "id"),),
)

USERS = TableSpec(
    "users",
    (
        Col("id", BIGINT, required=True),
        Col("first_name", width=255),
        Col("last_name", width=255),
        Col("gender", width=1),
        Col("level", width=20),
    ),
    primary_key="id",
    sort_by="last_name",
)

SONGPLAYS = TableSpec(
    "songplays",
    (
        Col("id", BIGINT, required=True),
        Col("start_time", TS, required=True),
        Col("user_id", BIGINT, required=True),
        Col("level", width=255),
        Col("song_id", width=255),
        Col("artist_id", width=255),
        Col("session_id", BIGINT, required=True),
        Col("location", width=255),
        Col("user_agent", width=256),
    ),
    primary_key="id",
    sort_by="start_time",
    distribute_by="artist_id",
    references=(("user_id", "users", "id"), ("song_id", "songs", "id"), ("artist_id", "artists", "id")),
)

STAGING = (STG_EVENTS, STG_SONGS)
STAR = (TIME, ARTISTS, SONGS, USERS, SONGPLAYS)
# Creation order: parents before the tables that reference them.
CREATE_ORDER = (STG_EVENTS, STG_SONGS, TIME, ARTISTS, SONGS, USERS, SONGPLAYS)
# Drop order: dependents first.
DROP_ORDER = (STG_EVENTS, STG_SONGS, SONGPLAYS, USERS, SONGS, ARTISTS, TIME)

# Beside each staging table: the raw documents it rejected, and the files it has taken.
QUARANTINE_LOG = TableSpec("quarantine_log_lines", (Col("path"), Col("line_no", INT), Col("line"), Col("reason")), by_load=True)
QUARANTINE_SONGS = TableSpec("quarantine_song_files", (Col("path"), Col("body"), Col("reason")), by_load=True)
_FILE_COUNTS = (Col("path"), Col("loaded_rows", BIGINT), Col("rejected_rows", BIGINT))
LOADED_LOGS = TableSpec("loaded_log_files", _FILE_COUNTS, by_load=True)
LOADED_SONGS = TableSpec("loaded_song_files", _FILE_COUNTS, by_load=True)
LOAD_RECORDS = (QUARANTINE_LOG, QUARANTINE_SONGS, LOADED_LOGS, LOADED_SONGS)
BY_NAME = {s.name: s for s in (*CREATE_ORDER, *LOAD_RECORDS)}

# Columns of the fact without its id, in table order.
FACT_COLUMNS = [c for c in SONGPLAYS.names if c != "id"]
