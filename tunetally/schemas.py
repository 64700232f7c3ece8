"""Schemas, primary keys and foreign keys for all tables.

`EXPORT_TABLES` describes the raw files exported from the operational database. `TABLES`
describes what jobs read and write: the same tables with typed month and duration columns and
array columns normalized into link tables, plus the tables that jobs create.
"""

from dataclasses import dataclass, replace

MONEY = "decimal(18,2)"
RATE = "decimal(9,2)"
TEXT = "string"
TEXT_LIST = "array<string>"
TIME = "timestamp_ntz"

# The four ledger books, and the party id used for the revenue book.
EARNER_BOOK = "earner"
ARTIST_BOOK = "artist"
REVENUE_BOOK = "revenue"
BALANCE_BOOK = "balance"
PLATFORM = "platform"

# Earner types.
LABEL = "label"
HOST = "host"


@dataclass(frozen=True)
class Table:
    """Table schema: ordered column types, primary key, other required columns and partitioning."""

    columns: dict[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    partition: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())


@dataclass(frozen=True)
class InsertSchema:
    """Schema of the edit feed's struct column for inserts into a table. All fields are strings."""

    column: str
    fields: tuple[str, ...]
    optional: tuple[str, ...]

    @property
    def required(self) -> tuple[str, ...]:
        return tuple(name for name in self.fields if name not in self.optional)

    @property
    def type(self) -> str:
        return f"struct<{', '.join(f'{name}: string' for name in self.fields)}>"


INSERT_SCHEMAS = {
    "songs": InsertSchema(
        "new_song",
        (
            "title",
            "album_id",
            "current_plays",
            "royalty_rate",
            "royalty_paid",
            "released_on",
            "lang",
            "duration",
        ),
        optional=("lang", "duration"),
    ),
    "artists": InsertSchema(
        "new_artist",
        (
            "label_id",
            "artist_name",
            "is_active",
            "monthly_listeners",
            "primary_genre",
            "artist_type",
            "country",
        ),
        optional=("primary_genre", "artist_type", "country"),
    ),
    "earners": InsertSchema(
        "new_host",
        ("first_name", "last_name", "email", "phone", "city", "flat_fee", "ad_bonus"),
        optional=("phone", "city"),
    ),
    "episodes": InsertSchema(
        "new_episode",
        ("title", "podcast_id", "listens", "ad_count", "duration", "released_on"),
        optional=("listens", "ad_count", "duration", "released_on"),
    ),
}

_PLAY_EVENTS_TABLE = Table(
    dict(
        play_id="bigint",
        media_type=TEXT,
        media_id=TEXT,
        user_id=TEXT,
        played_at=TIME,
        logged_at=TIME,
        played_s="int",
    ),
    key=("play_id",),
    required=("logged_at",),
)

EXPORT_TABLES = {
    "subscribers": Table(
        dict(
            user_id=TEXT,
            first_name=TEXT,
            last_name=TEXT,
            is_active="boolean",
            monthly_fee="smallint",
            email=TEXT,
            registered_on="date",
            service_name=TEXT,
        ),
        key=("user_id",),
        required=(
            "first_name",
            "last_name",
            "is_active",
            "monthly_fee",
            "email",
            "registered_on",
        ),
    ),
    "earners": Table(
        dict(
            earner_id=TEXT,
            earner_type=TEXT,
            service_name=TEXT,
            label_name=TEXT,
            first_name=TEXT,
            last_name=TEXT,
            email=TEXT,
            phone=TEXT,
            city=TEXT,
            flat_fee=RATE,
            ad_bonus=RATE,
        ),
        key=("earner_id",),
    ),
    "artists": Table(
        dict(
            artist_id=TEXT,
            label_id=TEXT,
            artist_name=TEXT,
            is_active="boolean",
            monthly_listeners="bigint",
            primary_genre=TEXT,
            artist_type=TEXT,
            country=TEXT,
        ),
        key=("artist_id",),
        required=("label_id", "artist_name", "is_active", "monthly_listeners"),
    ),
    "albums": Table(
        dict(
            album_id=TEXT,
            album_name=TEXT,
            edition=TEXT,
            track_count="int",
            release_year="int",
        ),
        key=("album_id",),
        required=("album_name", "track_count", "release_year"),
    ),
    "songs": Table(
        dict(
            song_id=TEXT,
            title=TEXT,
            album_id=TEXT,
            current_plays="bigint",
            royalty_rate=RATE,
            royalty_paid="boolean",
            released_on="date",
            lang=TEXT,
            duration=TEXT,
            genres=TEXT_LIST,
        ),
        key=("song_id",),
        required=(
            "title",
            "album_id",
            "current_plays",
            "royalty_rate",
            "royalty_paid",
            "released_on",
        ),
    ),
    # guest_id is null for main credits, so the whole row serves as the key.
    "song_credits": Table(
        dict(song_id=TEXT, artist_id=TEXT, guest_id=TEXT),
        required=("song_id", "artist_id"),
    ),
    "podcasts": Table(
        dict(
            podcast_id=TEXT,
            podcast_name=TEXT,
            episode_count="int",
            fee_per_episode=RATE,
            rating="decimal(2,1)",
            subscriber_count="bigint",
            lang=TEXT,
            country=TEXT,
            host_ids=TEXT_LIST,
            sponsors=TEXT_LIST,
            genres=TEXT_LIST,
        ),
        key=("podcast_id",),
        required=("podcast_name", "fee_per_episode"),
    ),
    "episodes": Table(
        dict(
            episode_id=TEXT,
            title=TEXT,
            podcast_id=TEXT,
            listens="bigint",
            ad_count="int",
            duration=TEXT,
            released_on="date",
            guests=TEXT_LIST,
        ),
        key=("episode_id",),
        required=("title", "podcast_id"),
    ),
    "play_log": Table(
        dict(song_id=TEXT, plays="bigint", month_year=TEXT),
        key=("song_id", "month_year"),
        required=("plays",),
    ),
    "ledgers": Table(
        dict(party_id=TEXT, book=TEXT, month_year=TEXT, amount=MONEY),
        key=("party_id", "book", "month_year"),
        required=("amount",),
    ),
    # Feed delivery is at-least-once, so these tables can contain exact duplicates.
    "play_events": _PLAY_EVENTS_TABLE,
    "partner_plays": _PLAY_EVENTS_TABLE,
    "name_edits": Table(
        dict(
            request_id="bigint",
            requested_at=TIME,
            name_kind=TEXT,
            old_name=TEXT,
            new_name=TEXT,
        ),
        key=("request_id",),
        required=("requested_at", "name_kind"),
    ),
    "catalog_edits": Table(
        dict(
            edit_id="bigint",
            edited_at=TIME,
            entity=TEXT,
            edit_type=TEXT,
            row_id=TEXT,
            other_id=TEXT,
            field_name=TEXT,
            new_value=TEXT,
            **{schema.column: schema.type for schema in INSERT_SCHEMAS.values()},
        ),
        key=("edit_id",),
        required=("edited_at", "entity", "edit_type"),
    ),
}

# Columns that are required only for a specific earner type.
REQUIRED_FIELDS_BY_EARNER_TYPE = {
    LABEL: ("label_name",),
    HOST: INSERT_SCHEMAS["earners"].required,
}


@dataclass(frozen=True)
class ListColumn:
    """An array column of an exported table, and the name of its link table's element column."""

    owner: str
    column: str
    entry: str
    is_set: bool = False


# Hosts are deduplicated, so one listed twice is paid once. Other arrays keep duplicates and order.
LINK_TABLES = {
    "song_genres": ListColumn("songs", "genres", "genre"),
    "podcast_hosts": ListColumn("podcasts", "host_ids", "host_id", is_set=True),
    "podcast_sponsors": ListColumn("podcasts", "sponsors", "sponsor"),
    "podcast_genres": ListColumn("podcasts", "genres", "genre"),
    "episode_guests": ListColumn("episodes", "guests", "guest"),
}


def id_column(table_name: str) -> str:
    """Return the name of a catalog table's primary key column."""
    return EXPORT_TABLES[table_name].key[0]


def _typed_table(export_table: Table) -> Table:
    columns = {
        name: dtype
        for name, dtype in export_table.columns.items()
        if dtype != TEXT_LIST
    }
    if "duration" in columns:
        columns["duration_s"] = "int"
    if "month_year" not in columns:
        return replace(export_table, columns=columns)
    key = tuple("month" if name == "month_year" else name for name in export_table.key)
    return replace(
        export_table, columns={**columns, "month": "date"}, key=key, partition="month"
    )


def _link_table(link: ListColumn) -> Table:
    owner_id = id_column(link.owner)
    if link.is_set:
        return Table({owner_id: TEXT, link.entry: TEXT}, key=(owner_id, link.entry))
    return Table(
        {owner_id: TEXT, "position": "int", link.entry: TEXT},
        key=(owner_id, "position"),
    )


_SPAN_COLUMNS = dict(
    user_id=TEXT, started_at=TIME, last_play_at=TIME, plays="bigint", played_s="bigint"
)
_LISTENER_EDIT_COLUMNS = dict(
    artist_id=TEXT, monthly_listeners="bigint", edited_at=TIME, edit_id="bigint"
)

JOB_TABLES = {
    "charges": Table(
        dict(
            user_id=TEXT,
            service_name=TEXT,
            email=TEXT,
            month_number="int",
            year="int",
            amount=MONEY,
            month="date",
        ),
        partition="month",
    ),
    "service_payments": Table(
        dict(service_name=TEXT, earner_id=TEXT, month="date", amount=MONEY),
        partition="month",
    ),
    "run_postings": Table(
        dict(
            run_id=TEXT, step=TEXT, book=TEXT, party_id=TEXT, amount=MONEY, month="date"
        ),
        partition="month",
    ),
    "closed_counters": Table(
        dict(song_id=TEXT, plays="bigint", month="date"),
        key=("song_id", "month"),
        partition="month",
    ),
    "counter_increments": Table(dict(song_id=TEXT, added="bigint")),
    "label_accruals": Table(
        dict(label_id=TEXT, day="date", plays="bigint", amount=MONEY, month="date"),
        key=("label_id", "day"),
        partition="month",
    ),
    "waiting_spans": Table(_SPAN_COLUMNS),
    # Sessions are partitioned by the month of their last play.
    "listening_sessions": Table(
        dict(_SPAN_COLUMNS, month="date"),
        key=("user_id", "started_at"),
        partition="month",
    ),
    "listener_edits": Table(_LISTENER_EDIT_COLUMNS, key=("artist_id",)),
    "listener_changes": Table(_LISTENER_EDIT_COLUMNS),
    "seen_ids": Table(
        dict(consumer=TEXT, word="bigint", bits="bigint", month="date"),
        partition="month",
    ),
    "model_scores": Table(
        dict(job=TEXT, month="date", metric=TEXT, model="double", baseline="double"),
    ),
    "quarantine": Table(dict(job=TEXT, source_table=TEXT, reason=TEXT, row_json=TEXT)),
}

TABLES = {
    **{name: _typed_table(table) for name, table in EXPORT_TABLES.items()},
    **{name: _link_table(link) for name, link in LINK_TABLES.items()},
    **JOB_TABLES,
}


@dataclass(frozen=True)
class ForeignKey:
    """A reference from `table.column` to `parent`, optionally scoped by `book` or `earner_type`."""

    table: str
    column: str
    parent: str
    book: str | None = None
    earner_type: str | None = None
    follows_rekey: bool = True

    @property
    def place(self) -> str:
        """The key's source column in the export, as 'table.column'."""
        link = LINK_TABLES.get(self.table)
        return f"{link.owner}.{link.column}" if link else f"{self.table}.{self.column}"


FOREIGN_KEYS = (
    ForeignKey("artists", "label_id", "earners", earner_type=LABEL),
    ForeignKey("songs", "album_id", "albums"),
    ForeignKey("song_credits", "song_id", "songs"),
    ForeignKey("song_credits", "artist_id", "artists"),
    ForeignKey("song_credits", "guest_id", "artists"),
    ForeignKey("podcast_hosts", "host_id", "earners", earner_type=HOST),
    ForeignKey("episodes", "podcast_id", "podcasts", follows_rekey=False),
    ForeignKey("ledgers", "party_id", "earners", book=EARNER_BOOK),
    ForeignKey("ledgers", "party_id", "artists", book=ARTIST_BOOK),
)

# Each link table also references the row that owns the array. These keys cannot be orphaned.
OWNER_FOREIGN_KEYS = tuple(
    ForeignKey(name, id_column(link.owner), link.owner)
    for name, link in LINK_TABLES.items()
)

# Foreign keys in job-created tables. Key updates cascade to them, but they never block a delete.
JOB_FOREIGN_KEYS = (
    ForeignKey("run_postings", "party_id", "earners", book=EARNER_BOOK),
    ForeignKey("run_postings", "party_id", "artists", book=ARTIST_BOOK),
    ForeignKey("service_payments", "earner_id", "earners"),
    ForeignKey("label_accruals", "label_id", "earners"),
    ForeignKey("listener_edits", "artist_id", "artists"),
    ForeignKey("closed_counters", "song_id", "songs"),
)
