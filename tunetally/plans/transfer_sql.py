"""Reference SQL for the expected results of the load and transfer jobs."""

from tunetally.plans.common_sql import MONTH, as_seconds


def _max_length_check(*columns: str, limit: int = 255) -> str:
    return " AND ".join(
        f"coalesce(length({column}), 0) <= {limit}" for column in columns
    )


def _foreign_key_check(
    column: str, parent_table: str, parent_key: str, condition: str = "true"
) -> str:
    loaded_keys_query = f"SELECT {parent_key} FROM checked_{parent_table} WHERE valid AND linked AND {condition}"
    return f"{column} IN ({loaded_keys_query})"


_DURATION_CHECK = f"(duration IS NULL OR {as_seconds('duration')} IS NOT NULL)"

# Table name -> (row validity check, foreign key check against loaded rows). Parents come first.
_VALIDATION_RULES = {
    "subscribers": (
        _max_length_check(
            "user_id", "first_name", "last_name", "email", "service_name"
        ),
        "true",
    ),
    "earners": (
        _max_length_check("earner_id", "earner_type", "service_name", "label_name")
        + f" AND {_max_length_check('first_name', 'last_name', 'email')}"
        + f" AND {_max_length_check('phone', limit=10)} AND {_max_length_check('city', limit=50)}",
        "true",
    ),
    "artists": (
        _max_length_check(
            "artist_id",
            "label_id",
            "artist_name",
            "primary_genre",
            "artist_type",
            "country",
        ),
        _foreign_key_check("label_id", "earners", "earner_id", "earner_type = 'label'"),
    ),
    "albums": (_max_length_check("album_id", "album_name", "edition"), "true"),
    "songs": (
        f"{_max_length_check('song_id', 'title', 'album_id', 'lang')} AND {_DURATION_CHECK}",
        _foreign_key_check("album_id", "albums", "album_id"),
    ),
    "song_credits": (
        _max_length_check("song_id", "artist_id", "guest_id"),
        f"""{_foreign_key_check("song_id", "songs", "song_id")} AND {_foreign_key_check("artist_id", "artists", "artist_id")}
            AND (guest_id IS NULL OR {_foreign_key_check("guest_id", "artists", "artist_id")})""",
    ),
    "podcasts": (
        _max_length_check("podcast_id", "podcast_name", "lang", "country"),
        "true",
    ),
    "episodes": (
        f"{_max_length_check('episode_id', 'title', 'podcast_id')} AND {_DURATION_CHECK}",
        _foreign_key_check("podcast_id", "podcasts", "podcast_id"),
    ),
    "play_log": (f"{_max_length_check('song_id')} AND {MONTH} IS NOT NULL", "true"),
    "ledgers": (
        f"{_max_length_check('party_id', 'book')} AND {MONTH} IS NOT NULL",
        f"""CASE book WHEN 'earner' THEN {_foreign_key_check("party_id", "earners", "earner_id")}
            WHEN 'artist' THEN {_foreign_key_check("party_id", "artists", "artist_id")} ELSE true END""",
    ),
}

_VALIDATION_CTES = ", ".join(
    f"checked_{name} AS (SELECT *, {row_check} AS valid, {fk_check} AS linked FROM {name})"
    for name, (row_check, fk_check) in _VALIDATION_RULES.items()
)

INITIALIZE_DATASET = f"WITH {_VALIDATION_CTES} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS rows_read,
               count(*) FILTER (NOT valid) AS invalid,
               count(*) FILTER (valid AND NOT linked) AS orphaned,
               count(*) FILTER (valid AND linked) AS loaded
        FROM checked_{name}""" for name in _VALIDATION_RULES
)

DATABASE_ROUND_TRIP = "SELECT * FROM subscribers"
