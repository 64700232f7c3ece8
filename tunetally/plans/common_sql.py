"""Shared DuckDB SQL fragments for the jobs' reference queries.

The queries read the exported tables directly and use the jobs' default arguments. They favour
readability over speed and share no code with the jobs, so they serve as an independent check.
"""

JUNE = "DATE '2024-06-01'"

# The first day of the month in `month_year`, or null if it cannot be parsed.
MONTH = """CASE WHEN regexp_full_match(month_year, ' *[A-Za-z]+ [0-9]{4} *')
    THEN try_strptime(trim(month_year), ['%b %Y', '%B %Y'])::DATE END"""

LEDGER_ENTRIES = f"(SELECT party_id, book, amount, {MONTH} AS month FROM ledgers)"
LOGGED_PLAYS = f"(SELECT song_id, plays, {MONTH} AS month FROM play_log)"
DISTINCT_PLAYS = "(SELECT DISTINCT * FROM play_events)"
DISTINCT_EDITS = "(SELECT DISTINCT * FROM catalog_edits)"
MAIN_CREDITS = "(SELECT song_id, artist_id FROM song_credits WHERE guest_id IS NULL)"
LABELS = "(SELECT * FROM earners WHERE earner_type = 'label')"
HOSTS = "(SELECT * FROM earners WHERE earner_type = 'host')"

LISTED_HOSTS = """(
    SELECT DISTINCT * FROM (SELECT podcast_id, unnest(host_ids) AS earner_id FROM podcasts)
    WHERE earner_id IS NOT NULL)"""

HOST_LINES = f"""(
    SELECT podcast_id, episode_id, earner_id,
           coalesce(flat_fee, 0) + coalesce(ad_bonus * ad_count::BIGINT, 0) AS amount
    FROM episodes JOIN {LISTED_HOSTS} USING (podcast_id) JOIN {HOSTS} USING (earner_id))"""

LABEL_LINES = f"""(
    SELECT label_id, artist_id, song_id, royalty_paid, royalty_rate,
           royalty_rate * current_plays AS amount
    FROM {MAIN_CREDITS} JOIN artists USING (artist_id) JOIN songs USING (song_id))"""

PERFORMERS = """(
    SELECT *, count(*) OVER (PARTITION BY song_id) AS performers,
           row_number() OVER (PARTITION BY song_id ORDER BY artist_id) AS place
    FROM (SELECT song_id, artist_id FROM song_credits
          UNION SELECT song_id, guest_id FROM song_credits WHERE guest_id IS NOT NULL))"""

STORED_IDS = """(
    SELECT 'songs' AS entity, song_id AS row_id FROM songs
    UNION ALL SELECT 'artists', artist_id FROM artists
    UNION ALL SELECT 'earners', earner_id FROM earners
    UNION ALL SELECT 'episodes', episode_id FROM episodes
    UNION ALL SELECT 'albums', album_id FROM albums
    UNION ALL SELECT 'podcasts', podcast_id FROM podcasts)"""


def money(expr: str) -> str:
    """Return SQL that casts `expr` to the money type, treating null as 0."""
    return f"coalesce({expr}, 0)::DECIMAL(18, 2)"


def performer_shares(gross_relation: str) -> str:
    """Return SQL for each performer's `amount` of the `pool`, given song_id and gross columns."""
    return f"""(
        SELECT *, cents * 0.01 AS pool,
               (cents // performers + (place <= cents % performers)::INT) * 0.01 AS amount
        FROM (SELECT *, (((greatest(gross, 0) * 100)::HUGEINT * 70 + 50) // 100)::BIGINT AS cents
              FROM {gross_relation})
        JOIN {PERFORMERS} USING (song_id))"""


ARTIST_LINES = performer_shares(
    "(SELECT song_id, royalty_rate * current_plays AS gross FROM songs)"
)


def as_counter(expr: str, max_digits: int = 18) -> str:
    """Return SQL that parses a string as an integer, or null if invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, '-?[0-9]{{1,{max_digits}}}')
        THEN try_cast({expr} AS BIGINT) END"""


def as_rate(expr: str) -> str:
    """Return SQL that parses a string as a decimal rate, or null if invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, '-?[0-9]{{1,7}}([.][0-9]{{1,2}})?')
        THEN try_cast({expr} AS DECIMAL(9, 2)) END"""


def as_flag(expr: str) -> str:
    """Return SQL that parses a string as a boolean, or null if invalid."""
    return f"""CASE WHEN lower({expr}) IN ('true', '1') THEN true
        WHEN lower({expr}) IN ('false', '0') THEN false END"""


def as_date(expr: str) -> str:
    """Return SQL that parses a string as a date, or null if invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND {expr} NOT LIKE '0000%' THEN try_cast({expr} AS DATE) END"""


def as_seconds(expr: str) -> str:
    """Return SQL that parses an H:M:S string as seconds, or null if invalid."""
    hours, minutes, seconds = (
        f"try_cast(split_part({expr}, ':', {n}) AS INT)" for n in (1, 2, 3)
    )
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{1,3}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
        AND {minutes} < 60 AND {seconds} < 60
        THEN {hours} * 3600 + {minutes} * 60 + {seconds} END"""
