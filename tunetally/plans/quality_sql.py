"""SQL queries defining the expected results of the data quality reports."""

from tunetally.plans.common_sql import (
    DISTINCT_EDITS,
    LEDGER_ENTRIES,
    LISTED_HOSTS,
    LOGGED_PLAYS,
    STORED_IDS,
    as_counter,
    as_date,
    as_flag,
    as_rate,
    as_seconds,
)

INSERTS = f"""(
    FROM {DISTINCT_EDITS}
    WHERE edit_type = 'insert' AND entity IN ('songs', 'artists', 'earners', 'episodes'))"""


def _unpivot_insert_fields(entity: str, struct_column: str) -> str:
    return f"""
        SELECT * FROM (SELECT edit_id, entity, row_id, unnest({struct_column})
                       FROM {INSERTS} WHERE entity = '{entity}')
        UNPIVOT INCLUDE NULLS (
            raw_value FOR field_name IN (COLUMNS(* EXCLUDE (edit_id, entity))))"""


# One row per insert and field.
INSERT_FIELDS = f"""(
    {_unpivot_insert_fields("songs", "new_song")} UNION ALL {_unpivot_insert_fields("artists", "new_artist")}
    UNION ALL {_unpivot_insert_fields("earners", "new_host")}
    UNION ALL {_unpivot_insert_fields("episodes", "new_episode")})"""

REQUIRED_FIELDS = """(
    SELECT entity, unnest(string_split('row_id ' || names, ' ')) AS field_name
    FROM (VALUES ('songs', 'title album_id current_plays royalty_rate royalty_paid released_on'),
                 ('artists', 'label_id artist_name is_active monthly_listeners'),
                 ('earners', 'first_name last_name email flat_fee ad_bonus'),
                 ('episodes', 'title podcast_id')) AS required(entity, names))"""

# One row per foreign key value: source column, parent table, referenced ID and required earner type.
FOREIGN_KEY_VALUES = f"""(
    SELECT 'artists.label_id' AS place, 'earners' AS entity, label_id AS row_id, 'label' AS needs
    FROM artists
    UNION ALL SELECT 'podcasts.host_ids', 'earners', earner_id, 'host' FROM {LISTED_HOSTS}
    UNION ALL SELECT 'songs.album_id', 'albums', album_id, NULL FROM songs
    UNION ALL SELECT 'song_credits.song_id', 'songs', song_id, NULL FROM song_credits
    UNION ALL SELECT 'song_credits.artist_id', 'artists', artist_id, NULL FROM song_credits
    UNION ALL SELECT 'song_credits.guest_id', 'artists', guest_id, NULL FROM song_credits
              WHERE guest_id IS NOT NULL
    UNION ALL SELECT 'episodes.podcast_id', 'podcasts', podcast_id, NULL FROM episodes
    UNION ALL SELECT 'ledgers.party_id', book || 's', party_id, NULL FROM ledgers
              WHERE book IN ('earner', 'artist'))"""

# One row for each table row or list entry that references an ID.
ROW_REFERENCES = f"""(
    SELECT 'songs' AS entity, song_id AS row_id, 'song_credits' AS blocker FROM song_credits
    UNION ALL SELECT 'songs', song_id, 'genres' FROM (SELECT song_id, unnest(genres) FROM songs)
    UNION ALL SELECT 'artists', unnest(list_distinct([artist_id, guest_id])), 'song_credits'
              FROM song_credits
    UNION ALL SELECT book || 's', party_id, 'ledgers' FROM ledgers
              WHERE book IN ('earner', 'artist')
    UNION ALL SELECT 'earners', label_id, 'artists' FROM artists
    UNION ALL SELECT 'earners', earner_id, 'podcasts' FROM {LISTED_HOSTS}
    UNION ALL SELECT 'episodes', episode_id, 'guests'
              FROM (SELECT episode_id, unnest(guests) FROM episodes)
    UNION ALL SELECT 'podcasts', podcast_id, 'episodes' FROM episodes)"""

DELETE_REQUESTS = """(
    SELECT DISTINCT entity, row_id FROM catalog_edits
    WHERE edit_type = 'delete' AND row_id IS NOT NULL
          AND entity IN ('songs', 'artists', 'earners', 'episodes'))"""

DUPLICATE_KEYS = f"""
    SELECT table_name, key_text, count(*) AS n
    FROM (SELECT entity AS table_name, row_id AS key_text FROM {STORED_IDS}
          UNION ALL SELECT entity, row_id FROM {INSERTS}
          UNION ALL SELECT 'play_log', song_id || '|' || strftime(month, '%Y-%m') FROM {LOGGED_PLAYS}
          UNION ALL SELECT 'ledgers', party_id || '|' || book || '|' || strftime(month, '%Y-%m')
                    FROM {LEDGER_ENTRIES})
    WHERE key_text IS NOT NULL
    GROUP BY table_name, key_text HAVING count(*) > 1"""

MISSING_VALUES = f"""
    SELECT entity, field_name, count(edit_id) AS checked,
           count(edit_id) - count(raw_value) AS missing
    FROM {REQUIRED_FIELDS} LEFT JOIN {INSERT_FIELDS} USING (entity, field_name)
    GROUP BY entity, field_name"""

INVALID_VALUES = f"""
    SELECT edit_id, field_name, entity,
           CASE WHEN unreadable THEN 'bad_value' ELSE 'too_long' END AS rule, raw_value
    FROM (
        SELECT *, CASE
            WHEN field_name IN ('current_plays', 'monthly_listeners', 'listens')
                THEN {as_counter("raw_value")} IS NULL
            WHEN field_name = 'ad_count' THEN {as_counter("raw_value", 9)} IS NULL
            WHEN field_name IN ('royalty_rate', 'flat_fee', 'ad_bonus')
                THEN {as_rate("raw_value")} IS NULL
            WHEN field_name IN ('royalty_paid', 'is_active') THEN {as_flag("raw_value")} IS NULL
            WHEN field_name = 'released_on' THEN {as_date("raw_value")} IS NULL
            WHEN field_name = 'duration' THEN {as_seconds("raw_value")} IS NULL END AS unreadable
        FROM {INSERT_FIELDS} WHERE raw_value IS NOT NULL)
    WHERE coalesce(unreadable, length(raw_value) >
                   CASE field_name WHEN 'phone' THEN 10 WHEN 'city' THEN 50 ELSE 255 END)"""

ORPHAN_REFERENCES = f"""
    SELECT place, row_id AS missing_id, count(*) AS n
    FROM {FOREIGN_KEY_VALUES} k
    WHERE NOT EXISTS (FROM {STORED_IDS} s WHERE s.entity = k.entity AND s.row_id = k.row_id)
          OR (needs IS NOT NULL
              AND NOT EXISTS (FROM earners WHERE earner_id = k.row_id AND earner_type = needs))
    GROUP BY place, row_id"""

BLOCKING_REFERENCES = f"""
    SELECT entity, row_id, blocker, count(*) AS n
    FROM (FROM {DELETE_REQUESTS}
          UNION SELECT entity, row_id FROM catalog_edits
                WHERE edit_type = 'rekey' AND entity = 'podcasts')
    JOIN {STORED_IDS} USING (entity, row_id) JOIN {ROW_REFERENCES} USING (entity, row_id)
    GROUP BY entity, row_id, blocker"""

DECLARED_COUNT_DRIFT = """
    SELECT * FROM (
        SELECT 'albums' AS entity, album_id AS row_id, track_count AS declared,
               count(song_id) AS actual
        FROM albums LEFT JOIN songs USING (album_id) GROUP BY ALL
        UNION ALL
        SELECT 'podcasts', podcast_id, episode_count, count(episode_id)
        FROM podcasts LEFT JOIN episodes USING (podcast_id) GROUP BY ALL)
    WHERE declared <> actual"""

SPELLINGS = """(
    SELECT *, first(spelling) OVER (PARTITION BY kind, lower(spelling)
                                    ORDER BY uses DESC, spelling) AS name
    FROM (SELECT kind, spelling, count(*) AS uses
          FROM (SELECT 'song_genre' AS kind, unnest(genres) AS spelling FROM songs
                UNION ALL SELECT 'song_genre', primary_genre FROM artists
                UNION ALL SELECT 'podcast_genre', unnest(genres) FROM podcasts
                UNION ALL SELECT 'sponsor', unnest(sponsors) FROM podcasts
                UNION ALL SELECT 'guest', unnest(guests) FROM episodes)
          WHERE spelling IS NOT NULL GROUP BY kind, spelling))"""

NAME_REGISTRIES = f"""
    SELECT kind, name, count(*) AS spellings, sum(uses)::BIGINT AS uses
    FROM {SPELLINGS} GROUP BY kind, name"""
