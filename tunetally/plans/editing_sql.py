"""SQL queries defining the expected results of the catalog editing jobs."""

from tunetally.plans.common_sql import (
    DISTINCT_EDITS,
    HOSTS,
    LABELS,
    LISTED_HOSTS,
    MAIN_CREDITS,
    DISTINCT_PLAYS,
    STORED_IDS,
    as_counter,
    as_date,
    as_flag,
    as_rate,
    as_seconds,
)
from tunetally.plans.quality_sql import (
    DELETE_REQUESTS,
    ROW_REFERENCES,
    INSERT_FIELDS,
    INSERTS,
    INVALID_VALUES,
    FOREIGN_KEY_VALUES,
    REQUIRED_FIELDS,
    SPELLINGS,
)


def latest_valid_edits(
    entity: str, field: str, value_expr: str, predicate: str = "value IS NOT NULL"
) -> str:
    """Build a subquery for the row_id, edit_id and value of each row's latest valid field update."""
    return f"""(
        SELECT row_id, edit_id, value FROM (SELECT *, {value_expr} AS value FROM {DISTINCT_EDITS})
        WHERE entity = '{entity}' AND edit_type = 'update' AND field_name = '{field}' AND {predicate}
        QUALIFY row_number() OVER (PARTITION BY row_id
                                   ORDER BY edited_at DESC, edit_id DESC) = 1)"""


LATEST_LISTENER_EDITS = latest_valid_edits(
    "artists", "monthly_listeners", as_counter("new_value")
)

CONFORM_NEW_SONGS = f"""
    SELECT edit_id, row_id AS song_id, new_song.title, new_song.album_id,
           {as_counter("new_song.current_plays")} AS current_plays,
           {as_rate("new_song.royalty_rate")} AS royalty_rate,
           {as_flag("new_song.royalty_paid")} AS royalty_paid,
           {as_date("new_song.released_on")} AS released_on,
           new_song.lang, {as_seconds("new_song.duration")} AS duration_s
    FROM {INSERTS} WHERE entity = 'songs'"""

INSERT_CATALOG_ROWS = f"""
    SELECT edit_id, entity, row_id, CASE
        WHEN edit_id IN (SELECT edit_id FROM {INSERT_FIELDS} JOIN {REQUIRED_FIELDS}
                         USING (entity, field_name) WHERE raw_value IS NULL) THEN 'missing'
        WHEN edit_id IN (SELECT edit_id FROM ({INVALID_VALUES})) THEN 'invalid'
        WHEN count(*) OVER (PARTITION BY entity, row_id) > 1
             OR EXISTS (FROM {STORED_IDS} s WHERE s.entity = i.entity AND s.row_id = i.row_id)
             THEN 'duplicate'
        WHEN CASE entity
             WHEN 'songs' THEN new_song.album_id NOT IN (SELECT album_id FROM albums)
             WHEN 'episodes' THEN new_episode.podcast_id NOT IN (SELECT podcast_id FROM podcasts)
             WHEN 'artists' THEN new_artist.label_id NOT IN (SELECT earner_id FROM {LABELS})
             END THEN 'orphan'
        ELSE 'inserted' END AS outcome
    FROM {INSERTS} i"""

UPDATE_SONGS = f"""
    SELECT song_id, coalesce(p.value, current_plays) AS current_plays,
           coalesce(r.value, royalty_rate) AS royalty_rate,
           p.value IS NOT NULL OR r.value IS NOT NULL AS updated
    FROM songs
    LEFT JOIN {latest_valid_edits("songs", "current_plays", as_counter("new_value"))} p
        ON p.row_id = song_id
    LEFT JOIN {latest_valid_edits("songs", "royalty_rate", as_rate("new_value"))} r
        ON r.row_id = song_id"""

UPDATE_ARTIST_LISTENERS = f"""
    SELECT artist_id, coalesce(value, monthly_listeners) AS monthly_listeners,
           edit_id IS NOT NULL AS updated
    FROM artists LEFT JOIN {LATEST_LISTENER_EDITS} ON row_id = artist_id"""

UPDATE_HOST_CITIES = f"""
    SELECT earner_id, CASE WHEN edit_id IS NULL THEN city ELSE value END AS city,
           edit_id IS NOT NULL AS updated
    FROM {HOSTS}
    LEFT JOIN {latest_valid_edits("earners", "city", "new_value", "coalesce(length(value), 0) <= 50")}
        ON row_id = earner_id"""

INCREMENT_EPISODE_LISTENS = f"""
    SELECT episode_id, count(play_id) AS added, episodes.listens + count(play_id) AS listens
    FROM episodes LEFT JOIN {DISTINCT_PLAYS} ON media_type = 'episode' AND media_id = episode_id
    GROUP BY episode_id, episodes.listens"""

DELETE_CATALOG_ROWS = f"""
    SELECT entity, row_id, CASE
        WHEN NOT EXISTS (FROM {STORED_IDS} s WHERE s.entity = d.entity AND s.row_id = d.row_id)
            THEN 'unknown'
        WHEN EXISTS (FROM {ROW_REFERENCES} h WHERE h.entity = d.entity AND h.row_id = d.row_id)
            THEN 'blocked'
        ELSE 'deleted' END AS outcome
    FROM {DELETE_REQUESTS} d"""

LINK_ARTISTS_AND_HOSTS = f"""
    SELECT entity, row_id, other_id, bool_and(requested) AS is_new
    FROM (
        SELECT 'songs' AS entity, song_id AS row_id, artist_id AS other_id, false AS requested
        FROM {MAIN_CREDITS}
        UNION ALL SELECT 'podcasts', podcast_id, earner_id, false FROM {LISTED_HOSTS}
        UNION ALL
        SELECT entity, row_id, other_id, true
        FROM catalog_edits JOIN {STORED_IDS} USING (entity, row_id)
        WHERE edit_type = 'link' AND CASE entity
            WHEN 'songs' THEN other_id IN (SELECT artist_id FROM artists)
            WHEN 'podcasts' THEN other_id IN (SELECT earner_id FROM {HOSTS}) END)
    GROUP BY entity, row_id, other_id"""

REKEY_CASCADE = f"""
    WITH uncontested AS (
        SELECT entity, row_id, other_id FROM {DISTINCT_EDITS}
        WHERE edit_type = 'rekey' AND entity <> 'episodes'
        QUALIFY count(*) OVER (PARTITION BY entity, row_id) = 1
                AND count(*) OVER (PARTITION BY entity, other_id) = 1),
    accepted AS (
        SELECT u.* FROM uncontested u JOIN {STORED_IDS} USING (entity, row_id)
        WHERE other_id IS NOT NULL
              AND NOT EXISTS (FROM {STORED_IDS} s WHERE s.entity = u.entity AND s.row_id = other_id)
              AND NOT EXISTS (FROM {FOREIGN_KEY_VALUES} k WHERE k.entity = u.entity AND k.row_id = other_id)
              AND NOT (entity = 'podcasts' AND row_id IN (SELECT podcast_id FROM episodes))),
    places AS (
        SELECT entity, row_id, place FROM {FOREIGN_KEY_VALUES}
        UNION ALL
        SELECT entity, row_id, entity || '.' || rtrim(entity, 's') || '_id' FROM {STORED_IDS})
    SELECT entity, row_id AS old_id, place, other_id AS new_id, count(*) AS n
    FROM accepted JOIN places USING (entity, row_id) GROUP BY ALL"""

UNIFY_NAME_SPELLINGS = f"""
    SELECT kind, spelling AS old_name, name AS new_name, uses
    FROM {SPELLINGS} WHERE spelling <> name"""

RESOLVE_REKEY_CHAINS = """
    WITH RECURSIVE successors AS (
        SELECT entity, row_id AS old_id, other_id FROM catalog_edits
        WHERE edit_type = 'rekey' AND row_id IS NOT NULL AND other_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY entity, row_id
                                   ORDER BY edited_at DESC, edit_id DESC) = 1),
    ending AS (
        SELECT entity, old_id, other_id AS final_id, 1 AS hops FROM successors s
        WHERE NOT EXISTS (FROM successors n WHERE n.entity = s.entity AND n.old_id = s.other_id)
        UNION ALL
        SELECT s.entity, s.old_id, final_id, hops + 1
        FROM successors s JOIN ending e ON e.entity = s.entity AND e.old_id = s.other_id)
    SELECT entity, old_id, final_id, hops FROM successors LEFT JOIN ending USING (entity, old_id)"""
