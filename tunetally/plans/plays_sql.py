"""SQL queries defining the expected results of the audience metrics jobs."""

from tunetally.plans.common_sql import (
    DISTINCT_EDITS,
    JUNE,
    LOGGED_PLAYS,
    MAIN_CREDITS,
    DISTINCT_PLAYS,
    as_rate,
    money,
)

SONG_PLAYS_MONTHLY = f"""
    SELECT song_id, month, sum(plays)::BIGINT AS plays FROM {LOGGED_PLAYS} GROUP BY song_id, month"""

ARTIST_PLAYS_MONTHLY = f"""
    SELECT artist_id, month, sum(plays)::BIGINT AS plays
    FROM {LOGGED_PLAYS} JOIN {MAIN_CREDITS} USING (song_id) GROUP BY artist_id, month"""

ALBUM_PLAYS_MONTHLY = f"""
    SELECT album_id, month, sum(plays)::BIGINT AS plays
    FROM {LOGGED_PLAYS} JOIN songs USING (song_id) GROUP BY album_id, month"""

ARTIST_PLAY_TRENDS = f"""
    WITH logged AS (FROM ({ARTIST_PLAYS_MONTHLY}) WHERE month IS NOT NULL),
    calendar AS (
        SELECT artist_id,
               unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
        FROM logged GROUP BY artist_id),
    unbroken AS (
        SELECT artist_id, month, coalesce(plays, 0) AS plays
        FROM calendar LEFT JOIN logged USING (artist_id, month))
    SELECT *, plays - lag(plays) OVER timeline AS plays_change,
           (sum(plays) OVER (timeline ROWS 2 PRECEDING))::BIGINT AS plays_3m,
           (sum(plays) OVER timeline)::BIGINT AS plays_to_date
    FROM unbroken WINDOW timeline AS (PARTITION BY artist_id ORDER BY month)"""

GENRE_CHARTS = f"""
    SELECT genre, month,
           (row_number() OVER (PARTITION BY genre, month ORDER BY plays DESC, song_id))::INT
               AS position,
           song_id, title, plays
    FROM ({SONG_PLAYS_MONTHLY})
    JOIN (SELECT DISTINCT song_id, title, lower(unnest(genres)) AS genre FROM songs) USING (song_id)
    WHERE plays > 0 AND month IS NOT NULL AND genre IS NOT NULL
    QUALIFY position <= 10"""

CLOSE_PLAY_MONTH = f"""
    SELECT song_id, {JUNE} AS month, coalesce(plays, 0) + coalesce(songs.current_plays, 0) AS plays,
           songs.current_plays * 0 AS current_plays
    FROM songs FULL JOIN (FROM ({SONG_PLAYS_MONTHLY}) WHERE month = {JUNE}) USING (song_id)"""

REPRICE_PLAYS = f"""
    WITH changes AS (
        SELECT row_id, edited_at, arg_max(rate, edit_id) AS rate
        FROM (SELECT *, {as_rate("new_value")} AS rate FROM {DISTINCT_EDITS})
        WHERE entity = 'songs' AND edit_type = 'update' AND field_name = 'royalty_rate'
              AND rate IS NOT NULL
        GROUP BY row_id, edited_at)
    SELECT song_id, date_trunc('month', played_at)::DATE AS month, count(*) AS plays,
           {money("sum(coalesce(rate, royalty_rate))")} AS amount
    FROM {DISTINCT_PLAYS} JOIN songs ON song_id = media_id
    ASOF LEFT JOIN changes ON row_id = song_id AND played_at >= edited_at
    WHERE media_type = 'song' AND played_at IS NOT NULL
    GROUP BY song_id, month"""

SPONSOR_AND_GUEST_REACH = """
    SELECT kind, name, count(DISTINCT podcast_id) AS podcast_count,
           count(episode_id) AS episode_count, coalesce(sum(listens), 0)::BIGINT AS listens
    FROM (
        SELECT 'sponsor' AS kind, name, podcast_id, episode_id, listens
        FROM (SELECT DISTINCT podcast_id, lower(unnest(sponsors)) AS name FROM podcasts)
        LEFT JOIN episodes USING (podcast_id)
        UNION ALL
        SELECT DISTINCT 'guest', lower(unnest(guests)), podcast_id, episode_id, listens
        FROM episodes)
    WHERE name IS NOT NULL
    GROUP BY kind, name"""
