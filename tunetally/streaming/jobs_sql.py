"""Reference SQL for the expected output of each streaming job after it processes the entire feed."""

from tunetally.plans.common_sql import (
    JUNE,
    LABEL_LINES,
    LOGGED_PLAYS,
    DISTINCT_PLAYS,
    money,
)
from tunetally.plans.editing_sql import LATEST_LISTENER_EDITS

_SONG_PLAYS = f"""(
    SELECT play_id, media_id AS song_id, played_at, date_trunc('month', played_at)::DATE AS month
    FROM {DISTINCT_PLAYS} WHERE media_type = 'song' AND media_id IS NOT NULL AND played_at IS NOT NULL)"""

STREAM_SONG_COUNTERS = f"""
    SELECT song_id, songs.current_plays + count(play_id) FILTER (month = {JUNE}) AS current_plays
    FROM songs LEFT JOIN {_SONG_PLAYS} USING (song_id) GROUP BY song_id, songs.current_plays"""

STREAM_PLAY_LOG_UPSERT = f"""
    SELECT song_id, month, sum(plays)::BIGINT AS plays
    FROM (SELECT song_id, month, plays FROM {LOGGED_PLAYS} WHERE month IS NOT NULL
          UNION ALL SELECT song_id, month, 1 FROM {_SONG_PLAYS})
    GROUP BY song_id, month"""

STREAM_LABEL_ACCRUALS = f"""
    SELECT label_id, played_at::DATE AS day, count(DISTINCT play_id) AS plays,
           {money("sum(royalty_rate)")} AS amount
    FROM {_SONG_PLAYS} JOIN {LABEL_LINES} USING (song_id) GROUP BY label_id, day"""

STREAM_ARTIST_UPDATES = f"""
    SELECT artist_id, coalesce(value, monthly_listeners) AS monthly_listeners, edit_id
    FROM artists LEFT JOIN {LATEST_LISTENER_EDITS} ON row_id = artist_id"""

STREAM_LISTENING_SESSIONS = f"""
    WITH gaps AS (
        SELECT *, played_at - lag(played_at) OVER (PARTITION BY user_id ORDER BY played_at) AS gap
        FROM {DISTINCT_PLAYS} WHERE user_id IS NOT NULL AND played_at IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE)
                      OVER (PARTITION BY user_id ORDER BY played_at) AS session
        FROM gaps)
    SELECT user_id, min(played_at) AS started_at, max(played_at) AS last_play_at,
           count(*) AS plays, coalesce(sum(played_s), 0)::BIGINT AS played_s
    FROM numbered GROUP BY user_id, session"""
