"""SQL queries defining the expected results of the catalog lookups."""

from tunetally.plans.common_sql import HOSTS, LISTED_HOSTS, MAIN_CREDITS, as_seconds

_SONG_COLUMNS = (
    "title, current_plays, royalty_rate, royalty_paid, released_on, lang, duration"
)
_EPISODE_COLUMNS = f"""
    episode_id, title, listens, ad_count, {as_seconds("duration")} AS duration_s, released_on"""

SONGS_FOR_ARTIST = f"""
    SELECT artist_id, artist_name, song_id, album_id, {_SONG_COLUMNS}
    FROM artists JOIN {MAIN_CREDITS} USING (artist_id) JOIN songs USING (song_id)"""

SONGS_FOR_ALBUM = f"""
    SELECT album_id, album_name, edition, track_count, release_year, song_id, {_SONG_COLUMNS}
    FROM albums JOIN songs USING (album_id)"""

EPISODES_FOR_PODCAST = f"""
    SELECT podcast_id, {_EPISODE_COLUMNS} FROM episodes JOIN podcasts USING (podcast_id)"""

EPISODES_FOR_HOST = f"""
    SELECT earner_id AS host_id, podcast_id, {_EPISODE_COLUMNS}
    FROM episodes JOIN {LISTED_HOSTS} USING (podcast_id) JOIN {HOSTS} USING (earner_id)"""

EPISODES_BY_PODCAST_NAME = """
    SELECT podcast_id, podcast_name, episode_id, title
    FROM podcasts LEFT JOIN episodes USING (podcast_id)
    WHERE lower(podcast_name) IN ('the skolvin hour', 'café vrindle')"""

_CREDITED_SONGS = f"""
    songs LEFT JOIN {MAIN_CREDITS} USING (song_id)
    LEFT JOIN artists USING (artist_id) LEFT JOIN albums USING (album_id)"""

SONGS_BY_ARTIST_NAME = f"""
    SELECT artist_id, song_id, title, album_name, released_on FROM {_CREDITED_SONGS}
    WHERE lower(artist_name) IN ('velmo quarn', 'érizo tölv')"""

SONGS_BY_ALBUM_NAME = f"""
    SELECT song_id, artist_id, title, album_name, released_on FROM {_CREDITED_SONGS}
    WHERE lower(album_name) IN ('drovane sessions', 'ñumbrel')"""

SONGS_BY_ALBUM_OR_ARTIST = f"""
    SELECT song_id, artist_id, title, album_name, released_on, artist_name FROM {_CREDITED_SONGS}
    WHERE lower(album_name) = 'drovane sessions' OR lower(artist_name) = 'velmo quarn'"""
