"""Tests for play metrics, catalog lookups and data quality checks against hand-calculated rows."""

from datetime import date

import pytest

from tests.examples import CLEAN_TABLES
from tests.support import (
    at,
    to_multiset,
    edit,
    episode,
    host,
    insert,
    label,
    rows,
    song,
    stored,
    update,
)
from tunetally import Dataset
from tunetally.plans import editing, lookups, plays, quality

JAN, FEB, MAR, APR = (date(2024, month, 1) for month in (1, 2, 3, 4))
RELEASE_DATE = date(2020, 1, 1)

PLAY_LOG_TABLES = dict(
    songs=[song("s10", genres=["Pop", "pop", None]), song("s2", genres=["POP", "ska"])],
    albums=[("al1",)],
    song_credits=[("s10", "a1"), ("gone", "a1"), ("s2", "a1", "a2")],
    play_log=[
        ("s10", 8, "Jan 2024"),
        ("s10", -3, "january 2024"),
        ("s2", 5, "Jan 2024"),
        ("s2", 0, "Feb 2024"),
        ("gone", 2, "Apr 2024"),
        ("s10", 9, "soon"),
    ],
)
PODCAST_TABLES = dict(
    albums=[("al1", "A", None, 1), ("al2", "B", None, 2)],
    songs=[song("s1")],
    podcasts=[
        dict(podcast_id="p1", episode_count=3, sponsors=["Acme", "ACME"]),
        dict(podcast_id="p2", sponsors=["acme", None]),
    ],
    episodes=[
        episode("e1", "p1", listens=5, guests=["Zoë", "ZOË"]),
        episode("e2", "p1"),
        episode("e3", "gone", listens=2, guests=["zoë"]),
    ],
)
NAME_LOOKUP_TABLES = dict(
    albums=[("al1", "DROVANE sessions"), ("al2", "Drovane Sessions ")],
    artists=[("a1", "l1", "velmo quarn"), ("a2", "l1", "Other")],
    songs=[
        song("s1"),
        song("s2"),
        song("s3", album_id="gone"),
        song("s4", album_id="al2"),
    ],
    song_credits=[
        ("s1", "a1"),
        ("s3", "a1"),
        ("s3", "a2"),
        ("s4", "a2"),
        ("s4", "a1", "a2"),
    ],
)
# Inserts with intentionally invalid values.
PENDING_PLAY_TABLES = dict(
    songs=[song("s1")],
    play_log=[
        ("s1", 1, "Jan 2024"),
        ("s1", 1, "JANUARY 2024"),
        ("s1", 1, "?"),
        ("s1", 1, "??"),
    ],
    catalog_edits=[
        *[insert(1, "songs", "s1", duration="1:2:3", lang="en")] * 2,
        insert(
            2, "songs", None, current_plays="1.5", released_on="2023-02-29", title=None
        ),
        insert(3, "earners", "h1", phone="12345678901"),
    ],
)
BLOCKED_DELETE_TABLES = CLEAN_TABLES | dict(
    songs=[song("s1", genres=["a", "a"]), song("s5")],
    catalog_edits=[
        edit(1, "delete", "songs", "s1"),
        edit(2, "delete", "songs", "s1"),
        edit(3, "delete", "songs", "s5"),
        edit(4, "delete", "songs", "s2"),
        edit(5, "delete", "artists", "a2"),
        edit(6, "delete", "earners", "h1"),
        edit(7, "rekey", "podcasts", "p1", "p2"),
        update(9, "artists", "a1", "monthly_listeners", "5", edited_at=at(0)),
        update(8, "artists", "a1", "monthly_listeners", "7"),
        update(10, "artists", "a2", "monthly_listeners", "many"),
    ],
)
LINK_TABLES = dict(
    song_credits=[("s1", "a1"), ("s1", "a1"), ("s1", "a1", "a2"), ("s2", "a1")],
    songs=[song("s1", genres=["Pop", "POP", "pop ", None, None])],
    podcasts=[dict(podcast_id="p1", host_ids=["h1", "H1", None, "h1", "h1", "h2"])],
    catalog_edits=[
        *[edit(1, "link", "songs", "s2", "a1")] * 2,
        *[edit(2, "link", "songs", "s3", "a1")] * 2,
        edit(3, "link", "podcasts", "p9", "h1"),
        edit(4, "link", "podcasts", "p9", "h1"),
        edit(5, "link", "songs", "s4"),
        edit(6, "link", "songs", "s4"),
    ],
)
# Stored rows that are intentionally invalid.
INVALID_TABLES = dict(
    earners=[
        label("l1"),
        host("h1", None, first_name="", last_name="", email="", phone="1" * 11),
    ],
    songs=[song("s1", duration="9" * 256, genres=[None, None, "é" * 255, "é" * 256])],
    podcasts=[dict(podcast_id="p1", host_ids=["h1", None, "h1"])],
    song_credits=[("s1", None), ("s1", None)],
    ledgers=[("l1", "earner", "Feb 24", 1), ("l1", "earner", " february 2024 ", 1)],
)

TEST_CASES = {
    plays.song_plays_monthly: (
        PLAY_LOG_TABLES,
        [
            ("s10", JAN, 5),
            ("s10", None, 9),
            ("s2", JAN, 5),
            ("s2", FEB, 0),
            ("gone", APR, 2),
        ],
    ),
    plays.album_plays_monthly: (
        PLAY_LOG_TABLES,
        [("al1", JAN, 10), ("al1", FEB, 0), ("al1", None, 9)],
    ),
    plays.artist_play_trends: (
        PLAY_LOG_TABLES,
        [
            ("a1", JAN, 5, None, 5, 5),
            ("a1", FEB, 0, -5, 5, 5),
            ("a1", MAR, 0, 0, 5, 5),
            ("a1", APR, 2, 2, 2, 7),
        ],
    ),
    plays.genre_charts: (
        PLAY_LOG_TABLES,
        [
            ("pop", JAN, 1, "s10", "x", 5),
            ("pop", JAN, 2, "s2", "x", 5),
            ("ska", JAN, 1, "s2", "x", 5),
        ],
    ),
    plays.sponsor_and_guest_reach: (
        PODCAST_TABLES,
        [
            ("sponsor", "acme", 2, 2, 5),
            ("guest", "zoë", 2, 2, 7),
        ],
    ),
    quality.declared_count_drift: (
        PODCAST_TABLES,
        [("albums", "al2", 2, 0), ("podcasts", "p1", 3, 2)],
    ),
    lookups.songs_by_album_or_artist: (
        NAME_LOOKUP_TABLES,
        [
            ("s1", "a1", "x", "DROVANE sessions", RELEASE_DATE, "velmo quarn"),
            ("s2", None, "x", "DROVANE sessions", RELEASE_DATE, None),
            ("s3", "a1", "x", None, RELEASE_DATE, "velmo quarn"),
        ],
    ),
    editing.conform_new_songs: (
        PENDING_PLAY_TABLES,
        [
            (1, "s1", "New", "al1", 5, "0.10", False, date(2024, 2, 29), "en", 3723),
            (2, None, None, "al1", None, "0.10", False, None, None, None),
        ],
    ),
    quality.duplicate_keys: (
        PENDING_PLAY_TABLES,
        [("songs", "s1", 2), ("play_log", "s1|2024-01", 2)],
    ),
    quality.invalid_values: (
        PENDING_PLAY_TABLES,
        [
            (2, "current_plays", "songs", "bad_value", "1.5"),
            (2, "released_on", "songs", "bad_value", "2023-02-29"),
            (3, "phone", "earners", "too_long", "12345678901"),
        ],
    ),
    quality.blocking_references: (
        BLOCKED_DELETE_TABLES,
        [
            ("songs", "s1", "song_credits", 1),
            ("songs", "s1", "genres", 2),
            ("artists", "a2", "song_credits", 3),
            ("artists", "a2", "ledgers", 3),
            ("earners", "h1", "podcasts", 1),
            ("earners", "h1", "ledgers", 3),
            ("podcasts", "p1", "episodes", 2),
        ],
    ),
    editing.update_artist_listeners: (
        BLOCKED_DELETE_TABLES,
        [("a1", 7, True), ("a2", 0, False)],
    ),
    quality.duplicate_links: (
        LINK_TABLES,
        [
            ("song_credits", "s1", "a1", None, 2, 0),
            ("song_credits", "s2", "a1", None, 1, 1),
            ("songs.genres", "s1", "pop", None, 2, 0),
            ("podcasts.host_ids", "p1", "h1", None, 3, 0),
            ("podcasts.host_ids", "p9", "h1", None, 0, 2),
        ],
    ),
    quality.check_stored_rows: (
        INVALID_TABLES,
        [
            ("earners", "l1", "label_name", "missing", 1),
            ("earners", "h1", "flat_fee", "missing", 1),
            ("earners", "h1", "phone", "too_long", 1),
            ("songs", "s1", "duration", "too_long", 1),
            ("songs", "s1", "duration", "bad_value", 1),
            ("songs", "s1", "genres", "missing", 2),
            ("songs", "s1", "genres", "too_long", 1),
            ("podcasts", "p1", "host_ids", "missing", 1),
            ("song_credits", "s1||", "artist_id", "missing", 2),
            ("ledgers", "l1|earner|Feb 24", "month_year", "bad_value", 1),
        ],
    ),
}


@pytest.mark.parametrize("job", TEST_CASES, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(spark, export, job):
    tables, expected = TEST_CASES[job]
    assert rows(job(spark, export(**tables))) == to_multiset(expected)


def test_missing_values_reports_every_required_field(spark, export):
    report_df = quality.missing_values(spark, export(**PENDING_PLAY_TABLES))
    assert rows(report_df, "entity", "checked") == {
        ("songs", 2): 7,
        ("artists", 0): 5,
        ("earners", 1): 6,
        ("episodes", 0): 3,
    }
    assert rows(report_df.filter("missing > 0")) == to_multiset(
        [("songs", "row_id", 2, 1), ("songs", "title", 2, 1)]
    )


def test_renames_are_validated_against_stored_names_and_cascade_to_all_tables(
    spark, dataset, export
):
    cases = [
        ((1, at(1), "song_genre", "pop", "Lost"), "superseded", 0),
        ((2, at(2), "song_genre", "POP", "Chart"), "renamed", 2),
        ((3, at(3), "song_genre", "pop", "x" * 256), "invalid", 0),
        ((4, at(4), "song_genre", "ska", "pop"), "duplicate", 0),
        ((5, at(5), "song_genre", "chart", "Top"), "unknown", 0),
        ((6, at(6), "song_genre", "dub", "CHART"), "duplicate", 0),
        ((7, at(9), "guest", "ann", "Cy"), "duplicate", 0),
        ((8, at(8), "guest", "bo", "cy"), "renamed", 1),
        ((9, at(9), "sponsor", "ÉCLAT", "éclat"), "renamed", 1),
        ((10, at(9), "mood", "pop", "x"), "invalid", 0),
        ((11, at(9), "guest", None, "x"), "invalid", 0),
    ]
    path = dataset(
        songs=[
            song("s1", genres=["Pop", None, "ska", "pop", "pop "]),
            song("s2", genres=["dub"]),
        ],
        artists=[dict(artist_id="a1", primary_genre="pOp"), ("a2",)],
        podcasts=[dict(podcast_id="p1", genres=["pop"], sponsors=["Éclat"])],
        episodes=[episode("e1", "p1", guests=["Ann", "Bo"])],
    )
    renames_df = Dataset.open(
        spark, export(name_edits=[case[0] for case in cases] * 2)
    )["name_edits"]
    outcomes_df = editing.rename_cascade(spark, path, renames_df)
    assert rows(outcomes_df) == to_multiset(
        (rename[0], *outcome) for rename, *outcome in cases
    )
    assert stored(spark, path, "song_genres", "position", "genre") == to_multiset(
        [*enumerate(["Chart", None, "ska", "Chart", "pop "]), (0, "dub")]
    )
    assert stored(spark, path, "artists", "primary_genre") == to_multiset(
        [("Chart",), (None,)]
    )
    assert stored(spark, path, "podcast_genres", "genre") == to_multiset([("pop",)])
    assert stored(spark, path, "podcast_sponsors", "sponsor") == to_multiset(
        [("éclat",)]
    )
    assert stored(spark, path, "episode_guests", "guest") == to_multiset(
        [("Ann",), ("cy",)]
    )
    assert stored(spark, path, "quarantine", "source_table") == {("name_edits",): 8}
