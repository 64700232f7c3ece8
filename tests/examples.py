"""Two sample exports shared across tests.

All names, contact details and malformed values are synthetic.
"""

from datetime import date, datetime

from tests.support import at, edit, episode, host, insert, label, play, song, update

_Q1_MONTHS = ("Jan 2023", "Feb 2023", "Mar 2023")


def _ledger_entries(party, book, *amounts):
    return [(party, book, month, amount) for month, amount in zip(_Q1_MONTHS, amounts)]


def _delete_edits(first_id, entity, *row_ids):
    return [
        edit(n, "delete", entity, row_id) for n, row_id in enumerate(row_ids, first_id)
    ]


def _link_edits(first_id, entity, row_id, *target_ids):
    return [
        edit(n, "link", entity, row_id, target_id)
        for n, target_id in enumerate(target_ids, first_id)
    ]


# Clean data with two labels, two artists, four songs and one podcast, small enough to calculate
# settlements by hand.
CLEAN_TABLES = dict(
    subscribers=[dict(user_id=user_id, monthly_fee=10) for user_id in ("u1", "u2")],
    earners=[label("l1"), label("l2"), host("h1", 5000, 200)],
    artists=[("a1", "l1", "Moss"), ("a2", "l2", "Dew")],
    albums=[("al1", "First"), ("al2", "Second")],
    songs=[
        song("s1", 500),
        song("s2", 1000),
        song("s3", 100, album_id="al2"),
        song("s4", 200, album_id="al2"),
    ],
    song_credits=[
        ("s1", "a1"),
        ("s2", "a1"),
        ("s3", "a2"),
        ("s4", "a2"),
        ("s2", "a1", "a2"),
    ],
    podcasts=[dict(podcast_id="p1", podcast_name="Talk", host_ids=["h1"])],
    episodes=[episode("e1", "p1", listens=100), episode("e2", "p1", listens=200)],
    play_log=[
        (f"s{song_number}", 10**song_number * multiplier, month)
        for song_number in (1, 2, 3, 4)
        for multiplier, month in enumerate(_Q1_MONTHS, 1)
    ],
    ledgers=[
        *_ledger_entries("platform", "revenue", 1111, 2222, 3333),
        ("platform", "revenue", "Apr 2023", 123000),
        *_ledger_entries("h1", "earner", 20, 30, 40),
        *_ledger_entries("l1", "earner", "3.30", "6.60", "9.90"),
        *_ledger_entries("l2", "earner", 330, 660, 990),
        *_ledger_entries("a1", "artist", "4.20", "8.40", "12.60"),
        *_ledger_entries("a2", "artist", "703.50", 1547, "2320.50"),
    ],
)

_MONTH_TEXTS = (
    "Jun 2024",
    " JUNE 2024 ",
    "may 2024",
    "Apr 2024",
    "Dec 2022",
    "February 2024",
    "Jul 2024",
    "Sept 2023",
    "2024-06",
    "Jun  2024",
    "Jun 2024\n",
    "\tJun 2024",
    "Jun 24",
    "",
)
_OVERLONG_TEXT = "é" * 256
_EMOJI_ID = "a\U0001f3b5"

# Edge cases an export may contain: dangling foreign keys, nulls, duplicates, ties and unparseable
# strings.
EDGE_CASE_TABLES = dict(
    subscribers=[
        (
            "u1",
            "",
            ' O\'Neil, "Jo"\n',
            True,
            11,
            "same@example.test",
            date(2024, 7, 5),
            "Blue",
        ),
        (
            "u2",
            "名\U0001f3b5",
            "x" * 40_000,
            True,
            11,
            "same@example.test",
            date(2024, 7, 9),
            "Blue",
        ),
        ("u3", "C ", "c", False, 9, "", date(1999, 12, 31), "Red"),
        ("u4", "D", "d", True, 0, "junk", date(2024, 3, 10), "blue"),
        ("U4", "E", "e", True, 32767, "e@example.test", date(1500, 1, 1), None),
        ("u5", "F", "f", True, -3, "f@example.test", date(2024, 3, 31), ""),
    ],
    earners=[
        label("l1", service_name="Blue", label_name="One"),
        label("l2"),
        label("l,3\r\n"),
        label("l4", label_name=_OVERLONG_TEXT),
        host("h1", "1.25", "0.07", city="Old Town"),
        host("h2", None, "2.00", phone="00000000000"),
        host("h3", "3.00", None, city="Kept"),
        host("h4", 1, 1),
        dict(earner_id="x1"),
        dict(earner_id="x2", earner_type="Host", flat_fee=9),
    ],
    artists=[
        ("a1", "l1", "VELMO quarn", False, 7),
        ("a10", "l1", "ÉRIZO TÖLV", True, 7),
        ("a2", "l2", "Velmo Quarn ", True, 3),
        ("a3", "h1", "Erizo Tolv", True, 1),
        ("a4", "gone", "Velmo Quarn", True, 1),
        ("a5", "l4", "Quiet", True, 0),
        (_EMOJI_ID, "l2", "Note", True, 0),
        ("a￮", "l2", "Circle", True, 0),
    ],
    albums=[
        ("al1", "drovane SESSIONS", None, 3),
        ("al2", "ñUMBREL", "", 1),
        ("al3", "Empty", None, 2),
    ],
    songs=[
        song(
            "s1",
            10,
            genres=["Rock", "rock", None, " rock"],
            duration="0:4:7",
            royalty_paid=False,
        ),
        song("s2", 3_000_000_001, "0.25", genres=[], duration="25:10:00"),
        song("s3", -7, "0.05", "al2", genres=["ÉLECTRO"], duration="0:75:10"),
        song("s4", 1, "0.05", "gone", genres=[None]),
        song("s5", 0, 0, "al2"),
        song("s6", -3, "-0.15", genres=["Rock"]),
    ],
    song_credits=[
        ("s1", "a1"),
        ("s1", "a10"),
        ("s1", "a1", "a2"),
        ("s1", "a1", "a1"),
        ("s2", "a2"),
        ("s2", "a2", "gone"),
        ("s3", "a3"),
        ("s3", "a1"),
        ("s4", "a4"),
        ("s4", "a10", "a2"),
        ("s4", _EMOJI_ID, "a￮"),
        ("s6", "a2", "a3"),
        ("lost", "a1"),
        ("lost", "gone", "a4"),
    ],
    podcasts=[
        dict(
            podcast_id="p1",
            podcast_name="the SKOLVIN hour",
            episode_count=3,
            host_ids=["h1", "h1", "h2", None, "l1", "gone", "gone", "x2"],
            sponsors=["Acme", "ACME", None],
        ),
        dict(
            podcast_id="p2",
            podcast_name="CAFÉ VRINDLE",
            episode_count=1,
            host_ids=["h3"],
            sponsors=["acme", "Solo"],
            genres=["News"],
        ),
        dict(podcast_id="p3", podcast_name="Cafe Vrindle", host_ids=[]),
        dict(
            podcast_id="p4",
            podcast_name=_OVERLONG_TEXT,
            episode_count=1,
            host_ids=["h3", "h1"],
        ),
    ],
    episodes=[
        episode(
            "e1",
            "p1",
            listens=10,
            ad_count=2_000_000_000,
            duration="100:0:59",
            guests=["Kim", "kim", None],
        ),
        episode("e2", "p1", ad_count=2_000_000_000, duration="4:05", guests=["KIM"]),
        episode("e3", "p3", listens=0, ad_count=1, guests=[]),
        episode("e4", "gone", listens=5, guests=["Kim"]),
        episode("e5", "p4", listens=-1, duration="0:1:1\n"),
    ],
    play_log=[
        *(("s1", 3 + 7 * n, text) for n, text in enumerate(_MONTH_TEXTS)),
        ("s2", 5_000_000_000, "Jan 2024"),
        ("s2", -1, "january 2024"),
        ("s3", -5, "Jan 2024"),
        ("s4", 3, "Mar 2024"),
        ("s6", 17, "May 2024"),
        ("lost", 4, "Jun 2024"),
        ("lost", 0, "Jan 2021"),
    ],
    ledgers=[
        *(
            (party, book, text, f"{n - 3}.07")
            for n, text in enumerate(_MONTH_TEXTS)
            for party, book in [
                ("platform", "revenue"),
                ("l1", "earner"),
                ("h1", "earner"),
                ("a1", "artist"),
            ]
        ),
        ("other", "revenue", "Jun 2024", "10000000.01"),
        ("l,3\r\n", "earner", "Jan 2024", 0),
        ("x1", "earner", "Jun 2024", 5),
        ("x2", "earner", "Mar 2020", 5),
        ("gone", "earner", "Jun 2024", 6),
        ("gone", "artist", "Jun 2024", 7),
        ("", "artist", "Jan 2024", "-0.50"),
        ("l1", "artist", "Jan 2024", 1),
        ("Blue", "balance", "May 2024", 100),
        ("Blue", "balance", "Jun 2024", "-0.01"),
        ("Red", "balance", "never", 0),
        ("h4", "petty cash", "Jun 2024", 1),
    ],
    play_events=[
        *[play(1, "s1", played_at=at(0), played_s=30)] * 2,
        play(2, "s1", played_at=at(30), played_s=2_000_000_000),
        play(3, "s1", played_at=at(60.000001), played_s=2_000_000_000),
        play(-4, "s1", None, at(41)),
        play(5, "s1", "u2", datetime(2024, 5, 31, 23, 59, 59, 999999)),
        play(6, "s2", "u2", datetime(2024, 6, 1)),
        play(7, "s1", "u2", datetime(2024, 7, 1)),
        play(8, "S1", "nobody"),
        play(9, None),
        play(10, "s1", played_at=None),
        play(11, "e1", media_type="episode"),
        play(12, "e2", played_at=None, media_type="episode"),
        play(13, "s1", media_type="preview"),
        play(14, "s1", media_type=None),
        play(15, "s3", "u3", datetime(2024, 3, 10, 2, 30)),
        play(16, "s4", "u3", datetime(2024, 3, 10, 3, 10)),
        play(2**63 - 1, "lost"),
        play(11, "e1", media_type="episode"),
        play(-4, "s1", None, at(41)),
    ],
    catalog_edits=[
        *[insert(1, "songs", "n1", duration="0:3:7", royalty_paid="TRUE")] * 2,
        insert(2, "songs", "s1"),
        insert(
            3, "songs", "n2", title=None, current_plays="+5", released_on="2023-02-29"
        ),
        insert(4, "songs", "n2"),
        insert(
            5,
            "songs",
            "n3",
            royalty_rate="1.",
            royalty_paid="yes",
            current_plays="9" * 19,
        ),
        insert(6, "songs", "n4", album_id="AL1"),
        insert(
            7,
            "songs",
            None,
            released_on="2024-1-1",
            royalty_rate="0.10\n",
            current_plays="٥",
        ),
        edit(8, "insert", "songs", "n5"),
        insert(9, "artists", "n1"),
        insert(10, "artists", "n6", label_id="h1"),
        insert(11, "earners", "n7", phone="\U0001f3b5" * 10, city="c" * 50),
        insert(12, "earners", _OVERLONG_TEXT, city="c" * 51, flat_fee="12345678"),
        insert(13, "episodes", "n8", ad_count="1234567890"),
        insert(14, "episodes", "n9", listens="-0"),
        edit(15, "insert", "albums", "al1"),
        update(30, "songs", "s1", "royalty_rate", "0.2"),
        update(31, "songs", "s1", "royalty_rate", "0.3", edited_at=at(30)),
        update(32, "songs", "s1", "royalty_rate", " 0.4"),
        update(33, "songs", "s1", "royalty_rate", "-1", edited_at=at(-3)),
        update(34, "songs", "s2", "current_plays", None),
        update(35, "songs", "s3", "current_plays", "007"),
        update(36, "songs", "gone", "current_plays", "1"),
        update(37, "songs", "s4", "mood", "1"),
        update(38, "songs", "s4", None, "1"),
        update(39, "earners", "h1", "city", "New Town"),
        update(40, "earners", "h1", "city", None),
        update(41, "earners", "h3", "city", "c" * 51),
        update(42, "earners", "l1", "city", "Nowhere"),
        update(43, "artists", "a1", "monthly_listeners", "50"),
        update(44, "artists", "a2", "monthly_listeners", "5e3"),
        *_delete_edits(50, "songs", "s1", "s5", "s5", "lost", None),
        *_delete_edits(55, "artists", "a1", "a5", "gone"),
        *_delete_edits(60, "earners", "l1", "l4", "h1", "h4"),
        *_delete_edits(65, "episodes", "e1", "e3"),
        edit(67, "delete", "podcasts", "p3"),
        *_link_edits(70, "songs", "s1", "a1", "a2", "a2", "n1", None),
        *_link_edits(75, "podcasts", "p1", "h1", "h4", "l2", "gone"),
        edit(80, "rekey", "artists", "a1", "gone"),
        edit(81, "rekey", "earners", "l1", "m1"),
        edit(82, "rekey", "earners", "m1", "m2"),
        edit(83, "rekey", "earners", "h1", "m3"),
        edit(84, "rekey", "songs", "s2", "s2"),
        edit(85, "rekey", "songs", "s3", "t"),
        edit(86, "rekey", "songs", "s4", "t"),
        edit(87, "rekey", "songs", "t", "s3"),
        edit(88, "rekey", "podcasts", "p1", "q1"),
        edit(89, "rekey", "podcasts", "p2", "q2"),
        edit(90, "rekey", "albums", "al1", "b1"),
        edit(91, "rekey", "albums", "al2", None),
        edit(92, "rekey", "albums", "al2", "b2"),
        edit(93, "rekey", "episodes", "e1", "f1"),
        edit(94, "rekey", "songs", "s1", "r1"),
        edit(95, "review", "songs", "s1"),
        update(96, "artists", "a1", "monthly_listeners", "40", edited_at=at(0)),
    ],
)
