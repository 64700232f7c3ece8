"""Test that the parallel edit replay matches a sequential reference implementation."""

import random
import re
from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import count, pairwise

import pytest

from tests.examples import EDGE_CASE_TABLES, CLEAN_TABLES
from tests.support import (
    at,
    to_multiset,
    edit,
    episode,
    host,
    insert,
    label,
    collect_as_dict,
    read_export,
    override_slice_threshold,
    song,
    stored,
    update,
)
from tunetally import Dataset
from tunetally.operators import timelines
from tunetally.plans.editing import replay_edit_feed
from tunetally.schemas import INSERT_SCHEMAS

COUNTER = r"-?[0-9]{1,18}"
RATE = r"-?[0-9]{1,7}(\.[0-9]{1,2})?"
FLAG = r"(?i)true|false|0|1"
FIELD_PATTERNS = dict(
    current_plays=COUNTER,
    monthly_listeners=COUNTER,
    listens=COUNTER,
    ad_count=r"-?[0-9]{1,9}",
    royalty_rate=RATE,
    flat_fee=RATE,
    ad_bonus=RATE,
    royalty_paid=FLAG,
    is_active=FLAG,
    duration=r"[0-9]{1,3}(:[0-5]?[0-9]){2}",
    phone=r"(?s).{0,10}",
    city=r"(?s).{0,50}",
)
UPDATE_PARSERS = {
    ("songs", "current_plays"): int,
    ("songs", "royalty_rate"): lambda text: Decimal(text).quantize(Decimal("0.01")) + 0,
    ("artists", "monthly_listeners"): int,
    ("earners", "city"): lambda text: text,
}
PARENT_REFERENCES = {
    "songs": ("album_id", "albums", None),
    "artists": ("label_id", "earners", "label"),
    "episodes": ("podcast_id", "podcasts", None),
}
CATALOG_TABLES = ("earners", "artists", "albums", "songs", "podcasts", "episodes")


def is_valid_field(field, text):
    if field == "released_on":
        try:
            return date.fromisoformat(text).isoformat() == text
        except ValueError:
            return False
    return re.fullmatch(FIELD_PATTERNS.get(field, r"(?s).{0,255}"), text) is not None


class Row:
    """A catalog row, or a placeholder for the missing target of a dangling foreign key.

    Foreign keys are modeled as references to these objects; `holds` is the reference count.
    """

    def __init__(self, row_id, values=()):
        self.id = row_id
        self.values = dict(values)
        self.holds = 0
        self.parent = None


class SequentialCatalog:
    """In-memory reference implementation of the catalog that applies edits one at a time."""

    def __init__(self, tables):
        self.absent = {}
        self.rows = {
            name: {
                row[f"{name[:-1]}_id"]: Row(row[f"{name[:-1]}_id"], row)
                for row in tables[name]
            }
            for name in CATALOG_TABLES
        }
        for name, (foreign_key, parent_table, _) in PARENT_REFERENCES.items():
            for row in self.rows[name].values():
                row.parent = self.hold(parent_table, row.values[foreign_key])
                row.holds += len(
                    row.values.get("genres") or row.values.get("guests") or ()
                )
        self.links = {
            "songs": {
                (
                    self.hold("songs", credit["song_id"]),
                    self.hold("artists", credit["artist_id"]),
                    self.hold("artists", credit["guest_id"]),
                )
                for credit in tables["song_credits"]
            },
            "podcasts": {
                (podcast, self.hold("earners", host_id), None)
                for podcast in self.rows["podcasts"].values()
                for host_id in set(podcast.values["host_ids"] or ()) - {None}
            },
        }
        self.ledgers = [
            (
                entry["book"],
                self.hold(f"{entry['book']}s", entry["party_id"]),
                entry["amount"],
            )
            for entry in tables["ledgers"]
        ]

    def hold(self, entity, row_id):
        if row_id is None:
            return None
        row = self.rows.get(entity, {}).get(row_id)
        row = row or self.absent.setdefault((entity, row_id), Row(row_id))
        row.holds += 1
        return row

    def occupy(self, entity, row_id, row):
        """Store a row under `row_id` and resolve any dangling references to that id."""
        row.id, self.rows[entity][row_id] = row_id, row
        if placeholder := self.absent.pop((entity, row_id), None):

            def replace_placeholder(record):
                return tuple(row if value is placeholder else value for value in record)

            row.holds += placeholder.holds
            self.links = {
                name: set(map(replace_placeholder, links))
                for name, links in self.links.items()
            }
            self.ledgers = list(map(replace_placeholder, self.ledgers))
            for child in (
                child
                for name in PARENT_REFERENCES
                for child in self.rows[name].values()
            ):
                (child.parent,) = replace_placeholder([child.parent])

    def find(self, entity, row_id, earner_type=None):
        row = self.rows[entity].get(row_id)
        return (
            row
            if row and earner_type in (None, row.values.get("earner_type"))
            else None
        )

    def apply(self, request):
        handlers = dict(
            insert=self.insert,
            update=self.update,
            delete=self.delete,
            link=self.link,
            rekey=self.rekey,
        )
        if request["edit_type"] not in handlers:
            return "unsupported"
        return (
            handlers[request["edit_type"]](
                request["entity"], request["row_id"], request
            )
            or "applied"
        )

    def insert(self, entity, row_id, request):
        if entity not in INSERT_SCHEMAS:
            return "unsupported"
        schema = INSERT_SCHEMAS[entity]
        fields = {
            "row_id": row_id,
            **(request[schema.column] or dict.fromkeys(schema.fields)),
        }
        if any(
            text is None and name not in schema.optional
            for name, text in fields.items()
        ):
            return "missing"
        if any(
            text is not None and not is_valid_field(name, text)
            for name, text in fields.items()
        ):
            return "invalid"
        if row_id in self.rows[entity]:
            return "duplicate"
        parsed = {
            key[1]: parse(fields[key[1]])
            for key, parse in UPDATE_PARSERS.items()
            if key[0] == entity
        }
        row = Row(row_id, parsed)
        row.values["earner_type"] = "host"
        if entity in PARENT_REFERENCES:
            foreign_key, parent_table, earner_type = PARENT_REFERENCES[entity]
            if not self.find(parent_table, fields[foreign_key], earner_type):
                return "orphan"
            row.parent = self.hold(parent_table, fields[foreign_key])
        self.occupy(entity, row_id, row)

    def update(self, entity, row_id, request):
        field = request["field_name"]
        text = request["new_value"]
        if (entity, field) not in UPDATE_PARSERS:
            return "unsupported"
        if row_id is None or (text is None and field != "city"):
            return "missing"
        if text is not None and not is_valid_field(field, text):
            return "invalid"
        if not (
            row := self.find(entity, row_id, "host" if entity == "earners" else None)
        ):
            return "unknown"
        row.values[field] = UPDATE_PARSERS[entity, field](text)

    def delete(self, entity, row_id, request):
        if entity not in INSERT_SCHEMAS:
            return "unsupported"
        if row_id is None:
            return "missing"
        if not (row := self.find(entity, row_id)):
            return "unknown"
        if row.holds:
            return "blocked"
        del self.rows[entity][row_id]
        if row.parent:
            row.parent.holds -= 1

    def link(self, entity, row_id, request):
        if entity not in self.links:
            return "unsupported"
        if None in (row_id, request["other_id"]):
            return "missing"
        target_table, earner_type = (
            ("artists", None) if entity == "songs" else ("earners", "host")
        )
        row = self.find(entity, row_id)
        target = self.find(target_table, request["other_id"], earner_type)
        if not (row and target):
            return "unknown"
        if (row, target, None) in self.links[entity]:
            return "duplicate"
        self.links[entity].add((row, target, None))
        target.holds += 1
        row.holds += entity == "songs"

    def rekey(self, entity, row_id, request):
        new_id = request["other_id"]
        if entity not in CATALOG_TABLES[:-1]:
            return "unsupported"
        if None in (row_id, new_id):
            return "missing"
        if new_id == row_id or not is_valid_field("row_id", new_id):
            return "invalid"
        if not (row := self.find(entity, row_id)):
            return "unknown"
        if entity == "podcasts" and row.holds:
            return "blocked"
        if new_id in self.rows[entity]:
            return "duplicate"
        self.occupy(entity, new_id, self.rows[entity].pop(row_id))


def assert_replay_matches_reference(spark, path):
    """Assert that the Spark and sequential replays produce the same outcomes and tables.

    Return the outcomes keyed by edit id.
    """
    tables = read_export(Dataset.open(spark, path).export.removeprefix("file:"))
    expected = SequentialCatalog(tables)
    feed = {
        (request["edited_at"], request["edit_id"]): request
        for request in tables["catalog_edits"]
    }
    outcomes = {
        edit_id: expected.apply(feed[edited_at, edit_id])
        for edited_at, edit_id in sorted(feed)
    }

    assert (
        collect_as_dict(replay_edit_feed(spark, path), "edit_id", "outcome") == outcomes
    )
    for name in CATALOG_TABLES:
        fields = [field for entity, field in UPDATE_PARSERS if entity == name]
        foreign_keys = PARENT_REFERENCES.get(name, ())[:1]
        assert stored(
            spark, path, name, f"{name[:-1]}_id", *foreign_keys, *fields
        ) == to_multiset(
            (
                row.id,
                *(row.parent.id for _ in foreign_keys),
                *(row.values[field] for field in fields),
            )
            for row in expected.rows[name].values()
        )
    link_ids = {
        name: {tuple(row and row.id for row in link) for link in links}
        for name, links in expected.links.items()
    }
    assert stored(spark, path, "song_credits") == to_multiset(link_ids["songs"])
    assert stored(spark, path, "podcast_hosts") == to_multiset(
        link[:2] for link in link_ids["podcasts"]
    )
    assert stored(spark, path, "song_genres", "song_id", "genre") == to_multiset(
        (row.id, genre)
        for row in expected.rows["songs"].values()
        for genre in row.values.get("genres") or ()
    )
    assert stored(spark, path, "ledgers", "book", "party_id", "amount") == to_multiset(
        (book, party.id, amount) for book, party, amount in expected.ledgers
    )
    rejection_reasons = [
        (outcome,) for outcome in outcomes.values() if outcome != "applied"
    ]
    assert stored(spark, path, "quarantine", "reason") == to_multiset(rejection_reasons)
    return outcomes


def test_each_edit_applies_to_state_after_previous_edits(spark, dataset):
    steps = [
        (edit(1, "rekey", "earners", "l3", "l4"), "applied"),
        (insert(2, "artists", "a3", label_id="l3"), "orphan"),
        (insert(3, "artists", "a3", label_id="l4"), "applied"),
        (edit(4, "rekey", "earners", "l4", "l5"), "applied"),
        (edit(5, "delete", "earners", "l5"), "blocked"),
        (edit(6, "rekey", "artists", "a3", "a4"), "applied"),
        (edit(7, "delete", "artists", "a4"), "applied"),
        (edit(8, "delete", "earners", "l5"), "applied"),
        (edit(9, "rekey", "podcasts", "p1", "p2"), "blocked"),
        (edit(10, "delete", "episodes", "e1"), "applied"),
        (edit(11, "rekey", "podcasts", "p1", "p2", edited_at=at(12.5)), "applied"),
        (edit(12, "delete", "episodes", "e2"), "applied"),
        (edit(13, "rekey", "songs", "s1", "spare"), "applied"),
        (edit(14, "rekey", "songs", "s3", "s1"), "applied"),
        (edit(15, "rekey", "songs", "spare", "s3"), "applied"),
        (edit(16, "link", "songs", "s3", "a1"), "duplicate"),
        (edit(17, "link", "songs", "s1", "a1"), "applied"),
        (update(18, "songs", "spare", "current_plays", "1"), "unknown"),
    ]
    earners = [*CLEAN_TABLES["earners"], label("l3")]
    path = dataset(
        **CLEAN_TABLES
        | dict(earners=earners, catalog_edits=[request for request, _ in steps])
    )
    assert assert_replay_matches_reference(spark, path) == {
        request["edit_id"]: outcome for request, outcome in steps
    }


def test_dangling_references_resolve_to_first_row_assigned_their_id(spark, dataset):
    steps = [
        (insert(1, "songs", "x1"), "applied"),
        (edit(2, "delete", "songs", "x1"), "blocked"),
        (edit(3, "link", "songs", "x1", "a1"), "duplicate"),
        (insert(4, "songs", "x2"), "applied"),
        (edit(5, "rekey", "songs", "x2", "x3"), "applied"),
        (insert(6, "songs", "x2"), "applied"),
        (edit(7, "delete", "songs", "x2"), "applied"),
        (edit(8, "delete", "artists", "stray1"), "applied"),
        (edit(9, "rekey", "earners", "l3", "gone"), "applied"),
        (edit(10, "rekey", "earners", "gone", "l4"), "applied"),
        (edit(11, "delete", "earners", "l4"), "blocked"),
        (edit(12, "delete", "artists", "stray2"), "applied"),
        (edit(13, "delete", "earners", "l4"), "applied"),
    ]
    tables = CLEAN_TABLES | dict(
        earners=[*CLEAN_TABLES["earners"], label("l3")],
        artists=[*CLEAN_TABLES["artists"], ("stray1", "gone"), ("stray2", "gone")],
        song_credits=[("x1", "a1"), ("x2", "a1")],
        catalog_edits=[request for request, _ in steps],
    )
    path = dataset(**tables)
    assert assert_replay_matches_reference(spark, path) == {
        request["edit_id"]: outcome for request, outcome in steps
    }
    assert stored(spark, path, "song_credits", "song_id") == to_multiset(
        [("x1",), ("x3",)]
    )


def test_long_rekey_chains_converge_in_few_passes(spark, dataset, monkeypatch):
    def build_rekey_chain(first_edit_id, entity, ids):
        rekeys = enumerate(pairwise(ids), first_edit_id)
        return [edit(edit_id, "rekey", entity, *id_pair) for edit_id, id_pair in rekeys]

    feed = [
        *build_rekey_chain(0, "songs", ["s1", *(f"k{i}" for i in range(1000))]),
        edit(1000, "link", "songs", "k500", "a2", edited_at=at(500.5)),
        *build_rekey_chain(2000, "artists", ["a1", "there"] * 500),
        *build_rekey_chain(
            3000, "earners", ["h1", "m", "l1", *(f"k{i}" for i in range(1000))]
        ),
        *build_rekey_chain(5000, "albums", [f"k{i}" for i in range(1000)]),
    ]
    pass_counter = count(1)
    original_refresh = timelines._Pass.refresh

    def refresh_with_pass_limit(*args):
        assert next(pass_counter) <= 10
        return original_refresh(*args)

    monkeypatch.setattr(timelines._Pass, "refresh", refresh_with_pass_limit)
    outcomes = assert_replay_matches_reference(
        spark, dataset(**CLEAN_TABLES, catalog_edits=feed)
    )
    assert Counter(outcomes.values()) == {
        "applied": 3001,
        "duplicate": 1,
        "unknown": 999,
    }


def generate_dependent_edits(seed, edits, ids):
    """Generate tables and random edits over a small key space, so most edits are interdependent."""
    rng = random.Random(seed)

    def random_id():
        return f"k{rng.randrange(ids)}"

    feed = []
    for edit_id in range(edits):
        edit_type = rng.choices(
            ["insert", "delete", "rekey", "update", "link"], [5, 7, 6, 2, 1]
        )[0]
        if edit_type == "insert":
            entity = rng.choice(list(INSERT_SCHEMAS))
            parent_ref = (
                {PARENT_REFERENCES[entity][0]: random_id()}
                if entity in PARENT_REFERENCES
                else {}
            )
            request = insert(edit_id, entity, random_id(), **parent_ref)
        elif edit_type == "update":
            entity, field = rng.choice(list(UPDATE_PARSERS))
            request = update(edit_id, entity, random_id(), field, str(edit_id))
        else:
            entity = rng.choice(
                ["songs", "podcasts"] if edit_type == "link" else CATALOG_TABLES
            )
            request = edit(edit_id, edit_type, entity, random_id(), random_id())
        feed.append(request | {"edited_at": at(rng.randrange(edits // 2))})
    initial_ids = [f"k{i}" for i in range(ids // 2)]
    return dict(
        earners=[rng.choice([label, host])(row_id) for row_id in initial_ids],
        artists=[(row_id, random_id()) for row_id in initial_ids],
        albums=[(row_id,) for row_id in initial_ids],
        songs=[song(row_id, album_id=random_id()) for row_id in initial_ids],
        podcasts=[(row_id,) for row_id in initial_ids],
        episodes=[episode(row_id, random_id()) for row_id in initial_ids],
        song_credits=[(random_id(), random_id())],
        catalog_edits=feed,
    )


@pytest.mark.parametrize(
    "seed, group_rows", [(1, 1000), (2, 12)], ids=["plain", "sliced"]
)
def test_replay_matches_reference_on_interdependent_edits(
    spark, dataset, seed, group_rows
):
    with override_slice_threshold(spark, group_rows):
        outcomes = assert_replay_matches_reference(
            spark, dataset(**generate_dependent_edits(seed, edits=300, ids=8))
        )
    assert Counter(outcomes.values()).keys() >= {
        "applied",
        "blocked",
        "duplicate",
        "orphan",
        "unknown",
    }


@pytest.mark.parametrize("tables", [EDGE_CASE_TABLES, {}], ids=["odd", "empty"])
def test_replay_matches_reference_on_edge_case_and_empty_exports(
    spark, dataset, tables
):
    assert_replay_matches_reference(spark, dataset(**tables))


def test_replay_matches_reference_on_generated_feed(spark, data_dir, tmp_path):
    assert_replay_matches_reference(
        spark, Dataset.create(spark, tmp_path / "dataset", data_dir / "sf0.01").root
    )
