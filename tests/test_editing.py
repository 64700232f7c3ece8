"""Tests for the table changes and quarantine records written by the editing jobs."""

import json
from datetime import date

from pyspark.sql.functions import col

from tests.examples import EDGE_CASE_TABLES, CLEAN_TABLES
from tests.support import to_multiset, edit, collect_as_dict, rows, song, stored
from tunetally import Dataset
from tunetally.operators import maintenance
from tunetally.plans import editing, quality
from tunetally.schemas import EXPORT_TABLES, LINK_TABLES


def get_rejection_reasons(spark, path, key="edit_id"):
    quarantined = stored(spark, path, "quarantine", "row_json", "reason")
    assert set(quarantined.values()) == {1}
    return {json.loads(row_json).get(key): reason for row_json, reason in quarantined}


def changes(before, table):
    """Return the rows removed from and added to `table` since the `before` snapshot."""
    old = rows(before[table])
    new = stored(before.spark, before.root, table)
    return sorted(old - new, key=str), sorted(new - old, key=str)


def test_inserts_are_cast_and_appended(spark, dataset):
    before = Dataset.open(spark, dataset(**EDGE_CASE_TABLES))
    editing.insert_catalog_rows(spark, before.root)
    new_song = (
        "n1",
        "New",
        "al1",
        5,
        "0.10",
        True,
        date(2024, 2, 29),
        None,
        "0:3:7",
        187,
    )
    assert changes(before, "songs") == ([], [new_song])
    assert changes(before, "artists") == (
        [],
        [("n1", "l1", "New", True, 0, None, None, None)],
    )
    assert changes(before, "episodes") == (
        [],
        [("n9", "New", "p1", 0, None, None, None, None)],
    )
    assert [(*row[:2], *row[-2:]) for row in changes(before, "earners")[1]] == [
        ("n7", "host", "3.00", "1.00")
    ]
    assert get_rejection_reasons(spark, before.root) == {
        2: "duplicate",
        3: "missing",
        4: "duplicate",
        5: "invalid",
        6: "orphan",
        7: "missing",
        8: "missing",
        10: "orphan",
        12: "invalid",
        13: "invalid",
    }


def test_updates_change_only_target_fields(spark, dataset):
    before = Dataset.open(spark, dataset(**EDGE_CASE_TABLES))
    editing.update_songs(spark, before.root)
    editing.update_host_cities(spark, before.root)
    editing.increment_episode_listens(spark, before.root)

    def get_updated_values(table):
        pairs = zip(*changes(before, table), strict=True)
        return {
            new[0]: [
                new_value
                for old_value, new_value in zip(old, new)
                if old_value != new_value
            ]
            for old, new in pairs
        }

    assert get_updated_values("songs") == {"s1": ["0.30"], "s3": [7]}
    assert get_updated_values("earners") == {"h1": [None]}
    assert get_updated_values("episodes") == {"e1": [11]}
    assert (
        changes(before, "song_genres") == changes(before, "episode_guests") == ([], [])
    )
    assert get_rejection_reasons(spark, before.root) == {
        32: "invalid",
        34: "missing",
        36: "unknown",
        41: "invalid",
        42: "unknown",
    }


def test_update_and_delete_support_composite_keys(spark):
    target_df = spark.sql(
        "VALUES ('s1', 1, 10), ('s1', 2, 20), ('s2', 1, 30) AS t(song, month, plays)"
    )
    changes_df = spark.sql(
        "VALUES ('s1', 1, NULL), ('s2', 1, 5), ('s2', 2, 6) AS t(song, month, plays)"
    )
    keys = ["song", "month"]
    assert rows(
        maintenance.update_rows(target_df, changes_df, keys, null_clears=True)
    ) == to_multiset([("s1", 1, None, True), ("s1", 2, 20, False), ("s2", 1, 5, True)])
    assert rows(maintenance.delete_rows(target_df, changes_df, keys)) == to_multiset(
        [("s1", 2, 20)]
    )


def test_deletes_do_not_cascade_or_unblock_each_other(spark, dataset):
    before = Dataset.open(spark, dataset(**EDGE_CASE_TABLES))
    editing.delete_catalog_rows(spark, before.root)
    for table, deleted_id in dict(
        songs="s5", artists="a5", earners="h4", episodes="e3"
    ).items():
        removed, added = changes(before, table)
        assert ([row[0] for row in removed], added) == ([deleted_id], [])
    assert get_rejection_reasons(spark, before.root, "row_id") == {
        **dict.fromkeys(["s1", "a1", "l1", "l4", "h1", "e1"], "blocked"),
        **dict.fromkeys(["lost", "gone"], "unknown"),
        None: "missing",
    }


def test_links_are_added_without_duplicates(spark, dataset):
    before = Dataset.open(spark, dataset(**EDGE_CASE_TABLES))
    editing.link_artists_and_hosts(spark, before.root)
    assert changes(before, "song_credits") == ([], [("s1", "a2", None)])
    assert changes(before, "podcast_hosts") == ([], [("p1", "h4")])
    assert get_rejection_reasons(spark, before.root) == {
        73: "unknown",
        74: "missing",
        77: "unknown",
        78: "unknown",
    }


def test_rekey_cascades_to_all_references_except_play_log(spark, dataset):
    before = Dataset.open(spark, dataset(**EDGE_CASE_TABLES))
    orphans_before = rows(quality.orphan_references(spark, before.root))
    editing.rekey_cascade(spark, before.root)
    after = Dataset.open(spark, before.root)

    for table in [*EXPORT_TABLES, *LINK_TABLES]:
        assert after[table].count() == before[table].count(), table
    orphans_after = rows(quality.orphan_references(spark, before.root))
    # These two already referenced an earner of the wrong type and were rekeyed with that earner.
    rekeyed_orphans = [("artists.label_id", "m3", 1), ("podcasts.host_ids", "m1", 1)]
    assert orphans_after - orphans_before == to_multiset(rekeyed_orphans)
    # Artist a1 cannot be rekeyed to 'gone', which ledger entries and credits already reference.
    assert ("ledgers.party_id", "gone", 2) in orphans_after
    assert collect_as_dict(after["artists"], "artist_id", "label_id")["a1"] == "m1"
    assert {row[0] for row in changes(before, "song_genres")[1]} == {"r1"}
    assert changes(before, "podcast_genres")[1] == [("q2", 0, "News")]
    assert changes(before, "play_log") == ([], [])
    parties = rows(
        after["ledgers"].filter(col("party_id").isin("l1", "m1")), "book", "party_id"
    )
    assert parties.keys() == {("earner", "m1"), ("artist", "l1")}
    assert rows(after["ledgers"], "month_year", "amount") == rows(
        before["ledgers"], "month_year", "amount"
    )
    assert get_rejection_reasons(spark, before.root) == {
        80: "duplicate",
        82: "unknown",
        84: "duplicate",
        85: "contested",
        86: "contested",
        87: "unknown",
        88: "blocked",
        91: "missing",
        92: "contested",
    }


def test_resolves_long_rekey_chains_and_leaves_cycles_unresolved(spark, export):
    chain = [edit(n, "rekey", "songs", f"c{n}", f"c{n + 1}") for n in range(150)]
    chain_with_cycle = [
        edit(200 + n, "rekey", "songs", f"o{n}", f"o{n + 1 if n < 9 else 3}")
        for n in range(10)
    ]
    resolved = editing.resolve_rekey_chains(
        spark, export(**CLEAN_TABLES, catalog_edits=chain + chain_with_cycle)
    )
    assert rows(resolved, "old_id", "final_id", "hops") == to_multiset(
        [(f"c{n}", "c150", 150 - n) for n in range(150)]
        + [(f"o{n}", None, None) for n in range(10)]
    )


def test_name_spellings_are_normalized_across_tables_of_same_kind(spark, dataset):
    path = dataset(
        songs=[song("s1", genres=["Rock", None]), song("s2", genres=["Rock", "rock"])],
        artists=[dict(artist_id="a1", primary_genre="ROCK")],
        podcasts=[dict(podcast_id="p1", genres=["rock"])],
    )
    editing.unify_name_spellings(spark, path)
    assert stored(spark, path, "song_genres", "genre") == {("Rock",): 3, (None,): 1}
    assert rows(quality.name_registries(spark, path)) == to_multiset(
        [("song_genre", "Rock", 1, 4), ("podcast_genre", "rock", 1, 1)]
    )
