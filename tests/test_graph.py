"""Compare the collaboration analyses with reference solutions on edge-case graph topologies."""

import random
from itertools import pairwise

import numpy as np
import pytest

from tests.support import collect_as_dict, read_export, write_export
from tunetally.plans import collaborations
from tunetally.sources import scratch

ARTIST_IDS = [f"a{number}" for number in random.Random(3).sample(range(1000), 140)]
PATH = ARTIST_IDS[:40]
STAR = ARTIST_IDS[40:80]
RING = ARTIST_IDS[80:87]
TANGLE = ARTIST_IDS[87:135]
# A long path, a star, a cycle, a two-node cycle and a random subgraph; three artists are isolated.
EDGES = [
    *pairwise(PATH),
    *((leaf, STAR[0]) for leaf in STAR[1:]),
    (STAR[0], PATH[20]),
    *pairwise([*RING, RING[0]]),
    (TANGLE[0], RING[0]),
    *(
        tuple(random.Random(seed).sample(TANGLE, 2))
        for seed in [*range(50), *range(10)]
    ),
    (ARTIST_IDS[135], ARTIST_IDS[136]),
    (ARTIST_IDS[136], ARTIST_IDS[135]),
]
INVALID_EDGES = [
    (ARTIST_IDS[137], ARTIST_IDS[137]),
    (ARTIST_IDS[138], "gone"),
    ("gone", ARTIST_IDS[139]),
    (ARTIST_IDS[139], None),
]


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    tables = dict(
        artists=[(artist_id,) for artist_id in ARTIST_IDS],
        song_credits=[(f"s{i}", *edge) for i, edge in enumerate(EDGES + INVALID_EDGES)],
    )
    return write_export(tmp_path_factory.mktemp("graph"), tables)


def bfs_distances(start):
    hops, queue = {start: 0}, [start]
    for artist in queue:
        for neighbor in {
            node for edge in EDGES if artist in edge for node in edge
        } - hops.keys():
            hops[neighbor] = hops[artist] + 1
            queue.append(neighbor)
    return hops


def exact_pagerank(export_dir):
    """Compute exact PageRank scores by solving the linear system."""
    tables = read_export(export_dir)
    index = {artist["artist_id"]: i for i, artist in enumerate(tables["artists"])}
    weights = np.zeros((len(index), len(index)))
    for credit in tables["song_credits"]:
        src = index.get(credit["artist_id"])
        dst = index.get(credit["guest_id"])
        if None not in (src, dst) and src != dst:
            weights[dst, src] += 1
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(index)) - 0.85 * weights / weights.sum(axis=0)
    return dict(zip(index, np.linalg.solve(coefficients, np.full(len(index), 0.15))))


def test_groups_match_connected_components(spark, source):
    groups_df = collaborations.collaboration_groups(spark, source)
    components = {node: bfs_distances(node) for node in ARTIST_IDS}
    assert collect_as_dict(groups_df, "artist_id", "group_id") == {
        node: min(components[node]) for node in ARTIST_IDS
    }
    assert collect_as_dict(groups_df, "artist_id", "group_size") == {
        node: len(components[node]) for node in ARTIST_IDS
    }


@pytest.mark.parametrize(
    "start", [PATH[0], ARTIST_IDS[137], "gone"], ids=["far end", "alone", "unknown"]
)
def test_distances_from_start_artist_match_bfs(spark, source, start):
    distances_df = collaborations.collaboration_distance(spark, source, start)
    expected = bfs_distances(start)
    assert collect_as_dict(distances_df, "artist_id", "hops") == {
        node: expected.get(node) for node in ARTIST_IDS
    }


@pytest.mark.parametrize("which", ["shapes", "generated", "no collaborations"])
def test_influence_matches_exact_pagerank(spark, source, data_dir, export, which):
    no_edges_dir = export(artists=[("a1",), ("a2",)])
    generated_dir = str(data_dir / "sf0.01")
    export_dir = {
        "shapes": source,
        "generated": generated_dir,
        "no collaborations": no_edges_dir,
    }[which]
    scores = collect_as_dict(
        collaborations.collaboration_influence(spark, export_dir), "artist_id", "score"
    )
    assert scores == pytest.approx(exact_pagerank(export_dir), rel=1e-6)


@pytest.mark.parametrize(
    "job",
    [collaborations.collaboration_influence, collaborations.collaboration_distance],
)
def test_iterations_do_not_use_broadcast_joins(spark, export, monkeypatch, capsys, job):
    original_materialize = scratch.materialize

    def explain_and_materialize(df):
        df.explain()
        return original_materialize(df)

    monkeypatch.setattr(scratch, "materialize", explain_and_materialize)
    job(spark, export(artists=[("a1",), ("a2",)], song_credits=[("s1", "a1", "a2")]))
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
