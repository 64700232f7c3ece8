"""Test that the models outperform their baselines on held-out data, without data leakage."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from tests.examples import EDGE_CASE_TABLES
from tests.support import (
    at,
    to_multiset,
    collect_as_dict,
    play,
    read_export,
    rows,
    override_slice_threshold,
    song,
    sql,
)
from tunetally import Dataset
from tunetally.operators import recommendations
from tunetally.plans import models
from tunetally.plans.common_sql import LOGGED_PLAYS
from tunetally.sources.scratch import materialize

MAY = datetime(2024, 5, 5)


@pytest.fixture
def generated(spark, data_dir, tmp_path):
    return Dataset.create(spark, tmp_path / "dataset", data_dir / "sf0.01")


def read_recorded_metrics(dataset):
    """Return the model and baseline scores that the job wrote to `model_scores`."""
    (metrics,) = Dataset.open(dataset.spark, dataset.root)["model_scores"].collect()
    return metrics.model, metrics.baseline


def test_forecast_beats_last_month_baseline(spark, generated):
    result = (
        models.forecast_song_plays(spark, generated.root)
        .toPandas()
        .set_index("song_id")
    )
    ground_truth = (
        sql(
            generated.export,
            f"""SELECT song_id, royalty_rate::DOUBLE AS rate,
                   greatest(sum(plays) FILTER (month = '2024-04-01'), 0) AS april,
                   greatest(sum(plays) FILTER (month = '2024-05-01'), 0) AS may
            FROM {LOGGED_PLAYS} JOIN songs USING (song_id)
            GROUP BY ALL HAVING bool_or(month = '2024-04-01')""",
        )
        .df()
        .set_index("song_id")
    )
    assert result.actual.to_dict() == ground_truth.may.to_dict()
    assert (
        result.forecast_royalty - result.forecast * ground_truth.rate
    ).abs().max() < 1e-9
    model_msle, baseline_msle = (
        ((np.log1p(predicted) - np.log1p(ground_truth.may)) ** 2).mean()
        for predicted in (result.forecast, ground_truth.april)
    )
    assert model_msle <= 0.9 * baseline_msle
    assert read_recorded_metrics(generated) == pytest.approx(
        (model_msle, baseline_msle)
    )


def test_forecast_trains_on_earliest_months(spark, export):
    def forecast_new_song(later_plays):
        log = [(f"old{n}", 100 + n, "Jan 2020") for n in range(9)] + [
            ("new", 100, "Apr 2024")
        ]
        later_months = pd.date_range("2020-02", "2024-04", freq="MS").strftime("%b %Y")
        log += [
            (f"old{n}", later_plays, month) for n in range(9) for month in later_months
        ]
        source = export(play_log=log, songs=[song(row[0]) for row in log[:10]])
        return collect_as_dict(
            models.forecast_song_plays(spark, source), "song_id", "forecast"
        )["new"]

    assert forecast_new_song(later_plays=500) > 2 * forecast_new_song(later_plays=20)


def test_forecast_does_not_leak_future_data(spark, data_dir, export):
    tables = read_export(data_dir / "sf0.001")
    months = ("  May 2024", "  Jun 2024")
    future_plays = [
        (row["song_id"], 10**6, month) for row in tables["songs"] for month in months
    ]
    modified_source = export(
        play_log=tables["play_log"] + future_plays,
        songs=[row | {"current_plays": 9} for row in tables["songs"]],
    )
    original_forecast, modified_forecast = (
        collect_as_dict(
            models.forecast_song_plays(spark, source), "song_id", "forecast"
        )
        for source in (str(data_dir / "sf0.001"), modified_source)
    )
    assert modified_forecast == pytest.approx(original_forecast)


def test_forecast_falls_back_to_last_month_without_training_data(spark, export):
    source = export(
        songs=[song("s1"), song("s2")],
        play_log=[("s1", 9, "May 2024"), ("s2", -4, "May 2024")],
    )
    forecast_df = models.forecast_song_plays(spark, source, back_test=False)
    assert collect_as_dict(forecast_df, "song_id", "forecast") == pytest.approx(
        {"s1": 9, "s2": 0}
    )


def test_forecast_is_constant_for_constant_plays(spark, export):
    log = [("s1", 50, f"{month} 2024") for month in ("Mar", "Apr")]
    forecast_df = models.forecast_song_plays(
        spark, export(songs=[song("s1")], play_log=log)
    )
    assert collect_as_dict(forecast_df, "song_id", "forecast") == pytest.approx(
        {"s1": 50}
    )


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos = labels.sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (~labels).sum()
    )


def test_lapse_risk_beats_play_count_baseline_without_label_leakage(
    spark, generated, export
):
    scored_df = models.predict_lapsed_subscribers(spark, generated.root)
    result = scored_df.toPandas().set_index("user_id")
    holdout = (
        sql(
            generated.export,
            """SELECT user_id, NOT is_active AS lapsed, count(DISTINCT play_id) AS plays
           FROM subscribers LEFT JOIN play_events USING (user_id)
           WHERE day(registered_on) % 5 = 0 GROUP BY ALL""",
        )
        .df()
        .set_index("user_id")
    )
    assert result.lapsed.to_dict() == holdout.lapsed.to_dict()
    assert result.risk.between(0, 1).all()
    model_auc, baseline_auc = (
        area_under_roc(score, holdout.lapsed) for score in (result.risk, -holdout.plays)
    )
    assert model_auc > baseline_auc + 0.05
    assert read_recorded_metrics(generated) == pytest.approx((model_auc, baseline_auc))

    tables = read_export(generated.export)
    for account in tables["subscribers"]:
        account["is_active"] ^= account["user_id"] in holdout.index
    flipped_labels_df = models.predict_lapsed_subscribers(spark, export(**tables))
    assert collect_as_dict(flipped_labels_df, "user_id", "risk") == pytest.approx(
        result.risk.to_dict()
    )


def test_lapse_risk_handles_identical_features_and_empty_holdout(spark, export):
    training_accounts = [
        dict(user_id="u1", is_active=True),
        dict(user_id="u2", is_active=False),
    ]
    assert not rows(
        models.predict_lapsed_subscribers(spark, export(subscribers=training_accounts))
    )
    holdout_account = dict(user_id="u3", registered_on=date(2020, 1, 5))
    scored_df = models.predict_lapsed_subscribers(
        spark, export(subscribers=[*training_accounts, holdout_account])
    )
    assert collect_as_dict(scored_df, "user_id", "risk") == pytest.approx({"u3": 0.5})


def test_recommendations_beat_popularity_baseline(spark, generated):
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(dict)
    for user, song_id, is_train in sql(
        generated.export,
        """SELECT user_id, song_id, played_at < '2024-06-01'
           FROM play_events JOIN subscribers USING (user_id) JOIN songs ON song_id = media_id
           WHERE media_type = 'song' AND played_at < '2024-07-01'""",
    ).fetchall():
        (train if is_train else holdout)[user].add(song_id)
    for user, position, song_id in models.recommend_songs(
        spark, generated.root
    ).collect():
        recommended[user][song_id] = position

    listener_counts = Counter(song_id for songs in train.values() for song_id in songs)
    by_popularity = sorted(
        listener_counts, key=lambda song_id: (-listener_counts[song_id], song_id)
    )
    assert recommended.keys() == train.keys()
    model_hits = baseline_hits = 0
    for user, songs in recommended.items():
        assert sorted(songs.values()) == list(range(1, 11))
        assert all(
            song_id in listener_counts and song_id not in train[user]
            for song_id in songs
        )
        model_hits += len(holdout[user] & songs.keys())
        baseline_hits += len(
            holdout[user].intersection(
                [s for s in by_popularity if s not in train[user]][:10]
            )
        )
    assert model_hits > baseline_hits
    assert read_recorded_metrics(generated) == (model_hits, baseline_hits)


@pytest.mark.parametrize("step", [1, -1])
def test_recommendations_use_all_song_and_user_genres_regardless_of_order(
    spark, export, step
):
    genres = dict(
        heard1=[None, "Jazz"],
        heard2=["jazz", "folk"],
        jazz=["pop", "JAZZ", "jazz"],
        hit=["pop"],
        folk=["rock", "folk"],
    )
    listens = [
        ("u", "heard1"),
        ("u", "heard2"),
        ("a", "jazz"),
        ("b", "folk"),
        ("c", "hit"),
    ]
    source = export(
        subscribers=[(user,) for user in "uabc"],
        songs=[
            song(song_id, genres=genre_list[::step])
            for song_id, genre_list in genres.items()
        ],
        play_events=[
            play(n, song_id, user, MAY) for n, (user, song_id) in enumerate(listens)
        ],
    )
    recommended_df = models.recommend_songs(spark, source).where("user_id = 'u'")
    assert collect_as_dict(recommended_df, "position", "song_id") == {
        1: "jazz",
        2: "folk",
        3: "hit",
    }


def test_heavy_user_is_recommended_remaining_unplayed_songs(spark, export):
    song_ids = [f"s{i:04d}" for i in range(1500)]
    listens = [("glutton", song_id) for song_id in song_ids[:-3]] + [
        ("all", song_id) for song_id in song_ids
    ]
    source = export(
        subscribers=[("glutton",), ("all",), ("new",)],
        songs=[
            song(song_id, genres=["ALL"] if song_id < "s0700" else None)
            for song_id in [*song_ids, "fresh"]
        ],
        play_events=[
            play(n, song_id, user, MAY) for n, (user, song_id) in enumerate(listens)
        ]
        + [play(-1, "fresh", "new")],
    )
    with override_slice_threshold(spark, 100):
        assert rows(models.recommend_songs(spark, source)) == to_multiset(
            ("glutton", position, song_id)
            for position, song_id in enumerate(song_ids[-3:], 1)
        )


def test_pruned_candidates_contain_exact_top_songs_for_both_metrics(spark):
    rng = random.Random(0)
    song_ids = [f"s{i}" for i in range(300)]
    genres = {song_id: rng.sample("abcdefgh", rng.randrange(3)) for song_id in song_ids}
    zipf_weights = [1 / rank for rank in range(1, 301)]
    plays_per_user = {f"u{i}": 15 for i in range(200)} | {"keen": 250, "avid": 900}
    train_flags = {
        (user, song_id): rng.random() < 0.93
        for user, num_plays in plays_per_user.items()
        for song_id in rng.choices(song_ids, zipf_weights, k=num_plays)
    }
    listens = [(*pair, is_train) for pair, is_train in train_flags.items()]
    song_genres = [
        (song_id, genre) for song_id in song_ids for genre in genres[song_id]
    ]
    candidates_df = materialize(
        recommendations.generate_candidates(
            spark.createDataFrame(
                listens, "user_id string, song_id string, earlier boolean"
            ),
            spark.createDataFrame(song_genres, "song_id string, genre string"),
            10,
        )
    )

    listener_counts = Counter(song_id for _, song_id, is_train in listens if is_train)
    genre_counts = Counter(
        genre for song_id in listener_counts.elements() for genre in genres[song_id]
    )
    expected = defaultdict(list)
    for user in plays_per_user:
        user_genre_counts = Counter(
            genre for s in song_ids if train_flags.get((user, s)) for genre in genres[s]
        )
        weights = {
            g: 1
            + user_genre_counts[g] / (10 * (genre_counts[g] / listener_counts.total()))
            for g in genre_counts
        }
        popularity = {
            s: n for s, n in listener_counts.items() if not train_flags.get((user, s))
        }
        scores = {
            s: n * max([1, *map(weights.get, genres[s])]) for s, n in popularity.items()
        }
        for metric, values in [("score", scores), ("listeners", popularity)]:
            top_songs = enumerate(sorted(values, key=lambda s: (-values[s], s))[:10], 1)
            expected[metric] += [
                (user, position, s, (user, s) in train_flags)
                for position, s in top_songs
            ]
    for metric, top_songs in expected.items():
        assert rows(
            recommendations.select_top_songs(candidates_df, metric, 10)
        ) == to_multiset(top_songs)
    assert candidates_df.count() < 45 * len(plays_per_user)


def test_fraud_flags_bot_and_anonymous_short_plays_but_not_fan(spark, export):
    bot_plays = [("s1", "bot", at(-5 * n), 31 + n % 2) for n in range(300)]
    fan_plays = [("s1", "fan", at(400 * n - 13_000), 200) for n in range(100)]
    anonymous_plays = [("s2", None, at(-n), 30) for n in range(60)] + [
        ("s3", None, at(-n), n) for n in range(200)
    ]
    events = [
        play(n, *row[:3], played_s=row[3])
        for n, row in enumerate(bot_plays + fan_plays + anonymous_plays)
    ]
    source = export(
        subscribers=[("bot",), ("fan",), ("echo",)],
        songs=[song(song_id, duration="0:3:20") for song_id in ("s1", "s2", "s3")],
        play_events=events + [play(-1, "s3", "echo", played_s=31)] * 500,
    )
    assert rows(models.detect_play_fraud(spark, source)) == to_multiset(
        [
            ("account", "bot", 300, 300, 1.0, "30.00", "fixated,relentless,clipped"),
            ("song", "s1", 400, 300, 0.75, "30.00", "fixated,relentless,clipped"),
            ("song", "s2", 60, 60, 1.0, "6.00", "clipped"),
        ]
    )


def test_fraud_flags_song_rotation_and_bot_farm_in_open_month_only(spark, export):
    rotation_plays = [(f"s{n % 100}", "rotor", at(n), 31) for n in range(4900)]
    bot_farm_plays = [("pushed", f"ghost{n % 200}", at(n), 31) for n in range(9800)]
    closed_month_plays = [("pushed", "ghost0", MAY, 31)] * 500
    organic_plays = [("hit", f"u{n}", at(n), 10 + n % 190) for n in range(2000)]
    all_plays = rotation_plays + bot_farm_plays + closed_month_plays + organic_plays
    source = export(
        subscribers=[("rotor",)],
        songs=[
            song(song_id, duration="0:3:20")
            for song_id in {row[0] for row in all_plays}
        ],
        play_events=[
            play(n, *row[:3], played_s=row[3]) for n, row in enumerate(all_plays)
        ],
    )
    at_risk = collect_as_dict(
        models.detect_play_fraud(spark, source), "subject_id", "royalty_at_risk"
    )
    assert at_risk.keys() == {
        subject_id for row in rotation_plays + bot_farm_plays for subject_id in row[:2]
    }
    assert (at_risk["rotor"], at_risk["pushed"]) == ("490.00", "980.00")


def test_partner_screening_flags_short_play_songs_but_not_organic_traffic(
    spark, data_dir
):
    source = str(data_dir / "sf0.1")
    median_seconds = dict(
        sql(
            source,
            """SELECT media_id, median(played_s) FROM partner_plays JOIN songs ON song_id = media_id
               GROUP BY ALL HAVING count(*) >= 200""",
        ).fetchall()
    )
    # A bot rotating through songs may also play a fan's song. Only those few plays are at risk,
    # not the fan's, so ignore songs with a low suspect share.
    screened_df = models.screen_partner_plays(spark, source).where(
        "suspect_share > 0.1"
    )
    flagged_ids = {row.subject_id for row in screened_df.collect()}
    short_play_ids = {
        song_id for song_id, seconds in median_seconds.items() if seconds <= 45
    }
    assert (
        0 < len(short_play_ids) < len(median_seconds)
        and flagged_ids & median_seconds.keys() == short_play_ids
    )


def test_fraud_flags_only_looping_accounts_in_generated_feed(spark, data_dir):
    source = str(data_dir / "sf0.1")
    looping_accounts = sql(
        source,
        """SELECT user_id FROM play_events WHERE user_id IS NOT NULL
           GROUP BY user_id, media_id HAVING count(DISTINCT play_id) > 1000""",
    ).fetchall()
    flagged_df = models.detect_play_fraud(spark, source).where("subject = 'account'")
    assert looping_accounts and rows(flagged_df, "subject_id") == to_multiset(
        looping_accounts
    )


@pytest.mark.parametrize(
    "job, odd_rows",
    [
        (models.forecast_song_plays, 1),
        (models.predict_lapsed_subscribers, 2),
        (models.recommend_songs, 3),
        (models.detect_play_fraud, 0),
    ],
)
def test_models_handle_edge_case_and_empty_exports(spark, export, job, odd_rows):
    result = job(spark, export(**EDGE_CASE_TABLES)).toPandas()
    assert len(result) == odd_rows
    assert np.isfinite(result.select_dtypes("number")).all(axis=None)
    assert job(spark, export()).count() == 0
