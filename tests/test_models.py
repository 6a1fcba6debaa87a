"""Evaluate models on a holdout week and on small synthetic datasets with known ground truth."""

import random
from datetime import datetime, time, timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.odd_data import write_dataset
from tests.support import (
    NOON,
    assert_same_rows,
    at,
    connect_duckdb,
    event,
    create_df,
    collect_tuples,
)
from watchtide.functions.times import DAY
from watchtide.models.automation import AutomationModel, account_signals
from watchtide.models.embeddings import content_embeddings
from watchtide.models.forecast import TrafficModel, action_hour_grid
from watchtide.models.periods import WEEK
from watchtide.models.recommender import Recommender, first_visits
from watchtide.models.returning import ReturnModel
from watchtide.models.segments import SHARES, SegmentModel, interaction_shares
from watchtide.models.sequences import video_cooccurrences
from watchtide.models.view_outcomes import LIKED, SECONDS_WATCHED, ViewOutcomeModel
from watchtide.plans import predictions
from watchtide.plans.timeline import AS_OF, HELD_OUT_DAYS, trailing_window_start
from watchtide.schema import ACTIONS
from watchtide.sources.dataset import user_events

HELD_OUT_FROM = trailing_window_start(HELD_OUT_DAYS)
TODAY = AS_OF.date()
HOLDOUT_FILTER = f"event_date BETWEEN DATE '{HELD_OUT_FROM}' AND DATE '{TODAY}'"
TRAINING_FILTER = f"event_date < DATE '{HELD_OUT_FROM}'"
NON_EMPTY_IDS_FILTER = "user_id <> '' AND content_id <> ''"


def table(df) -> pd.DataFrame:
    return pd.DataFrame(collect_tuples(df), columns=df.columns)


def assert_outcomes(results: pd.DataFrame, sql: str, data_dir: str) -> None:
    """Assert that all columns except the last (the prediction) match the SQL result."""
    assert_same_rows(
        [row[1:-1] for row in results.itertuples(name=None)],
        connect_duckdb(data_dir).sql(sql).fetchall(),
    )


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_return_model_meets_auc_and_calibration_thresholds(spark, medium_dir):
    results = table(predictions.predict_user_return(spark, medium_dir))
    sql = f"""SELECT user_id, bool_or({HOLDOUT_FILTER}) FROM user_events
        WHERE user_id <> '' GROUP BY 1 HAVING bool_or({TRAINING_FILTER})"""
    assert_outcomes(results, sql, medium_dir)
    assert roc_auc(results.returned, results.probability) >= 0.78
    assert results.probability.mean() == pytest.approx(results.returned.mean(), abs=0.1)


def test_like_model_meets_auc_and_calibration_thresholds(spark, medium_dir):
    results = table(predictions.predict_view_like(spark, medium_dir))
    sql = f"""SELECT user_id, content_id, bool_or(action = 'like') FROM user_events
        WHERE {NON_EMPTY_IDS_FILTER} AND {HOLDOUT_FILTER} GROUP BY ALL HAVING bool_or(action = 'view')"""
    assert_outcomes(results, sql, medium_dir)
    assert roc_auc(results.liked, results.probability) >= 0.68
    assert results.probability.mean() == pytest.approx(results.liked.mean(), abs=0.1)


def test_view_duration_model_beats_mean_baseline(spark, medium_dir):
    results = table(predictions.predict_view_duration(spark, medium_dir))
    sql = f"""SELECT user_id, content_id, avg(duration_seconds) FROM user_events
        WHERE {NON_EMPTY_IDS_FILTER} AND {HOLDOUT_FILTER} AND action = 'view' AND duration_seconds BETWEEN 5 AND 300 GROUP BY ALL"""
    assert_outcomes(results, sql, medium_dir)
    actual = results.actual_secs
    assert results.predicted_secs.between(5, 300).all()
    assert (results.predicted_secs - actual).abs().mean() <= 0.75 * (
        actual - actual.mean()
    ).abs().mean()


def test_forecast_beats_seasonal_naive_baseline(spark, medium_dir):
    rows = predictions.forecast_hourly_events(spark, medium_dir).collect()
    sql = "SELECT action, date_trunc('hour', timestamp), count(*) FROM user_events GROUP BY ALL"
    counts = {
        (action, hour): n
        for action, hour, n in connect_duckdb(medium_dir).sql(sql).fetchall()
    }
    assert len({(row.action, row.hour) for row in rows}) == len(rows) == 672
    assert all(
        row.actual_events == counts.get((row.action, row.hour), 0) for row in rows
    )
    error = sum(abs(row.predicted_events - row.actual_events) for row in rows)
    naive_error = sum(
        abs(counts.get((row.action, row.hour - WEEK), 0) - row.actual_events)
        for row in rows
    )
    assert error <= 0.9 * naive_error


def test_forecast_extrapolates_synthetic_seasonality_and_trend(spark):
    def get_expected_count(action: str, hour: datetime) -> float:
        seasonality = (
            (3 if hour.hour >= 18 else 1)
            * (2 if hour.weekday() == 5 else 1)
            * (4 if action == "view" else 1)
        )
        return 10 * seasonality * 1.2 ** ((hour - NOON) / WEEK)

    training_grid = [
        (action, NOON - timedelta(hours=lag))
        for action in ACTIONS
        for lag in range(1, 3 * 168)
    ]
    rows = [
        (action, hour, round(get_expected_count(action, hour)))
        for action, hour in training_grid
    ] + [("view", at("1970-01-01"), 900)]
    counts = create_df(
        spark, rows, {"action": "string", "timestamp": "timestamp_ntz", "n": "int"}
    )
    model = TrafficModel.fit(counts.selectExpr("*", "explode(sequence(1, n))"), NOON)
    for action, hour, predicted in collect_tuples(
        model.predict(action_hour_grid(spark, NOON, NOON + WEEK))
    ):
        assert predicted == pytest.approx(get_expected_count(action, hour), rel=0.03)


def test_forecast_is_robust_to_single_hour_spike(spark, medium_dir):
    events = user_events(spark, medium_dir)
    start = datetime.combine(HELD_OUT_FROM, time())
    single_event_df = create_df(
        spark, [event(start - timedelta(minutes=5), action="share")]
    )
    spike_df = single_event_df.selectExpr(
        "*", "explode(sequence(1, 1000000)) AS number"
    ).drop("number")
    baseline_total, total_with_spike = (
        table(
            TrafficModel.fit(df, start).predict(
                action_hour_grid(spark, start, start + WEEK)
            )
        ).prediction.sum()
        for df in (events, events.union(spike_df))
    )
    assert total_with_spike == pytest.approx(baseline_total, rel=0.02)


def test_oldest_training_data_affects_forecast(spark):
    recent, oldest = (
        [event(-day * DAY - n * 600) for day in days for n in range(144)]
        for days in (range(7), [50])
    )
    recent_only_forecast, full_history_forecast = (
        table(
            TrafficModel.fit(create_df(spark, rows), NOON).predict(
                action_hour_grid(spark, NOON, NOON + WEEK)
            )
        ).prediction
        for rows in (recent, recent + oldest * 3)
    )
    assert full_history_forecast.sum() < 0.95 * recent_only_forecast.sum()


def test_video_cooccurrences_span_time_buckets_and_midnight(spark):
    rng = random.Random(2)
    offsets = sorted(
        11 * 3600 + rng.randrange(rng.choice([900, 9000])) for _ in range(80)
    )
    visits = create_df(
        spark, [event(second, video=f"v{n:02}") for n, second in enumerate(offsets)]
    )
    expected = [
        (f"v{a:02}", f"v{b:02}", 1)
        for a in range(80)
        for b in range(80)
        if 0 < abs(a - b) <= 3
    ]
    assert sorted(collect_tuples(video_cooccurrences(visits, 3))) == expected


def test_bot_scores_highest_among_low_activity_accounts(spark):
    rng = random.Random(3)
    human_events = [
        event(rng.randrange(3000), f"u{user}", f"v{rng.randrange(50)}")
        for user in range(40)
        for _ in range(6)
    ]
    signals = account_signals(
        create_df(
            spark, human_events + [event(second, "machine") for second in range(15)]
        )
    )
    first, second = (
        AutomationModel.fit(signals)
        .predict(signals)
        .orderBy("score", ascending=False)
        .take(2)
    )
    assert first.user_id == "machine"
    assert first.score > 3 * second.score


def test_user_and_video_effects_generalize_to_unseen_pairs(spark):
    def get_expected_duration(user: int, video: int) -> int:
        return (1 + user % 2) * (20 + 30 * (video % 3))

    training_pairs = [
        (user, video) for user in range(40) for video in range(40) if user != video
    ]
    rows = [
        event(
            0,
            f"u{user}",
            f"v{video}",
            duration_seconds=get_expected_duration(user, video),
        )
        for user, video in training_pairs
    ]
    rows += [
        event(0, "u0", "v0", duration_seconds=invalid_duration)
        for invalid_duration in (None, -1, 2**31 - 1)
    ]
    model = ViewOutcomeModel.fit(create_df(spark, rows), SECONDS_WATCHED)
    unseen_pairs = create_df(
        spark, [event(0, f"u{n}", f"v{n}") for n in (*range(6), 99)]
    ).select("user_id", "content_id")
    expected = {f"u{n}": get_expected_duration(n, n) for n in range(6)} | {
        "u99": model.average
    }
    assert dict(
        collect_tuples(model.predict(unseen_pairs).drop("content_id"))
    ) == pytest.approx(expected, rel=0.1)


def test_return_model_separates_active_from_churned_users(spark):
    rows = [
        event(-day * DAY, f"regular{n}")
        for n in range(30)
        for day in range(1 + n % 2, 28, 2)
    ]
    rows += [
        event(-day * DAY, f"gone{n}")
        for n in range(30)
        for day in range(14 + n % 5, 28)
    ]
    events = create_df(
        spark,
        [
            *rows,
            event("1970-01-01", "gone0"),
            event("1970-01-01", "regular0"),
            event(-DAY, ""),
        ],
    )
    probabilities = dict(
        collect_tuples(ReturnModel.fit(events, TODAY).predict(events, TODAY))
    )
    assert len(probabilities) == 60
    assert all(
        (probability > 0.5) == user.startswith("regular")
        for user, probability in probabilities.items()
    )


def test_recommendations_are_unseen_and_beat_popularity_baseline(spark, medium_dir):
    def get_videos_by_user(date_filter: str) -> dict[str, set]:
        sql = f"SELECT user_id, list(content_id) FROM user_events WHERE {NON_EMPTY_IDS_FILTER} AND {date_filter} GROUP BY 1"
        return {
            user: set(videos)
            for user, videos in connect_duckdb(medium_dir).sql(sql).fetchall()
        }

    training_videos = get_videos_by_user(TRAINING_FILTER)
    holdout_videos = get_videos_by_user(HOLDOUT_FILTER)
    audience_sizes = pd.Series(
        [video for videos in training_videos.values() for video in videos]
    ).value_counts()
    popular = sorted(
        audience_sizes.index, key=lambda video: (-audience_sizes[video], video)
    )
    recommendations = (
        table(predictions.recommend_content(spark, medium_dir))
        .sort_values("position")
        .groupby("user_id")
    )
    assert recommendations.groups.keys() == training_videos.keys()
    hits = baseline_hits = 0
    for user, rows in recommendations:
        eligible = [video for video in popular if video not in training_videos[user]]
        assert rows.position.tolist() == list(range(1, 11))
        assert rows.score.is_monotonic_decreasing
        assert len(set(rows.content_id) & set(eligible)) == 10
        hits += not holdout_videos.get(user, set()).isdisjoint(rows.content_id)
        baseline_hits += not holdout_videos.get(user, set()).isdisjoint(eligible[:10])
    assert hits >= 1.1 * baseline_hits


def test_recommends_all_unseen_videos_when_few_remain(spark):
    rows = [event(n, user, f"v{n}") for user in ("most", "all") for n in range(2500)]
    rows += [event(day * DAY, "all", f"rare{day}") for day in (1, 2)]
    history = first_visits(create_df(spark, rows))
    recommendations = Recommender.fit(history).recommend(history)
    assert sorted(collect_tuples(recommendations.select("user_id", "content_id"))) == [
        ("most", "rare1"),
        ("most", "rare2"),
    ]


@pytest.mark.parametrize(
    ("plan", "outcome"),
    [
        (predictions.predict_user_return, "returned"),
        (predictions.predict_view_like, "liked"),
        (predictions.predict_view_duration, "actual_secs"),
        (predictions.forecast_hourly_events, "actual_events"),
        (predictions.recommend_content, "position"),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, data_root, tmp_path, plan, outcome
):
    original_dir = data_root / "sf0.001"
    rows = pq.read_table(original_dir / "user_events.parquet").to_pylist()
    holdout_rows = [row for row in rows if row["event_date"] >= HELD_OUT_FROM]
    max_duration_rows = [
        row | {"duration_seconds": 300}
        for row in holdout_rows
        if 5 <= (row["duration_seconds"] or 0) <= 300
    ]
    like_rows = [row | {"action": "like"} for row in holdout_rows]
    return_rows = [event(0, row["user_id"], row["content_id"], "share") for row in rows]
    modified_dir = write_dataset(
        tmp_path, user_events=rows + max_duration_rows + like_rows + return_rows
    )
    assert_same_rows(
        *(
            collect_tuples(plan(spark, data_dir).drop(outcome))
            for data_dir in (str(original_dir), modified_dir)
        )
    )


def test_segments_converge_with_low_within_cluster_variance(spark, medium_dir):
    results = table(predictions.user_segments(spark, medium_dir))
    share_exprs = ", ".join(
        f"avg(CAST(action = '{name.partition('_')[0]}' AS DOUBLE))" for name in SHARES
    )
    assert_outcomes(
        results,
        f"SELECT user_id, {share_exprs} FROM user_events WHERE user_id <> '' GROUP BY 1",
        medium_dir,
    )
    points = results[list(SHARES)].to_numpy()
    centroids = results.groupby("segment")[list(SHARES)].mean()
    assert centroids.index.tolist() == [0, 1, 2, 3]
    sq_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(results)), results.segment]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum() <= 0.5 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("points", [1, 3, 4, 5])
def test_segment_count_matches_distinct_points_up_to_limit(spark, points):
    rows = [event(user=f"passive{n}") for n in range(200)]
    rows += [
        event(user=f"u{n}", action=action)
        for n in range(1, points)
        for action in ["view"] + ["like"] * n
    ]
    shares = interaction_shares(create_df(spark, rows))
    segments = {
        row.segment for row in SegmentModel.fit(shares).predict(shares).collect()
    }
    assert segments == set(range(min(points, 4)))


def test_automated_accounts_are_flagged_with_few_false_positives(
    spark, medium_dir, tmp_path
):
    periodic_events = [event(7 * n, "ticking", f"v{n % 3}") for n in range(400)]
    burst_events = [
        event(day * DAY + n // 3, "bursting", f"v{n}")
        for day in range(4)
        for n in range(90)
    ]
    rows = pq.read_table(f"{medium_dir}/user_events.parquet").to_pylist()
    data_dir = write_dataset(
        tmp_path,
        user_events=rows + periodic_events + burst_events + [event(0, "twice")] * 2,
    )
    scores = table(predictions.automated_account_scores(spark, data_dir))
    flagged = set(scores.user_id[scores.automated])
    assert np.isfinite(scores.score).all()
    assert flagged >= {"ticking", "bursting"}
    assert "twice" not in flagged
    assert len(flagged) <= 0.02 * len(scores)


def test_embeddings_cluster_videos_by_genre(spark):
    rng = random.Random(6)
    rows = [event(0, "loner", "alone")] + [
        event(
            step,
            f"u{user}",
            f"{user % 5 if rng.random() < 0.9 else rng.randrange(5)}-{rng.randrange(20)}",
        )
        for user in range(600)
        for step in range(8)
    ]
    embeddings = table(content_embeddings(create_df(spark, rows))).set_index(
        "content_id"
    )
    vectors = np.array(embeddings.embedding.drop("alone").tolist())
    genres = embeddings.index.drop("alone").str[0].to_numpy()
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1, abs=1e-5)
    assert embeddings.contexts["alone"] == 0
    isolated_embeddings = table(content_embeddings(create_df(spark, rows[:1])))
    assert list(embeddings.embedding["alone"]) == list(isolated_embeddings.embedding[0])
    nearest = (vectors @ vectors.T - 2 * np.eye(len(vectors))).argmax(axis=1)
    assert (genres[nearest] == genres).mean() >= 0.95


def test_videos_without_cooccurrences_have_dissimilar_embeddings(spark):
    rows = [event(0, f"loner{n}", f"video{n}") for n in range(30)]
    vectors = np.array(
        table(content_embeddings(create_df(spark, rows))).embedding.tolist()
    )
    assert np.linalg.norm(vectors, axis=1) == pytest.approx([1] * 30, abs=1e-5)
    assert np.triu(vectors @ vectors.T, 1).max() < 0.7


def test_embeddings_predict_next_video_in_holdout_week(spark, medium_dir):
    embeddings = content_embeddings(
        user_events(spark, medium_dir).where(TRAINING_FILTER)
    ).where("contexts > 0")
    vectors = {row.content_id: np.array(row.embedding) for row in embeddings.collect()}
    sql = f"""SELECT lag(content_id) OVER (PARTITION BY user_id, session_id ORDER BY timestamp, content_id), content_id
        FROM user_events WHERE {NON_EMPTY_IDS_FILTER} AND {HOLDOUT_FILTER} AND action = 'view' ORDER BY ALL"""
    transitions = [
        (a, b)
        for a, b in connect_duckdb(medium_dir).sql(sql).fetchall()
        if a != b and a in vectors and b in vectors
    ]
    negative_samples = random.Random(1).sample(
        [b for _, b in transitions], len(transitions)
    )
    trials = zip(transitions, negative_samples, strict=True)
    ranked_correctly = [
        vectors[a] @ vectors[b] > vectors[a] @ vectors[c]
        for (a, b), c in trials
        if c not in (a, b)
    ]
    assert np.mean(ranked_correctly) >= 0.7


def test_save_load_round_trip_preserves_predictions(spark, odd_dir, tmp_path):
    events = user_events(spark, odd_dir)
    start = datetime.combine(HELD_OUT_FROM, time())
    shares = interaction_shares(events)
    signals = account_signals(events)
    history = first_visits(events)
    cases = [
        (
            ReturnModel.fit(events, HELD_OUT_FROM),
            lambda model: model.predict(events, TODAY),
        ),
        (
            ViewOutcomeModel.fit(events, LIKED),
            lambda model: model.predict(events.select("user_id", "content_id")),
        ),
        (
            TrafficModel.fit(events, start),
            lambda model: model.predict(action_hour_grid(spark, start, start + WEEK)),
        ),
        (SegmentModel.fit(shares), lambda model: model.predict(shares)),
        (AutomationModel.fit(signals), lambda model: model.predict(signals)),
        (Recommender.fit(history), lambda model: model.recommend(history)),
    ]
    for model, score in cases:
        location = str(tmp_path / type(model).__name__)
        model.save(location)
        loaded = (
            model.load(location, LIKED)
            if isinstance(model, ViewOutcomeModel)
            else model.load(location)
        )
        assert_same_rows(collect_tuples(score(loaded)), collect_tuples(score(model)))
