"""Compare recommendations with a brute-force reference and check shuffle volume."""

import random
from collections import defaultdict

from tests.support import event, create_df, collect_shuffle_stats, collect_tuples
from watchtide.models import recommender
from watchtide.sources.scratch import materialize


def test_top_k_matches_brute_force_without_shuffling_a_row_per_neighbour(
    spark, monkeypatch
):
    rng = random.Random(3)
    videos = [f"c{n}" for n in range(600)]
    videos_by_user = {
        f"u{user}": rng.sample(videos, rng.randrange(10, 90)) for user in range(120)
    }
    rows = [
        event(step, user, video)
        for user, watched in videos_by_user.items()
        for step, video in enumerate(watched)
    ]
    history = recommender.first_visits(create_df(spark, rows))
    shuffle_stats = []
    model = recommender.Recommender.fit(history, reach=1)

    def materialize_with_stats(df):
        shuffle_stats.extend(collect_shuffle_stats(df))
        return materialize(df)

    monkeypatch.setattr(recommender, "materialize", materialize_with_stats)
    recommendations = model.recommend(history)
    neighbours = defaultdict(list)
    expected = []
    for video, neighbour, affinity in collect_tuples(model.neighbours):
        neighbours[video].append((affinity, neighbour))
    for user, watched in videos_by_user.items():
        scores = {
            candidate: score
            for score, candidate in sorted(
                pair for video in watched for pair in neighbours[video]
            )
        }
        top_k = sorted(
            (-score, video) for video, score in scores.items() if video not in watched
        )[:10]
        expected += [
            (user, position, video, -score)
            for position, (score, video) in enumerate(top_k, 1)
        ]
    assert sorted(collect_tuples(recommendations)) == sorted(expected)
    assert max(
        count for _, count in shuffle_stats + collect_shuffle_stats(recommendations)
    ) <= 3 * len(rows)
