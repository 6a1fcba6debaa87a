"""Tests for task parallelism when computing video co-occurrences."""

from collections import Counter
from itertools import permutations

from tests.support import event, create_df, collect_shuffle_stats, collect_tuples
from watchtide.models.sequences import video_cooccurrences
from watchtide.operators import skew


def test_cooccurrence_task_count_scales_with_visits(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 30)
    for num_users in (10, 30):
        sequences = [
            [f"c{(user + step * step) % 23}" for step in range(20)]
            for user in range(num_users)
        ]
        rows = [
            event(70 * step, f"u{user}", sequences[user][step])
            for user in range(num_users)
            for step in range(20)
        ]
        pairs_df = video_cooccurrences(create_df(spark, rows), reach=3)
        assert (
            max(num_tasks for num_tasks, _ in collect_shuffle_stats(pairs_df))
            >= 3 * len(rows) / 30
        )
        expected_pairs = [
            (seq[a], seq[b])
            for seq in sequences
            for a, b in permutations(range(20), 2)
            if abs(a - b) <= 3
        ]
        assert sorted(collect_tuples(pairs_df)) == sorted(
            (a, b, count) for (a, b), count in Counter(expected_pairs).items() if a != b
        )
