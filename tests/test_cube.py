"""Test shuffle parallelism of the engagement cube."""

from tests.support import event, create_df, collect_shuffle_stats, collect_tuples
from watchtide.operators import skew
from watchtide.operators.cube import engagement_cube


def test_shuffle_partitions_scale_with_event_count(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 20)
    for num_events in (200, 600):
        cube_df = engagement_cube(
            create_df(
                spark,
                [event(n, f"u{n % 150}", f"c{n % 70}") for n in range(num_events)],
            )
        )
        assert (
            max(num_partitions for num_partitions, _ in collect_shuffle_stats(cube_df))
            >= 2 * num_events / 20
        )
        assert [row[-3:] for row in collect_tuples(cube_df)] == [
            (num_events, 150, 70)
        ] * 16
