"""Compare overlap, graph and ordering operators with brute-force references."""

import random
from itertools import accumulate, combinations, pairwise

import numpy as np
import pytest

from tests.odd_data import TEXTS, write_dataset
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    event,
    create_df,
    collect_tuples,
)
from watchtide.operators import overlap, related
from watchtide.operators.graph import connected_components, pagerank
from watchtide.operators.ordered import (
    with_preceding_max,
    with_overall_rank,
    with_previous_row,
)
from watchtide.operators.overlap import similar_pairs
from watchtide.plans import videos_sql
from watchtide.sources.dataset import user_events


def make_session_views(sessions: list) -> list[dict]:
    return [
        event(0, f"u{n}", video)
        for n, videos in enumerate(sessions)
        for video in videos
    ]


@pytest.mark.parametrize("large_sessions", [1, 9])
def test_large_sessions_match_reference_sql_without_pairwise_expansion(
    spark, tmp_path, large_sessions
):
    rng = random.Random(large_sessions)
    videos = [f"v{n}" for n in range(150)] + TEXTS
    small = [rng.sample(videos[:60], rng.randint(1, 4)) for _ in range(500)]
    large = [rng.sample(videos, rng.randint(9, 50)) for _ in range(large_sessions)]
    data_dir = write_dataset(tmp_path, user_events=make_session_views(small + large))
    events = user_events(spark, data_dir)
    assert_matches_sql(
        related.co_viewed_content(events, largest_paired=8),
        videos_sql.CO_VIEWED_CONTENT,
        data_dir,
    )
    assert_matches_sql(
        related.content_clusters(events, largest_paired=8),
        videos_sql.CONTENT_CLUSTERS,
        data_dir,
    )


def test_large_crawler_session_contributes_only_to_frequent_itemsets(spark):
    videos = [f"v{n:04}" for n in range(3000)]
    events = create_df(
        spark, make_session_views([videos, videos[:3], *([video] for video in videos)])
    )
    actual = related.frequent_content_sets(events, min_support=0).select(
        "content_ids", "sessions"
    )
    assert sorted(collect_tuples(actual)) == sorted(
        (list(ids), 2) for size in (2, 3) for ids in combinations(videos[:3], size)
    )


def test_large_catalog_crawlers_count_as_viewers_but_generate_no_candidate_pairs(spark):
    videos = [f"v{n:05}" for n in range(20_000)]
    sessions = [videos] * 3 + [videos[:2]] * 4 + [[video] for video in videos[2:]] * 4
    assert collect_tuples(
        related.similar_audiences(create_df(spark, make_session_views(sessions)))
    ) == [("v00000", "v00001", 7, 1.0)]


def test_collapsing_videos_with_identical_crawler_sessions_preserves_results(
    spark, tmp_path
):
    rng = random.Random(8)
    videos = [f"v{n}" for n in range(300)] + TEXTS
    rng.shuffle(videos)
    crawler_sessions = [
        videos[start:end]
        for start, end in (
            (0, 120),
            (0, 150),
            (60, 150),
            (140, 230),
            (170, None),
            (200, None),
        )
    ]
    single_view_sessions = [
        [video]
        for video in videos
        for _ in range(rng.choice([0, 1, 8, 9, 10, 17, 18, 19, 30]))
    ]
    co_view_sessions = [rng.sample(videos[:70], 3) for _ in range(60)]
    data_dir = write_dataset(
        tmp_path,
        user_events=make_session_views(
            crawler_sessions + single_view_sessions + co_view_sessions
        ),
    )
    events = user_events(spark, data_dir)
    assert_matches_sql(
        related.co_viewed_content(events, largest_paired=8),
        videos_sql.CO_VIEWED_CONTENT,
        data_dir,
    )
    assert_matches_sql(
        related.content_clusters(events, largest_paired=8),
        videos_sql.CONTENT_CLUSTERS,
        data_dir,
    )


def test_two_full_catalog_crawls_link_all_videos_with_few_items_scanned(
    spark, monkeypatch
):
    original_scan_tiles = overlap._scan_tiles
    scanned_item_counts = []

    def record_scan(memberships, *args):
        scanned_item_counts.append(memberships.select("item").distinct().count())
        return original_scan_tiles(memberships, *args)

    monkeypatch.setattr(overlap, "_scan_tiles", record_scan)
    videos = [f"v{n:04}" for n in range(3000)]
    events = create_df(spark, make_session_views([videos, videos]))
    related_to_last = (
        related.co_viewed_content(events)
        .filter("content_id = 'v2999'")
        .orderBy("position")
    )
    assert [row.related_id for row in related_to_last.collect()] == videos[:5]
    assert set(collect_tuples(related.content_clusters(events).drop("content_id"))) == {
        ("v0000", 3000)
    }
    assert scanned_item_counts == [6, 1]


@pytest.mark.parametrize("threshold", [0.1, 0.3, 0.75, 1.0])
def test_prefix_filtering_finds_all_similar_pairs(spark, threshold):
    rng = random.Random(5)
    base_sets = [rng.sample(range(80), rng.randint(1, 30)) for _ in range(15)]
    groups_by_item = {
        f"i{n:03}": {-1, *(g for g in rng.choice(base_sets) if rng.random() < 0.8)}
        for n in range(120)
    }
    rows = [
        (group, item) for item, groups in groups_by_item.items() for group in groups
    ]
    overlaps = (
        (
            a,
            b,
            groups_by_item[a] & groups_by_item[b],
            groups_by_item[a] | groups_by_item[b],
        )
        for a, b in combinations(groups_by_item, 2)
    )
    expected = [
        (a, b, len(intersection), len(intersection) / len(union))
        for a, b, intersection, union in overlaps
    ]
    actual = similar_pairs(
        create_df(spark, rows, {"group": "bigint", "item": "string"}),
        threshold,
        widest_probed=20,
    )
    assert_same_rows(
        collect_tuples(actual), [pair for pair in expected if pair[3] >= threshold]
    )


def test_connected_components_handles_long_chains(spark):
    nodes = list(range(400))
    random.Random(1).shuffle(nodes)
    chains = [nodes[:250], sorted(nodes[250:399]), nodes[399:]]
    edges = [sorted(edge) for chain in chains for edge in pairwise(chain)]
    actual = connected_components(
        create_df(spark, [(node,) for node in nodes], {"node": "int"}),
        create_df(spark, edges, {"a": "int", "b": "int"}),
    )
    assert dict(collect_tuples(actual)) == {
        node: min(chain) for chain in chains for node in chain
    }


@pytest.mark.parametrize("iterations", [0, 1, 7])
def test_pagerank_matches_power_iteration(spark, monkeypatch, iterations):
    monkeypatch.setattr("watchtide.operators.graph.EDGES_PER_PART", 1)
    weights = np.array(
        [[0, 3, 1, 0, 0], [0, 0, 2, 1, 0], [5, 0, 0, 0, 0], [0] * 5, [0] * 5]
    )
    transition_weights = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    scores = np.full(5, 0.2)
    for _ in range(iterations):
        scores = 0.15 / 5 + 0.85 * scores @ (
            transition_weights / transition_weights.sum(axis=1, keepdims=True)
        )
    edges = [
        (a, b, int(weight)) for (a, b), weight in np.ndenumerate(weights) if weight
    ]
    actual = pagerank(
        create_df(spark, [(node,) for node in range(5)], {"node": "int"}),
        create_df(spark, edges, {"source": "int", "target": "int", "weight": "bigint"}),
        iterations,
    )
    expected_columns = (
        range(5),
        scores.tolist(),
        weights.sum(axis=0).tolist(),
        weights.sum(axis=1).tolist(),
    )
    assert_same_rows(collect_tuples(actual), list(zip(*expected_columns, strict=True)))


def test_previous_row_is_found_across_time_buckets(spark):
    rng = random.Random(2)
    rows = sorted(
        {
            (rng.choice("ab"), rng.randrange(-9000, 9000, 100), rng.choice("xy"))
            for _ in range(150)
        }
    )
    actual = with_previous_row(
        create_df(spark, rows, {"key": "string", "second": "bigint", "tie": "string"}),
        ["key"],
        ["tie"],
    )
    expected = [
        (*row, previous[1:] if previous[0] == row[0] else None)
        for previous, row in pairwise([("",), *rows])
    ]
    assert sorted(collect_tuples(actual)) == expected


def test_running_max_propagates_across_blocks(spark):
    rng = random.Random(4)
    rows = [
        ("k", position, position + rng.randrange(60))
        for position in sorted(rng.sample(range(-50, 400), 150))
    ]
    schema = {"key": "string", "position": "bigint", "value": "bigint"}
    actual = with_preceding_max(
        create_df(spark, rows, schema), ["key"], "position", "value", block=8
    )
    expected = [None, *accumulate((row[2] for row in rows[:-1]), max)]
    assert [
        row.greatest_before for row in actual.orderBy("position").collect()
    ] == expected


def test_overall_ranks_are_consecutive_and_ordered_by_descending_count(spark):
    df = create_df(
        spark,
        [(f"k{n}", n % 7) for n in range(500)],
        {"key": "string", "uses": "bigint"},
    )
    ranked = with_overall_rank(df, "uses", "key", bands=4).orderBy("rank").collect()
    assert [row.rank for row in ranked] == list(range(1, 501))
    assert all(a.uses >= b.uses for a, b in pairwise(ranked))
