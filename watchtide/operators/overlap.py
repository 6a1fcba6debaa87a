"""Exact set overlap between items that belong to groups, such as videos in sessions.

The input has one row per distinct ``group`` and ``item``. An item's ``size`` is its number of groups. The output
has pairs ``a`` < ``b`` with their ``shared`` group count and Jaccard ``similarity``. A group of n items yields
O(n^2) pairs, so large groups are mainly used to verify candidates generated from small groups. Their own pairs
are enumerated only when a pair could qualify through large groups alone.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtide.functions.measures import jaccard, sums
from watchtide.operators.ordered import cumulative_histogram, top_per_group
from watchtide.operators.skew import as_lookup
from watchtide.operators.tile_scan import (
    NEIGHBOR_SCHEMA,
    NeighborSelector,
    make_tile_scanner,
)
from watchtide.sources.scratch import materialize, materialize_with_metrics

# Groups up to this size are exploded into pairs directly; larger ones use the tiled scan, with the same result.
LARGEST_PAIRED_GROUP = 128
MEMBERSHIPS_PER_TILE = 400_000

# Fraction of a pair's required overlap reserved for its largest groups, which candidate generation then skips.
UNPROBED_SHARE = 0.7


def item_sizes(memberships: DataFrame, min_size: int = 1) -> DataFrame:
    """Return the items that belong to at least ``min_size`` groups, with their group count as ``size``."""
    return materialize(
        memberships.groupBy("item")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_size)
    )


def explode_item_pairs(baskets: DataFrame) -> DataFrame:
    """Explode ``items``, a sorted array of bounded length, into one row per pair ``a`` < ``b``."""
    return (
        baskets.selectExpr("*", "posexplode(items) AS (_index, a)")
        .selectExpr("*", "explode(slice(items, _index + 2, size(items))) AS b")
        .drop("_index", "items")
    )


def find_groups_containing_pairs(
    pairs: DataFrame, memberships: DataFrame, largest_paired: int = LARGEST_PAIRED_GROUP
) -> DataFrame:
    """Return each pair ``a``, ``b`` with every ``group`` containing it. Large groups are joined, not exploded."""
    pairs = pairs.select("a", "b")
    memberships = materialize(
        memberships.join(pairs.selectExpr("stack(2, a, b) AS item"), "item", "semi")
    )
    large_groups = materialize(
        memberships.groupBy("group").count().filter(F.col("count") > largest_paired)
    )
    small_group_pairs = explode_item_pairs(
        _build_baskets(memberships.join(large_groups, "group", "anti"))
    ).join(pairs, ["a", "b"], "semi")
    large_group_members = memberships.join(large_groups, "group", "semi")
    probes = pairs.join(large_group_members.selectExpr("item AS a", "group"), "a")
    return small_group_pairs.unionByName(
        probes.join(
            large_group_members.selectExpr("item AS b", "group"), ["b", "group"], "semi"
        )
    )


def overlapping_pairs(
    memberships: DataFrame,
    min_shared: int,
    chooser: NeighborSelector,
    largest_paired: int = LARGEST_PAIRED_GROUP,
) -> DataFrame:
    """Return pairs that share at least ``min_shared`` groups, with exact counts. The input is evaluated repeatedly.

    All qualifying pairs that co-occur in a small group are returned, and their large groups are counted by lookup.
    Pairs that co-occur only in large groups, which may be nearly all possible pairs, are pruned by ``chooser`` to
    those relevant to the caller.
    """
    sizes = item_sizes(memberships, min_shared)
    large_group_counts = (
        memberships.groupBy("group").count().filter(F.col("count") > largest_paired)
    )
    large_groups, large_group_metrics = materialize_with_metrics(
        large_group_counts.withColumn("number", F.monotonically_increasing_id()),
        groups=F.count("*"),
    )
    small_group_members = (
        memberships.join(large_groups, "group", "anti")
        if large_group_metrics["groups"]
        else memberships
    )
    pairs = (
        explode_item_pairs(_build_baskets(small_group_members))
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared"))
    )
    if large_group_metrics["groups"]:
        large_group_members = materialize(
            memberships.join(large_groups, "group").selectExpr(
                "number AS group", "item"
            )
        )
        pairs = _add_shared_groups(materialize(pairs), large_group_members)
        if large_group_metrics["groups"] >= min_shared:
            neighbors = _select_neighbors(
                large_group_members.join(sizes, "item"), min_shared, chooser
            ).filter("probe != partner")
            scanned_pairs = neighbors.selectExpr(
                "least(probe, partner) AS a", "greatest(probe, partner) AS b", "shared"
            )
            # If both paths find a pair, take the max: the small-group path already has its full count.
            pairs = (
                pairs.unionByName(scanned_pairs)
                .groupBy("a", "b")
                .agg(F.max("shared").alias("shared"))
            )
    return _with_similarity(
        _with_sizes(pairs.filter(F.col("shared") >= min_shared), sizes)
    )


def similar_pairs(
    memberships: DataFrame,
    min_similarity: float,
    min_size: int = 1,
    widest_probed: int = LARGEST_PAIRED_GROUP,
) -> DataFrame:
    """Return all pairs of items of at least ``min_size`` that reach ``min_similarity``, which must be positive.

    Uses prefix filtering (Bayardo et al., 2007; Wang et al., 2012). A pair that requires an overlap of t must
    share t - s groups outside each item's s largest (its suffix). Candidates are therefore generated from the
    smaller groups only, and those with enough prefix overlap are verified with an exact count. The suffix covers
    all of an item's very large groups, such as crawlers, unless there are t or more of them.
    """
    memberships = materialize(memberships)
    group_sizes = as_lookup(
        memberships.groupBy("group").agg(F.count("*").alias("breadth"))
    )
    sized_memberships = materialize(
        memberships.join(item_sizes(memberships, min_size), "item").join(
            group_sizes, "group"
        )
    )
    # `rest` counts the item's groups at least as large as this one; `wide` counts those larger than `widest_probed`.
    group_ranks = cumulative_histogram(
        sized_memberships, ["item"], "breadth"
    ).selectExpr(
        "item",
        "breadth",
        "total - at_or_below + count AS rest",
        f"sum(if(breadth > {widest_probed}, count, 0)) OVER (PARTITION BY item) AS wide",
    )

    def get_suffix_length(overlap: Column, num_large_groups: Column) -> Column:
        return F.greatest(
            F.floor(UNPROBED_SHARE * _ceil_with_tolerance(overlap)),
            F.least(num_large_groups, _ceil_with_tolerance(overlap) - 1),
        )

    size = F.col("size")
    size_a = F.col("size_a")
    size_b = F.col("size_b")
    num_large_groups = F.col("wide")
    overlap_ratio = min_similarity / (1 + min_similarity)
    min_overlap = overlap_ratio * (size_a + size_b)
    prefixes = sized_memberships.join(group_ranks, ["item", "breadth"]).filter(
        F.col("rest") > get_suffix_length(min_similarity * size, num_large_groups)
    )
    prefixes = materialize(prefixes.select("group", "item", "size", "rest", "wide"))
    probe_prefixes = prefixes.filter(
        F.col("rest") > get_suffix_length(2 * overlap_ratio * size, num_large_groups)
    )
    candidates = (
        probe_prefixes.toDF("group", "probe", "size_a", "rest_a", "wide_a")
        .join(prefixes.toDF("group", "other", "size_b", "rest_b", "wide_b"), "group")
        .filter("size_a < size_b OR (size_a = size_b AND probe < other)")
        .withColumn(
            "unprobed", get_suffix_length(min_overlap, F.greatest("wide_a", "wide_b"))
        )
        .filter(
            (size_a >= _ceil_with_tolerance(min_overlap))
            & (F.least("rest_a", "rest_b") > F.col("unprobed"))
        )
        .groupBy("probe", "other", "size_a", "size_b", "unprobed")
        .count()
        .filter(F.col("count") >= _ceil_with_tolerance(min_overlap) - F.col("unprobed"))
        .drop("count", "unprobed")
    )
    overlap_counts = _count_shared_groups(candidates, memberships).withColumns(
        {"a": F.least("probe", "other"), "b": F.greatest("probe", "other")}
    )
    return _with_similarity(overlap_counts).filter(
        F.col("similarity") >= min_similarity
    )


def _build_baskets(memberships: DataFrame) -> DataFrame:
    return memberships.groupBy("group").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )


def _ceil_with_tolerance(value: Column) -> Column:
    """Round up, with a tolerance so that floating-point error cannot push an exact integer to the next one."""
    return F.ceil(value - 1e-6)


def _count_shared_groups(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Add ``shared``: the number of groups containing both ``probe`` and ``other``. Pairs with none are dropped."""
    return (
        pairs.join(memberships.selectExpr("item AS probe", "group"), "probe")
        .join(
            memberships.selectExpr("item AS other", "group"), ["other", "group"], "semi"
        )
        .groupBy(*pairs.columns)
        .agg(F.count("*").alias("shared"))
    )


def _add_shared_groups(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Add each pair's overlap in ``memberships`` to its ``shared`` count, probing from the item with fewer groups."""
    probes = _with_sizes(pairs, item_sizes(memberships)).selectExpr(
        "a",
        "b",
        "if(size_a <= size_b, a, b) AS probe",
        "if(size_a <= size_b, b, a) AS other",
    )
    additional_counts = _count_shared_groups(probes, memberships).select(*pairs.columns)
    return pairs.unionByName(additional_counts).groupBy("a", "b").agg(*sums("shared"))


def _select_neighbors(
    memberships: DataFrame, min_shared: int, chooser: NeighborSelector
) -> DataFrame:
    """Return each item as a ``probe`` with its selected partners, deduplicating identical group sets before the scan.

    An item's ``profile`` is a 128-bit hash of its set of groups. Within a profile, the smallest items are the most
    similar to any probe, so only they are used as partners. Items with the same profile and size rank partners
    identically, so one representative is scanned and the rest reuse its top matches. This keeps the cost linear
    when crawlers visit the whole catalogue.
    """
    if chooser.enough is None:
        return _scan_tiles(
            memberships.selectExpr("*", "explode(array(true, false)) AS is_probe"),
            min_shared,
            chooser,
        )
    profile = F.struct(
        *(
            F.bit_xor(F.xxhash64(F.lit(half), "group")).alias(half)
            for half in ("high", "low")
        )
    )
    items = memberships.groupBy("item", "size").agg(
        profile.alias("profile"), F.count("*").alias("groups")
    )
    items = materialize(items.filter(F.col("groups") >= min_shared))
    probes = materialize(
        items.groupBy("profile", "size").agg(F.min("item").alias("probe"))
    )
    partners = top_per_group(items, ["profile"], ["size", "item"], chooser.enough)
    roles = probes.selectExpr("probe AS item", "true AS is_probe").union(
        partners.selectExpr("item", "false")
    )
    neighbors = materialize(
        _scan_tiles(memberships.join(roles, "item"), min_shared, chooser)
    )
    top_neighbors = top_per_group(
        neighbors,
        ["probe"],
        [F.desc("similarity"), F.desc("shared"), "partner"],
        chooser.enough,
    )
    reused_neighbors = (
        items.join(probes, ["profile", "size"])
        .filter("item != probe")
        .join(as_lookup(top_neighbors), "probe")
    )
    return neighbors.union(
        reused_neighbors.select("item", "partner", "shared", "similarity")
    )


def _scan_tiles(
    memberships: DataFrame, min_shared: int, chooser: NeighborSelector
) -> DataFrame:
    """Hash probes and partners into blocks, and scan each pair of blocks that shares a group as one tile."""
    memberships, metrics = materialize_with_metrics(memberships, rows=F.count("*"))
    parallelism = memberships.sparkSession.sparkContext.defaultParallelism
    num_blocks = math.ceil(
        max(metrics["rows"] / MEMBERSHIPS_PER_TILE, math.sqrt(2 * parallelism))
    )
    bucketed = memberships.withColumn(
        "block", F.pmod(F.xxhash64("item"), F.lit(num_blocks))
    )
    opposite_blocks = bucketed.selectExpr(
        "group", "NOT is_probe AS is_probe", "block AS other_block"
    ).distinct()
    tiles = bucketed.join(opposite_blocks, ["group", "is_probe"]).selectExpr(
        *memberships.columns,
        "if(is_probe, block, other_block) AS probes",
        "if(is_probe, other_block, block) AS partners",
    )
    # Tiles are small but compute-heavy, so set the task count explicitly instead of leaving it to AQE.
    num_tasks = min(num_blocks**2, 16 * parallelism)
    return (
        tiles.withColumn(
            "task",
            ((F.col("probes") * num_blocks + F.col("partners")) % num_tasks).cast(
                "int"
            ),
        )
        .repartitionById(num_tasks, "task")
        .groupBy("task", "probes", "partners")
        .applyInArrow(make_tile_scanner(chooser, min_shared), NEIGHBOR_SCHEMA)
    )


def _with_sizes(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    return pairs.join(sizes.toDF("a", "size_a"), "a").join(
        sizes.toDF("b", "size_b"), "b"
    )


def _with_similarity(pairs: DataFrame) -> DataFrame:
    similarity = jaccard(F.col("shared"), F.col("size_a"), F.col("size_b"))
    return pairs.select("a", "b", "shared", similarity.alias("similarity"))
