"""Video embeddings learned from co-occurrence, so videos watched in similar contexts have similar vectors."""

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtide.functions.measures import known, sums
from watchtide.models.sequences import video_cooccurrences
from watchtide.operators.content import content_views
from watchtide.operators.ordered import with_overall_rank
from watchtide.sources.scratch import materialize, materialize_with_metrics

_PAIRS_PER_BLOCK = 50_000


def content_embeddings(
    events: DataFrame,
    dimensions: int = 32,
    reach: int = 3,
    iterations: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Return each video's unit-length ``embedding`` and the number of ``contexts`` it was trained on.

    Like skip-gram models, this factorizes the pointwise mutual information of videos watched within ``reach`` steps
    of each other (Levy and Goldberg, 2014). It uses alternating least squares (ALS), which keeps the vectors
    distributed across the cluster. A video with no co-occurrences has no similarity signal, so it falls back to a
    deterministic unit vector derived from its id and ``seed``.
    """
    grouped_views = (
        content_views(events)
        .filter(known("user_id"))
        .groupBy("user_id", "event_date", "content_id")
    )
    cooccurrences = materialize(
        video_cooccurrences(
            materialize(grouped_views.agg(F.min("timestamp").alias("timestamp"))), reach
        )
    )
    all_videos = events.filter(known("content_id")).selectExpr(
        "content_id", "0L AS contexts"
    )
    context_counts = (
        all_videos.union(cooccurrences.select("content_id", "count"))
        .groupBy("content_id")
        .agg(*sums("contexts"))
    )
    videos, metrics = materialize_with_metrics(
        with_overall_rank(materialize(context_counts), "contexts", "content_id"),
        contexts=F.sum("contexts"),
    )
    fallback_embedding = _hashed_unit_vector("content_id", dimensions, seed)
    if not metrics["contexts"]:
        return videos.select(
            "content_id", fallback_embedding.alias("embedding"), "contexts"
        )

    lift = (
        F.col("count")
        / F.col("contexts")
        * metrics["contexts"]
        / F.col("other_contexts")
    )
    ratings = (
        cooccurrences.join(videos, "content_id")
        .join(videos.toDF("neighbour", "other_contexts", "other_rank"), "neighbour")
        .select(
            F.col("other_rank").alias("user"),
            F.col("rank").alias("item"),
            F.log1p(lift).alias("rating"),
        )
    )
    parallelism = events.sparkSession.sparkContext.defaultParallelism
    n_blocks = min(parallelism, 1 + metrics["contexts"] // _PAIRS_PER_BLOCK)
    als = ALS(
        rank=dimensions, maxIter=iterations, implicitPrefs=True, regParam=0.3, seed=seed
    )
    item_factors = als.setNumBlocks(n_blocks).fit(materialize(ratings)).itemFactors
    vectors = materialize(
        item_factors.select(
            F.col("id").alias("rank"), _l2_normalize("features").alias("embedding")
        )
    )
    embedding = F.coalesce("embedding", fallback_embedding)
    return videos.join(vectors, "rank", "left").select(
        "content_id", embedding.alias("embedding"), "contexts"
    )


def _hashed_unit_vector(key: str, dimensions: int, seed: int) -> Column:
    indices = F.sequence(F.lit(1), F.lit(dimensions))
    return _l2_normalize(
        F.transform(indices, lambda i: F.xxhash64(F.lit(seed), key, i).cast("double"))
    )


def _l2_normalize(vector: str | Column) -> Column:
    def divide_by_norm(squared_norm: Column) -> Column:
        return F.transform(
            vector,
            lambda x: F.when(squared_norm > 0, x / F.sqrt(squared_norm)).otherwise(0),
        )

    return F.aggregate(
        vector, F.lit(0.0), lambda acc, x: acc + x * x, divide_by_norm
    ).cast("array<float>")
