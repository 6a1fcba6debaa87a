"""Video co-occurrence counts from users' visit sequences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchtide.functions.times import epoch_seconds
from watchtide.operators.ordered import TIME_BUCKET_SECS, window_by_keys, bucket_index
from watchtide.operators.skew import repartition_by_row_count


def video_cooccurrences(visits: DataFrame, reach: int) -> DataFrame:
    """Count how often each (``content_id``, ``neighbour``) pair was visited at most ``reach`` steps apart.

    ``visits`` must have distinct rows of ``user_id``, ``content_id`` and ``timestamp``. Each visit is paired with a
    fixed number of the user's subsequent visits, so the cost is linear in the input size. A user's visits are sorted
    within ten-minute buckets, and only rows near a bucket boundary are paired across buckets. The input is scanned
    twice: an initial count sizes the partitions, so the number of pairs per task does not grow with the table.
    """
    order = ("timestamp", "content_id")
    offsets = range(1, reach + 1)
    by_bucket = window_by_keys("user_id", "slot").orderBy(*order)
    by_user = window_by_keys("user_id").orderBy(*order)
    bucket = bucket_index(epoch_seconds("timestamp"), TIME_BUCKET_SECS)
    max_pairs = reach * visits.count()
    bucketed = repartition_by_row_count(
        visits.withColumn("slot", bucket), ["user_id", "slot"], max_pairs
    ).withColumns(
        {
            "following": F.array(
                *(F.lead("content_id", offset).over(by_bucket) for offset in offsets)
            ),
            "at_edge": F.isnull(F.lag("slot", reach).over(by_bucket))
            | F.isnull(F.lead("slot", reach).over(by_bucket)),
        }
    )
    next_visits = [
        F.lead(F.struct("slot", "content_id"), offset).over(by_user)
        for offset in offsets
    ]
    cross_bucket_ids = F.array(
        *(
            F.when(visit["slot"] > F.col("slot"), visit["content_id"])
            for visit in next_visits
        )
    )
    return (
        bucketed.select("content_id", "following")
        .union(
            repartition_by_row_count(
                bucketed.filter("at_edge"), ["user_id"], max_pairs
            ).select("content_id", cross_bucket_ids)
        )
        .selectExpr("content_id AS earlier", "explode(following) AS later")
        .filter("later != earlier")
        .groupBy(
            F.least("earlier", "later").alias("one"),
            F.greatest("earlier", "later").alias("other"),
        )
        .count()
        .selectExpr(
            "stack(2, one, other, other, one) AS (content_id, neighbour)", "count"
        )
    )
