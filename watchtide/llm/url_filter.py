"""Rule-based URL filtering with a character n-gram classifier as a fallback. Runs entirely in the JVM.

URLs that match a rule provide the labels. One variable-order Markov model is trained on the allowed URLs and another
on the blocked URLs, each interpolating its context lengths with Witten-Bell smoothing (Witten and Bell, 1991). A
URL's score is its log-likelihood ratio per character. One fifth of the labeled URLs is held out from training to
calibrate scores into probabilities.
"""

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchtide.operators.skew import broadcast_if_small
from watchtide.sources.scratch import materialize, materialize_with_metrics

ALLOW, BLOCK = VERDICTS = ("allow", "block")

# Control characters marking the start and end of a URL, and the base probability of an unseen character.
_START, _END, _UNSEEN = "\x02", "\x03", 1 / 256
_CALIBRATION_FOLDS = 5
_MIN_VARIANCE = 1e-4


class Rule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    order: int = 4,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``score`` and ``block_probability`` per page.

    The longest matching rule determines the verdict, with ties resolved in favor of blocking. If no rule matches, a
    URL is blocked when its probability exceeds ``block_threshold``. The models use up to ``order`` characters of
    context, and block nothing unless there are training examples for both verdicts.

    Null URLs are treated as empty, and a URL without ``://`` has an empty host and path. URLs are never truncated.
    URLs are deduplicated for training, but duplicate rows and rows with a null id are preserved in the output. Other
    columns are ignored, and empty input yields no rows.
    """
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"))
    urls = apply_rules(pages.select("url").distinct(), rules)
    is_holdout = F.crc32(F.col("url").cast("binary")) % _CALIBRATION_FOLDS == 0
    urls = materialize(
        urls.withColumns(
            {"url_id": F.monotonically_increasing_id(), "calibrates": is_holdout}
        )
    )
    ngrams = urls.select(
        "url_id",
        "label",
        "calibrates",
        F.explode(_char_ngrams(F.col("url"), order)).alias("gram"),
    )
    scores = (
        ngrams.join(_log_ratios(ngrams, order), "gram")
        .groupBy("url_id")
        .agg(F.avg("log_ratio").alias("score"))
    )
    scored_urls = materialize(urls.join(scores, "url_id"))
    probability = _calibrated_probability(scored_urls)
    verdict = F.coalesce(
        "label", F.when(probability > block_threshold, BLOCK).otherwise(ALLOW)
    )
    return pages.join(scored_urls, "url").select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        "score",
        probability.alias("block_probability"),
    )


def apply_rules(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each ``url`` with its ``host``, ``path``, and the ``rule`` and ``label`` of the longest matching rule."""
    if invalid_verdicts := {rule.verdict for rule in rules} - set(VERDICTS):
        raise ValueError(
            f"a rule's verdict is one of {VERDICTS}, not {sorted(invalid_verdicts)}"
        )
    host, path = (
        F.regexp_extract("url", "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed_urls = urls.select("url", host.alias("host"), path.alias("path"))
    rule_matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("label"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
        )
    ]
    longest_match = F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, label: string>")
    )
    return parsed_urls.withColumn("longest", longest_match).select(
        *parsed_urls.columns, "longest.*"
    )


def _char_ngrams(url: Column, order: int) -> Column:
    """Extract character n-grams of length ``order + 1`` from a URL padded with start and end markers."""
    padded = F.concat(F.lit(_START * order), url, F.lit(_END))
    return F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)


def _log_ratios(ngrams: DataFrame, order: int) -> DataFrame:
    """Return each distinct ``gram`` with the block-to-allow ``log_ratio`` of its last character's probability."""
    training_label = F.when(~F.col("calibrates"), F.col("label"))
    max_order_counts = ngrams.groupBy("gram").agg(
        *(F.count_if(training_label == verdict).alias(verdict) for verdict in VERDICTS)
    )
    suffixes = F.array(
        *(F.substring("gram", -length, length) for length in range(1, order + 2))
    )
    counts = (
        max_order_counts.withColumn("gram", F.explode(suffixes))
        .groupBy("gram")
        .sum(*VERDICTS)
        .toDF("gram", *VERDICTS)
    )
    smoothing_terms = [term for verdict in VERDICTS for term in _witten_bell(verdict)]
    model, metrics = materialize_with_metrics(
        counts.select("gram", *smoothing_terms), rows=F.count("*")
    )

    def interpolate(df: DataFrame) -> DataFrame:
        interpolated = (
            F.expr(f"{verdict}_own + {verdict}_passed * {verdict} AS {verdict}")
            for verdict in VERDICTS
        )
        return df.select("gram", *interpolated)

    probs = interpolate(
        model.filter(F.length("gram") == 1).withColumns(
            dict.fromkeys(VERDICTS, F.lit(_UNSEEN))
        )
    )
    for length in range(2, order + 2):
        lower_order = broadcast_if_small(
            probs.withColumnRenamed("gram", "shorter"), metrics["rows"]
        )
        higher_order = model.filter(F.length("gram") == length).withColumn(
            "shorter", F.substring("gram", 2, length)
        )
        probs = interpolate(higher_order.join(lower_order, "shorter"))
    return broadcast_if_small(
        probs.select("gram", F.log(F.col(BLOCK) / F.col(ALLOW)).alias("log_ratio")),
        metrics["rows"],
    )


def _witten_bell(verdict: str) -> list[Column]:
    """Return the discounted probability of an n-gram's last character and the backoff weight of its context."""
    context_window = Window.partitionBy(F.expr("left(gram, length(gram) - 1)"))
    n_continuations = F.count_if(F.col(verdict) > 0).over(context_window)
    denominator = F.sum(verdict).over(context_window) + n_continuations
    return [
        F.coalesce(F.try_divide(verdict, denominator), F.lit(0.0)).alias(
            f"{verdict}_own"
        ),
        F.coalesce(F.try_divide(n_continuations, denominator), F.lit(1.0)).alias(
            f"{verdict}_passed"
        ),
    ]


def _calibrated_probability(scored_urls: DataFrame) -> Column:
    """Return the block probability, modeling each verdict's held-out scores as Gaussian with a pooled variance.

    If either verdict has no held-out examples, the raw score is used as the log-odds.
    """
    moments = scored_urls.groupBy("calibrates", "label").agg(
        F.count("*"), F.avg("score"), F.var_pop("score")
    )
    stats = {
        (is_holdout, label): values for is_holdout, label, *values in moments.collect()
    }
    if not all((False, verdict) in stats for verdict in VERDICTS):
        return F.lit(0.0)
    log_odds = F.col("score")
    if all((True, verdict) in stats for verdict in VERDICTS):
        (allow_count, allow_mean, allow_variance), (
            block_count,
            block_mean,
            block_variance,
        ) = (stats[True, ALLOW], stats[True, BLOCK])
        pooled_variance = max(
            (allow_count * allow_variance + block_count * block_variance)
            / (allow_count + block_count),
            _MIN_VARIANCE,
        )
        log_odds = max(block_mean - allow_mean, 0.0) / pooled_variance * (
            log_odds - (allow_mean + block_mean) / 2
        ) + math.log(block_count / allow_count)
    return 1 / (1 + F.exp(-log_odds))
