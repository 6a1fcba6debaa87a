"""Document-level and host-level quality filters. All row processing runs in the JVM.

Each host's failure rate is shrunk towards the mean across hosts using a fitted beta prior (empirical Bayes), so a
host is rejected for consistently low quality rather than for a few failures in a small sample.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtide.llm.documents import (
    document_join_condition,
    unwrap_documents,
    with_version,
    wrap_documents,
)
from watchtide.operators.skew import broadcast_if_small
from watchtide.sources.scratch import materialize, materialize_with_metrics

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

# Lower and upper bounds on the prior strength, as a pseudo-count of documents.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds and the maximum smoothed failure rate allowed for a host."""

    min_words: int = 20
    window: int = 8
    max_repeat_percent: int = 30
    max_symbols_per_100_words: int = 30
    max_dup_line_percent: int = 50
    max_host_failure_rate: float = 0.5


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return quality metrics, failure flags and a ``kept`` flag for each row of ``docs``.

    ``base_failed`` flags text that is too short or too repetitive. ``failed`` also flags text with too many
    symbols or duplicate lines. A document is kept unless it failed or its ``host_failure_rate`` is too high.

    Null text has no words and fails. Documents with a null host skip the host check, null ids are processed
    normally, and duplicate rows are each counted. A metric exactly at its threshold passes. Text is never
    truncated, other columns are ignored, and empty input returns no rows.
    """
    return _apply_quality_rules(docs, rules, host).drop("version")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return the rows kept by ``evaluate_quality``, unchanged. Duplicates on different hosts are evaluated separately."""
    version_with_host = F.xxhash64("version", "host")
    evaluated = _apply_quality_rules(docs, rules, host).withColumn(
        "version", version_with_host
    )
    rejected, metrics = materialize_with_metrics(
        evaluated.filter("NOT kept").select("doc_id", "version"), rows=F.count("*")
    )
    wrapped = (
        with_version(wrap_documents(docs))
        .withColumn("host", F.col("others")[host])
        .withColumn("version", version_with_host)
    )
    accepted = wrapped.join(
        broadcast_if_small(rejected, metrics["rows"]),
        document_join_condition(wrapped, rejected),
        "anti",
    )
    return unwrap_documents(accepted, docs.columns)


def host_failure_rates(hosts: DataFrame) -> DataFrame:
    """Compute the posterior mean failure rate of each ``host`` from its ``documents`` and ``failures`` counts.

    The prior is fitted by the method of moments, with all hosts weighted equally regardless of size.
    """
    rate = F.col("failures") / F.col("documents")
    mean, variance, mean_inverse_count = hosts.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("documents"))
    ).first()
    strength = (
        _prior_strength(mean, variance, mean_inverse_count) if mean else STRONGEST_PRIOR
    )
    posterior_mean = (F.col("failures") + strength * (mean or 0.0)) / (
        F.col("documents") + strength
    )
    return hosts.select("host", posterior_mean.alias("host_failure_rate"))


def _prior_strength(mean: float, variance: float, mean_inverse_count: float) -> float:
    """Estimate the prior's alpha + beta from the observed rates. ``mean_inverse_count`` is the mean of 1 / documents."""
    excess_variance = variance - mean * (1 - mean) * mean_inverse_count
    if excess_variance <= 0:
        return STRONGEST_PRIOR
    return min(
        max((mean * (1 - mean) - variance) / excess_variance, WEAKEST_PRIOR),
        STRONGEST_PRIOR,
    )


def _apply_quality_rules(docs: DataFrame, rules: QualityRules, host: str) -> DataFrame:
    versioned = with_version(docs.select("doc_id", "text", F.col(host).alias("host")))
    doc_metrics = materialize(
        _compute_text_metrics(versioned, rules.window)
    ).withColumns(_failure_conditions(rules))
    by_host = doc_metrics.filter("host IS NOT NULL").groupBy("host")
    hosts, metrics = materialize_with_metrics(
        by_host.agg(
            F.count("*").alias("documents"), F.count_if("failed").alias("failures")
        ),
        rows=F.count("*"),
    )
    rates = broadcast_if_small(host_failure_rates(hosts), metrics["rows"])
    host_rejected = F.coalesce(
        F.col("host_failure_rate") > rules.max_host_failure_rate, F.lit(False)
    )
    is_accepted = ~F.col("failed") & ~host_rejected
    return doc_metrics.join(rates, "host", "left").select(
        *doc_metrics.columns, "host_failure_rate", is_accepted.alias("kept")
    )


def _failure_conditions(rules: QualityRules) -> dict[str, Column]:
    def exceeds(numerator: str, denominator: str, percent: int) -> Column:
        return 100 * F.col(numerator) > percent * F.col(denominator)

    base_failed = (F.col("n_words") < rules.min_words) | exceeds(
        "n_repeat_words", "n_words", rules.max_repeat_percent
    )
    symbols_failed = exceeds("n_symbols", "n_words", rules.max_symbols_per_100_words)
    dup_lines_failed = exceeds("n_dup_lines", "n_lines", rules.max_dup_line_percent)
    return {
        "base_failed": base_failed,
        "failed": base_failed | symbols_failed | dup_lines_failed,
    }


def _compute_text_metrics(df: DataFrame, window_size: int) -> DataFrame:
    """Replace ``text`` with its metrics, without a shuffle. Arrays are projected in steps so each is computed once."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    n_symbols = F.octet_length(text) - F.octet_length(
        F.regexp_replace(text, SYMBOL_PATTERN, "")
    )
    with_arrays = (
        df.withColumns(
            {
                "words": F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
                "lines": lines,
                "symbols": n_symbols,
            }
        )
        .withColumn("windows", _window_hashes(F.col("words"), window_size))
        .withColumn("ordered", _sort_if_has_duplicates(F.col("windows")))
        .withColumn("starts", _repeated_positions(F.col("ordered")))
    )
    newly_covered = F.transform(
        "starts",
        lambda start, i: F.least(F.lit(window_size), start - F.get("starts", i - 1)),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.col("symbols"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.aggregate(newly_covered, F.lit(0), lambda acc, x: acc + x),
    }
    return with_arrays.select(
        *df.drop("text").columns,
        *(n.cast("bigint").alias(name) for name, n in counts.items())
    )


def _window_hashes(words: Column, window_size: int) -> Column:
    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - window_size + 1, F.lit(0))
    )
    return F.transform(
        start_words, lambda word, i: F.xxhash64(F.slice(words, i + 1, window_size))
    )


def _sort_if_has_duplicates(windows: Column) -> Column:
    """Return sorted (window, position) structs. Most texts have no duplicates, so skip the sort and get an empty array."""
    indexed = F.transform(
        windows, lambda window, i: F.struct(window.alias("window"), i.alias("position"))
    )
    return F.when(
        F.size(F.array_distinct(windows)) < F.size(windows), F.sort_array(indexed)
    ).otherwise(F.array())


def _repeated_positions(sorted_windows: Column) -> Column:
    def is_duplicate(entry: Column, i: Column) -> Column:
        return entry["window"].isin(
            F.get(sorted_windows, i - 1)["window"],
            F.get(sorted_windows, i + 1)["window"],
        )

    return F.sort_array(F.filter(sorted_windows, is_duplicate)["position"])
