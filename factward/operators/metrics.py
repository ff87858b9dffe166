"""Classification and retrieval metrics. A metric is 0 whenever its denominator is zero."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct

from factward.functions.numbers import safe_divide
from factward.functions.text import quoted


def _confusion_counts(actual: str, predicted: str) -> list[Column]:
    conditions = {
        "n": f"{actual} IS NOT NULL AND {predicted} IS NOT NULL",
        "tp": f"{actual} AND {predicted}",
        "fp": f"NOT {actual} AND {predicted}",
        "fn": f"{actual} AND NOT {predicted}",
        "tn": f"NOT {actual} AND NOT {predicted}",
    }
    return [
        expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    ]


def _with_rates(counts: DataFrame) -> DataFrame:
    n, tp, fp, fn, tn = map(col, ("n", "tp", "fp", "fn", "tn"))
    return counts.withColumns(
        {
            "precision": safe_divide(tp, tp + fp),
            "recall": safe_divide(tp, tp + fn),
            "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
            "accuracy": safe_divide(tp + tn, n),
        }
    )


def classification_metrics(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts, precision, recall, F1 and accuracy where both boolean columns are non-null."""
    counts = _confusion_counts(
        f"boolean({quoted(label)})", f"boolean({quoted(prediction)})"
    )
    return _with_rates(df.groupBy(*by).agg(*counts))


def threshold_sweep(
    df: DataFrame,
    label: str,
    probability: str,
    percents: Sequence[int] = range(10, 100, 10),
) -> DataFrame:
    """Compute :func:`classification_metrics` for ``probability > threshold`` at each threshold, in one pass."""
    per_threshold = [
        struct(
            lit(percent).alias("threshold_pct"),
            *_confusion_counts(
                f"boolean({quoted(label)})",
                f"({quoted(probability)} > {percent:d} / 100D)",
            ),
        )
        for percent in percents
    ]
    return _with_rates(
        df.agg(array(*per_threshold).alias("counts")).select(inline("counts"))
    )


def retrieval_metrics(
    hits: DataFrame, relevant: DataFrame, ks: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Compute hit rate, precision, recall and MRR at each ``k``, optionally grouped by columns of ``relevant``.

    Both inputs need ``id, kb, fact_id``, and ``hits`` also needs ``rank``. Metrics are averaged over questions
    with at least one relevant fact. A question with no hits scores 0, and duplicate hits count once.
    """
    join_keys = ["id", "kb", "fact_id"]
    best_ranks = hits.groupBy(*join_keys).agg(F.min("rank").alias("rank"))
    relevant_ranks = (
        relevant.select(*dict.fromkeys([*join_keys, *by]))
        .distinct()
        .join(best_ranks, join_keys, "left")
    )
    per_question = relevant_ranks.groupBy(*by, "id").agg(
        count("*").alias("n_relevant"),
        F.min("rank").alias("first_rank"),
        *[expr(f"count_if(rank <= {k:d}) AS found_{k}") for k in ks],
    )

    def metrics_at_k(k: int) -> Column:
        scores = {
            "hit_rate": f"sign(found_{k})",
            "precision": f"found_{k} / {k}",
            "recall": f"found_{k} / n_relevant",
            "mrr": f"if(first_rank <= {k}, 1 / first_rank, 0)",
        }
        means = [
            expr(f"coalesce(avg({score}), 0) AS {name}")
            for name, score in scores.items()
        ]
        return struct(lit(k).alias("k"), count("*").alias("n_questions"), *means)

    per_k = per_question.groupBy(*by).agg(
        array(*map(metrics_at_k, ks)).alias("measures")
    )
    return per_k.select(*by, inline("measures"))
