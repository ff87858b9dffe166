from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest

from factward.llm import queries
from factward.llm.mixing import (
    mix_sources,
    named_weights,
    plan_mix,
    round_robin_weights,
)
from factward.session import SHUFFLE_PARTITIONS, session_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    records,
    read_documents,
    with_extra_columns,
    split_words,
)
from tests.support import frame, to_sorted_rows

DOC_SCHEMA = "doc_id long, text string, source string"
MULTI_PARTITION_SETTINGS = {
    SHUFFLE_PARTITIONS: 7,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def expected_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets = {}
    while True:
        words_per_weight = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        targets |= {source: 3 * sizes[source] for source in capped_sources}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_sources
        }


def assert_valid_plan(plan, rows):
    assert Counter((row["doc_id"], row["size"]) for row in plan) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    by_source = defaultdict(list)
    for row in plan:
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in expected_targets(sizes).items():
        source_rows, sampling_rate = by_source[source], Fraction(
            target, sizes[source] or 1
        )
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(float(target)))
            for row in source_rows
        )
        assert {row["copies"] for row in source_rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert abs(
            sum(row["copies"] * row["size"] for row in source_rows) - target
        ) <= max(row["size"] for row in source_rows)
        # Unlike independent sampling, systematic sampling keeps the cumulative error, in size order, below one copy.
        for size in {row["size"] for row in source_rows}:
            assert (
                abs(
                    sum(
                        row["copies"] - sampling_rate
                        for row in source_rows
                        if row["size"] <= size
                    )
                )
                < 1
            )


def test_plan_meets_source_targets_regardless_of_partitioning(spark):
    rng = random.Random(1)
    sources = rng.choices(
        ["hot", "Z", "a", "", "é", "￿", "🙂", None], [60, 9, 9, 1, 6, 9, 1, 5], k=900
    )
    rows = [
        (n, "word " * int(rng.paretovariate(1.5) * 5), source)
        for n, source in enumerate(sources)
    ]
    rows += [(1000 + n, text, "hot") for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, None, "wordless"),
        rows[0],
    ]
    docs = frame(spark, DOC_SCHEMA, rows)
    with session_settings(spark, MULTI_PARTITION_SETTINGS):
        plan = plan_mix(docs.repartition(5), round_robin_weights(5, 2, 1))
    assert_valid_plan(records(plan), rows)
    assert to_sorted_rows(plan, "doc_id", "copies") == to_sorted_rows(
        plan_mix(docs, round_robin_weights(5, 2, 1)), "doc_id", "copies"
    )


def test_source_mix_query_meets_targets(spark, sample):
    plan = records(queries.source_mix(spark, sample))
    assert_valid_plan(
        plan,
        [(row["doc_id"], row["text"], row["source"]) for row in read_documents(sample)],
    )
    assert all(row["taken"] == row["size"] * row["copies"] for row in plan)


def test_emits_one_row_per_copy_and_preserves_input_columns(spark):
    rows = (
        [(1, "a b", "rare")] * 2
        + [(n, "a b", None) for n in range(2, 12)]
        + [(None, "a b", "unwanted")] * 8
    )
    docs = with_extra_columns(
        frame(spark, DOC_SCHEMA, rows), "copies", "size", "_key", "_share", "_turn"
    )
    mixed_df = mix_sources(docs, named_weights({"rare": 1, None: 1}), budget=0.5)
    assert {row[3:] for row in to_sorted_rows(mixed_df)} == {tuple(docs.columns[3:])}
    assert Counter(to_sorted_rows(mixed_df, "source")) == {("rare",): 5, (None,): 5}
    assert len(set(to_sorted_rows(mixed_df, "doc_id"))) == 6


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert (
        mix_sources(frame(spark, DOC_SCHEMA, []), round_robin_weights(1)).count() == 0
    )
    with pytest.raises(ValueError, match="negative"):
        plan_mix(frame(spark, DOC_SCHEMA, [(1, "a", "s")]), named_weights({"s": -1}))
