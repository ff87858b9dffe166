from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from factward.models.arrays import to_vectors
from factward.models.encoders import HashingEncoder
from factward.operators.facts import all_facts
from factward.operators.search import exact, kernel
from factward.operators.search.cells import (
    ClusteringConfig,
    build_index,
    default_probes,
)
from factward.operators.search.clustered import clustered_knn_join, similar_vectors
from factward.operators.search.exact import SearchLimits, blocked_knn_join, knn_join
from factward.operators.search.kernel import SearchSpec, TopKCandidates
from factward.operators.search.routed import routed_knn_join
from factward.operators.search.screen import CandidateFilter
from factward.queries.inputs import read_all_curated, read_raw
from factward.sources.cell_store import read_index, write_index
from factward.workspace import materialize
from tests.stand_ins import CountingEncoder
from tests.support import (
    assert_same_rows,
    get_final_plan,
    frame,
    capture_write_plans,
    to_sorted_rows,
    collect_shuffle_stats,
)

DIMS = 4
SEARCH = SearchSpec(3, DIMS, within=["kb"])
NO_BROADCAST = SearchLimits(broadcast_values=0, block_values=40 * DIMS)
ALL_JOIN_STRATEGIES = pytest.mark.parametrize(
    ("join", "limits"),
    [
        (knn_join, SearchLimits()),
        (knn_join, SearchLimits(broadcast_values=40 * DIMS)),
        (blocked_knn_join, NO_BROADCAST),
    ],
    ids=["broadcast", "sliced", "blocked"],
)


def generate_vectors(seed, count):
    """Generate points on a coarse grid to produce many distance ties. About a third are the zero vector."""
    rng = np.random.default_rng(seed)
    points = rng.integers(-3, 4, (count, DIMS)) * (rng.random((count, 1)) > 1 / 3)
    kbs = rng.choice(["large", "small"], count, p=[0.9, 0.1])
    return [
        (vector_id, str(kb), point)
        for vector_id, (kb, point) in enumerate(zip(kbs, points.tolist()))
    ]


CORPUS = [*generate_vectors(1, 400), (400, "single", [1, 1, 1, 1])]
QUERIES = [
    *generate_vectors(2, 90),
    (90, "single", [0] * 4),
    (91, "unknown", [0] * 4),
    (92, None, [1, 0, 0, 0]),
]
INVALID_VECTORS = [
    (1000 + n, "large", vector)
    for n, vector in enumerate([None, [0, 0], [0, 0, 0, math.nan], [0, 0, None, 0]])
]


@pytest.fixture(scope="module")
def corpus(spark):
    return frame(
        spark,
        "vector_id long, kb string, embedding array<float>",
        CORPUS + INVALID_VECTORS,
    )


@pytest.fixture(scope="module")
def queries(spark):
    return frame(
        spark,
        "query_id long, kb string, embedding array<float>",
        QUERIES + INVALID_VECTORS,
    )


@pytest.fixture(scope="module")
def index(corpus):
    return build_index(corpus, DIMS)


def brute_force_knn(queries, by_kb=True, skip_self=False):
    hits = []
    for query_id, query_kb, query_vector in queries:
        distances = sorted(
            (sum((a - b) ** 2 for a, b in zip(query_vector, corpus_vector)), vector_id)
            for vector_id, kb, corpus_vector in CORPUS
            if (kb == query_kb or not by_kb)
            and not (skip_self and vector_id == query_id)
        )
        hits += [
            (query_id, rank, vector_id, dist2)
            for rank, (dist2, vector_id) in enumerate(distances[:3], 1)
        ]
    return hits


def found(hits_df):
    return to_sorted_rows(hits_df, "query_id", "rank", "vector_id", "dist2")


POINTS = st.lists(
    st.tuples(*[st.sampled_from([0, 1, -1, 0.1, 1e6, 1e6 + 1, 1e30])] * 2),
    min_size=1,
    max_size=25,
)


@hypothesis_settings(deadline=None, database=None)
@given(POINTS, POINTS, st.integers(1, 5), st.integers(1, 9))
def test_top_k_matches_brute_force_for_any_block_size(
    query_vectors, corpus_vectors, k, block_size
):
    query_vectors = np.array(query_vectors, np.float32)
    corpus_vectors = np.array(corpus_vectors, np.float32)
    top_k = TopKCandidates(
        pa.table(
            {
                "query_id": range(len(query_vectors)),
                "embedding": to_vectors(query_vectors),
            }
        ),
        SearchSpec(k, 2),
    )
    ids = np.arange(len(corpus_vectors))[::-1]
    for block in pa.table(
        {"vector_id": ids, "embedding": to_vectors(corpus_vectors)}
    ).to_batches(block_size):
        top_k.add(pa.table(block))
    distances = np.square(query_vectors[:, None].astype(float) - corpus_vectors).sum(
        axis=2
    )
    expected = [pair for row in distances for pair in sorted(zip(row, ids))[:k]]
    assert [
        (hit["dist2"], hit["vector_id"])
        for batch in top_k.batches()
        for hit in batch.to_pylist()
    ] == expected


def compute_shortlist_and_expected(query_vectors, corpus_vectors, k, block_size):
    queries = pa.table(
        {"query_id": range(len(query_vectors)), "embedding": to_vectors(query_vectors)}
    )
    top_k = TopKCandidates(queries, SearchSpec(k, query_vectors.shape[1]))
    ids = np.arange(len(corpus_vectors))[::-1]
    for block in pa.table(
        {"vector_id": ids, "embedding": to_vectors(corpus_vectors)}
    ).to_batches(block_size):
        top_k.add(pa.table(block))
    distances = (
        np.square(query.astype(float) - corpus_vectors).sum(axis=1)
        for query in query_vectors
    )
    expected = [pair for row in distances for pair in sorted(zip(row, ids))[:k]]
    return [
        (hit["dist2"], hit["vector_id"])
        for batch in top_k.batches()
        for hit in batch.to_pylist()
    ], expected


@hypothesis_settings(deadline=None, database=None)
@given(
    POINTS, POINTS, st.integers(1, 5), st.integers(1, 9), st.sampled_from([1, 1e-25])
)
def test_candidate_filter_preserves_neighbours_for_sparse_queries(
    query_vectors, corpus_vectors, k, block_size, scale
):
    query_vectors, corpus_vectors = (
        np.pad(np.array(points, np.float32) * scale, [(0, 0), (0, 14)])
        for points in (query_vectors, corpus_vectors)
    )
    hits, expected = compute_shortlist_and_expected(
        query_vectors, corpus_vectors, k, block_size
    )
    assert hits == expected


def test_sparse_queries_skip_most_full_distance_computations(monkeypatch):
    rng = np.random.default_rng(4)
    pair_counts = []
    close_pairs = kernel.close_pairs
    query_vectors, corpus_vectors = (
        np.float32(rng.normal(size=(n, 64)) * (rng.random((n, 64)) < 0.15))
        for n in (50, 10_000)
    )

    def spy_close_pairs(queries, corpus, *args):
        pair_counts.append(len(queries) * len(corpus))
        return close_pairs(queries, corpus, *args)

    monkeypatch.setattr(kernel, "close_pairs", spy_close_pairs)
    hits, expected = compute_shortlist_and_expected(
        query_vectors, corpus_vectors, 2, 500
    )
    assert (
        hits == expected
        and sum(pair_counts) < len(query_vectors) * len(corpus_vectors) // 5
    )


def encode_questions_and_facts():
    # These questions and facts are synthetic test data.
    questions = [f"Which visit comes next for first{n} last{n}?" for n in range(240)]
    facts = [
        f"Visit v{n} of first{n % 240} last{n % 241} with doctor d{n % 50}."
        for n in range(3000)
    ]
    return HashingEncoder().encode(questions), HashingEncoder().encode(facts)


def test_candidate_filter_prunes_most_facts_per_query_group(monkeypatch):
    query_vectors, corpus_vectors = encode_questions_and_facts()
    distances = np.array(
        [
            np.square(query.astype(float) - corpus_vectors).sum(axis=1)
            for query in query_vectors
        ]
    )
    radii = distances.min(axis=1)
    candidate_masks = []
    prefilter = CandidateFilter._hopeful
    monkeypatch.setattr(
        CandidateFilter,
        "_hopeful",
        lambda *args: candidate_masks.append(prefilter(*args)) or candidate_masks[-1],
    )
    query_mask, corpus_mask = CandidateFilter(query_vectors).within(
        corpus_vectors, radii
    )
    assert (
        query_mask.all()
        and corpus_mask[(distances == radii[:, None]).any(axis=0)].all()
    )
    assert (
        len(candidate_masks[0]) <= len(query_vectors) // 20
        and candidate_masks[0].mean() < 0.1
    )


def test_candidate_filter_handles_decreasing_and_increasing_radius():
    query_vectors, corpus_vectors = encode_questions_and_facts()
    corpus_vectors *= np.float32([1, 0, -1, 0.5, 2, 1])[
        np.arange(len(corpus_vectors)) % 6, None
    ]
    distances = np.array(
        [
            np.square(query.astype(float) - corpus_vectors).sum(axis=1)
            for query in query_vectors
        ]
    )
    candidate_filter = CandidateFilter(query_vectors)
    for radius in (0.9, 0.7, 1.2, 2.5, 0.0, 1.01):
        query_mask, corpus_mask = candidate_filter.within(
            corpus_vectors, np.full(len(query_vectors), radius)
        )
        assert query_mask.tolist() == (distances <= radius).any(axis=1).tolist()
        assert corpus_mask.tolist() == (distances <= radius).any(axis=0).tolist()


@pytest.mark.parametrize("k", [1, 3])
def test_candidate_filter_preserves_neighbours_for_hashed_embeddings(k):
    hits, expected = compute_shortlist_and_expected(
        *encode_questions_and_facts(), k, 100
    )
    assert hits == expected


@ALL_JOIN_STRATEGIES
@pytest.mark.parametrize("by_kb", [True, False])
def test_exact_search_matches_brute_force(queries, corpus, join, limits, by_kb):
    hits_df = join(queries, corpus, SEARCH if by_kb else SearchSpec(3, DIMS), limits)
    assert found(hits_df) == brute_force_knn(QUERIES, by_kb)
    plan = get_final_plan(hits_df)
    assert ("CoGroups" in plan) == (limits == NO_BROADCAST)
    assert "Cartesian" not in plan and "NestedLoop" not in plan


@ALL_JOIN_STRATEGIES
def test_distances_within_tolerance_tie_and_duplicates_rank_separately(
    spark, join, limits
):
    rows = [
        ("z", [1.0]),
        ("b", [1.0000002]),
        ("b", [1.0000002]),
        *[("y", [1.0000001])] * 300,
        ("a", [1.00001]),
    ]
    corpus = frame(spark, "name string, embedding array<float>", rows)
    queries = frame(spark, "query_id int, embedding array<float>", [(1, [0.0])])
    hits_df = join(queries, corpus, SearchSpec(3, 1, ["name"], tolerance=1e-6), limits)
    assert to_sorted_rows(hits_df, "rank", "name") == [(1, "b"), (2, "b"), (3, "y")]


def test_probing_all_cells_of_stored_index_matches_brute_force(
    spark, queries, index, tmp_path
):
    write_index(index, str(tmp_path))
    assert found(
        clustered_knn_join(queries, read_index(spark, str(tmp_path)), SEARCH, 1000)
    ) == brute_force_knn(QUERIES)


def test_search_probes_extra_cells_to_return_k_hits(queries, index):
    hits_df = clustered_knn_join(
        queries.filter("kb = 'small'"), index, replace(SEARCH, k=20), n_probe=1
    )
    assert {
        count for _, count in to_sorted_rows(hits_df.groupBy("query_id").count())
    } == {20}


def test_default_probe_count_scales_with_cells_per_knowledge_base(corpus, index):
    assert [default_probes(n_cells) for n_cells in (1, 100, 10_000)] == [9, 18, 108]
    cell_counts = to_sorted_rows(index.centres.frame.groupBy("kb").count())
    probe_counts_df = (
        index.centres.nearest(index.vectors, None)
        .selectExpr("kb", "size(cells)")
        .distinct()
    )
    assert to_sorted_rows(probe_counts_df) == [
        (kb, min(count, default_probes(count))) for kb, count in cell_counts
    ]


@pytest.mark.parametrize("longest_filter", [2000, 0], ids=["predicate", "join"])
def test_unprobed_cells_are_pruned(
    spark, queries, index, tmp_path, monkeypatch, longest_filter
):
    stored_index = write_index(index, str(tmp_path))
    pruned_dfs = []
    filter_groups = exact._in_groups_of
    monkeypatch.setattr(exact, "_MOST_FILTER_VALUES", longest_filter)
    monkeypatch.setattr(
        exact,
        "_in_groups_of",
        lambda *args: pruned_dfs.append(filter_groups(*args)) or pruned_dfs[-1],
    )
    subset_df = queries.filter("query_id < 3 OR query_id = 90")
    plan = get_final_plan(
        clustered_knn_join(subset_df, stored_index, replace(SEARCH, k=1), n_probe=2)
    )
    probed_cells = to_sorted_rows(
        stored_index.centres.nearest(subset_df, 2)
        .selectExpr("kb", "explode(cells)")
        .distinct()
    )
    assert (
        to_sorted_rows(pruned_dfs[0].select("kb", "cell").distinct()) == probed_cells
        and len(probed_cells) <= 7
    )
    assert "nearest_cells" not in plan and plan.count("FileScan") == 1
    assert ("Join" in plan) == (not longest_filter)


def test_joined_and_broadcast_centroids_give_same_cells_and_hits(queries, corpus):
    config = ClusteringConfig(n_cells=50, max_moved=1.0, max_passes=1)
    joined_index, broadcast_index = (
        build_index(corpus, DIMS, config, limits)
        for limits in (NO_BROADCAST, SearchLimits())
    )
    assert_same_rows(joined_index.with_distances(), broadcast_index.with_distances())
    for n_probe in (1, None):
        assert_same_rows(
            *[
                clustered_knn_join(queries, index, SEARCH, n_probe)
                for index in (joined_index, broadcast_index)
            ]
        )


def test_build_index_raises_when_clustering_does_not_converge(corpus):
    with pytest.raises(RuntimeError, match="not settled"):
        build_index(corpus, DIMS, ClusteringConfig(max_moved=0.0, max_passes=1))


def test_similar_vectors_includes_duplicates_and_excludes_self_matches(corpus):
    hits_df = similar_vectors(
        corpus, DIMS, n_probe=1000, limits=SearchLimits(block_values=10 * DIMS)
    )
    assert to_sorted_rows(
        hits_df, "vector_id", "rank", "neighbour_id", "dist2"
    ) == brute_force_knn(CORPUS, skip_self=True)


def test_vectors_are_not_shuffled_per_probed_cell(spark):
    points = np.random.default_rng(3).normal(size=(2000, DIMS)).astype(np.float32)
    rows = [
        (vector_id, "one", point) for vector_id, point in enumerate(points.tolist())
    ]
    hits_df = similar_vectors(
        frame(spark, "vector_id long, kb string, embedding array<float>", rows),
        DIMS,
        n_probe=1000,
    )
    assert sum(
        n_rows
        for columns, n_rows, _ in collect_shuffle_stats(hits_df)
        if "embedding" in columns
    ) <= 5 * len(points)
    nearest = (
        np.square(points[:, None].astype(float) - points)
        .sum(axis=2)
        .argsort(axis=1)[:, 1:4]
    )
    assert [
        hit[2] for hit in to_sorted_rows(hits_df, "vector_id", "rank", "neighbour_id")
    ] == nearest.ravel().tolist()


@pytest.fixture(scope="module")
def log_and_facts(spark, data_root):
    folder = str(data_root / "sf0.001")
    return read_raw(spark, folder, "eval_questions"), materialize(
        all_facts(read_all_curated(spark, folder)), "facts"
    )


def test_sliced_broadcast_encodes_each_fact_once_without_shuffling_facts(
    spark, log_and_facts, monkeypatch
):
    write_plans = capture_write_plans(monkeypatch)
    questions_df, facts_df = log_and_facts
    encoder = CountingEncoder(
        counter=spark.sparkContext.accumulator(0),
        texts=frozenset(*zip(*to_sorted_rows(facts_df, "fact"))),
    )
    sliced_df = routed_knn_join(
        questions_df,
        facts_df,
        3,
        encoder,
        limits=SearchLimits(broadcast_values=384 * 80),
    )
    assert_same_rows(sliced_df, routed_knn_join(questions_df, facts_df, 3))
    assert encoder.counter.value == facts_df.count()
    scan_input_plans = [
        plan.partition("MapInArrow")[2] for plan in write_plans if "MapInArrow" in plan
    ]
    assert len(scan_input_plans) > 3 and not any(
        "Exchange" in plan for plan in scan_input_plans
    )


def test_identical_query_vectors_are_deduplicated_per_route(spark, monkeypatch):
    # These questions and facts are synthetic test data.
    questions = [
        "years experience bill",
        "Years experience, BILL?",
        "bill experience years",
        "Bill: experience years",
    ]
    facts_df = frame(
        spark,
        "kb string, fact_id string, fact string",
        [("doctors", "d", "lee"), ("billing", "b", "bill")],
    )
    query_counts, scan = [], exact._scan
    monkeypatch.setattr(
        exact,
        "_scan",
        lambda queries, *args: query_counts.append(len(queries))
        or scan(queries, *args),
    )
    hits_df = routed_knn_join(
        frame(spark, "id int, question string", list(enumerate(questions))), facts_df
    )
    assert to_sorted_rows(hits_df, "id", "fact_id") == list(
        enumerate("ddbb")
    ) and query_counts == [2]
