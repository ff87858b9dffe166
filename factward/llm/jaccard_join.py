"""Exact Jaccard self-join on word shingles using grouped prefix filtering (Bouros, Ge and Mamoulis, 2012).

Shingles are sorted by ascending document frequency. Two sets can only be similar if their prefixes, roughly the rarest
quarter of each at a threshold of 0.75, share a shingle. Sets with the same prefix and size form a group. Group pairs
are pruned by size and positional filters before being expanded into member pairs for verification.

A shingle that occurs in only one document cannot match, so it counts towards the set size but is not stored. Most
documents have only such shingles in their prefix and are pruned before the join. Shingles are identified by 64-bit
hashes.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    posexplode,
    size,
    struct,
)
from xxhash import xxh3_128_digest

from factward.llm.components import connected_components
from factward.llm.corpus_counts import (
    DocumentBlock,
    aggregate_counts,
    map_blocks,
    store_blocks,
)
from factward.llm.frames import (
    document_key,
    row_number_by_key,
    unique_column_name,
    materialize_result,
)
from factward.llm.words import run_starts
from factward.operators.joins import skew_safe_join
from factward.workspace import materialize

_SETS_SCHEMA = (
    "row long, key struct<anonymous: boolean, doc_id: long, text_hash: long>, size long, "
    "set_hash binary, group_hash binary, prefix_length long, shared array<long>"
)


def near_duplicate_components(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Cluster documents into connected components, linking pairs with a Jaccard similarity of at least ``threshold``.

    Each document is represented by its set of ``width``-word shingles, with ASCII letters lowercased; a shorter text is
    one shingle. A null text or a text with no words has an empty set and no edges. The threshold is inclusive.

    Returns ``key``, ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the component, or null if all ids
    are null) and ``is_first`` for each row. Duplicate rows are treated as copies of each other, other input columns
    are ignored, and empty input produces empty output.

    The components are exact, but sets already known to be connected are not compared, so n near-duplicates of one
    text take about n comparisons.
    """

    def compute_components() -> DataFrame:
        join = _GroupedPrefixJoin(docs, threshold, width)
        members = join.members.withColumn("component", col("set_id"))
        members = materialize(
            _merge_components(members, join.verified(join.likely_pairs())), "members"
        )
        edges = join.verified(join.pairs_across(members)).selectExpr(
            "a_component AS a", "b_component AS b"
        )
        rows = materialize(
            join.rows_with(
                _merge_components(members, edges).select("set_hash", "component")
            ),
            "rows",
        )
        assigned = rows.filter("component IS NOT NULL")
        unassigned = rows.filter("component IS NULL")
        min_keys = assigned.groupBy("component").agg(F.min("key").alias("first"))
        labelled = skew_safe_join(assigned, min_keys, "component").unionByName(
            unassigned.withColumn("first", col("key"))
        )
        return labelled.selectExpr(
            "key",
            "key.doc_id",
            "size AS n_shingles",
            "first.doc_id AS component_id",
            "key = first AS is_first",
        )

    return materialize_result(docs.sparkSession, "components", compute_components)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Deduplicate ``docs``, keeping the full row with the lowest id in each of the :func:`near_duplicate_components`."""
    key_col = unique_column_name(docs, "_key")
    row_number_col = unique_column_name(docs, "_turn")
    duplicate_keys = (
        near_duplicate_components(docs, threshold, width)
        .filter("NOT is_first")
        .select(col("key").alias(key_col))
    )
    numbered = docs.withColumn(key_col, document_key()).withColumn(
        row_number_col, row_number_by_key(docs, key_col)
    )
    return (
        numbered.filter(col(row_number_col) == 1)
        .join(duplicate_keys, key_col, "left_anti")
        .drop(key_col, row_number_col)
    )


def find_similar_pairs(
    docs: DataFrame, threshold: float = 0.75, width: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs ``(a, b, similarity)`` of distinct sets, and a ``doc_id`` to ``set_id`` mapping.

    Documents with identical sets share a ``set_id``. Shingling and edge cases follow :func:`near_duplicate_components`.
    Prefer that function for clustering, since n distinct near-duplicates produce O(n^2) pairs.
    """
    join = _GroupedPrefixJoin(docs, threshold, width)
    similar_pairs = join.verified(
        join.pairs_across(join.members.withColumn("component", col("set_id")))
    )
    membership = join.rows_with(join.members).select(
        "key.doc_id", coalesce("set_id", "row").alias("set_id")
    )
    return similar_pairs.select("a", "b", "similarity"), membership


class _GroupedPrefixJoin:
    """Materialized tables for a grouped prefix join.

    ``sets``      one row per document, with its shared shingles (rarest first) if it could match another
    ``members``   one row per distinct set that could have a match, with its group
    ``postings``  inverted index with one row per group and prefix shingle, and the ``hub`` group of that posting list
    """

    def __init__(self, docs: DataFrame, threshold: float, width: int):
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1, and width at least 1"
            )
        self.threshold = Fraction(threshold).limit_denominator(10**6)

        def compute_ordered_sets() -> DataFrame:
            blocks = store_blocks(docs, document_key())
            frequencies = aggregate_counts(
                blocks, partial(_count_document_frequencies, width)
            )
            return map_blocks(
                blocks,
                [frequencies],
                partial(_build_ordered_sets, width, self.threshold),
                _SETS_SCHEMA,
            )

        self.sets = materialize_result(
            docs.sparkSession, "shingle-sets", compute_ordered_sets
        )
        self.linkable = self.sets.filter("prefix_length > 0")
        distinct_sets = self.linkable.groupBy("group_hash", "set_hash").agg(
            F.min("row").alias("set_id")
        )
        groups = distinct_sets.groupBy("group_hash").agg(
            F.min("set_id").alias("group"), count("*").alias("n_members")
        )
        self.members = materialize(
            skew_safe_join(distinct_sets, groups, "group_hash").drop("group_hash"),
            "members",
        )
        self.postings = materialize(self._postings(), "postings")

    def rows_with(self, set_attributes: DataFrame) -> DataFrame:
        """Return each document's ``row``, ``key`` and ``size``, joined with ``set_attributes`` on ``set_hash``."""
        linkable = (
            self.linkable.select("row", "key", "size", "set_hash")
            .join(set_attributes, "set_hash")
            .drop("set_hash")
        )
        unlinkable = self.sets.filter("prefix_length <= 0").select("row", "key", "size")
        return linkable.unionByName(unlinkable, allowMissingColumns=True)

    def _postings(self) -> DataFrame:
        representatives = self.members.filter("set_id = group").select(
            col("group").alias("row"), "n_members"
        )
        prefixes = self.linkable.selectExpr(
            "row",
            "size",
            "size(shared) AS n_shared",
            "slice(shared, 1, prefix_length) AS prefix",
        )
        entries = prefixes.join(representatives, "row").select(
            "*", posexplode("prefix").alias("position", "shingle")
        )
        # Positional filter: the overlap of two sets is at most the number of shingles from their first common one
        # onwards. This gives an upper bound on the size of a matching set.
        numerator, denominator = self.threshold.as_integer_ratio()
        entries = entries.selectExpr(
            "shingle",
            "row AS group",
            "size",
            "n_members",
            "1 - (n_shared - position) / size AS rarer_share",
            f"(n_shared - position) * {numerator + denominator}L DIV {numerator} - size AS largest_partner",
        )
        # The hub is the group with the lowest share of rarer shingles. Among variants of one text, it is the least
        # edited and therefore similar to the most other variants.
        posting_stats = entries.groupBy("shingle").agg(
            F.min(struct("rarer_share", "size", "group")).group.alias("hub"),
            F.min("size").alias("smallest"),
            F.sum("n_members").alias("n_sets"),
        )
        postings = skew_safe_join(
            entries, posting_stats.filter("n_sets > 1"), "shingle"
        ).filter("smallest <= largest_partner")
        return postings.select("shingle", "group", "size", "largest_partner", "hub")

    def likely_pairs(self) -> DataFrame:
        """Pair each set with its group's representative and hubs. These few pairs connect most near-duplicates."""
        members = self.members.select("set_id", "group")
        hub_pairs = skew_safe_join(
            members, self.postings.select("group", "hub").distinct(), "group"
        ).drop("group")
        return members.union(hub_pairs).toDF("a", "b").filter("a != b").distinct()

    def pairs_across(self, members: DataFrame) -> DataFrame:
        """Return all pairs of sets that pass the filters and belong to different components of ``members``.

        The most frequent (``leading``) component in a posting list only appears on the right side of a pair, so a list
        with a single component generates no pairs, regardless of its length.
        """
        component_postings = skew_safe_join(
            self.postings, members.select("group", "component").distinct(), "group"
        )
        counts_by_shingle = (
            component_postings.groupBy("shingle", "component")
            .count()
            .groupBy("shingle")
        )
        posting_stats = counts_by_shingle.agg(
            F.max(struct("count", "component")).component.alias("leading"),
            count("*").alias("n"),
        )
        cross_component = materialize(
            skew_safe_join(
                component_postings, posting_stats.filter("n > 1"), "shingle"
            ),
            "contested",
        )
        x, y = col("x"), col("y")

        def build_join_side(entries: DataFrame, side: str) -> DataFrame:
            fields = struct("group", "component", "leading", "size", "largest_partner")
            return entries.select("shingle", fields.alias(side))

        def expand_groups(pairs: DataFrame, side: str) -> DataFrame:
            side_members = members.select("set_id", "group", "component").toDF(
                side, f"{side}_group", f"{side}_component"
            )
            return pairs.join(side_members, [f"{side}_group", f"{side}_component"])

        group_pairs = (
            build_join_side(cross_component.filter("component != leading"), "x")
            .join(build_join_side(cross_component, "y"), "shingle")
            .filter((y.component == y.leading) | (x.component < y.component))
            .filter((x["size"] <= y.largest_partner) & (y["size"] <= x.largest_partner))
            .select(x.group, x.component, y.group, y.component)
            .toDF("a_group", "a_component", "b_group", "b_component")
            .distinct()
        )
        return expand_groups(expand_groups(group_pairs, "a"), "b").select(
            "a", "b", "a_component", "b_component"
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the candidate pairs ``(a, b)`` that meet the threshold, with their Jaccard ``similarity``."""

        def select_sets(side: str) -> DataFrame:
            return self.linkable.select("row", "size", "shared").toDF(
                side, f"{side}_size", f"{side}_shared"
            )

        joined = (
            materialize(pairs, "candidates")
            .join(select_sets("b"), "b")
            .join(select_sets("a"), "a")
        )
        overlap = size(array_intersect("a_shared", "b_shared")).cast("long")
        total_size = col("a_size") + col("b_size")
        numerator, denominator = self.threshold.as_integer_ratio()
        similar_pairs = joined.filter(
            overlap * (numerator + denominator) >= total_size * numerator
        )
        return similar_pairs.select(
            *pairs.columns, (overlap / (total_size - overlap)).alias("similarity")
        )


def _merge_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel ``members`` so that components connected by ``edges`` are merged."""
    joined = members.join(
        connected_components(edges).toDF("component", "joined"), "component", "left"
    )
    return joined.withColumn("component", coalesce("joined", "component")).drop(
        "joined"
    )


def _build_shingle_sets(
    block: DocumentBlock, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted distinct shingle hashes and its sorted distinct (text index, shingle index) pairs.

    The pairs are returned as two parallel arrays.
    """
    text_indices, hashes = block.words.shingles(width)
    distinct_hashes, shingle_indices = np.unique(hashes, return_inverse=True)
    pairs = np.sort(text_indices << 32 | shingle_indices)
    pairs = pairs[run_starts(pairs)]
    return distinct_hashes, pairs >> 32, pairs & 0xFFFFFFFF


def _count_document_frequencies(
    width: int, block: DocumentBlock
) -> tuple[np.ndarray, np.ndarray]:
    distinct_hashes, _, shingle_indices = _build_shingle_sets(block, width)
    return distinct_hashes, np.bincount(shingle_indices)


def _build_ordered_sets(
    width: int, threshold: Fraction, block: DocumentBlock, totals: list[np.ndarray]
) -> pa.Table:
    distinct_hashes, text_indices, shingle_indices = _build_shingle_sets(block, width)
    frequencies = totals[0][shingle_indices]
    n_docs = len(block.labels)
    sizes = np.bincount(text_indices, minlength=n_docs)
    n_shared = np.bincount(text_indices[frequencies > 1], minlength=n_docs)
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_lengths = np.where(sizes > 0, n_shared - min_overlap + 1, 0)
    row_ids = block.first_row + np.arange(n_docs)
    ends = sizes.cumsum()
    shared = [None] * n_docs
    set_hashes = [None] * n_docs
    group_hashes = [None] * n_docs
    for i in np.flatnonzero(prefix_lengths > 0):
        doc_slice = slice(ends[i] - sizes[i], ends[i])
        shared[i] = distinct_hashes[
            shingle_indices[doc_slice][
                frequencies[doc_slice].argsort(kind="stable")[-n_shared[i] :]
            ]
        ].view(np.int64)
        # A set with shingles unique to its document cannot equal any other, so include the row id in its hash.
        set_hashes[i] = xxh3_128_digest(
            np.append(shared[i], row_ids[i] if n_shared[i] < sizes[i] else -1)
        )
        group_hashes[i] = xxh3_128_digest(
            np.append(shared[i][: prefix_lengths[i]], sizes[i])
        )
    return pa.table(
        {
            "row": row_ids,
            "key": block.labels,
            "size": sizes,
            "set_hash": pa.array(set_hashes, pa.binary()),
            "group_hash": pa.array(group_hashes, pa.binary()),
            "prefix_length": prefix_lengths,
            "shared": pa.array(shared, pa.list_(pa.int64())),
        }
    )
