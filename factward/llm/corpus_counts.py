"""Compute corpus-wide n-gram counts and join them back to each document.

Logically this is an aggregation followed by a join, but one row per n-gram would shuffle many times the size of the
corpus, and the count table is far too large to broadcast. Documents are instead processed in blocks of about a
million words:

1. Each block pre-aggregates its n-grams, range-partitions their hashes and sends one packed request row per shard.
2. Each shard sums the counts it receives and responds to every request with the totals, in the same hash order.
3. Each block is joined with its responses.

An n-gram is sent once per block regardless of its frequency, so there are no hot keys. The number of shards grows
with the corpus, and no task holds more than one block or shard at a time. N-grams are identified by 64-bit hashes.

With millions of shards, each request row would hold a single hash. A sender therefore targets at most
:data:`FAN_OUT` ranges. If those are too wide, relays merge the requests for a range and forward them to narrower
ranges, as in a tree aggregation. Three levels are enough for 10^15 words.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from factward.llm.words import TokenizedTexts, run_starts, text_slices
from factward.operators.frames import union_by_name
from factward.workspace import materialize, ship_package

WORDS_PER_SHARD = 1 << 20
FAN_OUT = 1 << 10
_ROW_BITS = 33
_REQUESTS = "sender long, shard long, gaps binary, counts binary"
_ANSWERS = "sender long, shard long, totals binary, mass long, distinct long"


@dataclass(frozen=True)
class DocumentBlock:
    """Tokenized documents and their ``labels``. Row ids are consecutive from ``first_row`` and unique in the corpus."""

    first_row: int
    labels: pa.StructArray
    words: TokenizedTexts

    @classmethod
    def read(cls, batch: pa.Table | pa.RecordBatch, i: int) -> DocumentBlock:
        lengths, codes = (
            _decompress_numbers(batch[name][i].as_py()).view(np.int64)
            for name in ("lengths", "codes")
        )
        vocabulary = np.frombuffer(batch["vocabulary"][i].as_py(), np.uint64)
        return cls(
            batch["block"][i].as_py(),
            batch["labels"][i].values,
            TokenizedTexts(lengths, codes, vocabulary),
        )


def store_blocks(docs: DataFrame, labels: Column) -> DataFrame:
    """Tokenize the texts once and materialize them in blocks, with a ``labels`` struct per document.

    Materializing keeps the blocks stable across downstream task retries, regardless of the row order of ``docs``.
    """

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_row = TaskContext.get().partitionId() << _ROW_BITS
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                rows = batch[row_slice]
                words = TokenizedTexts.of(rows["text"])
                yield pa.record_batch(
                    {
                        "block": [first_row],
                        "size": [len(words.codes) + len(rows)],
                        "labels": pa.ListArray.from_arrays(
                            [0, len(rows)], rows["labels"]
                        ),
                        "lengths": [_compress_numbers(words.lengths)],
                        "codes": [_compress_numbers(words.codes)],
                        "vocabulary": [words.vocabulary.tobytes()],
                    }
                )
                first_row += len(rows)

    ship_package(docs.sparkSession)
    input_df = docs.select(labels.alias("labels"), col("text").cast("string"))
    label_type = input_df.schema["labels"].dataType.simpleString()
    schema = f"block long, size long, labels array<{label_type}>, lengths binary, codes binary, vocabulary binary"
    return materialize(input_df.mapInArrow(encode_blocks, schema), "word-blocks")


def aggregate_counts(
    blocks: DataFrame,
    count_fn: Callable[[DocumentBlock], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Return the corpus-wide totals for the hashes in each block.

    ``count_fn`` returns a block's sorted distinct hashes and their counts. Summed over the result, ``mass`` is the
    total of all counts and ``distinct`` is the number of hashes with a nonzero count.
    """
    corpus_size = blocks.agg(F.sum("size")).first()[0] or 0
    required_shards = (
        max(
            corpus_size // WORDS_PER_SHARD,
            blocks.sparkSession.sparkContext.defaultParallelism,
        )
        + 1
    )
    n_shards = min(required_shards, FAN_OUT)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            DocumentBlock.read(batch, i) for batch in batches for i in range(len(batch))
        ):
            hashes, counts = count_fn(block)
            if len(hashes):
                yield _requests(block.first_row, hashes, counts, n_shards)

    return _compute_count_responses(
        blocks.mapInArrow(build_requests, _REQUESTS), n_shards, required_shards
    )


def map_blocks(
    blocks: DataFrame,
    totals: Sequence[DataFrame],
    map_fn: Callable[[DocumentBlock, list[np.ndarray]], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to each block and its totals from each :func:`aggregate_counts` result, in hash order."""

    def process_block(block_table: pa.Table, responses: pa.Table) -> pa.Table:
        block_totals = [
            _unpack_totals(responses.filter(pc.equal(responses["number"], index)))
            for index in indices
        ]
        return map_fn(DocumentBlock.read(block_table, 0), block_totals)

    indices = range(len(totals))
    responses = union_by_name(
        totals[i].select("sender", "shard", "totals", lit(i).alias("number"))
        for i in indices
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("sender"))
        .applyInArrow(process_block, schema)
    )


def _compute_count_responses(
    requests: DataFrame, n_shards: int, required_shards: int
) -> DataFrame:
    """Compute and materialize the responses to requests partitioned into ``n_shards`` hash ranges.

    Recurses through relays until there are at least ``required_shards`` ranges, so that each fits in memory.
    """

    def aggregate_shard(shard_requests: pa.Table) -> pa.Table:
        merged = _MergedRequests(shard_requests)
        return merged.answers(
            merged.counts, merged.counts.sum(), np.count_nonzero(merged.counts)
        )

    if n_shards >= required_shards:
        return materialize(
            requests.groupBy("shard").applyInArrow(aggregate_shard, _ANSWERS),
            "corpus-totals",
        )
    relays_per_shard = math.ceil(required_shards / n_shards)
    n_subshards = n_shards * min(relays_per_shard, FAN_OUT)

    def forward_requests(relay_requests: pa.Table) -> pa.Table:
        merged = _MergedRequests(relay_requests)
        return pa.table(
            _requests(
                relay_requests["relay"][0].as_py(),
                merged.hashes,
                merged.counts,
                n_subshards,
            )
        )

    def split_responses(relay_requests: pa.Table, responses: pa.Table) -> pa.Table:
        return _MergedRequests(relay_requests).answers(
            _unpack_totals(responses),
            *(pc.sum(responses[name]).as_py() for name in ("mass", "distinct")),
        )

    relay_id = col("shard") * relays_per_shard + pmod(
        xxhash64("sender"), lit(relays_per_shard)
    )
    routed = materialize(requests.withColumn("relay", relay_id), "requests")
    responses = _compute_count_responses(
        routed.groupBy("relay").applyInArrow(forward_requests, _REQUESTS),
        n_subshards,
        required_shards,
    )
    sender_responses = (
        routed.groupBy("relay")
        .cogroup(responses.groupBy("sender"))
        .applyInArrow(split_responses, _ANSWERS)
    )
    return materialize(sender_responses, "corpus-totals")


def _requests(
    sender: int, hashes: np.ndarray, counts: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    shard_ids = (hashes // np.uint64(2**64 // n_shards + 1)).astype(np.int64)
    starts = run_starts(shard_ids)
    return pa.record_batch(
        {
            "sender": np.full(len(starts), sender),
            "shard": shard_ids[starts],
            "gaps": [
                _compress_numbers(np.diff(chunk, prepend=np.uint64(0)))
                for chunk in np.split(hashes, starts[1:])
            ],
            "counts": [
                _compress_numbers(chunk) for chunk in np.split(counts, starts[1:])
            ],
        }
    )


class _MergedRequests:
    """A group of requests merged into sorted distinct ``hashes`` and their summed ``counts``."""

    def __init__(self, requests: pa.Table):
        request_hashes = [
            _decompress_numbers(deltas).cumsum()
            for deltas in requests["gaps"].to_pylist()
        ]
        counts = np.concatenate(
            [_decompress_numbers(packed) for packed in requests["counts"].to_pylist()]
        )
        self._requests = requests
        self._ends = np.cumsum([len(hashes) for hashes in request_hashes])
        self.hashes, self._places = np.unique(
            np.concatenate(request_hashes), return_inverse=True
        )
        self.counts = np.bincount(self._places, counts).astype(np.int64)

    def answers(self, totals: np.ndarray, mass: int, distinct: int) -> pa.Table:
        """Build one response per request from ``totals``, which is aligned with :attr:`hashes`.

        Only the first response carries ``mass`` and ``distinct``, to avoid double counting.
        """
        is_first = np.arange(len(self._ends)) == 0
        return pa.table(
            {
                "sender": self._requests["sender"],
                "shard": self._requests["shard"],
                "totals": [
                    _compress_numbers(chunk)
                    for chunk in np.split(totals[self._places], self._ends[:-1])
                ],
                "mass": is_first * mass,
                "distinct": is_first * distinct,
            }
        )


def _unpack_totals(responses: pa.Table) -> np.ndarray:
    """Decode one sender's responses into an array of totals, in hash order."""
    shard_totals = map(
        _decompress_numbers, responses.sort_by("shard")["totals"].to_pylist()
    )
    return np.concatenate([np.empty(0, np.uint64), *shard_totals]).view(np.int64)


def _compress_numbers(numbers: np.ndarray) -> bytes:
    """Compress integers with zstd, byte-shuffling first so the high bytes of small values take almost no space."""
    return zstandard.compress(
        numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _decompress_numbers(packed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(8, -1)
        .T.ravel()
        .view("<u8")
    )
