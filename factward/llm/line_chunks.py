"""Removing runs of lines that the corpus repeats, with built-in functions only.

A text is cut into chunks wherever the rolling hash of its line hashes has a local minimum (Bjørner et al., 2010).
A cut depends only on the few lines around it, so a passage is cut alike wherever it stands. Two minima are never
neighbours, so such a chunk has at least two lines, and three on average.

These cuts alone would leave the ends of a passage, and all of a short one, in chunks with lines that differ from text
to text. So, as in frequency-based chunking (Lu, Jin and Du, 2010), the rolling hash starts anew at both ends of each
stretch whose seams recur. A seam is a pair of neighbouring lines.

Where a stretch ends depends on what else its text shares, so two occurrences of a passage may still be cut differently.
Each recurring seam is therefore a chunk as well, which matches whatever lines stand around it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_except,
    array_intersect,
    array_join,
    array_prepend,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    element_at,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    regexp_count,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from factward.llm.expressions import WORD_PATTERN, let, record
from factward.llm.frames import (
    hint_shuffle_hash,
    join_document_results,
    document_key,
    unique_column_name,
    materialize_result,
)
from factward.workspace import materialize

_SALT_BUCKETS = 1024


@dataclass(frozen=True)
class ChunkingConfig:
    """How texts are cut.

    ``window``     lines that enter the rolling hash
    ``radius``     a cut needs the lowest hash within so many lines; a larger radius gives longer chunks
    ``long_line``  a line of more words is a passage in itself, and so also a chunk of its own; None for no such lines
    """

    window: int = 2
    radius: int = 1
    long_line: int | None = 50

    def __post_init__(self) -> None:
        if self.window < 1 or self.radius < 1:
            raise ValueError("window and radius must be at least 1")


def remove_repeated_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """``docs`` with every repeated chunk taken out of ``text``, but for its first occurrence in the corpus.

    First means lowest ``doc_id`` (null last), then earliest line. Hashes only select the chunks whose bytes are then
    compared. A short line that repeats on its own stays. Lines without words are not compared, and stay or go with
    the line before them.

    Adds ``n_removed_chunks``, in which chunks that overlap count as one, and ``n_removed_lines``, in place of any
    columns so named. A text that loses all its lines becomes empty, and a null one stays null. Rows of equal id and
    text are one document and get equal results. An empty table stays empty.
    """

    def fields(ranges: Column) -> Column:
        n_lines = aggregate(
            ranges, lit(0).cast("long"), lambda n, lines: n + lines.end - lines.start
        )
        return record(
            text=_remove_line_ranges(ranges),
            n_removed_chunks=size(ranges).cast("long"),
            n_removed_lines=n_lines,
        )

    return join_document_results(
        docs,
        _find_duplicate_ranges(docs, chunking),
        lambda own: fields(coalesce(own.ranges, array())),
    )


def without_repeated_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """As :func:`remove_repeated_chunks`, but adding no column and dropping the rows that lose all their words."""
    changed = unique_column_name(docs, "_changed")

    def fields(own: Column) -> Column:
        return record(
            **{"text": _remove_line_ranges(own.ranges), changed: own.isNotNull()}
        )

    cleaned = join_document_results(
        docs, _find_duplicate_ranges(docs, chunking), fields
    )
    return cleaned.filter(~col(changed) | col("text").rlike(WORD_PATTERN)).drop(changed)


def line_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """One row per chunk: its document's ``key``, its lines ``start:end`` and its ``hash``. No text is shuffled."""
    lines = col("lines")
    outlines = materialize(
        docs.select(document_key().alias("key"), _outline().alias("lines")).distinct(),
        "outlines",
    )
    marked = outlines.join(
        hint_shuffle_hash(_find_repeated_boundaries(outlines)), "key", "left"
    )
    stretches = marked.select(
        "key",
        explode(_build_segment_and_boundary_chunks(coalesce("seams", array()))).alias(
            "lines"
        ),
    )
    pieces = stretches.select(
        "key",
        explode(_split_at_cuts(_find_cut_points(lines.hash, chunking))).alias("lines"),
    )
    chunks = pieces.filter(size(lines) > 1)
    if chunking.long_line is not None:
        long_lines = F.filter(lines, lambda line: line.n_words > chunking.long_line)
        chunks = chunks.union(
            outlines.select(
                "key", explode(transform(long_lines, lambda line: array(line)))
            )
        )
    start = lines[0].start
    end = element_at(lines, -1).end
    return chunks.select(
        "key", start.alias("start"), end.alias("end"), _chunk_hash(lines).alias("hash")
    )


def _find_duplicate_ranges(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """The ``ranges`` of lines that each document ``key`` loses."""

    def compare() -> DataFrame:
        chunks = materialize(line_chunks(docs, chunking), "chunks")
        suspects = materialize(
            _with_chunk_bytes(
                _filter_repeated_hashes(chunks, xxhash64("key", "start")), docs
            ),
            "suspects",
        )
        place = ["key", "start", "end"]
        firsts = suspects.groupBy("hash", "bytes").agg(
            F.min(struct(*place)).alias("first")
        )
        kept = firsts.select(col("first").withField("hash", col("hash")).alias("first"))
        # In a run of equal lines a chunk can overlap its own first occurrence, and is then no copy of it.
        overlaps = expr(
            "key = first.key AND hash = first.hash AND start >= first.start AND start < first.end"
        )
        return _merge_ranges(
            suspects.drop("bytes").join(hint_shuffle_hash(kept), overlaps, "left_anti")
        )

    return materialize_result(docs.sparkSession, "repeated-chunks", compare)


def _merge_ranges(chunks: DataFrame) -> DataFrame:
    """For each ``key``, the sorted ``ranges`` that its chunks cover. Chunks that overlap make one range."""
    in_order = Window.partitionBy("key").orderBy("start", desc("end"))
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opening = chunks.withColumn("opens", coalesce(reached <= col("start"), lit(True)))
    numbered = opening.withColumn("range", count_if("opens").over(in_order))
    merged = numbered.groupBy("key", "range").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy("key").agg(
        sort_array(collect_list(struct("start", "end"))).alias("ranges")
    )


def _filter_repeated_hashes(rows: DataFrame, place: Column) -> DataFrame:
    """The rows whose ``hash`` occurs in more than one ``place``. A hash that most documents have is split by a salt."""
    salted = rows.withColumn("salt", pmod(F.hash("key"), lit(_SALT_BUCKETS)))
    parts = salted.groupBy("hash", "salt").agg(
        F.min(place).alias("least"), F.max(place).alias("greatest")
    )
    whole = Window.partitionBy("hash")
    recurring = parts.withColumn(
        "recurs", F.min("least").over(whole) < F.max("greatest").over(whole)
    ).filter("recurs")
    return salted.join(
        hint_shuffle_hash(recurring), ["hash", "salt"], "left_semi"
    ).drop("salt")


def _with_chunk_bytes(chunks: DataFrame, docs: DataFrame) -> DataFrame:
    """``chunks`` with the ``bytes`` of their lines that have words."""

    def filled(lines: Column) -> Column:
        def fill(chunk: Column) -> Column:
            wordy = F.filter(
                _slice_range(lines, chunk.start, chunk.end),
                lambda line: line.rlike(WORD_PATTERN),
            )
            return chunk.withField("bytes", array_join(wordy, "\n").cast("binary"))

        return transform("chunks", fill)

    wanted = chunks.groupBy("key").agg(
        collect_list(struct("start", "end", "hash")).alias("chunks")
    )
    texts = docs.select(document_key().alias("key"), "text").join(
        hint_shuffle_hash(wanted), "key"
    )
    return texts.select("key", inline(let(_split_lines(), filled)))


def _split_lines() -> Column:
    return split("text", "\n")


def _slice_range(items: Column, start: Column, end: Column) -> Column:
    return F.slice(items, start + 1, end - start)


def _chunk_hash(lines: Column) -> Column:
    return xxhash64(lines.hash)


def _outline() -> Column:
    """The ``hash`` and ``n_words`` of each line with words, and its ``start:end`` with the blank lines after it."""

    def measured(line: Column, i: Column) -> Column:
        return record(
            hash=xxhash64(line), n_words=regexp_count(line, lit(WORD_PATTERN)), start=i
        )

    def outline(lines: Column) -> Column:
        def with_ends(wordy: Column) -> Column:
            return transform(
                wordy,
                lambda line, i: line.withField(
                    "end", coalesce(get(wordy, i + 1).start, size(lines))
                ),
            )

        return let(
            F.filter(transform(lines, measured), lambda line: line.n_words > 0),
            with_ends,
        )

    return let(_split_lines(), outline)


def _find_repeated_boundaries(outlines: DataFrame) -> DataFrame:
    """For each ``key``, the numbers of its ``seams`` that recur. Seam i lies just before line i.

    Copies of a whole text count once, so that they do not hide the ends of a passage within it.
    """
    lines = col("lines")
    hashes = transform(
        lines, lambda line, i: xxhash64(get(lines, i - 1).hash, line.hash)
    )
    seams = outlines.select("key", posexplode(hashes).alias("seam", "hash")).filter(
        "seam > 0"
    )
    shared = _filter_repeated_hashes(seams, xxhash64("key.text_hash", "seam"))
    return shared.groupBy("key").agg(collect_list("seam").alias("seams"))


def _build_segment_and_boundary_chunks(seams: Column) -> Column:
    """``lines`` cut at both ends of each run of recurring ``seams``, followed by the two lines of each such seam.

    A line that the cuts leave on its own is paired with its neighbour, so that the chunks cover the whole text.
    """
    lines = col("lines")

    def cut_at(ends: Column) -> Column:
        lasts = transform(array_append(ends, size(lines)), lambda end: end - 1)
        alone = array_intersect(array_prepend(ends, 0), lasts)
        joining = F.filter(
            transform(alone, lambda i: greatest(i, lit(1))),
            lambda seam: seam < size(lines),
        )
        pairs = transform(
            array_union(seams, joining),
            lambda seam: array(lines[seam - 1], lines[seam]),
        )
        return concat(_split_at_cuts(ends), pairs)

    beside = flatten(transform(seams, lambda seam: array(seam - 1, seam + 1)))
    return let(sort_array(array_except(beside, seams)), cut_at)


def _split_at_cuts(cuts: Column) -> Column:
    """The pieces into which the sorted ``cuts`` divide ``lines``."""
    lines = col("lines")

    def pieces(at: Column) -> Column:
        starts = array_prepend(at, 0)
        ends = array_append(at, size(lines))
        return zip_with(
            starts, ends, lambda start, end: _slice_range(lines, start, end)
        )

    return let(cuts, pieces)


def _find_cut_points(line_hashes: Column, chunking: ChunkingConfig) -> Column:
    """The numbers of the lines that begin a new chunk."""

    def roll(hashes: Column) -> Column:
        # A gear hash: each step shifts the older lines by one bit and takes the new line in.
        def ending_at(_: Column, i: Column) -> Column:
            recent = [
                coalesce(get(hashes, i - age), lit(0))
                for age in reversed(range(chunking.window))
            ]
            return reduce(
                lambda state, line: shiftleft(state, 1).bitwiseXOR(line), recent
            )

        return transform(hashes, ending_at)

    def minima(rolled: Column) -> Column:
        def cut(own: Column, i: Column) -> Column:
            rivals = [
                get(rolled, i + step)
                for step in range(-chunking.radius, chunking.radius + 1)
                if step
            ]
            return when(i.between(2, size(rolled) - 2) & (own < least(*rivals)), i)

        return array_compact(transform(rolled, cut))

    return let(let(line_hashes, roll), minima)


def _remove_line_ranges(ranges: Column) -> Column:
    def remainder(lines: Column) -> Column:
        starts = array_prepend(ranges.end, 0)
        ends = array_append(ranges.start, size(lines))
        return array_join(
            flatten(
                zip_with(
                    starts, ends, lambda start, end: _slice_range(lines, start, end)
                )
            ),
            "\n",
        )

    return when(size(ranges) > 0, let(_split_lines(), remainder)).otherwise(col("text"))
