"""Byte-level BPE encoding and decoding, from a published ``tokenizer.json``.

Within a piece of text, a segment tree holds the rank of every adjacent pair. Its root is the leftmost pair of the
lowest rank, and a merge changes three leaves, so a piece of n bytes takes n log n steps.
"""

from __future__ import annotations

import json
import sys
from array import array
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    conv,
    floor,
    length,
    regexp_replace,
    transform,
)
from tokenizers import Regex
from tokenizers.normalizers import Replace

from factward.llm.expressions import all_matches
from factward.llm.frames import with_struct_fields
from factward.workspace import ship_package

# Pre-tokenization pattern for byte-level BPE. Merges never cross pre-token (piece) boundaries.
PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECE_CACHE_SIZE = 1 << 19
_MAX_CACHED_PIECE_LENGTH = 40


def merge_pairs(
    symbols: list[int], ranks: Mapping[tuple[int, int], int], merged_ids: Sequence[int]
) -> list[int]:
    """Apply BPE merges until no adjacent pair is mergeable. The pair with rank r is replaced by ``merged_ids[r]``."""
    n, sentinel_rank = len(symbols), len(merged_ids)
    if n < 2:
        return symbols
    # Leaf n + i represents the pair starting at position i. Its key, rank * n + i, makes the leftmost pair win ties.
    symbols = [*symbols, None]
    tree = [0] * n + [
        ranks.get(pair, sentinel_rank) * n + i
        for i, pair in enumerate(zip(symbols, symbols[1:]))
    ]
    for node in range(n - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    prev_pos = list(range(-1, n))
    next_pos = list(range(1, n + 1))
    while tree[1] < sentinel_rank * n:
        rank, left = divmod(tree[1], n)
        right = next_pos[left]
        symbols[left], symbols[right] = merged_ids[rank], None
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left
        for i in (right, prev_pos[left], left) if left else (right, left):
            node = n + i
            min_key = (
                ranks.get((symbols[i], symbols[next_pos[i]]), sentinel_rank) * n + i
            )
            while node and tree[node] != min_key:
                tree[node] = min_key
                if tree[node ^ 1] < min_key:
                    min_key = tree[node ^ 1]
                node >>= 1
    return [symbol for symbol in symbols if symbol is not None]


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: the bytes for each token id, the merge rules, and the special tokens, which are never split.

    ``too_new`` holds the letters and digits that the ``tokenizers`` regex engine does not recognize as alphanumeric.
    """

    tokens: Sequence[bytes]
    ranks: Mapping[tuple[int, int], int]
    results: Sequence[int]
    byte_ids: Sequence[int]
    special_ids: Mapping[str, int]
    too_new: frozenset[str]

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        """Read a ``tokenizer.json``. One whose options this encoder would not honour is refused."""
        config = json.loads(Path(path).read_text("utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported = [
            config["normalizer"],
            pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True),
            *map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            ),
            *(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            ),
        ]
        if model["type"] != "BPE" or any(unsupported):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        token_to_id = model["vocab"]
        char_to_byte = _build_char_to_byte_map()
        special_ids = {token["content"]: token["id"] for token in added_tokens}
        tokens = {
            i: bytes(map(char_to_byte.get, token))
            for token, i in token_to_id.items()
            if token not in special_ids
        }
        tokens |= {i: token.encode() for token, i in special_ids.items()}
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        return cls(
            tokens=[tokens.get(i, b"") for i in range(max(tokens) + 1)],
            ranks={
                (token_to_id[left], token_to_id[right]): rank
                for rank, (left, right) in enumerate(merges)
            },
            results=[token_to_id[left + right] for left, right in merges],
            byte_ids=[
                token_to_id[char] for char in sorted(char_to_byte, key=char_to_byte.get)
            ],
            special_ids=special_ids,
            too_new=_find_unsupported_characters(),
        )

    def encode(self, text: str) -> bytes:
        """Encode text into token ids, packed as :data:`TOKEN_ID_DTYPE`."""
        encode_cached = self._remembered
        encode_uncached = self._encode_piece
        packed = []
        for i, part in enumerate(self._special.split(text)):
            if i % 2:
                packed.append(array("I", [self.special_ids[part]]).tobytes())
            else:
                packed += [
                    (
                        encode_cached(piece)
                        if len(piece) <= _MAX_CACHED_PIECE_LENGTH
                        else encode_uncached(piece)
                    )
                    for piece in self._split(part)
                ]
        return b"".join(packed)

    def decode(self, packed: bytes) -> str:
        """Decode packed token ids into text. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        ids = np.frombuffer(packed, TOKEN_ID_DTYPE)
        tokens = self._token_array.take(ids[ids < len(self.tokens)])
        (joined,) = pc.binary_join(
            pa.ListArray.from_arrays([0, len(tokens)], tokens), b""
        )
        return joined.as_py().decode(errors="replace")

    def _split(self, text: str) -> list[str]:
        if text.isascii() or self.too_new.isdisjoint(text):
            return self._piece.findall(text)
        masked_text = text.translate(
            {ord(char): "?" for char in self.too_new.intersection(text)}
        )
        return [
            text[match.start() : match.end()]
            for match in self._piece.finditer(masked_text)
        ]

    def _encode_piece(self, piece: str) -> bytes:
        symbols = [self.byte_ids[byte] for byte in piece.encode()]
        return array("I", merge_pairs(symbols, self.ranks, self.results)).tobytes()

    @cached_property
    def _remembered(self) -> Callable[[str], bytes]:
        return lru_cache(_PIECE_CACHE_SIZE)(self._encode_piece)

    @cached_property
    def _piece(self) -> regex.Pattern:
        return regex.compile(PRETOKENIZE_PATTERN)

    @cached_property
    def _special(self) -> regex.Pattern:
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        return regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

    @cached_property
    def _token_array(self) -> pa.Array:
        return pa.array(self.tokens, pa.binary())


class BytePairCodec:
    """Encodes and decodes columns without a shuffle. The fixed-size vocabulary is broadcast once.

    Token ids are packed into a binary value of little-endian 32-bit integers, which trainers read directly and Spark
    transfers in a single copy. Use :meth:`unpack` to convert it to an array. Duplicate rows produce identical results,
    empty input produces empty output, and an output column overwrites an input column of the same name.
    """

    def __init__(self, spark: SparkSession, path: str | Path):
        ship_package(spark)
        self._shared = spark.sparkContext.broadcast(Vocabulary.load(path))

    def encode(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "ids"
    ) -> DataFrame:
        """Add a column of token ids, with no extra tokens, truncation or padding. Null text yields no tokens."""
        vocab_bc = self._shared

        @arrow_udf("binary")
        def encode(texts: pa.Array) -> pa.Array:
            return pa.array(
                (vocab_bc.value.encode(text.as_py() or "") for text in texts),
                pa.binary(),
                size=len(texts),
            )

        return docs.withColumn(output_col, encode(col(text_col).cast("string")))

    def decode(
        self, df: DataFrame, ids_col: str = "ids", output_col: str = "decoded"
    ) -> DataFrame:
        """Add a column of decoded text, including special tokens. A null sequence decodes to an empty string."""
        vocab_bc = self._shared

        @arrow_udf("string")
        def decode(packed: pa.Array) -> pa.Array:
            return pa.array(
                (vocab_bc.value.decode(ids.as_py() or b"") for ids in packed),
                pa.string(),
                size=len(packed),
            )

        return df.withColumn(output_col, decode(ids_col))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Add ``ids`` and ``decoded`` in one UDF. Chaining ``encode`` and ``decode`` makes Spark encode twice."""
        vocab_bc = self._shared

        @arrow_udf("ids binary, decoded string")
        def round_trip(texts: pa.Array) -> pa.Array:
            ids = [vocab_bc.value.encode(text.as_py() or "") for text in texts]
            decoded = pa.array(
                map(vocab_bc.value.decode, ids), pa.string(), size=len(ids)
            )
            return pa.StructArray.from_arrays(
                [pa.array(ids, pa.binary()), decoded], ["ids", "decoded"]
            )

        return with_struct_fields(docs, round_trip(col("text").cast("string")))

    @staticmethod
    def count(ids: Column) -> Column:
        return floor(length(ids) / TOKEN_ID_DTYPE.itemsize)

    @staticmethod
    def unpack(ids: Column) -> Column:
        """Convert packed token ids to ``array<int>``."""
        big_endian = regexp_replace(F.hex(ids), "(..)(..)(..)(..)", "$4$3$2$1")
        return transform(
            all_matches(big_endian, ".{8}"),
            lambda hex_id: conv(hex_id, 16, 10).cast("int"),
        )


@cache
def _find_unsupported_characters() -> frozenset[str]:
    """Find letters and digits unknown to the reference ``tokenizers`` engine, whose Unicode tables may be older."""
    alphanumeric = r"[\p{L}\p{N}]+"
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    return frozenset(
        Replace(Regex(alphanumeric), "").normalize_str(
            "".join(regex.findall(alphanumeric, all_chars))
        )
    )


def _build_char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable Latin-1 maps to itself; other bytes use code points from 256 up."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }
