"""Tokenizer vocabularies. Each holds its file's contents in memory, so the file is only needed on the driver."""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cache
from pathlib import Path
from typing import Any, Protocol

DEFAULT_VOCABULARY = "piece_bpe_32k.model"


class Vocabulary(Protocol):
    start_id: int
    end_id: int
    special_ids: Sequence[int]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Encode each text as token ids. Special tokens in the text map to their ids, but none are added."""

    def decode(self, sequences: list[list[int]]) -> list[str]:
        """Decode each sequence of non-special token ids to text."""


@dataclass(frozen=True)
class SentencePieceVocabulary:
    """Vocabulary backed by a SentencePiece model. Segments between special tokens are encoded independently."""

    model: bytes = field(repr=False)

    @property
    def start_id(self) -> int:
        return _load_sentencepiece_processor(self.model).bos_id()

    @property
    def end_id(self) -> int:
        return _load_sentencepiece_processor(self.model).eos_id()

    @property
    def special_ids(self) -> tuple[int, ...]:
        return (
            _load_sentencepiece_processor(self.model).unk_id(),
            self.start_id,
            self.end_id,
        )

    def encode(self, texts: list[str]) -> list[list[int]]:
        processor = _load_sentencepiece_processor(self.model)
        special_tokens = {
            processor.id_to_piece(token_id): [token_id] for token_id in self.special_ids
        }
        split = re.compile("(" + "|".join(map(re.escape, special_tokens)) + ")").split
        sequences = []
        for text in texts:
            ids: list[int] = []
            for segment in filter(None, split(text)):
                ids += special_tokens.get(segment) or processor.encode(segment)
            sequences.append(ids)
        return sequences

    def decode(self, sequences: list[list[int]]) -> list[str]:
        processor = _load_sentencepiece_processor(self.model)
        return [processor.decode(ids) if ids else "" for ids in sequences]


@cache
def _load_sentencepiece_processor(model: bytes) -> Any:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


@dataclass(frozen=True)
class JsonVocabulary:
    """A ``tokenizer.json`` of the ``tokenizers`` package, as most published language models come with."""

    definition: str = field(repr=False)
    start_token: str = "<s>"
    end_token: str = "</s>"

    @property
    def start_id(self) -> int:
        return self._id_of(self.start_token)

    @property
    def end_id(self) -> int:
        return self._id_of(self.end_token)

    @property
    def special_ids(self) -> tuple[int, ...]:
        added_tokens = _load_json_tokenizer(self.definition).get_added_tokens_decoder()
        return tuple(
            sorted(
                token_id for token_id, token in added_tokens.items() if token.special
            )
        )

    def _id_of(self, token: str) -> int:
        token_id = _load_json_tokenizer(self.definition).token_to_id(token)
        if token_id is None:
            raise ValueError(f"the vocabulary has no token {token}")
        return token_id

    def encode(self, texts: list[str]) -> list[list[int]]:
        tokenizer = _load_json_tokenizer(self.definition)
        return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]

    def decode(self, sequences: list[list[int]]) -> list[str]:
        tokenizer = _load_json_tokenizer(self.definition)
        return [tokenizer.decode(ids) for ids in sequences]


@cache
def _load_json_tokenizer(definition: str) -> Any:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a local ``.json`` or SentencePiece vocabulary. Defaults to the 32,000-token model in ``TOKENIZER_DIR``."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a vocabulary file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_VOCABULARY}"
        )
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return (
        JsonVocabulary(file.read_text("utf-8"))
        if file.suffix == ".json"
        else SentencePieceVocabulary(file.read_bytes())
    )
