"""Lightweight model test doubles that fail loudly if a job misuses them."""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
from pyspark import Accumulator, TaskContext, cloudpickle

from factward.models.encoders import HashingEncoder

# Workers cannot import the test package, so pickle these classes by value with each task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class LengthEncoder:
    """Encodes a text as its length and the size of its batch."""

    name: str = "lengths"
    dims: int = 2

    def encode(self, texts):
        return np.array([[len(text), len(texts)] for text in texts])


@dataclass(frozen=True)
class RequiredWordEncoder(HashingEncoder):
    """Raises an error if any input text does not contain ``word``."""

    word: str = ""

    def encode(self, texts):
        if not all(self.word in text for text in texts):
            raise RuntimeError("asked to encode a text that it should not have seen")
        return super().encode(texts)


@dataclass(frozen=True)
class CountingEncoder(HashingEncoder):
    """Increments an accumulator for each input that appears in ``self.texts``."""

    counter: Accumulator | None = None
    texts: frozenset[str] = frozenset()

    def encode(self, texts):
        self.counter.add(sum(text in self.texts for text in texts))
        return super().encode(texts)


class FlakyEncoder(HashingEncoder):
    """Fails the first attempt of every task to simulate executor loss."""

    def encode(self, texts):
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")
        return super().encode(texts)


class EchoGenerator:
    """Returns the prompt length, batch size and sampling settings as the completion."""

    def generate(self, prompts, sampling):
        settings = f"{sampling.max_new_tokens} {sampling.temperature} {sampling.top_p}"
        return [f"[{len(prompt)} of {len(prompts)}: {settings}]" for prompt in prompts]


class CorpusLengthEncoder:
    """Encodes a text as its length and the total length of all texts in its batch."""

    def encode(self, texts):
        return [[len(text), sum(map(len, texts))] for text in texts]
