"""Text generators: small picklable objects that tasks use to complete prompts."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache
from typing import Any, Protocol


@dataclass(frozen=True)
class SamplingConfig:
    """The settings handed to the generator with every batch."""

    max_new_tokens: int = 128
    temperature: float = 0.4
    top_p: float = 0.9


DEFAULT_SAMPLING = SamplingConfig()


class Generator(Protocol):
    def generate(self, prompts: list[str], sampling: SamplingConfig) -> list[str]:
        """The new text for each prompt, without the prompt itself."""


@dataclass(frozen=True)
class QuotingGenerator:
    """Replies without a language model: it quotes the prompt's context, or says that it has none.

    It lets the answering jobs run where no model is installed. Words count as tokens, and nothing is sampled.
    """

    def generate(self, prompts: list[str], sampling: SamplingConfig) -> list[str]:
        return [
            " ".join(self._reply(prompt).split()[: sampling.max_new_tokens])
            for prompt in prompts
        ]

    @staticmethod
    def _reply(prompt: str) -> str:
        context = re.match(r"\nContext:\n(.*?)\nQuestion: ", prompt, re.DOTALL)
        return context[1] if context else f"The records say nothing about: {prompt}"


@dataclass(frozen=True)
class NeuralGenerator:
    """A causal language model run by the ``transformers`` package, which must be installed on the executors.

    ``model`` is its name or folder, and ``adapter`` that of a LoRA adapter tuned for it. Each Python worker
    loads them once and keeps them for later tasks.
    """

    model: str
    adapter: str | None = None

    def generate(self, prompts: list[str], sampling: SamplingConfig) -> list[str]:
        replies = _load_text_pipeline(self.model, self.adapter)(
            prompts,
            batch_size=len(prompts),
            return_full_text=False,
            do_sample=sampling.temperature > 0,
            **vars(sampling),
        )
        return [reply[0]["generated_text"] for reply in replies]


@cache
def _load_text_pipeline(model: str, adapter: str | None) -> Any:
    from transformers import pipeline

    complete = pipeline("text-generation", model=model, device_map="auto")
    if adapter:
        complete.model.load_adapter(adapter)
    # Prompts of one batch differ in length, and generation continues from their right end.
    complete.tokenizer.padding_side = "left"
    complete.tokenizer.pad_token = (
        complete.tokenizer.pad_token or complete.tokenizer.eos_token
    )
    return complete
