"""Two-stage language identification: predict the language family, then the language within it.

A one-vs-rest linear SVM per family selects the family. Within that family, one-vs-one SVMs, each trained on a
single pair of languages, vote on the language. All SVMs use hashed byte n-grams as features.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence, Set
from dataclasses import dataclass
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_distinct,
    inline,
    row_number,
    when,
)

from factward.functions.vectors import deterministic_uniform
from factward.llm.frames import with_struct_fields
from factward.workspace import ship_package

UNDETERMINED = "und"
FEATURE_BITS = 14
MAX_NGRAM_LENGTH = 4
# Limits the model size to 128 MB, since it is collected to the driver and broadcast.
MAX_SVMS = 2048

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "germanic": "af da de en is nb nl nn no sv".split(),
    "romance": "ca es fr gl it pt ro".split(),
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk".split(),
    "baltic": "lt lv".split(),
    "uralic": "et fi hu".split(),
    "turkic": "az kk tr uz".split(),
    "indo-iranian": "bn fa hi mr ne ur".split(),
    "semitic": "ar he mt".split(),
    "austronesian": "id ms tl".split(),
}

_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_GOLDEN_RATIO = np.uint32(2654435761)


@dataclass(frozen=True)
class LanguageFamily:
    name: str
    languages: tuple[str, ...]


@dataclass(frozen=True)
class LanguageClassifier:
    """Trained SVMs. ``family_weights`` has a row per family; ``pair_weights[i]`` a row per language pair in family i."""

    families: Sequence[LanguageFamily]
    family_weights: np.ndarray
    pair_weights: Sequence[np.ndarray]

    def predict(self, text: str | None) -> tuple[str, str | None, float]:
        """Return the language, its family and a confidence. Vote ties are broken by total margin, then by name."""
        if text is None or not self.families:
            return UNDETERMINED, None, 0.0
        features = _extract_features(text)
        family_margins = self.family_weights @ features
        family_idx = family_margins.argmax()
        family = self.families[family_idx]
        pair_margins = np.zeros((len(family.languages),) * 2)
        for (i, j), margin in zip(
            combinations(range(len(pair_margins)), 2),
            self.pair_weights[family_idx] @ features,
        ):
            pair_margins[i, j], pair_margins[j, i] = margin, -margin
        lang_idx = np.lexsort(
            (-pair_margins.sum(axis=1), -(pair_margins > 0).sum(axis=1))
        )[0]
        min_margin = np.delete(pair_margins[lang_idx], lang_idx).min(initial=np.inf)
        return (
            family.languages[lang_idx],
            family.name,
            _margin_to_confidence(family_margins[family_idx])
            * _margin_to_confidence(min_margin),
        )


def train_language_classifier(
    labelled_docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    max_examples: int = 1000,
    cost: float = 10.0,
) -> LanguageClassifier:
    """Train the SVMs in parallel on the ``text`` and ``lang`` columns of ``labelled_docs``.

    Each SVM is trained on at most ``max_examples`` distinct full texts per class, sampled by hash and evenly across
    the languages in that class. ``cost`` is the SVM's C parameter, which trades training error against margin width.
    Rows with no label or no letters are ignored, and duplicate rows count once.
    """
    valid_docs = labelled_docs.filter(col("lang").isNotNull() & _has_letter()).select(
        "lang", "text"
    )
    lang_counts = dict(
        valid_docs.groupBy("lang")
        .agg(count_distinct(deterministic_uniform("text")))
        .take(MAX_SVMS + 1)
    )
    observed_families = _group_by_family(sorted(lang_counts), families)
    lang_pairs = [
        [({lang_a}, {lang_b}) for lang_a, lang_b in combinations(family.languages, 2)]
        for family in observed_families
    ]
    svm_classes = [
        *(
            ({*family.languages}, lang_counts.keys() - family.languages)
            for family in observed_families
        ),
        *chain(*lang_pairs),
    ]
    if len(svm_classes) > MAX_SVMS:
        raise ValueError(f"these labels would need more than {MAX_SVMS} machines")

    def fit(examples: pa.Table) -> pa.Table:
        sorted_examples = examples.sort_by(
            [("text", "ascending"), ("sign", "ascending")]
        )
        svm_weights = _fit_svm(
            sorted_examples["text"].to_pylist(),
            sorted_examples["sign"].to_pylist(),
            cost,
        )
        return pa.table(
            {"machine": examples["machine"][:1], "weights": [svm_weights.tobytes()]}
        )

    ship_package(labelled_docs.sparkSession)
    examples_by_svm = _sample_training_examples(
        valid_docs, lang_counts, svm_classes, max_examples
    ).groupBy("machine")
    weights = np.zeros((len(svm_classes), 1 << FEATURE_BITS), np.float32)
    for svm_idx, weight_bytes in examples_by_svm.applyInArrow(
        fit, "machine int, weights binary"
    ).collect():
        weights[svm_idx] = np.frombuffer(weight_bytes, np.float32)
    family_weights, *pair_weights = np.split(
        weights, np.cumsum([len(observed_families), *map(len, lang_pairs)])[:-1]
    )
    return LanguageClassifier(observed_families, family_weights, pair_weights)


def _sample_training_examples(
    docs: DataFrame,
    lang_counts: Mapping[str, int],
    svm_classes: Sequence[tuple[Set[str], Set[str]]],
    max_examples: int,
) -> DataFrame:
    """Sample up to ``max_examples`` texts per SVM and class, with the SVM index (``machine``) and label (``sign``)."""

    def get_svm_labels(lang: str) -> list[tuple[int, int]]:
        return [
            (i, label)
            for i, (positive, negative) in enumerate(svm_classes)
            if (label := (lang in positive) - (lang in negative))
        ]

    def limit_per_group(
        examples: DataFrame,
        group_cols: Sequence[str],
        order_cols: Sequence[Column | str],
    ) -> DataFrame:
        ranked = examples.withColumn(
            "turn",
            row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols)),
        )
        return ranked.filter(col("turn") <= max_examples)

    schema = "lang string, size long, uses array<struct<machine: int, sign: int>>"
    languages = docs.sparkSession.createDataFrame(
        [(lang, size, get_svm_labels(lang)) for lang, size in lang_counts.items()],
        schema,
    )
    # Downsample by hash first, so that only about twice the sample size is shuffled.
    downsampled = (
        docs.join(broadcast(languages), "lang")
        .filter(deterministic_uniform("text") * col("size") <= 2 * max_examples)
        .distinct()
    )
    sample = limit_per_group(
        downsampled, ["lang"], [deterministic_uniform("text"), "text"]
    ).select("lang", "text", "turn", inline("uses"))
    return limit_per_group(sample, ["machine", "sign"], ["turn", "lang"])


def identify_languages(docs: DataFrame, model: LanguageClassifier) -> DataFrame:
    """Add ``lang_pred``, ``family`` and a ``score`` from 0 to 1 to ``docs``, using only the full ``text``.

    Texts that are null or have no letters get ``und``, a null family and score 0, as do all texts if the model is
    empty. Duplicate rows get identical results, empty input gives empty output, and existing columns with these
    names are replaced. Does not shuffle.
    """
    ship_package(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("lang_pred string, family string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {"lang_pred": pa.string(), "family": pa.string(), "score": pa.float64()}
        )
        return pa.array(
            [broadcast_model.value.predict(text.as_py()) for text in texts], result_type
        )

    return with_struct_fields(
        docs, predict(when(_has_letter(), col("text").cast("string")))
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, Sequence[str]]
) -> list[LanguageFamily]:
    family_by_lang = {
        lang: name for name, members in families.items() for lang in members
    }
    names = sorted({family_by_lang.get(lang, lang) for lang in languages})
    return [
        LanguageFamily(
            name,
            tuple(lang for lang in languages if family_by_lang.get(lang, lang) == name),
        )
        for name in names
    ]


def _extract_features(text: str) -> np.ndarray:
    """Return the square roots of the hashed n-grams' relative frequencies. The vector always has unit L2 norm."""
    words = text.lower().encode().translate(_LETTERS_ONLY).split()
    ngrams = text_bytes = np.frombuffer(b" %b " % b" ".join(words), np.uint8).astype(
        np.uint32
    )
    all_ngrams = [ngrams]
    for n in range(1, MAX_NGRAM_LENGTH):
        ngrams = ngrams[:-1] << 8 | text_bytes[n:]
        all_ngrams.append(ngrams)
    buckets = np.concatenate(all_ngrams) * _GOLDEN_RATIO >> (32 - FEATURE_BITS)
    return np.sqrt(
        np.bincount(buckets, minlength=1 << FEATURE_BITS).astype(np.float32)
        / len(buckets)
    )


def _fit_svm(
    texts: Sequence[str], labels: Sequence[int], cost: float, epochs: int = 30
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss using dual coordinate descent (Hsieh et al., 2008).

    Full texts are so easy to separate that training on them alone generalizes poorly to short texts, so the data is
    augmented with a few words from each text.
    """
    rng = np.random.default_rng(0)
    examples = []
    for text, label in zip(texts, labels):
        words = text.split()
        start = rng.integers(len(words))
        for variant in (text, " ".join(words[start : start + rng.integers(2, 6)])):
            features = _extract_features(variant)
            indices = np.flatnonzero(features).astype(np.int32)
            examples.append((indices, label * features[indices]))
    weights = np.zeros(1 << FEATURE_BITS)
    duals = np.zeros(len(examples))
    regularization = 0.5 / cost
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            indices, values = examples[i]
            delta = max(
                (1 - weights[indices] @ values - regularization * duals[i])
                / (1 + regularization),
                -duals[i],
            )
            if delta:
                duals[i] += delta
                weights[indices] += delta * values
    return weights.astype(np.float32)


def _margin_to_confidence(margin: float) -> float:
    """Convert an SVM margin to a confidence: 0.5 on the decision boundary and 0.98 at a margin of 1."""
    return float(1 + np.tanh(2 * margin)) / 2
