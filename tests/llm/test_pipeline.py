from __future__ import annotations

from collections import Counter

import corpus_pipeline
from factward.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    edited,
    generate_prose,
    records,
    with_extra_columns,
)
from tests.support import frame

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def wrap_words(words):
    return "\n".join(
        " ".join(words[start : start + 10]) for start in range(0, len(words), 10)
    )


def test_each_stage_transforms_previous_stage_output(spark):
    footer = wrap_words(generate_prose(99, 300))
    texts = {n: " ".join(generate_prose(n, 100)) for n in range(30)}
    texts |= {
        30: f"{wrap_words(generate_prose(30, 100))}\n{footer}",
        31: f"{wrap_words(generate_prose(31, 130))}\n{footer}",
    }
    texts |= {
        32: texts[30],
        33: texts[0],
        34: " ".join(edited(generate_prose(1, 100), 5, 1)),
        35: texts[2].upper(),
    }
    texts |= {36: wrap_words(texts[0].split())}
    texts |= {100 + n: text for n, text in enumerate(EDGE_CASE_TEXTS)}
    rows = [
        (n, text, None, "rare" if n < 3 else None, len(text or ""))
        for n, text in texts.items()
    ]
    docs_df = with_extra_columns(
        frame(spark, DOC_SCHEMA, [*rows, rows[5]]), "kept", "key", "copies", "ids"
    )
    input_dtypes, outputs = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, "unused"), name)
        outputs.append(records(docs_df))
    filtered, trimmed, deduped, mixed, tokenized = (
        Counter(row["doc_id"] for row in output) for output in outputs
    )

    assert filtered == Counter([*range(35), 36, 5])
    assert filtered - trimmed == Counter([32, 33])
    lengths = {
        row["doc_id"]: row["n_chars"]
        for row in outputs[1]
        if row["n_chars"] == len(row["text"])
    }
    assert [doc_id for doc_id in trimmed if lengths[doc_id] != len(texts[doc_id])] == [
        31
    ]
    assert deduped == Counter(range(32))
    assert [mixed[n] for n in range(3)] == [3, 3, 3] and set(mixed) < set(deduped)
    assert tokenized == mixed
    assert all(
        row["lossless"] and len(row["ids"]) == 4 * row["n_tokens"] > 0
        for row in outputs[-1]
    )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    frame(spark, DOC_SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (tokens_df.columns, tokens_df.count()) == (
        ["doc_id", "lang", "source", "n_tokens", "ids", "lossless"],
        0,
    )
