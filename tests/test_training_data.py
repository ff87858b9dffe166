from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from factward.models.vocabularies import load_vocabulary
from factward.operators.instructions import limit_rows, render_chat
from factward.operators.tokens import detokenize, pad_and_label, tokenize_text
from factward.plans.training import build_training_set
from tests.stand_ins import CorpusLengthEncoder
from tests.support import frame, to_sorted_rows


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@settings(deadline=None, database=None)
@given(st.text(st.characters(exclude_characters="<▁", exclude_categories=["Cs"])))
def test_encode_decode_round_trips_plain_text(vocabulary, text):
    assert vocabulary.decode(vocabulary.encode([text])) == [text]


def test_special_tokens_are_encoded_as_ids_and_skipped_on_decode(spark, vocabulary):
    texts_df = frame(
        spark, "said string", [(None,), ("",), ("<s><unk></s>",), ("<s> Hi  🙂\n</s>",)]
    )
    tokenized_df = tokenize_text(texts_df, "said", vocabulary)
    assert to_sorted_rows(tokenized_df, "input_ids")[:3] == [
        (None,),
        ([1],),
        ([1, 1, 0, 2],),
    ]
    decoded = to_sorted_rows(
        detokenize(tokenized_df, "input_ids", vocabulary), "n_special", "text"
    )
    assert decoded == [(None, None), (1, ""), (3, " Hi  🙂\n"), (4, "")]


def test_json_vocabulary_can_replace_default(spark, tmp_path):
    tokenizer = Tokenizer(models.WordLevel({"a": 0, "b": 1}))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.add_special_tokens(["<s>", "</s>"])
    tokenizer.enable_truncation(1)
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    custom_vocabulary = load_vocabulary(str(tmp_path / "tokenizer.json"))
    tokenized_df = tokenize_text(
        frame(spark, "said string", [("b a</s>",)]), "said", custom_vocabulary
    )
    assert to_sorted_rows(
        detokenize(tokenized_df, "input_ids", custom_vocabulary).drop("said")
    ) == [([2, 1, 0, 3], 2, "b a")]


def test_long_texts_are_encoded_in_sub_batches_without_truncation(spark):
    text_expr = (
        "if(id = 7, NULL, repeat('a', if(id = 9, 1500000, 100000 + int(id)))) AS text"
    )
    texts_df = spark.range(80, numPartitions=1).selectExpr("id", text_expr)
    ids = dict(
        to_sorted_rows(
            tokenize_text(texts_df, "text", CorpusLengthEncoder(), add_start=False),
            "id",
            "input_ids",
        )
    )
    assert (
        ids.pop(7) is None
        and max(batch_chars for _, batch_chars in ids.values()) < 3_000_000
    )
    assert [length for length, _ in ids.values()] == [
        1_500_000 if n == 9 else 100_000 + n for n in range(80) if n != 7
    ]


def test_padding_is_masked_by_position_not_token_id(spark):
    ids = [[], [7, 2], [7, 8, 9], [6, 7, 8, 9], None]
    sequences_df = frame(spark, "id int, input_ids array<int>", list(enumerate(ids)))
    assert [
        row[1:]
        for row in to_sorted_rows(
            pad_and_label(sequences_df, 2, length=3, mask_pad_labels=True)
        )
    ] == [
        ([2, 2, 2], [0, 0, 0], [-100, -100, -100], False),
        ([7, 2, 2], [1, 1, 0], [7, 2, -100], False),
        ([7, 8, 9], [1, 1, 1], [7, 8, 9], False),
        ([6, 7, 8], [1, 1, 1], [6, 7, 8], True),
        (None, None, None, None),
    ]


def test_limit_rows_drops_ties_past_limit_and_sorts_nulls_last(spark):
    df = frame(spark, "key string", [(None,), ("b",), ("a",), ("b",), ("B",)])
    assert to_sorted_rows(limit_rows(df, ["key"], 3)) == [("B",), ("a",), ("b",)]


def test_stored_training_set_has_fixed_length_sequences(spark, tmp_path):
    cases = [
        ("b1", "", "rest"),
        ("b2", "pain", "long " * 600),
        ("b0", None, "rest"),
        ("b3", "cut", "off"),
    ]
    schema = "bill_id string, reason_for_visit string, description string"
    frame(spark, schema, cases).write.parquet(f"{tmp_path}/cases")
    examples_df = build_training_set(
        spark, f"{tmp_path}/cases", f"{tmp_path}/set", max_examples=2
    )
    assert examples_df.columns == ["text", "input_ids", "attention_mask", "labels"]
    short_row, long_row = to_sorted_rows(pq.read_table(f"{tmp_path}/set"))
    assert to_sorted_rows(examples_df) == [short_row, long_row]
    assert (
        short_row[0] == "<s>[INSTRUCTION] \n[RESPONSE] rest</s>"
        and sum(short_row[2]) < sum(long_row[2]) == 512
    )
    for _, ids, mask, labels in (short_row, long_row):
        assert (len(ids), len(mask), ids[:2], labels) == (512, 512, [1, 1], ids)


def test_chat_is_rendered_in_turn_order(spark):
    # These turns are synthetic test data.
    turns = [
        (1, None, "user", "last"),
        (1, 10, "assistant", None),
        *[(1, 2, "user", "hi")] * 2,
        (1, 0, "tool", "x"),
    ]
    chats_df = render_chat(
        frame(
            spark,
            "conv_id int, turn int, role string, text string",
            [*turns, (2, 0, None, "x")],
        )
    )
    expected = (
        "<|user|>\nhi</s>\n<|user|>\nhi</s>\n<|assistant|>\n</s>\n<|user|>\nlast</s>\n"
    )
    assert to_sorted_rows(chats_df) == [
        (1, 4, expected, expected + "<|assistant|>\n"),
        (2, 0, "", "<|assistant|>\n"),
    ]
