"""Formatting of instruction pairs and chats as training data for language model fine-tuning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lit,
    repeat,
    sort_array,
    struct,
    transform,
    when,
)

from factward.functions.text import fill_template
from factward.operators.cleaning import drop_incomplete

# Fine-tuning templates and supported chat roles.
INSTRUCTION_TEMPLATE = "<s>[INSTRUCTION] {instruction}\n[RESPONSE] {response}</s>"
CHAT_TURN_TEMPLATE = "<|{role}|>\n{text}{end}\n"
GENERATION_PROMPT = "<|assistant|>\n"
END_TOKEN = "</s>"
CHAT_ROLES = ("user", "system", "assistant")

MAX_ROWS = 20_000


def select_pairs(
    df: DataFrame,
    instruction_column: str = "reason_for_visit",
    response_column: str = "description",
    keep: Sequence[str] = (),
) -> DataFrame:
    return df.select(
        *keep,
        col(instruction_column).alias("instruction"),
        col(response_column).alias("response"),
    )


def instruction_pairs(cases: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Pair each case's visit reason with its treatment description, dropping cases where either is null."""
    return drop_incomplete(select_pairs(cases, keep=keep), ["instruction", "response"])


def format_instructions(pairs: DataFrame) -> DataFrame:
    """Add ``text`` from the instruction template. Values are not escaped or truncated."""
    return pairs.withColumn("text", fill_template(INSTRUCTION_TEMPLATE))


def limit_rows(df: DataFrame, order_by: Sequence[str], n: int = MAX_ROWS) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, nulls last. Each task emits only its local top ``n``."""
    return df.orderBy(*map(asc_nulls_last, order_by)).limit(n)


def render_chat(turns: DataFrame, end_token: str = END_TOKEN) -> DataFrame:
    """Return ``n_turns``, the rendered ``chat`` and ``chat_prompt`` (chat plus generation prompt) per ``conv_id``.

    Unsupported roles are skipped and null text is rendered as empty. Turns are sorted by ``turn`` (nulls last), role
    and text. Duplicate turns are shuffled as one row with a count and only expanded in the output.
    """
    has_valid_role = col("role").isin(*CHAT_ROLES)
    turn_struct = expr(
        "struct(turn IS NULL AS unnumbered, turn, role, coalesce(text, '') AS text)"
    )
    turn_counts = turns.groupBy(
        "conv_id", when(has_valid_role, turn_struct).alias("said")
    ).agg(count_if(has_valid_role).alias("n"))
    sorted_turns = sort_array(collect_list(when(col("n") > 0, struct("said.*", "n"))))

    def render_turn(turn: Column) -> Column:
        turn_text = fill_template(
            CHAT_TURN_TEMPLATE,
            lambda name, _: lit(end_token) if name == "end" else turn[name],
        )
        return repeat(turn_text, turn["n"].cast("int"))

    chats = turn_counts.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"),
        array_join(transform(sorted_turns, render_turn), "").alias("chat"),
    )
    return chats.withColumn("chat_prompt", concat("chat", lit(GENERATION_PROMPT)))
