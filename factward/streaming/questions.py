"""Streaming jobs that answer incoming questions and count them by route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from factward.hospital import DATE, LONG, ROUTING_RULES, TEXT, schema_of
from factward.operators.answering import Assistant, with_answers
from factward.operators.joins import anti_join
from factward.operators.routing import Rules, daily_route_counts
from factward.operators.search.routed import TEXT_KEY, with_text_key
from factward.sources.parquet import read_parquet, write_parquet
from factward.sources.revisions import VersionedTable
from factward.streaming.runner import Schedule, idempotent_batch_writer
from factward.workspace import scratch_path, scratch_scope


def start_answering(
    questions: DataFrame, assistant: Assistant, path: str, schedule: Schedule
) -> StreamingQuery:
    """Write the answers for each micro-batch to ``path/batch=N``. A replayed batch overwrites its own partition.

    Answers are cached by question text, so a batch with no cache misses reads no knowledge base. The cache
    lasts until the job restarts, which is also when the assistant picks up newer facts.
    """
    spark = questions.sparkSession
    cache_path = scratch_path(spark, "answered")
    cache: VersionedTable | None = None

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal cache
        with scratch_scope(batch_df.sparkSession):
            uncached_df = (
                anti_join(with_text_key(batch_df), cache.read(), TEXT_KEY)
                if cache
                else batch_df
            )
            answers = assistant.answer_wordings(uncached_df)
            cache = cache or VersionedTable(
                spark, cache_path, answers.schema, [TEXT_KEY]
            )
            cache.append(answers)
        write_parquet(with_answers(batch_df, cache.read()), f"{path}/batch={batch_id}")
        cache.compact(above=schedule.max_revisions)

    return schedule.start(spark, questions.writeStream.foreachBatch(write_batch))


def read_answers(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path).drop("batch")


def route_counts_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(
        spark, path, schema_of(day=DATE, kb=TEXT, n_questions=LONG), key=["day", "kb"]
    )


def start_route_counts(
    questions: DataFrame, path: str, schedule: Schedule, rules: Rules = ROUTING_RULES
) -> StreamingQuery:
    """Upsert daily counts into :func:`route_counts_table`. Late questions always count toward their event date.

    The state holds only one count per day and route, so no watermark is needed.
    """
    target = route_counts_table(questions.sparkSession, path)
    upsert_batch = idempotent_batch_writer(target, target.upsert, schedule)
    writer = (
        daily_route_counts(questions, rules)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
    )
    return schedule.start(questions.sparkSession, writer)
