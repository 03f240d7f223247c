"""Running summaries: each transcript in a thread is summarised together with the previous summary.

Transcripts have `thread_id`, a 1-based `round_no` and `text`; summaries have `thread_id`, `round_no` and `summary`.
"""

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tracelake.functions.numbers import integer_divide
from tracelake.operators.inference import Client, Model, spread
from tracelake.session import new_temp_path
from tracelake.sources.stored import AppendTable
from tracelake.sources.tables import empty_table, publish

SUMMARY_PREFIX = "[Summary] "
# A summary is an assistant message, so it has this prefix in the next compaction's transcript.
SUMMARY_LABEL = f"assistant: {SUMMARY_PREFIX}"
SUMMARY_PROMPT = (
    "Summarise this conversation in one paragraph. Keep the important facts."
)
SUMMARY_MAX_TOKENS = 300
# Maximum summaries per thread in one batch. Each batch is persisted before the next one starts.
RELAY_LENGTH = 10_000
SUMMARY_SCHEMA = "thread_id string, round_no bigint, summary string"

Summariser = Callable[[str], str]


class ModelSummariser:
    """A model-backed summariser that connects once per task.

    A permanent call failure fails the task, because continuing would silently lose the thread's earlier context.
    """

    def __init__(
        self,
        model: Model,
        prompt: str = SUMMARY_PROMPT,
        max_tokens: int = SUMMARY_MAX_TOKENS,
    ):
        self.model = model
        self.prompt = prompt
        self.max_tokens = max_tokens
        self._client: Client | None = None

    def __call__(self, transcript: str) -> str:
        self._client = self._client or self.model.connect()
        messages = [
            {"role": "system", "content": self.prompt},
            {"role": "user", "content": transcript},
        ]
        request = {
            "model": self.model.name,
            "messages": messages,
            "max_tokens": self.max_tokens,
        }
        result = self.model.send(
            self._client, hashlib.sha256(transcript.encode()).hexdigest(), request
        )
        if result["error"] is not None:
            raise RuntimeError(f"the model wrote no summary: {result['error']}")
        return " ".join((result["answer"] or "").split())


def compute_running_summaries(
    transcripts: DataFrame, summarize: Summariser
) -> DataFrame:
    """Compute running summaries in parallel across threads and sequentially within each thread.

    Long threads are processed in persisted batches, so no task holds an entire long thread and an executor failure
    loses at most one batch.
    """
    spark = transcripts.sparkSession
    temp_dir = new_temp_path(transcripts.sparkSession, "summaries")
    batch_id_col = integer_divide(col("round_no") - 1, RELAY_LENGTH)
    transcripts = publish(
        transcripts.withColumn("leg", batch_id_col), f"{temp_dir}/texts", "leg"
    )
    summary_table = AppendTable(spark, f"{temp_dir}/written", SUMMARY_SCHEMA)
    previous_summaries = empty_table(spark, SUMMARY_SCHEMA)
    batch_starts = transcripts.filter((col("round_no") - 1) % RELAY_LENGTH == 0)
    for batch_id, thread_count in sorted(batch_starts.groupBy("leg").count().collect()):
        summary_table.write(
            _summarise_batch(
                transcripts.filter(col("leg") == batch_id),
                summarize,
                previous_summaries,
                thread_count,
            ),
            batch_id,
        )
        previous_summaries = summary_table.read_batch(batch_id).filter(
            col("round_no") == (batch_id + 1) * RELAY_LENGTH
        )
    return summary_table.read()


def _summarise_batch(
    transcripts: DataFrame,
    summarize: Summariser,
    previous_summaries: DataFrame,
    thread_count: int,
) -> DataFrame:
    """Summarise each thread's transcripts in a single task, resuming from its entry in `previous_summaries`."""

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        thread_id = summary = None
        for batch in batches:
            summaries = []
            for row in batch.to_pylist():
                if thread_id != row["thread_id"]:
                    thread_id, summary = row["thread_id"], row["seed"]
                previous_context = "" if summary is None else SUMMARY_LABEL + summary
                summary = summarize(
                    "\n".join(part for part in (previous_context, row["text"]) if part)
                )
                summaries.append(summary)
            yield batch.select(["thread_id", "round_no"]).append_column(
                "summary", pa.array(summaries, pa.string())
            )

    joined = transcripts.join(
        previous_summaries.select("thread_id", col("summary").alias("seed")),
        "thread_id",
        "left",
    )
    ordered = spread(joined, "thread_id", callers=thread_count).sortWithinPartitions(
        "thread_id", "round_no"
    )
    return ordered.mapInArrow(summarise_partition, SUMMARY_SCHEMA)
