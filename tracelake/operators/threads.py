"""Thread maintenance: validate client input, upsert it into the stored messages and summarise each thread."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exists,
    inline,
    lit,
    max_by,
    shiftright,
    struct,
    try_variant_get,
    when,
    xxhash64,
    zeroifnull,
)

from tracelake.functions.messages import (
    ROLES,
    call_count,
    is_answer,
    is_question,
    is_result,
    is_step,
    step_call_count,
)
from tracelake.functions.strict_json import string_at, with_parsed_json_object
from tracelake.functions.text import is_filled
from tracelake.operators.memory import SYSTEM_PROMPT
from tracelake.plans.measures import running_count
from tracelake.plans.sizes import broadcast_if_fits, is_small
from tracelake.plans.slices import Slices
from tracelake.sources.schemas import TOOL_CALLS

DEFAULT_THREAD = "default"
MESSAGE_KEY = ["thread_id", "seq"]
REQUEST_ORDER = ("received_at", "request_id")
ACCEPTED = "accepted"

_POSITION_TYPE = "struct<is_update: boolean, seq: bigint>"
# Messages are keyed by id, or by source position (`origin`) if they have no id.
VERSION_KEY = ["thread_id", "msg_id", "origin"]
VERSION_VALUES = ("ts", "role", "content", "tool_calls", "tool_call_id")
VERSION_SCHEMA = (
    f"thread_id string, msg_id string, origin {_POSITION_TYPE}, first_place {_POSITION_TYPE}, last_place {_POSITION_TYPE}, "
    f"ts timestamp_ntz, role string, content string, tool_calls {TOOL_CALLS}, tool_call_id string"
)
SUMMARY_SCHEMA = (
    "thread_id string, message_count bigint, turns bigint, calls bigint, first_ts timestamp_ntz, "
    "last_ts timestamp_ntz, last_seq bigint, last_reply string, last_reply_seq bigint"
)


def parse_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate chat requests and parse their `message` and `thread_id`, adding a rejection `reason` if invalid."""
    parsed = with_parsed_json_object(
        requests.dropDuplicates(["request_id"]), "parsed", col("body")
    )
    body = col("parsed")
    is_thread_id_missing = try_variant_get(body, "$.thread_id", "variant").isNull()
    extracted = parsed.withColumns(
        {
            "message": string_at(body, "$.message"),
            "thread_id": when(is_thread_id_missing, DEFAULT_THREAD).otherwise(
                string_at(body, "$.thread_id")
            ),
        }
    )
    rejection_reason = (
        when(body.isNull(), "body is not a JSON object")
        .when(col("message").isNull(), "message is missing or not a string")
        .when(col("thread_id").isNull(), "thread_id is not a string")
    )
    return extracted.withColumn("reason", rejection_reason).drop("parsed")


def request_id_bucket() -> Column:
    """Return the request id's range bucket. Laying out tables by it keeps recent requests in few files."""
    return shiftright("request_id", 12)


def build_request_messages(
    requests: DataFrame, history: DataFrame, system_prompt: str = SYSTEM_PROMPT
) -> DataFrame:
    """Convert valid parsed requests into messages to append to their threads.

    A new thread starts with exactly one system prompt, even if the batch contains several requests for it.
    """
    valid_requests = requests.filter(col("reason").isNull())
    slices = Slices.sample(valid_requests, ["thread_id"], REQUEST_ORDER)
    last_seq_by_thread = history.groupBy("thread_id").agg(
        F.max("seq").alias("last_seq")
    )
    numbered = slices.scan(
        slices.attach(valid_requests, last_seq_by_thread), request_no=running_count()
    )

    def build_message(seq: Column, role: str, content: Column) -> Column:
        return struct(
            seq.cast("long").alias("seq"),
            lit(role).alias("role"),
            content.alias("content"),
        )

    user_message = build_message(
        zeroifnull("last_seq") + col("request_no"), "user", col("message")
    )
    system_message = build_message(lit(0), "system", lit(system_prompt))
    is_first_request = col("last_seq").isNull() & (col("request_no") == 1)
    new_messages = numbered.select(
        "*",
        inline(
            when(is_first_request, array(system_message, user_message)).otherwise(
                array(user_message)
            )
        ),
    )
    return new_messages.select(
        "thread_id",
        "seq",
        "request_id",
        col("received_at").alias("ts"),
        "role",
        "content",
    )


def to_message_versions(messages: DataFrame, is_update: bool) -> DataFrame:
    """Convert log rows to message versions for `merge_versions`. Updates sort after all stored rows."""
    position = struct(lit(is_update).alias("is_update"), "seq")
    return messages.select(
        "thread_id",
        "msg_id",
        when(col("msg_id").isNull(), position).alias("origin"),
        position.alias("first_place"),
        position.alias("last_place"),
        *VERSION_VALUES,
    )


def merge_versions(versions: DataFrame) -> DataFrame:
    """Merge versions into one row per message, keeping the first version's position and the latest version's values.

    The result is itself a versions table, and merging rows into it is idempotent.
    """
    return (
        versions.groupBy(*VERSION_KEY)
        .agg(
            F.min("first_place").alias("first_place"),
            max_by(struct("last_place", *VERSION_VALUES), "last_place").alias("last"),
        )
        .select(*VERSION_KEY, "first_place", "last.*")
    )


def merge_sparse_versions(versions: DataFrame) -> DataFrame:
    """Merge like `merge_versions`, optimized for inputs where few messages have multiple versions.

    Duplicate keys are detected by hash, so only those messages' content is shuffled.
    """
    if is_small(versions):
        return merge_versions(versions)
    hashed = versions.withColumn("key_hash", xxhash64(*VERSION_KEY))
    duplicate_hashes = broadcast_if_fits(
        hashed.groupBy("key_hash").count().filter("count > 1").drop("count")
    )
    unique_versions = hashed.join(duplicate_hashes, "key_hash", "anti").drop("key_hash")
    return unique_versions.unionByName(
        merge_versions(hashed.join(duplicate_hashes, "key_hash", "semi"))
    )


def number_messages(merged: DataFrame, slices: Slices | None = None) -> DataFrame:
    """Add each merged message's position in its thread (`pos`) and its `change` type: kept, replaced or added."""
    slices = slices or Slices.sample(merged, ["thread_id"], ["first_place"])
    change_type = when(col("first_place.is_update"), "added").when(
        col("last_place.is_update"), "replaced"
    )
    annotated = merged.withColumns(
        {"call_count": call_count(), "change": change_type.otherwise("kept")}
    )
    numbered = slices.scan(annotated, pos=running_count())
    return numbered.select(
        "thread_id", "pos", "msg_id", *VERSION_VALUES, "call_count", "change"
    )


def merge_messages(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert updates into their threads: replace messages with matching ids in place and append the rest."""
    versions = to_message_versions(history, is_update=False).unionByName(
        to_message_versions(updates, is_update=True)
    )
    return number_messages(
        merge_sparse_versions(versions),
        Slices.sample(versions, ["thread_id"], ["first_place"]),
    )


def validate_message_format() -> Column:
    """Return a message's first format violation, or 'accepted' if it is valid."""
    has_invalid_call = exists(
        "tool_calls", lambda call: ~(is_filled(call["id"]) & is_filled(call["name"]))
    )
    return (
        when(~col("role").isin(*ROLES), "unknown_role")
        .when(is_step() & has_invalid_call, "bad_call")
        .when(is_result() & ~is_filled(col("tool_call_id")), "result_without_id")
        .when(~is_step() & col("content").isNull(), "no_content")
        .otherwise(ACCEPTED)
    )


def to_thread_summaries(messages: DataFrame) -> DataFrame:
    """Convert each message to a partial thread summary for `merge_summaries`. Expects deduplicated `messages`."""
    return messages.select(
        "thread_id",
        lit(1).cast("long").alias("message_count"),
        is_question().cast("long").alias("turns"),
        step_call_count().alias("calls"),
        col("ts").alias("first_ts"),
        col("ts").alias("last_ts"),
        col("seq").alias("last_seq"),
        when(is_answer(), col("content")).alias("last_reply"),
        when(is_answer(), col("seq")).alias("last_reply_seq"),
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge non-overlapping partial summaries into one per thread, regardless of input order."""
    return summaries.groupBy("thread_id").agg(
        *(F.sum(name).alias(name) for name in ("message_count", "turns", "calls")),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.max("last_seq").alias("last_seq"),
        max_by("last_reply", "last_reply_seq").alias("last_reply"),
        F.max("last_reply_seq").alias("last_reply_seq"),
    )
