"""Size checks used to choose an execution strategy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json, zeroifnull

from tracelake.session import checkpoint

SMALL_INPUT_BYTES_SETTING = "spark.tracelake.smallInputBytes"
BROADCAST_BYTES_SETTING = "spark.tracelake.broadcastBytes"
DEFAULT_SMALL_INPUT_BYTES = 8 * 1024 * 1024
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def is_small(df: DataFrame) -> bool:
    """Return whether the total input size is below `spark.tracelake.smallInputBytes`; unknown sizes count as large.

    Does not trigger a Spark job. Inputs this small, such as a low-volume micro-batch, are faster to process than to
    check for skew.
    """
    threshold_bytes = int(
        df.sparkSession.conf.get(
            SMALL_INPUT_BYTES_SETTING, str(DEFAULT_SMALL_INPUT_BYTES)
        )
    )
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return (
        sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
        < threshold_bytes
    )


def checkpoint_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the checkpointed `df` and whether its JSON size, measured in the same pass, fits the broadcast limit."""
    threshold_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    # Avoid Observation: it makes the session unserializable, which breaks Spark ML models trained in that session.
    observed_df = df.observe(
        "size", zeroifnull(F.sum(octet_length(to_json(struct("*")))))
    )
    checkpointed_df = checkpoint(observed_df)
    size_metric = observed_df._jdf.queryExecution().observedMetrics().get("size")
    return (
        checkpointed_df,
        size_metric.isDefined() and size_metric.get().getLong(0) <= threshold_bytes,
    )


def broadcast_if_fits(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and add a broadcast hint if it fits the broadcast limit."""
    checkpointed_df, can_broadcast = checkpoint_and_check_size(df)
    return broadcast(checkpointed_df) if can_broadcast else checkpointed_df
