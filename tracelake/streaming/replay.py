"""Replay a stored log through a streaming job in batches, to backfill its tables or test the job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, lit, rand

from tracelake.plans.sizes import is_small
from tracelake.session import (
    SHUFFLE_PARTITIONS_SETTING,
    new_temp_path,
    get_shuffle_partitions,
)
from tracelake.sources.files import list_child_names, make_folder, move
from tracelake.sources.tables import Source, read_stream
from tracelake.streaming.job import HDFS_STATE_STORE_SETTINGS, StreamJob

DEFAULT_NUM_BATCHES = 3
# Each state partition writes its own files in every batch, which dominates the cost of replaying a small table.
SMALL_REPLAY_PARTITIONS = 4


def split_into_batches(
    df: DataFrame,
    order_by: Column | None = None,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> list[str]:
    """Write all rows, unchanged, to new directories of roughly equal size and return the paths in order.

    Rows are range-partitioned by the numeric `order_by` column if given. Otherwise they are assigned randomly,
    so that late rows and duplicates can appear in any batch.
    """
    if order_by is None:
        batch_index = floor(rand(seed=0) * num_batches)
    else:
        probabilities = [i / num_batches for i in range(1, num_batches)]
        boundaries = df.select(order_by.alias("place")).approxQuantile(
            "place", probabilities, 0.01
        )
        batch_index = sum(
            ((order_by > boundary).cast("int") for boundary in boundaries), lit(0)
        )
    staging_dir = new_temp_path(df.sparkSession, "deliveries")
    df.withColumn("delivery", batch_index).write.partitionBy("delivery").parquet(
        staging_dir
    )
    partition_names = list_child_names(df.sparkSession, staging_dir)
    return [
        f"{staging_dir}/delivery={i}"
        for i in range(num_batches)
        if f"delivery={i}" in partition_names
    ]


def replay(
    job: StreamJob,
    source: Source,
    table: str,
    order_by: Column | None = None,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream a whole table through `job` and return its result. The job stops and resumes between batches."""
    spark = job.spark
    input_dir = f"{job.target}/inbox"
    df = source.read(spark, table)
    num_partitions = str(min(SMALL_REPLAY_PARTITIONS, get_shuffle_partitions(spark)))
    settings = (
        HDFS_STATE_STORE_SETTINGS | {SHUFFLE_PARTITIONS_SETTING: num_partitions}
        if is_small(df)
        else {}
    )
    make_folder(spark, input_dir)
    for batch_path in split_into_batches(df, order_by, num_batches):
        move(
            spark, batch_path, f"{input_dir}/{len(list_child_names(spark, input_dir))}"
        )
        job.start(read_stream(spark, input_dir, table), settings).awaitTermination()
    return job.result()
