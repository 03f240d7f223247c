"""Read and write skill folders on shared storage: one subfolder per skill, each with a SKILL.md.

Executors list, read and write the files through PyArrow file systems, which, unlike Hadoop's, accept any folder name.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, col, lit, split

from tracelake.sources.files import exists, make_folder, qualify_path

SKILL_FILE = "SKILL.md"
_FILES_SCHEMA = pa.schema({"path": pa.string(), "content": pa.binary()})


def read_skill_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the skill files under `folder`, including empty ones, as rows of relative `path` and `content`."""
    if not exists(spark, folder):
        raise FileNotFoundError(f"no skill folder at {folder}")
    uri = _to_arrow_uri(spark, folder)

    def list_skill_paths(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        folders = (
            entry
            for entry in fs.get_file_info(FileSelector(root))
            if entry.type == FileType.Directory
        )
        yield pa.record_batch(
            {
                "path": pa.array(
                    (f"{entry.base_name}/{SKILL_FILE}" for entry in folders),
                    pa.string(),
                )
            }
        )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            if fs.get_file_info(f"{root}/{path}").is_file:
                with fs.open_input_stream(f"{root}/{path}") as stream:
                    yield pa.record_batch([[path], [stream.read()]], _FILES_SCHEMA)

    paths = (
        spark.range(1, numPartitions=1)
        .mapInArrow(list_skill_paths, "path string")
        .repartition("path")
    )
    return paths.mapInArrow(read_files, "path string, content binary").withColumn(
        "content", col("content").cast("string")
    )


def write_skill_folder(files: DataFrame, folder: str) -> DataFrame:
    """Write each row's `content` to its `path` under `folder`.

    Returns the rows skipped to prevent path traversal: those whose path has an empty, '.' or '..' segment.
    """
    make_folder(files.sparkSession, folder)
    uri = _to_arrow_uri(files.sparkSession, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for file in batch.to_pylist():
                path = f"{root}/{file['path']}"
                fs.create_dir(path.rpartition("/")[0])
                with fs.open_output_stream(path, compression=None) as stream:
                    stream.write(file["content"].encode())
            yield batch.select(["path"])

    is_unsafe = arrays_overlap(split("path", "/"), lit(["", ".", ".."]))
    written_paths = (
        files.filter(~is_unsafe)
        .select("path", "content")
        .mapInArrow(write_files, "path string")
    )
    written_paths.write.format("noop").mode("append").save()
    return files.filter(is_unsafe)


def _to_arrow_uri(spark: SparkSession, folder: str) -> str:
    return qualify_path(spark, folder).replace("s3a://", "s3://", 1)
