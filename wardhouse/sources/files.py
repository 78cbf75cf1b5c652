"""File system operations that Spark's readers and writers don't provide.

These use the Hadoop FileSystem API, so paths may be local or on any storage that Spark supports.
"""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme that a catalog requires."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def get_modification_time(spark: SparkSession, path: str) -> float:
    """Return the last modification time in seconds since the Unix epoch."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.getFileStatus(hadoop_path).getModificationTime() / 1000


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """List the files Spark would read at `path`, which may be a single file or a folder."""
    file_system, hadoop_path = resolve(spark, path)
    if file_system.getFileStatus(hadoop_path).isFile():
        return [path]
    return [
        f"{path}/{name}"
        for name in list_names(spark, path)
        if not name.startswith(("_", "."))
    ]


def get_total_bytes(spark: SparkSession, folder: str) -> int:
    file_system, hadoop_path = resolve(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_head(spark: SparkSession, path: str, max_bytes: int) -> bytes:
    """Read up to `max_bytes` from the start of a file, decompressing based on its extension."""
    file_system, hadoop_path = resolve(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory(file_system.getConf()).getCodec(hadoop_path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(
            (codec.createInputStream(stream) if codec else stream).readNBytes(max_bytes)
        )
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> bool:
    """Create a text file atomically by renaming a temp file. Return False if `path` exists."""
    file_system, hadoop_path = resolve(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    return not file_system.exists(hadoop_path) and file_system.rename(
        temp_path, hadoop_path
    )
