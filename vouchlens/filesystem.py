"""File system helpers for any storage Spark supports (HDFS, object stores, local disks)."""

import re
from collections.abc import Iterator
from contextlib import closing
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Entries Spark writes to a table folder: part files, partitions, marker files and checksums.
_TABLE_ENTRIES_GLOB = (
    "{part-*,*=*,_SUCCESS,_temporary,_*metadata,.*.crc,.spark-staging-*}"
)
# Entries Spark writes to the folder of a saved pipeline model.
MODEL_ENTRIES_GLOB = "{metadata,stages}"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def check_safe_to_overwrite(
    spark: SparkSession, path: str, allowed_glob: str = _TABLE_ENTRIES_GLOB
) -> None:
    """Raise ``FileExistsError`` if ``path`` contains anything other than Spark output.

    Overwriting deletes everything at the path, so this guards against a mistyped output path. All
    entries in the folder, and in its partitions at any depth, must match ``allowed_glob``.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, path)

    def count_matches(pattern: str) -> int:
        return len(
            fs.globStatus(
                resolve_hadoop_path(spark, f"{escape_glob(path)}/{pattern}")[1]
            )
            or []
        )

    def has_unexpected(prefix: str) -> bool:
        total = count_matches(f"{prefix}*")
        return total > 0 and (
            total > count_matches(prefix + allowed_glob)
            or has_unexpected(f"{prefix}*=*/")
        )

    if not fs.exists(hadoop_path):
        return
    if fs.getFileStatus(hadoop_path).isFile() or has_unexpected(""):
        raise FileExistsError(
            f"{path} holds other files than an output's, so it is not replaced."
        )


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def iter_data_files(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the file at ``path``, or the files in that folder, skipping empty and hidden files."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    statuses = fs.listStatus(hadoop_path)
    for status in statuses:
        is_hidden = status.getPath().getName().startswith(("_", "."))
        if status.isFile() and status.getLen() and not is_hidden:
            yield status.getPath().toString()


def count_files(spark: SparkSession, path: str) -> int:
    """Return the number of non-hidden entries in a folder, or 1 if ``path`` is a file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.getFileStatus(hadoop_path).isFile():
        return 1
    return len(
        fs.globStatus(resolve_hadoop_path(spark, f"{escape_glob(path)}/[^_.]*")[1])
        or []
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def is_under_path(spark: SparkSession, file_uri: str, path: str) -> bool:
    """Return whether a file URI, as returned by ``inputFiles``, is at or under ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    parent = urlparse(fs.makeQualified(hadoop_path).toUri().toString())
    child = urlparse(file_uri)
    return child[:2] == parent[:2] and f"{child.path}/".startswith(f"{parent.path}/")


def fingerprint_files(spark: SparkSession, pattern: str) -> str:
    """Hash the path, modification time and size of matching files, recursing into folders."""
    files_df = spark.read.format("binaryFile").load(pattern, recursiveFileLookup=True)
    fingerprint_sql = (
        "hex(coalesce(bit_xor(xxhash64(path, modificationTime, length)), 0))"
    )
    return files_df.selectExpr(fingerprint_sql).first()[0]


def read_matching_prefix(
    spark: SparkSession, path: str, pattern: str, max_chars: int
) -> str:
    """Return the text matching a regex at the start of a UTF-8 file, which may be compressed.

    Searches at most ``max_chars`` characters and does not trigger a Spark job.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory(fs.getConf()).getCodec(hadoop_path)
    with closing(fs.open(hadoop_path)) as stream:
        java_io = spark._jvm.java.io
        reader = java_io.InputStreamReader(
            codec.createInputStream(stream) if codec else stream, "UTF-8"
        )
        return (
            spark._jvm.java.util.Scanner(reader).findWithinHorizon(pattern, max_chars)
            or ""
        )
