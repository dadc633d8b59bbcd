"""File utilities for any Hadoop-compatible file system that Spark can access."""

from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from itertools import chain, count
from uuid import uuid4

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate in the JVM, since each Py4J call takes longer than listing a hundred names.
    paths = _get_hadoop_class(spark, "fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]


def get_directory_size(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. ``new_path`` must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def merge_csv_parts(
    spark: SparkSession, parts: Sequence[str], directory: str, name: str
) -> None:
    """Concatenate CSV part files with identical headers into one file with a single header.

    Output goes to a temporary file, which replaces ``directory/name`` only once it is complete.
    """
    fs, temp_path = _get_fs_and_path(spark, f"{directory}/.{name}.{uuid4().hex}")
    conf = spark._jsc.hadoopConfiguration()
    with closing(fs.create(temp_path)) as out_stream:
        for index, part in enumerate(parts):
            source_fs, source_path = _get_fs_and_path(spark, part)
            with closing(source_fs.open(source_path)) as in_stream:
                if index:
                    line_reader = _get_hadoop_class(spark, "util.LineReader")(in_stream)
                    in_stream.seek(
                        line_reader.readLine(_get_hadoop_class(spark, "io.Text")())
                    )
                _get_hadoop_class(spark, "io.IOUtils").copyBytes(
                    in_stream, out_stream, conf, False
                )
    rename_enum = _get_hadoop_class(spark, "fs.Options$Rename")
    rename_options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    rename_options[0] = rename_enum.OVERWRITE
    context = _get_hadoop_class(spark, "fs.FileContext").getFileContext(
        fs.getUri(), conf
    )
    context.rename(
        temp_path, _get_fs_and_path(spark, f"{directory}/{name}")[1], rename_options
    )


def make_unique_name(spark: SparkSession, name: str, *directories: str) -> str:
    """Return ``name``, with a numeric suffix if it already exists in any of the directories."""
    candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
    return next(
        candidate
        for candidate in candidates
        if not any(
            exists(spark, f"{directory}/{candidate}") for directory in directories
        )
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def create_temp_dir(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory under ``parent`` that is deleted on application exit."""
    temp_dir = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a directory from ``create_temp_dir`` and delete it when the context exits."""
    temp_dir = create_temp_dir(spark, parent, prefix)
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_hadoop_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.{class_name}")
