"""Read and write small files on any file system that Spark is configured for."""

import os
import re
import threading
import uuid
from contextlib import closing
from pathlib import Path
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_rename_lock = threading.Lock()


def hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    """Convert a path or URL to a Hadoop ``Path``."""
    return _hadoop_fs_class(spark, "Path")(str(path))


def get_hadoop_filesystem(spark: SparkSession, path: JavaObject) -> JavaObject:
    """Return the Hadoop ``FileSystem`` for a path, using the session's credentials."""
    return path.getFileSystem(spark._jsc.hadoopConfiguration())


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a path's fully qualified URL, using the default file system if it has no scheme."""
    parsed = hadoop_path(spark, path)
    if parsed.toUri().getScheme() is None:
        parsed = get_hadoop_filesystem(spark, parsed).makeQualified(parsed)
    return parsed.toString()


def to_local_path(url: str) -> str | None:
    """Return the local path of a qualified ``file:`` URL, or ``None`` for other schemes."""
    return (
        "/" + url.removeprefix("file:").lstrip("/") if url.startswith("file:") else None
    )


def url_path(url: str) -> str:
    """Convert a file URL reported by Spark to a reader path: decode it and escape glob syntax."""
    return re.sub(
        r"[][{}*?\\]", r"\\\g<0>", unquote(url).replace("file:///", "file:/", 1)
    )


def read_parquet_row_count(spark: SparkSession, url: str) -> int:
    """Read the row count from the Parquet footer of one of a DataFrame's ``inputFiles``."""
    path = _hadoop_fs_class(spark, "Path")(getattr(spark._jvm, "java.net.URI")(url))
    reader_class = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    with closing(reader_class.open(spark._jsc.hadoopConfiguration(), path)) as reader:
        return reader.getRecordCount()


class Folder:
    """Access files relative to a root folder. Absolute paths and URLs are used unchanged."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._files = get_hadoop_filesystem(spark, hadoop_path(spark, root))
        self.root = qualify_path(spark, root)

    def resolve(self, name: str) -> str:
        return name if name.startswith("/") or ":/" in name else f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._path(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> bool:
        """Atomically create a text file. Return False if it already exists.

        Creation is exclusive across processes on mounted folders and HDFS. Object stores lack an
        equivalent operation, so there it is exclusive only among the threads of one process.
        """
        if local_path := to_local_path(self.resolve(name)):
            temp_path = _write_local_temp_file(local_path, text)
            try:
                os.link(temp_path, local_path)
            except FileExistsError:
                return False
            finally:
                temp_path.unlink()
            return True
        target = self._path(name)
        temp_path = self._draft(name, text)
        with _rename_lock:
            return not self._files.exists(target) and self._files.rename(
                temp_path, target
            )

    def replace_text(self, name: str, text: str) -> None:
        """Atomically overwrite a text file, so readers never see a partial write."""
        if local_path := to_local_path(self.resolve(name)):
            _write_local_temp_file(local_path, text).replace(local_path)
            return
        target = self._path(name)
        rename_enum = _hadoop_fs_class(self._spark, "Options$Rename")
        rename_options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        context_cls = _hadoop_fs_class(self._spark, "FileContext")
        context = context_cls.getFileContext(
            target.toUri(), self._spark._jsc.hadoopConfiguration()
        )
        context.rename(self._draft(name, text), target, rename_options)

    def _draft(self, name: str, text: str) -> JavaObject:
        temp_path = self._path(_temp_name(name))
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        return temp_path

    def _path(self, name: str) -> JavaObject:
        return hadoop_path(self._spark, self.resolve(name))


def _hadoop_fs_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _temp_name(name: str) -> str:
    return f"{name}.draft-{uuid.uuid4().hex}"


def _write_local_temp_file(path: str, text: str) -> Path:
    temp_path = Path(_temp_name(path))
    temp_path.parent.mkdir(parents=True, exist_ok=True)
    temp_path.write_text(text, encoding="utf-8")
    return temp_path
