"""File operations that the DataFrame API doesn't provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import quote

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
)

# Config key listing the URL schemes that tasks may open directly through Arrow, using their host's credentials.
DIRECT_SCHEMES_SETTING = "spark.lakemirror.directSchemes"
_DIRECT_SCHEMES = "file,s3,s3a,s3n,gs"


def literal_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def normalize_path(spark: SparkSession, path: Column) -> Column:
    """Qualify a path with the default file system and remove empty segments and any empty authority."""
    default_root = lit(Folder(spark, "/").url(".").rstrip("/"))
    qualified = when(path.startswith("/"), concat(default_root, path)).otherwise(path)
    return regexp_replace(regexp_replace(qualified, ":///", ":/"), "(?<!:)/{2,}", "/")


def source_file_path(df: DataFrame) -> Column:
    """Return the source file path of each row of a file scan, in the same format as :func:`normalize_path`."""
    url = df.metadataColumn("_metadata")["file_path"]
    return when(
        url.contains("%"), url_decode(replace(url, lit("+"), lit("%2B")))
    ).otherwise(url)


def supports_direct_access(spark: SparkSession, url: Column) -> Column:
    """Check whether tasks may open a qualified URL with :func:`arrow_location`. Other URLs use Spark's file systems."""
    schemes = (
        spark.conf.get(DIRECT_SCHEMES_SETTING, _DIRECT_SCHEMES)
        .replace(" ", "")
        .split(",")
    )
    return substring_index(url, ":", 1).isin(schemes)


def arrow_location(url: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop URL to an Arrow file system and path, for Python code that opens files in a task."""
    if url.startswith("file:"):
        return LocalFileSystem(), url.removeprefix("file:")
    root_url, path = re.fullmatch(r"(?s)([^/]*(?://[^/]*)?)(.*)", url).groups()
    filesystem, base = _resolve_arrow_filesystem(root_url)
    return filesystem, base.rstrip("/") + path


@lru_cache(maxsize=64)
def _resolve_arrow_filesystem(url: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", url), safe="/:@") + "/")


class Folder:
    """A folder on shared storage. Names are resolved relative to it unless they are absolute."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        base = self._hadoop_path(path)
        self._base = base.getFileSystem(self._conf).makeQualified(base)

    def _locate(self, name: str):
        path = self._hadoop_path(self._base, name)
        return path.getFileSystem(self._conf), path

    def url(self, name: str) -> str:
        return self._hadoop_path(self._base, name).toString()

    def exists(self, name: str) -> bool:
        fs, path = self._locate(name)
        return fs.exists(path)

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or the total size of all files under a folder."""
        fs, path = self._locate(name)
        return fs.getContentSummary(path).getLength()

    def subfolders(self, name: str) -> list[str]:
        fs, path = self._locate(name)
        return sorted(
            entry.getPath().getName()
            for entry in fs.listStatus(path)
            if entry.isDirectory()
        )

    def walk(self) -> Iterator[tuple[str, int, int]]:
        """Recursively yield each file's relative path, size and modification time in milliseconds.

        Yields nothing if the folder doesn't exist.
        """
        fs, path = self._locate(".")
        if fs.exists(path) and fs.getFileStatus(path).isDirectory():
            files = fs.listFiles(path, True)
            prefix = path.toString().rstrip("/") + "/"
            while files.hasNext():
                file = files.next()
                yield file.getPath().toString().removeprefix(
                    prefix
                ), file.getLen(), file.getModificationTime()

    def remove(self, name: str) -> None:
        fs, path = self._locate(name)
        fs.delete(path, True)

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def read_bytes(self, name: str) -> bytes:
        fs, path = self._locate(name)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing and renaming a temporary file. Never overwrites an existing file."""
        fs, path = self._locate(name)
        _, temp_path = self._locate(f"{name}.{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(path.toString())
