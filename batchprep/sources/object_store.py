"""Object stores: where a location is and which settings reach it.

A :class:`Store` names a root and its connector's settings. They can be used in two ways:

* :func:`connect` sets them for a session. Every read, write and stream of that
  session then reaches the store. S3A settings are set for the store's bucket only, so
  several stores can be connected at once.
* ``store.options`` passes them to a single read or write. Two stores may then even use
  the same bucket name, because such calls don't share Hadoop's cached connections.

Credentials are never set here: the S3A connector takes them from its provider chain
(environment variables, instance profile, …). A local folder is a store without settings.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..functions.paths import PART_FILE_GLOB


@dataclass(frozen=True)
class Store:
    """A location (``s3a://bucket``, ``file:///data``) with its connector's Hadoop settings."""

    root: str
    settings: Mapping[str, str] = field(default_factory=dict)

    def path(self, *names: str) -> str:
        """A path below the root."""
        return "/".join([self.root.rstrip("/"), *names])

    @property
    def options(self) -> dict[str, str]:
        """Options of one read or write that make it use these settings and a connection of its own."""
        if not self.settings:
            return {}
        return {**self.settings, f"fs.{urlsplit(self.root).scheme or 'file'}.impl.disable.cache": "true"}


def object_store_options(endpoint: str | None = None, path_style: bool = True) -> dict[str, str]:
    """The S3A settings of an S3-compatible endpoint."""
    opts = {"fs.s3a.path.style.access": "true" if path_style else "false"}
    if endpoint:
        opts["fs.s3a.endpoint"] = endpoint
    return opts


def s3_store(root: str, endpoint: str | None = None, path_style: bool = True) -> Store:
    """An S3-compatible store with its own endpoint and addressing style."""
    return Store(root, object_store_options(endpoint, path_style))


def connect(spark: SparkSession, store: Store) -> None:
    """Make every later read, write and stream of the session use the store's settings.

    Connect before the first access, as Hadoop keeps the connections it has opened.
    """
    bucket = urlsplit(store.root).netloc
    for name, value in store.settings.items():
        if name.startswith("fs.s3a.") and bucket:
            name = f"fs.s3a.bucket.{bucket}.{name.removeprefix('fs.s3a.')}"
        spark.conf.set(name, value)


def file_system(spark: SparkSession, path: str, options: Mapping[str, str] | None = None) -> tuple:
    """Hadoop's file system for ``path`` and the path itself, under the session's settings and ``options``."""
    settings = spark._jsparkSession.sessionState().newHadoopConf()
    for name, value in (options or {}).items():
        settings.set(name, value)
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(settings), location


def scan_uri(
    spark: SparkSession,
    uri: str,
    endpoint: str | None = None,
    path_style: bool = True,
    schema: StructType | str | None = None,
    part_files_only: bool = True,
) -> DataFrame:
    """Read Parquet at ``uri`` (``s3a://bucket/…`` or ``file:///…``)."""
    reader = spark.read.format("parquet").options(**object_store_options(endpoint, path_style))
    if part_files_only:
        reader = reader.option("pathGlobFilter", PART_FILE_GLOB)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(uri)
