"""Storage backend configuration and basic file system operations for the lake."""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class StorageBackend:
    """A storage backend's URI format and the Hadoop configuration needed to access it."""

    uri_format: str
    settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ
    ) -> StorageBackend:
        """Create a backend from `STORAGE_BACKEND`: file (default), aws or azure, ignoring case."""
        backends = {"file": _file_storage, "aws": _aws_storage, "azure": _azure_storage}
        name = environment.get("STORAGE_BACKEND", "file").lower()
        if name not in backends:
            raise ValueError(
                f"unknown storage backend {name!r}: use {', '.join(backends)}"
            )
        return backends[name](environment)

    def uri(self, location: str) -> str:
        """Resolve `bucket/folder` to a URI on this backend. A full URI is returned unchanged."""
        if urlsplit(location).scheme:
            return location
        bucket, _, folder = location.partition("/")
        return self.uri_format.format(bucket=bucket, folder=folder).rstrip("/")

    def connect(self, spark: SparkSession, location: str) -> str:
        """Configure the session to access the backend, and return the URI of `location`."""
        # Unlike the session config, the Hadoop config is not logged with every query.
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        for name, value in self.settings.items():
            hadoop_conf.set(name, value)
        return self.uri(location)


def _file_storage(environment: Mapping[str, str]) -> StorageBackend:
    return StorageBackend("{bucket}/{folder}")


def _aws_storage(environment: Mapping[str, str]) -> StorageBackend:
    env_vars = {
        "fs.s3a.endpoint": "AWS_ENDPOINT_URL",
        "fs.s3a.access.key": "AWS_ACCESS_KEY_ID",
        "fs.s3a.secret.key": "AWS_SECRET_ACCESS_KEY",
        "fs.s3a.session.token": "AWS_SESSION_TOKEN",
    }
    settings = {
        name: environment[key] for name, key in env_vars.items() if environment.get(key)
    }
    if "fs.s3a.endpoint" in settings:
        # Self-hosted object stores rarely support virtual-hosted-style bucket addressing.
        settings["fs.s3a.path.style.access"] = "true"
    return StorageBackend("s3a://{bucket}/{folder}", settings)


def _azure_storage(environment: Mapping[str, str]) -> StorageBackend:
    connection_string = environment.get("AZURE_STORAGE_CONNECTION_STRING", "")
    parts = dict(
        part.split("=", 1) for part in connection_string.split(";") if "=" in part
    )
    if "AccountName" not in parts:
        raise ValueError("AZURE_STORAGE_CONNECTION_STRING must give an AccountName")
    host = (
        f"{parts['AccountName']}.dfs.{parts.get('EndpointSuffix', 'core.windows.net')}"
    )
    settings = {}
    if "AccountKey" in parts:
        settings[f"fs.azure.account.key.{host}"] = parts["AccountKey"]
    if "BlobEndpoint" in parts:
        settings["fs.azure.abfs.endpoint"] = urlsplit(parts["BlobEndpoint"]).netloc
    scheme = "abfss"
    if parts.get("DefaultEndpointsProtocol") == "http":
        scheme, settings["fs.azure.always.use.https"] = "abfs", "false"
    return StorageBackend(f"{scheme}://{{bucket}}@{host}/{{folder}}", settings)


class Folder:
    """A folder on any Hadoop-compatible file system that the session can access."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = os.fspath(uri).rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path("").getFileSystem(hadoop_conf)

    def is_file(self) -> bool:
        """Return whether the URI points to a file rather than a folder."""
        return self._files.isFile(self._path(""))

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the paths matching a glob pattern, in path order."""
        return [match.getPath().getName() for match in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the base name of the last match, without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. An existing file is never overwritten."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._path(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
            stream.hsync()
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.uri}/{name} was written by another job")

    def _matches(self, pattern: str) -> Sequence[JavaObject]:
        return self._files.globStatus(self._path(pattern)) or []

    def _path(self, name: str) -> JavaObject:
        return self._new_path(f"{self.uri}/{name}")
