"""File operations using the Hadoop FileSystem API, so they work on any path Spark can write to."""

import json
import re
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder that may not exist yet. File names and glob patterns are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        if self._fs.getUri().getScheme() == "file":
            # Skip checksum sidecar files, which would make renames non-atomic.
            self._fs = self._fs.getRawFileSystem()

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        matches = self._fs.globStatus(self._hadoop_path(f"{escaped_path}/{pattern}"))
        if not matches:
            return []
        # A table may have thousands of folders, so fetch their paths from the JVM as a single string: "{path,path}".
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        root = paths[0].toString().rsplit("/", pattern.count("/") + 1)[0]
        return sorted(f",{listing[1:-1]}".split(f",{root}/")[1:])

    def read_json(self, name: str) -> dict:
        stream = self._fs.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write(self, name: str, content: bytes) -> None:
        stream = self._fs.create(self._at(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_json(self, name: str, content: dict) -> None:
        """Atomically create or replace a JSON file by writing a temporary file and renaming it."""
        temp_name = f".draft-{uuid4().hex}"
        self.write(temp_name, json.dumps(content).encode())
        if not self._fs.rename(self._at(temp_name), self._at(name)):
            # HDFS and object stores need the OVERWRITE option to rename onto an existing file.
            rename_enum = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename")
            options = self._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            file_context_cls = getattr(self._jvm, "org.apache.hadoop.fs.FileContext")
            file_context = file_context_cls.getFileContext(
                self._fs.getUri(), self._fs.getConf()
            )
            file_context.rename(self._at(temp_name), self._at(name), options)


class OwnedFolder(Folder):
    """A uniquely named folder created by this run. These are the only folders the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}{uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self, subpath: str = "") -> None:
        """Recursively delete the folder, or a subpath within it."""
        self._fs.delete(self._at(subpath), True)

    def remove_at_exit(self) -> None:
        self._fs.mkdirs(self._hadoop_path(self.path))
        self._fs.deleteOnExit(self._hadoop_path(self.path))
