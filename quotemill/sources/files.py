"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import DataFrame, SparkSession

# Compresses vendor JSON to about half the size that Spark's default codec does.
COMPRESSION = "zstd"


class Folder:
    """A directory on HDFS, an object store or a local disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path_type(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def find(self, pattern: str, last: int = 0) -> list[str]:
        """Return the sorted relative paths that match a glob pattern, optionally limited to the ``last`` N."""
        depth = pattern.count("/") + 1
        matches = self._system.globStatus(self._resolve(pattern)) or []
        paths = (
            matches[index].getPath().toString() for index in range(len(matches))[-last:]
        )
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._resolve(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def put_rows(self, name: str, df: DataFrame) -> None:
        """Write Parquet to a temporary directory, then rename it to ``name``. Existing data moves to ``_replaced``."""
        write_id = uuid.uuid4().hex
        df.write.parquet(f"{self.path}/_drafts/{write_id}", compression=COMPRESSION)
        self._system.mkdirs(self._resolve(name).getParent())
        if self._system.exists(self._resolve(name)):
            self._system.mkdirs(self._resolve("_replaced"))
            self.rename(name, f"_replaced/{write_id}")
        self.rename(f"_drafts/{write_id}", name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. The target must not exist."""
        target = self._resolve(new_name)
        if self._system.exists(target) or not self._system.rename(
            self._resolve(name), target
        ):
            raise FileExistsError(f"{self.path}/{new_name}")

    def _resolve(self, name: str):
        return self._path_type(f"{self.path}/{name}")
