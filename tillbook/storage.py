"""Shared storage: scratch folders, reliable checkpoints and small metadata files.

Paths go through the Hadoop FileSystem API, so any storage that Spark can read and write is supported.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A session on a single machine may leave it unset and gets a temporary folder. A cluster may not.
    """
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        if spark.sparkContext.master.partition("[")[0] not in (
            "local",
            "local-cluster",
        ):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tillbook-")
        spark.conf.set(CHECKPOINT_SETTING, folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, so it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def stored(df: DataFrame, prefix: str) -> DataFrame:
    """Materialise ``df`` as compressed Parquet in the shared folder and read it back.

    Unlike a checkpoint, this supports column pruning and gives Spark size statistics for join planning.
    """
    spark = df.sparkSession
    folder = new_scratch_path(spark, prefix)
    df.write.parquet(folder, compression="zstd")
    return spark.read.schema(df.schema).parquet(folder)


class MetadataStore:
    """A folder of small text files, each created atomically."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_type(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the folder's fully qualified URI, using the session's default scheme and host if needed."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._path_type(self._path, name))

    def names(self) -> list[str]:
        """List file and subfolder names, or return an empty list if the folder does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def read(self, name: str) -> str:
        stream = self._files.open(self._path_type(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Write a hidden temporary file and rename it into place, failing if ``name`` already exists."""
        temp_name = f"_{uuid.uuid4().hex}"
        stream = self._files.create(self._path_type(self._path, temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file, failing if ``new_name`` already exists. Names are relative to the folder."""
        source_path, target_path = (
            self._path_type(self._path, file_name) for file_name in (name, new_name)
        )
        if self.has(new_name) or not self._files.rename(source_path, target_path):
            raise FileExistsError(f"{self._path.toString()}/{new_name}")
