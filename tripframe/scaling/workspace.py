"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession


def _get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under spark.checkpoint.dir.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    active_dir = sc.getCheckpointDir()
    if configured_dir and (
        active_dir is None or urlparse(configured_dir).path not in active_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif active_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripframe-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{_get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Return the path for output `name` under `out_dir`, defaulting to a new scratch folder."""
    return f"{out_dir or new_scratch_folder(spark)}/{name}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame so that downstream consumers don't recompute it."""
    _get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def snapshot(frame: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Truncate lineage by writing to Parquet and reading back, which also allows column pruning.

    A checkpoint would keep the optimizer's size estimate, which multiplies with every join until
    the number itself slows planning down. Writing a table resets the estimate to the actual size.
    `partition_by`, which must be the DataFrame's last column, enables partition pruning.
    """
    return _write_and_reload(
        frame, new_scratch_folder(frame.sparkSession), partition_by
    )


class LoopCheckpointer:
    """Writes a `snapshot` per loop iteration, retaining only the latest."""

    def __init__(self) -> None:
        self._latest: str | None = None

    def advance(self, frame: DataFrame) -> DataFrame:
        """Write the next snapshot and delete this checkpointer's previous one."""
        spark = frame.sparkSession
        path = new_scratch_folder(frame.sparkSession)
        reloaded = _write_and_reload(frame, path)
        if self._latest:
            previous_path = spark._jvm.org.apache.hadoop.fs.Path(self._latest)
            hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
            previous_path.getFileSystem(hadoop_conf).delete(previous_path, True)
        self._latest = path
        return reloaded


def _write_and_reload(
    frame: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    frame.write.parquet(path, partitionBy=partition_by)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
