"""Read named Parquet tables from a data directory. Each is a NAME.parquet file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripframe.schemas import LONG, TABLE_SCHEMAS, build_schema
from tripframe.sources.folders import Folder


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame. `limit(0)` lets the optimizer eliminate joins against it."""
    return spark.createDataFrame([], schema).limit(0)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared."""
    if name not in TABLE_SCHEMAS:
        return spark.read.parquet(table_path(data_dir, name))
    schema = TABLE_SCHEMAS[name]
    return (
        spark.read.schema(schema)
        .parquet(table_path(data_dir, name))
        .select(*schema.names)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read a table as a file stream, with a soft limit of `batch_bytes` per micro-batch."""
    # Declare `batch` so an initially empty table can gain batch=N partitions later.
    reader = spark.readStream.schema(build_schema(TABLE_SCHEMAS[name], batch=LONG))
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    path = table_path(data_dir, name)
    if not Folder(spark, path).exists():
        # A literal streaming source path must be a directory, but a glob can match a single file.
        path = table_path(data_dir, f"{{{name}}}")
    return reader.parquet(path).select(*TABLE_SCHEMAS[name].names)
