"""Named views with a time to live (TTL)."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tripframe.scaling.workspace import new_scratch_folder
from tripframe.sources.folders import Folder

VIEW_LIFETIME = timedelta(hours=48)
SYSTEM_CLOCK = "current_timestamp()"


def publish_view(
    df: DataFrame,
    name: str,
    lifetime: timedelta = VIEW_LIFETIME,
    clock: str = SYSTEM_CLOCK,
) -> None:
    """Write the DataFrame to shared scratch storage and publish it as a session-scoped view."""
    spark = df.sparkSession
    path = new_scratch_folder(df.sparkSession)
    df.write.parquet(path)
    publish_table_view(spark, path, name, lifetime, clock, temporary=True)


def publish_table_view(
    spark: SparkSession,
    path: str,
    name: str,
    lifetime: timedelta = VIEW_LIFETIME,
    clock: str = SYSTEM_CLOCK,
    *,
    where: str = "true",
    temporary: bool = False,
) -> None:
    """Create or replace a view over a Parquet table. It returns no rows after `lifetime` elapses.

    `clock` is a SQL expression for the current time, evaluated at creation and on every read.
    `where` is a SQL predicate. Unless `temporary` is set, the view is visible to other sessions.
    """
    now_expr = f"unix_micros({clock})"
    expiry = spark.sql(f"SELECT {now_expr}").first()[0] + lifetime // timedelta(
        microseconds=1
    )
    quoted_name = ".".join(_quote_identifier(part) for part in name.split("."))
    spark.sql(
        f"CREATE OR REPLACE {'TEMPORARY' if temporary else ''} VIEW {quoted_name} AS"
        f" SELECT * FROM parquet.{_quote_identifier(Folder(spark, path).full_path())}"
        f" WHERE ({where}) AND {now_expr} < {expiry}"
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
