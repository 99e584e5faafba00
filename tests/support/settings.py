"""Temporarily override the Spark session config in tests."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tripframe.scaling import limits

TIGHT_LIMITS = {
    limits.HOT_KEY_ROWS.setting: "6",
    limits.TILE_ROWS.setting: "3",
    limits.BROADCAST_BYTES.setting: "0",
    limits.LITERAL_LIST_ROWS.setting: "1",
    limits.TASK_GRAPH_LINKS.setting: "20",
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in reversed(original_settings.items()):
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
