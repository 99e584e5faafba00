"""Record the intermediate plans that a query executes for its checkpoints and writes."""

import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.support.compare import explain_plan

# A streaming query runs in a cloned session, which inherits the config and therefore this name.
_SESSION_NAME = "tests.session"


class RecordedPlans:
    def __init__(self, spark: SparkSession, mode: str):
        self._spark = spark
        self._mode = mode
        self._plans = defaultdict(list)

    def new_session(self) -> SparkSession:
        session = self._spark.newSession()
        session.conf.set(_SESSION_NAME, uuid.uuid4().hex)
        return session

    def of(self, session: SparkSession) -> list[str]:
        return self._plans[session.conf.get(_SESSION_NAME, None)]

    def add(self, df: DataFrame) -> None:
        self.of(df.sparkSession).append(explain_plan(df, self._mode))


@contextmanager
def recorded_plans(
    spark: SparkSession, mode: str = "simple"
) -> Iterator[RecordedPlans]:
    plans = RecordedPlans(spark, mode)

    def with_recording(method):
        def record_and_run(instance, *args, **kwargs):
            plans.add(instance if isinstance(instance, DataFrame) else instance._df)
            return method(instance, *args, **kwargs)

        return record_and_run

    df_class = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "checkpoint", with_recording(df_class.checkpoint))
        patch.setattr(
            DataFrameWriter, "parquet", with_recording(DataFrameWriter.parquet)
        )
        patch.setattr(DataFrameWriter, "json", with_recording(DataFrameWriter.json))
        yield plans
