"""Tables maintained from the feed of flat flight records."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when

from tripframe.operators.destinations import merge_destinations
from tripframe.operators.flights import check_flights
from tripframe.scaling.workspace import materialize
from tripframe.sources.batch_tables import BatchTable


class ValidationResult(NamedTuple):
    """Valid records ready for enrichment, and quarantined records with their `problems`."""

    clean: DataFrame
    quarantine: DataFrame


def store_validated(
    flights: DataFrame, airports: DataFrame, airlines: DataFrame, output_dir: str
) -> ValidationResult:
    """Validate and deduplicate the records, append them as a new batch, and return the stored batch.

    A single pass writes the verdict=clean and verdict=quarantine partitions, so each record ends up
    in exactly one of them.
    """
    verdict = when(size("problems") == 0, "clean").otherwise("quarantine")
    validated = check_flights(flights, airports, airlines).withColumn(
        "verdict", verdict
    )
    table = BatchTable(
        flights.sparkSession, output_dir, validated.schema, partition_by=["verdict"]
    )
    stored = table.append_and_read(validated)
    return ValidationResult(
        clean=stored.where(col("verdict") == "clean").drop("verdict", "problems"),
        quarantine=stored.where(col("verdict") == "quarantine").drop("verdict"),
    )


class DestinationSet(BatchTable):
    """A table of the distinct destinations seen for each date."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "flight_date date, destination string")

    def merge(self, incoming: DataFrame) -> DataFrame:
        """Append the destinations not yet stored, and return the merged set with `status`."""
        merged = materialize(merge_destinations(self.read(), incoming))
        self.append(merged.where(col("status") == "new"))
        return merged
