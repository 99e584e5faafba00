"""Display labels for search results."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, concat, lit, when

from tripframe.functions.columns import ColumnOrName
from tripframe.functions.times import date_of


def yes_no(condition: Column) -> Column:
    """Return 'Y' if the condition is true, and 'N' if it is false or null."""
    return when(condition, "Y").otherwise("N")


def flight_id(
    carrier: ColumnOrName, number: ColumnOrName, departure: ColumnOrName
) -> Column:
    """Build a label such as 'U23009 2025-06-13', or null if any input is null.

    This is not a unique key: it omits the airport and has no separator between carrier and number.
    """
    return concat(carrier, number, lit(" "), date_of(departure).cast("string"))


def geo_label(
    latitude: ColumnOrName, longitude: ColumnOrName, city: ColumnOrName
) -> Column:
    """Build a map label such as '52.3,4.76 (Amsterdam)', or null if any input is null."""
    return concat(
        _format_degrees(latitude),
        lit(","),
        _format_degrees(longitude),
        lit(" ("),
        city,
        lit(")"),
    )


def _format_degrees(value: ColumnOrName) -> Column:
    # Casting to string would format 0.0004 as 4.0E-4.
    return call_function("format_number", value, lit("0.0#####"))
