"""Request URL templates and construction."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit

from tripframe.functions.times import date_parts

# Path templates for the schedule service (the first two) and the quote service.
DEPARTURES_PATH = "/v1/json/from/{origin}/departing/{year}/{month}/{day}/{hour_of_day}"
ROUTE_PATH = "/v1/json/from/{origin}/to/{dest}/departing/{year}/{month}/{day}"
QUOTE_PATH = "/apiservices/browsequotes/v1.0/{country}/{currency}/{locale}/{origin}-sky/{dest}-sky/{date}"


def request_url(host: str, path_template: str) -> Column:
    """Build a URL from the host and path template. Values are not URL-encoded.

    Each placeholder names a request column. `{date}`, `{year}`, `{month}` and `{day}` are derived
    from flight_date.
    """
    date_columns = {"date": col("flight_date"), **date_parts("flight_date")}
    parts = [lit(host)]
    for literal, placeholder, _, _ in Formatter().parse(path_template):
        parts.append(lit(literal))
        if placeholder:
            parts.append(date_columns.get(placeholder, col(placeholder)).cast("string"))
    return concat(*parts)
