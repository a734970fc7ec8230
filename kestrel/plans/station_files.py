"""Daily weather that lands as one CSV file per year and station.

Input ``station_files``: the text lines of files named ``year/station.csv``.  Every file has a header of its own, and neither
the order of columns nor the set of columns is the same in all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.time import strip_ws
from kestrel.session import scratch_path
from kestrel.sources.files import named_field, read_headed_lines, write_lines_to_paths
from kestrel.sources.tables import read_table

NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
MEASURES = {"temp": "TEMP", "max_temp": "MAX", "wdsp": "WDSP", "mxspd": "MXSPD", "gust": "GUST"}


def _number(text: Column) -> Column:
    return F.when(strip_ws(text).rlike(NUMBER), strip_ws(text).try_cast("double"))


def read_station_years(spark: SparkSession, root: str) -> DataFrame:
    """All ``<root>/<year>/<station>.csv`` as one typed table.

    Values that a file lacks, leaves empty or that cannot be read are null; sentinels such as 999.9 stay.
    """
    rows = read_headed_lines(spark, f"{root.rstrip('/')}/*/*.csv")
    day, name = strip_ws(named_field("DATE")), named_field("NAME")
    return rows.select(
        F.regexp_extract("path", r"/([0-9]+)/[^/]+\.csv$", 1).cast("int").alias("year"),
        F.regexp_extract("path", r"/([^/]+)\.csv$", 1).alias("station"),
        F.when(day.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), day.try_cast("date")).alias("obs_date"),
        F.when(name != "", name).alias("name"),
        *[_number(named_field(stored)).alias(measure) for measure, stored in MEASURES.items()],
    )


def station_year_files(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Land the lines as files under a new folder, by default one in the checkpoint folder, and read them as one table."""
    path = path or scratch_path(spark, "station-files")
    write_lines_to_paths(read_table(spark, root, "station_files"), path)
    return read_station_years(spark, path)
