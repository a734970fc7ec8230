"""File sources and sinks: CSV trees, raw text lines, CSV and XML exports, partitioned writes.

Writers always replace their target (``overwrite``), so a rerun never appends a second
copy.  Nested columns are written as JSON text in CSV, which has no nested type.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None, infer: bool = False) -> DataFrame:
    """CSV with a header line; an explicit schema avoids the extra inference scan."""
    reader = spark.read.option("header", True)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line, column ``value``."""
    return spark.read.text(path)


def read_station_files(spark: SparkSession, root: str, schema: StructType | str, years: list[int] | None = None, stations: list[str] | None = None) -> DataFrame:
    """All ``<root>/<year>/<station>.csv`` files as one table, year and station taken from the path.

    One glob scan reads every file; the optional lists only narrow the glob, and
    absent files are simply not matched.
    """
    year_glob = "{" + ",".join(str(y) for y in years) + "}" if years else "*"
    station_glob = "{" + ",".join(stations) + "}" if stations else "*"
    df = spark.read.option("header", True).schema(schema).csv(f"{root.rstrip('/')}/{year_glob}/{station_glob}.csv")
    path = F.col("_metadata.file_path")
    return df.select(
        "*",
        F.regexp_extract(path, r"/([0-9]{4})/[^/]+\.csv$", 1).cast("int").alias("file_year"),
        F.regexp_extract(path, r"/([^/]+)\.csv$", 1).alias("file_station"),
    )


def write_lines_to_paths(lines: DataFrame, root: str) -> None:
    """Write text lines (file, line_no, line) to the files that they name under a new folder, in order of line_no.

    Tasks write each file whole into a folder of its own; the driver then only moves files to their names.
    """
    jvm = lines.sparkSession._jvm
    staging = f"{root.rstrip('/')}/_landing"
    ordered = lines.repartition("file").sortWithinPartitions("file", "line_no").select("file", F.coalesce("line", F.lit("")).alias("line"))
    ordered.write.partitionBy("file").text(staging)
    to_path = jvm.org.apache.hadoop.fs.Path
    fs = to_path(staging).getFileSystem(lines.sparkSession._jsc.hadoopConfiguration())
    for status in fs.globStatus(to_path(f"{staging}/file=*/part-*")) or []:
        name = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName(status.getPath().getParent().getName())[len("file="):]
        target = to_path(f"{root.rstrip('/')}/{name}")
        fs.mkdirs(target.getParent())
        if not fs.rename(status.getPath(), target):
            raise OSError(f"cannot write {target}")
    fs.delete(to_path(staging), True)


def read_headed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Data lines of CSV files as (path, names, values), with the names from the header of each file.

    Fields may stand in double quotes, where commas are text and two double quotes mean one.  Blank lines and headers
    give no row.  A file may be split over tasks.  ``named_field`` reads a value.
    """
    text = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("at"), "value",
    )
    raw = F.regexp_extract_all(F.concat(F.lit(","), F.regexp_replace("value", r"\r$", "")), F.lit(r',("[^"]*(?:""[^"]*)*"|[^,]*)'), F.lit(1))
    plain = lambda x: F.when(x.startswith('"'), F.replace(F.regexp_replace(x, r'^"|"$', ""), F.lit('""'), F.lit('"'))).otherwise(x)
    rows = text.select("path", "start", "at", F.transform(raw, plain).alias("values"), (~F.col("value").rlike(r"\S")).alias("blank"))
    heads = rows.where("start = 0").groupBy("path").agg(F.min("at").alias("first"), F.min_by("values", "at").alias("names"))
    found = rows.join(heads, "path").where((F.col("at") != F.col("first")) & ~F.col("blank"))
    return found.select("path", F.transform("names", lambda x: F.trim(x)).alias("names"), "values")


def named_field(name: str) -> Column:
    """The value under a header name in rows of ``read_headed_lines``; null where the file or the line has none."""
    return F.get("values", F.array_position("names", F.lit(name)).cast("int") - 1)


def _flatten_nested(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (ArrayType, MapType, StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """CSV export with a header and no index column, replacing earlier output."""
    out = _flatten_nested(df)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("header", True).csv(path)


def xml_safe_names(df: DataFrame) -> DataFrame:
    """Column names with white space replaced by underscores, as XML element names need."""
    return df.toDF(*[re.sub(r"\s+", "_", c) for c in df.columns])


def write_xml(df: DataFrame, path: str, root_tag: str = "data", row_tag: str = "row") -> None:
    """XML export (built-in Spark XML source): ``<data><row>...</row></data>`` per file."""
    xml_safe_names(_flatten_nested(df)).write.mode("overwrite").format("xml").option("rootTag", root_tag).option("rowTag", row_tag).save(path)


def write_partitioned(df: DataFrame, path: str, by: list[str], fmt: str = "csv") -> None:
    """Write in ``key=value`` folders so later readers prune partitions; reruns replace the output.

    Partition values become folder names; read them back with an explicit schema (or
    ``spark.sql.sources.partitionColumnTypeInference.enabled=false``) so text keys such
    as ``00123`` keep their leading zeros.
    """
    # A rebalance groups rows of one key into few files, and adaptive execution
    # splits a key that is too large for one task instead of funnelling it there.
    writer = df.hint("rebalance", *by).write.mode("overwrite").partitionBy(*by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)
