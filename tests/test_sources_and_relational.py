import os

import pytest
from pyspark.ml.feature import VectorAssembler

from kestrel.operators.relational import cast_columns, project, sanitize_names, tagged_union, vector_columns
from kestrel.plans import weather as W
from kestrel.sources.files import read_station_files, write_csv, write_xml


def test_partitioned_write_keeps_station_text(spark, sf001, tmp_out):
    out = os.path.join(tmp_out, "clean")
    back = W.write_clean_readings(spark, sf001, out)
    back = W.write_clean_readings(spark, sf001, out)
    want = W.weather_sentinel_clean(spark, sf001)
    assert back.count() == want.count()
    assert back.exceptAll(want).count() == 0
    assert dict(back.dtypes)["station"] == "string"
    assert os.path.isdir(out) and any(d.startswith("year=") for d in os.listdir(out))


def test_station_files_read_as_one_table(spark, tmp_path):
    root = str(tmp_path)
    for year, station, temp in [(2021, "001", 10.0), (2022, "001", 11.0), (2022, "042", 12.0)]:
        os.makedirs(f"{root}/{year}", exist_ok=True)
        with open(f"{root}/{year}/{station}.csv", "w") as fh:
            fh.write("DATE,TEMP\n")
            fh.write(f"{year}-01-01,{temp}\n")
    df = read_station_files(spark, root, "DATE date, TEMP double", years=[2022, 2023])
    rows = sorted((r.file_year, r.file_station, r.TEMP) for r in df.collect())
    assert rows == [(2022, "001", 11.0), (2022, "042", 12.0)]


def test_csv_and_xml_exports_replace(spark, tmp_path):
    df = spark.createDataFrame([(1, "a b", [1, 2]), (2, "c", [])], "id int, `Unit Price` string, xs array<int>")
    for _ in range(2):
        write_csv(df, str(tmp_path / "csv"))
        write_xml(df, str(tmp_path / "xml"))
    back = spark.read.option("header", True).csv(str(tmp_path / "csv"))
    assert back.count() == 2 and back.columns == ["id", "Unit Price", "xs"]
    xml = spark.read.format("xml").option("rowTag", "row").load(str(tmp_path / "xml"))
    assert xml.count() == 2 and "Unit_Price" in xml.columns


def test_relational_helpers(spark):
    df = spark.createDataFrame([(1.0, "x", 2.5)], "`Customer ID` double, `a.b` string, price double")
    assert sanitize_names(df, label_last=True).columns == ["Customer_ID", "a_b", "label"]
    assert project(df, {"Customer ID": "customer"}).columns == ["customer"]
    assert cast_columns(df, {"Customer ID": "string"}).first()[0] == "1"
    u = tagged_union({"a": df.select("price"), "b": df.select("price")})
    assert sorted(r.origin for r in u.collect()) == ["a", "b"]
    vec = VectorAssembler(inputCols=["price", "Customer ID"], outputCol="v").transform(df)
    assert vector_columns(vec.select("v"), "v", ["p", "c"]).first().asDict() == {"p": 2.5, "c": 1.0}
    with pytest.raises(ValueError):
        sanitize_names(spark.createDataFrame([(1, 2)], "`a b` int, a_b int"))
