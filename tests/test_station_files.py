"""CSV files with headers of their own, on landed lines and on made-up ones."""

import csv
import datetime as dt
import io
import os
from collections import Counter, defaultdict

import pytest

from kestrel.plans import station_files


def _expected(rows: list) -> Counter:
    files = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.file, r.line_no)):
        files[r.file].append(r.line)
    found = Counter()

    def number(x: str | None) -> float | None:
        try:
            return float(x)
        except (TypeError, ValueError):
            return None

    for name, lines in files.items():
        header, *data = [next(csv.reader(io.StringIO(line)), []) for line in lines]
        year, station = name[:-4].split("/")
        for values in data:
            if any(v.strip() for v in values):
                v = dict(zip(header, values, strict=False))
                day = dt.date.fromisoformat(v["DATE"]) if v.get("DATE") else None
                found[int(year), station, day, v.get("NAME") or None, *[number(v.get(c)) for c in ("TEMP", "MAX", "WDSP", "MXSPD", "GUST")]] += 1
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landed_files(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    rows = spark.read.parquet(os.path.join(root, "station_files.parquet")).collect()
    assert Counter(map(tuple, station_files.station_year_files(spark, root).collect())) == _expected(rows)


def test_files_stand_where_they_are_named(spark, tmp_out):
    # Made-up lines: a quoted comma and quote, a lacking column, a header alone, a blank line, values that are no numbers.
    files = {
        "2021/00012.csv": ["DATE,NAME,TEMP,MAX", '2021-01-02,"A ""B"", C", 9.5 ,999.9', "", ",,x,", '2021-01-02,"A ""B"", C", 9.5 ,999.9'],
        "2022/00012.csv": ['"GUST","DATE"', '"1e1","2022-02-30"'],
        "2022/7.csv": ["DATE,TEMP"],
    }
    lines = [(name, i + 1, line) for name, text in files.items() for i, line in enumerate(text)]
    spark.createDataFrame(lines, "file string, line_no long, line string").repartition(5).write.parquet(f"{tmp_out}/station_files.parquet")
    rows = station_files.station_year_files(spark, tmp_out, f"{tmp_out}/landed").collect()
    assert {name: open(f"{tmp_out}/landed/{name}").read().split("\n")[:-1] for name in files} == files
    day = dt.date(2021, 1, 2)
    assert Counter(map(tuple, rows)) == Counter({
        (2021, "00012", day, 'A "B", C', 9.5, 999.9, None, None, None): 2,
        (2021, "00012", None, None, None, None, None, None, None): 1,
        (2022, "00012", None, None, None, None, None, None, 10.0): 1,
    })
