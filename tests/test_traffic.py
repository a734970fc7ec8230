import math

import pytest
from pyspark.sql import functions as F

from kestrel.functions.time import compose_day_clock


def test_clock_parsing_edges(spark):
    # made-up day and clock texts, some deliberately invalid, for the test
    rows = [
        ("01-10-2023", "12:00:00 AM", "2023-10-01 00:00:00"),
        ("01-10-2023", "12:15:00 PM", "2023-10-01 12:15:00"),
        ("01-10-2023", " 1:15:00 PM ", "2023-10-01 13:15:00"),
        ("01-10-2023", "25:15:00 PM", None),
        ("01-10-2023", "12:60:00 AM", None),
        ("01-10-2023", "7.30 pm", None),
        ("01-10-2023", "", None),
        ("01-10-2023", None, None),
        ("31-02-2023", "1:00:00 AM", None),
    ]
    df = spark.createDataFrame(rows, "d string, c string, want string")
    got = df.select(compose_day_clock(F.col("d"), F.col("c")).cast("string").alias("ts"), "want").collect()
    assert [r.ts for r in got] == [r.want for r in got]
