"""Results at the edges of floating-point arithmetic and number ranges."""

import math

import pytest
from pyspark.sql import functions as F

from fleetlake.functions.numeric import mean_from_parts, mean_parts
from fleetlake.operators.ingest import parse_messages
from fleetlake.operators.series import percent_of
from fleetlake.sources.tables import read_table
from tests.conftest import ts
from tests.helpers import messages


@pytest.mark.parametrize("value, digits, expected", [(10.04999999, 1, 10.0), (20.00499999, 2, 20.0), (10.05, 1, 10.1), (1e15, 1, 1e15)])
def test_means_are_not_rounded_twice(spark, value, digits, expected):
    df = spark.createDataFrame([(value,), (value,)], "v double")
    assert df.agg(*mean_parts(F.col("v"), "m")).select(mean_from_parts("m", digits)).first()[0] == expected


def test_huge_memory_values_give_a_percentage(spark):
    df = spark.createDataFrame([(1e30, 8192), (4096.0, 8192)], "used double, total long")
    assert [r[0] for r in df.select(percent_of(F.col("used"), F.col("total"))).collect()] == [pytest.approx(1e32 / 8192), 50.0]


def test_text_after_a_value_of_any_kind_is_a_syntax_error(spark):
    values = [b'[1] {"a":1}', b'null {"device":"x"}', b"[1]", b'{"device":"x"}']
    rows = [(i, "fleet/sensors", v, ts("2026-03-05 12:00:00")) for i, v in enumerate(values)]
    df = parse_messages(messages(spark, rows))
    assert [r.reason for r in df.orderBy("ingest_seq").collect()] == ["syntax", "syntax", "not_object", None]
