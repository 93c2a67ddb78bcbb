import math

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from indicator_mart.functions import cells, measures
from indicator_mart.sources.tables import create_inline_table

PARSER_CASES = {
    cells.code: {
        "A: b: c": "A",
        "A:b": "A:b",
        " a : b": " a ",
        ": b": "",
        "": "",
        None: "",
    },
    cells.label: {"A: b: c": "b: c", "A: ": "", "A:b": None, "": None, None: None},
    cells.unit_label: {"A: b: c": "b: c", "A:b": "A:b", "A: ": "", None: ""},
    cells.status_label: {"A: b: c": "b", "A:b": "A:b", "A: : c": "", None: ""},
    cells.year: {
        "2000": 2000,
        "2000-05": 2000,
        "2000-Q1": 2000,
        "2015-2019": 2015,
        " +02000\t-x": 2000,
        "\x0b2000\n": 2000,
        "-44": -44,
        "2147483647": 2147483647,
        **dict.fromkeys(
            ["", None, "2000Q1", "2000.0", "2000/01", "FY2000", "-44-01", "+-1"]
        ),
        **dict.fromkeys(
            ["2147483648", "20 00", "2_000", "٢٠٠٠", "2000\xa0", "\x002000"]
        ),
        **dict.fromkeys(
            ["-", "+", "1e3", "1.0", "200.", "\x1c200", "200\x7f", "2000\x85"]
        ),
    },
    cells.number: {
        "1.5": 1.5,
        " 1.5\r\n": 1.5,
        "1e3": 1000.0,
        "-1.E-1": -0.1,
        ".5": 0.5,
        "+5.": 5.0,
        "inf": math.inf,
        " -INFINITY ": -math.inf,
        "1e999": math.inf,
        **dict.fromkeys(
            ["", " ", None, "<0.1", ">95", "1,234", "1d", "1f", "0x1p3", "nan", "NaN"]
        ),
        **dict.fromkeys(
            [".", "e5", "1e", "--1", "1 2", "infinit", "ınf", "1\x00", "1\x85", "٣"]
        ),
    },
}


@pytest.mark.parametrize("read", PARSER_CASES, ids=lambda parser: parser.__name__)
def test_cell_parsers_return_documented_values(spark, read):
    cells_df = create_inline_table(
        spark, zip(PARSER_CASES[read]), StructType().add("cell", "string")
    )
    assert (
        dict(cells_df.repartition(1).select("cell", read("cell")).collect())
        == PARSER_CASES[read]
    )


def test_round_half_up_rounds_ties_away_from_zero(spark):
    values = [0.125, -0.125, 2.675, math.inf]
    row = (
        spark.range(1)
        .select(*(measures.round_half_up(lit(value)) for value in values))
        .first()
    )
    assert tuple(row) == (0.13, -0.13, 2.68, math.inf)


def test_percent_change_from_zero_is_null(spark):
    changes = (
        measures.percent_change(lit(5.0), lit(baseline))
        for baseline in (0.0, -0.0, -10.0)
    )
    assert tuple(spark.range(1).select(*changes).first()) == (None, None, -150.0)
