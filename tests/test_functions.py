from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from revlake.functions import dates, numbers, parsing, text


def apply(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return {
        value: result
        for value, result in df.select("value", function("value")).collect()
    }


CASES = {
    text.normalize_category: {
        "\tGrowth\xa0": "growth",
        "\N{IDEOGRAPHIC SPACE}BÁSICO\N{LINE SEPARATOR}": "básico",
        "Mid  Market": "mid  market",
        "\N{ZERO WIDTH SPACE}x": "\N{ZERO WIDTH SPACE}x",
        " ": "",
        None: "none",
    },
    text.normalize_country: {" br ": "BR", "México": "MÉXICO", "": "", None: "UNKNOWN"},
    text.normalize_subscription_id: {
        "sub_0001": "SUB-0001",
        "SUB-0003": "SUB-0003",
        " sub7\t": "SUB-7",
        "SUB": "SUB",
        "subx1": "SUBX1",
        "mig_sub_1_sub_2": "MIG_SUB-1_SUB-2",
        "mig_sub1": "MIG_SUB1",
        "sub__1": "SUB-_1",
        "sub\N{ARABIC-INDIC DIGIT ONE}": "SUB\N{ARABIC-INDIC DIGIT ONE}",
        None: None,
    },
    text.repair_customer_id: {"CUST_1_2": "CUST-1-2", " cust-1": " cust-1", None: None},
    text.is_blank: {"": True, " \t\xa0\n": True, " x ": False, None: None},
    text.phrase: {"\xa0Muito \r\n CARO, não? ": "muito caro, não?", None: None},
    text.words: {"Não abre: erro 500!": ["não", "abre", "erro"], None: []},
    parsing.parse_date: {
        "2024-02-29": date(2024, 2, 29),
        "9999-12-31": date(9999, 12, 31),
    }
    | dict.fromkeys(
        [
            "2023-02-29",
            "2023-5-31",
            "2023-05",
            "20230531",
            " 2023-05-31",
            "2023-05-31\n",
            None,
        ]
    )
    | dict.fromkeys(["2023-05-31 10:00:00", "0000-01-01", "31/05/2023", ""]),
    parsing.parse_number: {
        "79": 79.0,
        " +1.5 ": 1.5,
        "0.79e2": 79.0,
        "5.": 5.0,
        "-.5": -0.5,
    }
    | dict.fromkeys(
        [
            "NaN",
            "Infinity",
            "inf",
            "1e999",
            "79d",
            "1f",
            "7,5",
            "0x10",
            "1_0",
            "-",
            ".",
            "1e",
            "",
            None,
        ]
    ),
    parsing.parse_boolean: dict.fromkeys(["True", " YES\xa0", "1"], True)
    | dict.fromkeys(["t", "1.0", "0", "sim", "", None], False),
    parsing.null_if_marker: {" NA": " NA", "none": "none", "0": "0"}
    | dict.fromkeys(["", "NA", "N/A", "nan", None]),
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_text_function(spark, function):
    assert apply(spark, function, CASES[function]) == CASES[function]


def test_rounding_matches_numpy_on_ties(spark):
    ties = [(2 * step + 1) / 200 for step in range(-500, 1500)]
    assert apply(spark, numbers.round2, ties, "double") == {
        tie: float(np.round(tie, 2)) for tie in ties
    }


@pytest.mark.parametrize("partitions", [1, 7])
def test_total_is_exact_regardless_of_partitioning(spark, partitions):
    amounts_df = spark.createDataFrame(
        [(1e15,), *[(0.1,)] * 1000, (-1e15,), (None,)], "amount double"
    )
    assert (
        amounts_df.repartition(partitions).agg(numbers.total("amount")).first()[0]
        == 100.0
    )


def test_empty_sums_are_zero_and_percent_with_zero_denominator_is_null(spark):
    no_match = lit(False)
    aggs = (
        numbers.total("id", no_match),
        numbers.sum_counts("id", no_match),
        numbers.percent(F.sum("id"), lit(0)),
    )
    assert tuple(spark.range(3).agg(*aggs).first()) == (0, 0, None)


def test_is_recent_uses_90_day_window(spark):
    expected = {
        date(2023, 10, 22): False,
        date(2023, 10, 23): True,
        date(2024, 1, 20): True,
        date(2024, 1, 21): False,
    }
    assert (
        apply(
            spark, lambda day: dates.is_recent(day, date(2024, 1, 20)), expected, "date"
        )
        == expected
    )


def test_month_arithmetic(spark):
    month_ends = apply(
        spark, dates.month_end, dates.closed_months(date(2024, 3, 31), 3), "int"
    )
    assert list(month_ends.values()) == [
        date(2023, 12, 31),
        date(2024, 1, 31),
        date(2024, 2, 29),
    ]
    assert apply(spark, dates.month_of, month_ends.values(), "date") == {
        end: month for month, end in month_ends.items()
    }
    assert dates.shift_months(date(2024, 8, 31), -6) == date(2024, 2, 29)
