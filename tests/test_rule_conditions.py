"""Which conditions are accepted, and that every accepted one runs."""

import pytest
from pyspark.sql import functions as F

from barsmith.functions.rules import RULE_NAMES, check_condition, condition_sql

CONDITIONS = {
    "close > 1": "ok", "0 < ret < 0.01": "ok", "not (macd > 1 or low > vwap)": "ok", "-close ** 2 < .5e1": "ok",
    "close < 1e999": "ok", "close < 1" + "0" * 400: "ok", "close > 1e999 - 1e999": "ok", "1e999 > close ** 2 ** 2 ** 2": "ok",
    "close\n> 1": "syntax", "": "syntax", "  ": "syntax", "close >": "syntax", "close > 1 # high": "syntax",
    "ret > 0j": "syntax", "ret > 0x1f": "syntax", "ret > 1_000": "syntax", "ret > 1L": "syntax", "ret > ٣": "syntax",
    "close if ret else low": "syntax", "close = 1": "syntax", "close // 2 > 1": "syntax", "abs(ret) > 1": "syntax",
    "ｃlose > 1": "unknown_name", "Close > 1": "unknown_name", "close > True": "unknown_name", "цена > 1": "unknown_name",
    "((((close > 1) > 0) > 0) > 0) > 0": "ok",
}


@pytest.mark.parametrize("text", CONDITIONS)
def test_status(text):
    assert check_condition(text) == CONDITIONS[text]


def test_missing_condition():
    assert check_condition(None) == "syntax"


def test_accepted_conditions_run(spark):
    """Whatever is accepted gives true or false on every row, nulls and extreme values included."""
    values = [None, 0.0, -1.0, 2.0, 1e308]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select(*[F.col("v").alias(c) for c in RULE_NAMES])
    accepted = [c for c, status in CONDITIONS.items() if status == "ok"]
    got = rows.select(*[F.expr(condition_sql(c)).alias(str(i)) for i, c in enumerate(accepted)]).collect()
    assert all(v in (True, False) for r in got for v in r)
    found = dict(zip(accepted, zip(*got)))
    assert found["close > 1"] == (False, False, False, True, True)
    assert found["close < 1e999"] == (False, True, True, True, True)
    assert found["close > 1e999 - 1e999"] == (False,) * 5
    assert found["0 < ret < 0.01"] == (False,) * 5
