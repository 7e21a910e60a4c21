"""Physical plan checks: pushdown, no pair explosion, no single-partition windows."""

import os

import pytest

from barsmith.plans import jobs
from barsmith.session import prepare
from barsmith.sources.bars import normalize_raw
from barsmith.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_scan_window_reaches_parquet(spark, folder):
    p = plan(jobs.scan_bars_job(spark, folder))
    assert "PushedFilters: [IsNotNull(window_start), GreaterThanOrEqual(window_start" in p


@pytest.mark.parametrize("name", ["triple_barrier_exits", "macd_5m", "rolling_volatility", "align_timeframes",
                                  "session_vwap", "pause_state", "positions", "audit_fills", "equity_curve", "gate_by_annotation"])
def test_no_pairs_and_no_single_partition(spark, folder, name):
    p = plan(getattr(jobs, name + "_job")(spark, folder))
    assert "CartesianProduct" not in p and "NestedLoopJoin" not in p
    assert "SinglePartition" not in p


@pytest.mark.parametrize("name", ["latest_bars", "indicator_digest"])
def test_top_k_limits_rows_before_the_shuffle(spark, folder, name):
    p = plan(getattr(jobs, name + "_job")(spark, folder))
    assert "WindowGroupLimit" in p


def test_tickers_are_upper_cased_without_icu(spark, folder, capsys):
    """ICU's case tables take every new executor many seconds to build."""
    normalize_raw(read_table(prepare(spark), folder, "minute_bars")).explain("codegen")
    code = capsys.readouterr().out
    assert "Upper.execBinary" in code
    assert "execBinaryICU" not in code
