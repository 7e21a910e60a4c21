"""Gains of sales, and the scan that carries average costs, against sequential folds."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from barsmith.functions.recurrences import AffineScan
from barsmith.operators.ledger import realized_gains
from barsmith.plans import jobs
from barsmith.session import prepare


def gains_in_python(fills):
    held, result = {}, []
    for r in sorted(fills, key=lambda r: (r.ts, r.seq, r.side, r.qty, r.price)):
        n, avg = held.get((r.account_id, r.ticker), (0, 0.0))
        if r.side == "BUY":
            held[r.account_id, r.ticker] = n + r.qty, (avg * n + r.qty * r.price) / (n + r.qty)
            continue
        sold = min(r.qty, n)
        result.append((r.seq, sold, r.qty - sold, avg if n else 0.0, sold * (r.price - avg) if sold else 0.0, not n))
        held[r.account_id, r.ticker] = (n - r.qty, avg) if n > r.qty else (0, 0.0)
    return result


def check(got, fills):
    rows = [(r.seq, r.sold, r.unmatched, r.avg_cost or 0.0, r.gain, r.avg_cost is None) for r in got]
    assert len(rows) > 10 and np.allclose(np.array(sorted(rows), float), np.array(sorted(gains_in_python(fills)), float),
                                          rtol=1e-9, atol=1e-9)


@pytest.mark.parametrize("sf", ["sf0.1", "odd"])
def test_gains_equal_a_fold(spark, data_dir, sf):
    folder = os.path.join(data_dir, sf)
    check(jobs.realized_gains_job(spark, folder).collect(), jobs.order_fills_job(spark, folder).collect())


def test_small_example(spark):
    """Fills made up for the test; the last sale exceeds the shares held."""
    prepare(spark)
    trades = [("BUY", 2, 10.0), ("BUY", 2, 20.0), ("SELL", 3, 18.0), ("SELL", 2, 14.0), ("SELL", 1, 9.0), ("BUY", 1, 5.0),
              ("SELL", 1, 6.0)]
    rows = [(7, i, i * 90000, "AAA", *t) for i, t in enumerate(trades)]
    fills = spark.createDataFrame(rows, "account_id long, seq long, at long, ticker string, side string, qty long, price double")
    got = realized_gains(fills.withColumn("ts", F.timestamp_seconds("at")).drop("at")).orderBy("seq").collect()
    assert [(r.sold, r.unmatched, r.avg_cost, r.gain) for r in got] == [
        (3, 0, 15.0, 9.0), (1, 1, 15.0, -1.0), (0, 1, None, 0.0), (1, 0, 5.0, 1.0)]


def test_scan_over_batches_equals_a_loop():
    random = np.random.default_rng(1)
    runs = np.sort(random.integers(0, 9, 700))
    factor, add = random.choice([0.0, 0.5, 1.0, 1.1], 700), random.normal(size=700)
    want, value = [], 0.0
    for k in range(700):
        value = 0.0 if k == 0 or runs[k] != runs[k - 1] else factor[k - 1] * value + add[k - 1]
        want.append(value)
    scan, got = AffineScan(), []
    for part in np.split(np.arange(700), [1, 2, 130, 131, 400]):
        got += list(scan.before(runs[part], factor[part], add[part])[1])
    assert np.allclose(got, want)
