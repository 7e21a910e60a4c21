"""The stored bars and features, kept current by deliveries."""

import os

import pytest
from pyspark.sql import functions as F

from barsmith.operators.bars import daily_features
from barsmith.plans import jobs
from barsmith.plans.nightly import update_store
from barsmith.session import materialize, prepare
from barsmith.sources.bars import clean_bars, delivery_date, quarantine_bars
from barsmith.sources.store import read_stored, stored_days


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(params=["sf0.01", "odd"])
def raw(spark, data_dir, request):
    prepare(spark)
    return spark.read.parquet(os.path.join(data_dir, request.param, "minute_bars.parquet"))


def test_deliveries_keep_the_store_current(spark, raw, tmp_path):
    store, day = f"{tmp_path}/store", F.coalesce(delivery_date("source_file"), F.lit("1970-01-01").cast("date"))
    last = raw.agg(F.max(day)).first()[0]
    tonight = raw.where(day == F.lit(last))
    update_store(spark, store, raw.where(day < F.lit(last)))
    before = stored_days(spark, store, "bars")
    features = update_store(spark, store, tonight)

    expected = clean_bars(raw)
    stored = read_stored(spark, store, "bars").drop("date")
    assert rows(stored) == rows(expected.select(*stored.columns))
    assert rows(read_stored(spark, store, "daily_features").select(*features.columns)) == rows(
        daily_features(expected).select(*features.columns))
    touched = clean_bars(tonight).select("ticker", F.to_date("ts").alias("date")).distinct()
    assert rows(features) == rows(daily_features(expected).join(touched, ["ticker", "date"], "left_semi")
                                  .select(*features.columns))
    invalid = quarantine_bars(raw).distinct()
    assert rows(read_stored(spark, store, "rejected").select(*invalid.columns)) == rows(invalid)

    after, reported = stored_days(spark, store, "bars"), stored_days(spark, store, "rejected")
    dates = {r.date for r in touched.select("date").distinct().collect()}
    assert {d for d in after if after[d] != before.get(d)} <= dates
    assert rows(update_store(spark, store, tonight)) == rows(features)
    assert (stored_days(spark, store, "bars"), stored_days(spark, store, "rejected")) == (after, reported)


def test_corrections_refresh_their_day_only(spark, tmp_path):
    """Bars made up for the test: a late correction, a bar without a price, and a day that stays."""
    prepare(spark)
    minute = 60 * 10**9
    monday, tuesday = 1704205800 * 10**9, 1704292200 * 10**9

    def delivered(file, *bars):
        schema = ("ticker string, volume double, open double, close double, high double, low double, window_start long, "
                  "transactions long, source_file string")
        return spark.createDataFrame([(t, 10.0, c, c, c, c, w, 1, f"{file}.csv") for t, c, w in bars], schema)

    store = f"{tmp_path}/store"
    update_store(spark, store, delivered("2024-01-02", ("AAA", 1.0, monday), ("BBB", 5.0, monday)))
    update_store(spark, store, delivered("2024-01-03", ("AAA", 2.0, tuesday)))
    first = stored_days(spark, store, "bars")
    got = update_store(spark, store, delivered("2024-01-04", ("aaa ", 1.5, monday), ("AAA", 3.0, monday + minute),
                                               ("BBB", None, monday)))
    assert [(r.ticker, str(r.date), r.open, r.close, r.volume) for r in got.collect()] == [("AAA", "2024-01-02", 1.5, 3.0, 20)]
    bars = {(r.ticker, r.ts.day, r.close) for r in read_stored(spark, store, "bars").collect()}
    assert bars == {("AAA", 2, 1.5), ("AAA", 2, 3.0), ("BBB", 2, 5.0), ("AAA", 3, 2.0)}
    second = stored_days(spark, store, "bars")
    assert [str(d) for d in second if second[d] != first[d]] == ["2024-01-02"]
    assert [r.reason for r in read_stored(spark, store, "rejected").collect()] == ["null_open,null_high,null_low,null_close"]


def test_interrupted_updates_are_not_seen(spark, tmp_path):
    """Days written without a commit do not count."""
    spark.createDataFrame([("AAA", 1.0)], "ticker string, close double").write.parquet(
        f"{tmp_path}/bars/version=00000001-x/date=2024-01-02")
    assert read_stored(spark, str(tmp_path), "bars").count() == 0


def test_jobs_read_the_store(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    queries = [jobs.resample_5m_job, jobs.scan_bars_job, jobs.latest_bars_job]
    want = [rows(q(spark, folder)) for q in queries]
    update_store(spark, str(tmp_path), spark.read.parquet(f"{folder}/minute_bars.parquet"))
    spark.conf.set("spark.barsmith.store", str(tmp_path))
    try:
        assert [rows(q(spark, "/nowhere")) for q in queries] == want
    finally:
        spark.conf.unset("spark.barsmith.store")
