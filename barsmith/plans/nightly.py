"""Keeping the stored clean bars and daily features current with each delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.time import utc_date
from barsmith.operators.bars import daily_features
from barsmith.session import materialize
from barsmith.sources.bars import clean_bars, quarantine_bars
from barsmith.sources.store import read_stored, replace_days

#: Day under which rejected rows without a time are kept.
NO_DATE = "1970-01-01"


def _days(rows: DataFrame) -> list:
    return [r[0] for r in rows.select("date").distinct().collect()]


def update_store(spark: SparkSession, store: str, delivery: DataFrame) -> DataFrame:
    """Merge a delivery of raw bars into the store and refresh the features of the days it touches.

    A delivered bar replaces the stored one of its ticker and minute.  Only days
    with a new or different bar are written again, so that running a delivery
    twice changes nothing; an empty store is filled the same way.  Invalid rows go
    to the store's ``rejected`` table with their reason, each once.

    Returns the features of every ticker and UTC date with a valid delivered bar,
    computed from all its bars.
    """
    new = materialize(clean_bars(delivery).withColumn("date", utc_date("ts")), "delivery")
    touched = new.select("ticker", "date").distinct()
    dates = _days(new)
    old = read_stored(spark, store, "bars", dates)
    changed = _days(new.select(*old.columns).exceptAll(old))
    bars = old.join(new, ["ticker", "ts"], "left_anti").unionByName(new).where(F.col("date").isin(changed))
    features = (daily_features(bars.join(touched, ["ticker", "date"], "left_semi")).where(F.col("date").isin(changed))
                .unionByName(read_stored(spark, store, "daily_features", changed)
                             .join(touched, ["ticker", "date"], "left_anti")))

    invalid = quarantine_bars(delivery).withColumn("date", F.coalesce(utc_date("ts"), F.lit(NO_DATE).cast("date"))).distinct()
    invalid = materialize(invalid, "rejected")
    known = read_stored(spark, store, "rejected", _days(invalid))
    reported = _days(invalid.select(*known.columns).exceptAll(known))
    rejected = known.unionByName(invalid).distinct().where(F.col("date").isin(reported))
    replace_days(store, {"bars": (bars, changed), "daily_features": (features, changed), "rejected": (rejected, reported)})
    return (read_stored(spark, store, "daily_features", dates).join(touched, ["ticker", "date"], "left_semi")
            .select(*features.columns))
