"""Rare inputs of rule screens, stored tables and streams, built by hand."""

import datetime as dt
import os

import pandas as pd
import pytest

from barsmith.functions.rules import check_condition, condition_sql
from barsmith.operators.joins import pause_state
from barsmith.operators.signals import load_rule_sets, rejected_rule_docs
from barsmith.session import prepare
from barsmith.sources import bars as SB
from barsmith.sources.orders import ORDER_SCHEMA, append_orders, read_order_history
from barsmith.streaming.ingest import ingest_bar_files
from barsmith.streaming.orders import _update_positions, stream_order_outcomes
from barsmith.streaming.signals import _make_fn


class State:
    """The state of one key, as a stream keeps it."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


@pytest.mark.parametrize("text, want", [
    ("ret > 0 or close > vwap", False),
    ("not (ret < 0 and close > vwap)", False),
    ("ret > 0 or close / ret_zero > 1", False),
    ("ret > 0 or low > close", True),
])
def test_a_null_anywhere_makes_a_condition_false(spark, text, want):
    row = spark.sql("select 1D ret, 2D close, cast(null as double) vwap, 1D low, 0D high")
    assert row.selectExpr(condition_sql(text.replace("ret_zero", "high"))).first()[0] is want


@pytest.mark.parametrize("text", ["ret > 0 # up", "0x10 < close", "1_000 < close", "0B1 < close", ".1_0 < ret"])
def test_python_text_outside_the_grammar_is_syntax(text):
    assert check_condition(text) == "syntax"


def test_text_after_the_json_value_rejects_a_document(spark):
    good = '{"rules": [{"name": "a", "timeframe": "5m", "entries": ["ret > 0"]}]}'
    tails = ["", " \n", " so it goes", "]", "}", ", 1", ', "rules": []', "} x", "] x", good]
    docs = spark.createDataFrame(list(enumerate(good + t for t in tails)), "doc_id long, text string")
    assert sorted(r.doc_id for r in load_rule_sets(docs).collect()) == [0, 1]
    assert sorted(r.doc_id for r in rejected_rule_docs(docs).collect()) == list(range(2, len(tails)))


def test_order_prices_keep_every_digit(spark, tmp_path):
    prepare(spark)
    rows = [(i, 1, "US.A", "BUY", "NORMAL", "FILLED_ALL", 1, 1.123456789012345, 1, 0.1 + 0.2, None, "2024-01-02 10:00:00.000")
            for i in range(5)]
    path = str(tmp_path / "orders")
    append_orders(spark.createDataFrame(rows, ORDER_SCHEMA), path)
    append_orders(spark.createDataFrame(rows[:1], ORDER_SCHEMA), path)
    append_orders(spark.createDataFrame([], ORDER_SCHEMA), path)
    got = read_order_history(spark, path).drop("created_ts").collect()
    assert sorted(map(tuple, got), key=str) == sorted(rows + rows[:1], key=str)


def test_streamed_and_imported_bars_share_a_table(spark, tmp_path):
    source, table = tmp_path / "files", str(tmp_path / "table")
    source.mkdir()
    head = "ticker,volume,open,close,high,low,window_start,transactions\n"
    (source / "a.csv").write_text(head + "A,1,1,1,1,1,1704205800000000000,1\n" * 2)
    SB.import_bar_files(spark, str(source), table)
    for _ in range(2):
        ingest_bar_files(spark, str(source), table, str(tmp_path / "ckpt")).awaitTermination()
    assert SB.read_bar_table(spark, table).count() == 4
    # An unfinished replacement: files without the mark of a finished write.
    SB.read_bar_table(spark, table).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        os.path.join(table, "generation=1", "part=a"))
    assert SB.read_bar_table(spark, table).count() == 4
    assert SB.import_bar_files(spark, str(source), table, "replace").count() == 2


def test_pause_switch_at_each_bar(spark):
    at = lambda minute: dt.datetime(2024, 1, 2, 15, minute)
    bars = spark.createDataFrame([(t, at(m)) for t in "AB" for m in (0, 5, 9)], "ticker string, ts timestamp")
    flags = spark.createDataFrame([(at(5), False), (at(5), True), (at(7), False)], "updated_at timestamp, paused boolean")
    got = {(r.ticker, r.ts.minute): r.paused for r in pause_state(bars, flags).collect()}
    assert got == {(t, m): m == 5 for t in "AB" for m in (0, 5, 9)}
    assert not any(r.paused for r in pause_state(bars, flags.where("false")).collect())


def test_an_order_placed_again_is_one_row(spark, tmp_path):
    at = lambda s: dt.datetime(2024, 1, 2, 15) + dt.timedelta(seconds=s)
    rows = [(1, at(0), "SUBMITTED", at(0)), (1, at(30), "FILLED_ALL", at(0)), (1, at(65), "FILLED_ALL", at(60)),
            (2, at(90), "FILLED_ALL", at(10))]
    schema = "order_id long, ts timestamp, status string, placed_ts timestamp"
    source, out = str(tmp_path / "events"), str(tmp_path / "out")
    far = dt.datetime(2100, 1, 1)
    for part in (rows, [(-1, far, "", far)], [(-1, far, "", far)]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(source)
        (stream_order_outcomes(spark.readStream.schema(schema).parquet(source)).writeStream.format("parquet")
         .option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start(out).awaitTermination())
    got = {r.order_id: (r.outcome, r.decided_ts) for r in spark.read.parquet(out).collect()}
    assert got == {1: ("filled", at(65)), 2: ("unresolved", None)}


def test_a_late_fill_takes_its_place():
    fills = [("BUY", 10, 1.0, 0), ("BUY", 10, 3.0, 1), ("SELL", 20, 4.0, 2), ("BUY", 5, 2.0, 3)]
    frame = lambda rows: pd.DataFrame([(s, q, p, pd.Timestamp(2024, 1, 2, 15, m), m) for s, q, p, m in rows],
                                      columns=["side", "qty", "price", "ts", "seq"])
    state = State()
    for part in ([fills[0], fills[2]], [fills[3]], [fills[1]]):
        last = next(_update_positions((1, "A"), iter([frame(part)]), state))
    assert last[["qty", "avg_cost", "last_price"]].values.tolist() == [[5, 2.0, 2.0]]


def test_one_state_holds_all_tickers_of_an_account():
    frame = lambda rows: pd.DataFrame([(t, s, q, p, pd.Timestamp(2024, 1, 2, 15, m), m) for t, s, q, p, m in rows],
                                      columns=["ticker", "side", "qty", "price", "ts", "seq"])
    state = State()
    first = next(_update_positions((1,), iter([frame([("A", "BUY", 10, 1.0, 0), ("B", "BUY", 5, 2.0, 1)])]), state))
    assert first.values.tolist() == [[1, "A", 10, 1.0, 1.0], [1, "B", 5, 2.0, 2.0]]
    later = next(_update_positions((1,), iter([frame([("B", "SELL", 2, 3.0, 2)])]), state))
    assert later.values.tolist() == [[1, "B", 3, 2.0, 3.0]]


def test_a_late_bar_leaves_later_decisions_right():
    # A made-up price path that swings, so that the averages cross often.
    closes = [100 + (i % 40 if i % 80 < 40 else 40 - i % 40) * 0.1 for i in range(380)]
    bars = pd.DataFrame({"ts": pd.date_range("2024-01-02 14:30", periods=380, freq="min"), "session": "2024-01-02",
                         "high": closes, "low": closes, "close": closes, "volume": 1.0})
    decide = _make_fn(12, 26, 9, 20, 390, 300_000_000)

    def run(parts):
        state = State()
        found = [next(decide(("A",), iter([part]), state)) for part in parts]
        return pd.concat([f for f in found if len(f)])

    want = run([bars])
    earlier = bars.iloc[:1].assign(session="2024-01-01")
    got = run([bars.drop(index=100).iloc[:150], earlier, bars.iloc[100:101], bars.iloc[150:]])
    late = bars["ts"][150]
    assert len(want[want["ts"] > late]) > 5
    pd.testing.assert_frame_equal(got[got["ts"] > late].reset_index(drop=True), want[want["ts"] > late].reset_index(drop=True))
