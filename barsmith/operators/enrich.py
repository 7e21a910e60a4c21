"""Model annotations and prompt digests as table operators.

No model client lives here: prompts are built from indicator and feature
tables, replies are parsed from a reply cache, and calls for cache misses go
through a caller-supplied function run once per distinct key.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.functions.numeric import round_away
from barsmith.functions.time import NY, local_date

ANNOTATION_TYPE = T.StructType([
    T.StructField("sentiment", T.DoubleType()), T.StructField("risk_scale", T.IntegerType()),
    T.StructField("do_not_trade", T.BooleanType()), T.StructField("note", T.StringType()),
    T.StructField("error", T.StringType()),
])

STUB = {"sentiment": 0.0, "risk_scale": 3, "do_not_trade": False, "note": "stub"}


#: A fenced block: its first line, what it holds, and a closing line if there is one.
_FENCED = re.compile(r"```[^\n]*(.*?)(?:\n```[^\n]*)?", re.DOTALL)


def _unfenced(text: str) -> str:
    block = _FENCED.fullmatch(text.strip())
    return (block[1] if block else text).strip()


def _number(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v.strip())
        except ValueError:
            return None
    return None


def parse_reply(body) -> dict:
    """One chat-completion body to annotation fields and an ``error`` code."""
    empty = {"sentiment": None, "risk_scale": None, "do_not_trade": None, "note": None}
    if body is None or not str(body).strip():
        return {**empty, "error": "empty_body"}
    try:
        doc = json.loads(body)
        content = doc["choices"][0]["message"]["content"]
        if not isinstance(content, str):
            raise TypeError
    except Exception:
        return {**empty, "error": "bad_body"}
    try:
        obj = json.loads(_unfenced(content))
    except Exception:
        obj = None
    if not isinstance(obj, dict):
        return {**empty, "error": "bad_content"}
    rs = obj.get("risk_scale")
    risk = None
    if isinstance(rs, (int, float)) and not isinstance(rs, bool) and float(rs).is_integer():
        risk = int(rs) if -2**31 <= rs < 2**31 else None
    dnt = obj.get("do_not_trade")
    note = obj.get("note")
    return {"sentiment": _number(obj.get("sentiment")), "risk_scale": risk,
            "do_not_trade": dnt if isinstance(dnt, bool) else None,
            "note": note if isinstance(note, str) else None, "error": None}


@F.pandas_udf(ANNOTATION_TYPE)
def _parse_udf(bodies: pd.Series) -> pd.DataFrame:
    rows = [parse_reply(b) for b in bodies]
    out = pd.DataFrame(rows, columns=["sentiment", "risk_scale", "do_not_trade", "note", "error"])
    out["risk_scale"] = out["risk_scale"].astype("Int32")
    out["sentiment"] = out["sentiment"].astype("Float64")
    out["do_not_trade"] = out["do_not_trade"].astype("boolean")
    return out


def parse_annotations(replies: DataFrame, extra=()) -> DataFrame:
    """Typed annotation fields of each cached reply; ``error`` marks rows
    that cannot be read (``empty_body``, ``bad_body``, ``bad_content``).
    The columns named in ``extra`` stay too."""
    p = replies.withColumn("_a", _parse_udf(F.col("body")))
    keep = [c for c in ("reply_key", "ticker", "requested_at", *extra) if c in replies.columns]
    return p.select(*keep, "_a.sentiment", "_a.risk_scale", "_a.do_not_trade", "_a.note", "_a.error")


def request_key(model="model", prompt="prompt"):
    """Lower-case hex SHA-256 of ``model + ':' + prompt`` (UTF-8)."""
    return F.sha2(F.concat(F.col(model), F.lit(":"), F.col(prompt)), 256)


def cache_entries(replies: DataFrame) -> DataFrame:
    """The reply cache: one row per key, the latest reply (ties: greatest
    body), with its parsed annotation."""
    best = replies.groupBy("reply_key").agg(F.max(F.struct("requested_at", "body")).alias("_b"))
    c = best.select(F.col("reply_key"), F.col("_b.body").alias("body"))
    return parse_annotations(c)


def annotate(requests: DataFrame, replies: DataFrame, call=None) -> tuple[DataFrame, DataFrame]:
    """Resolve (model, prompt) requests against the reply cache.

    Returns ``(annotations, new_cache_rows)``.  A readable cached reply gives
    source ``cache``; a miss is sent to ``call`` (``pandas.DataFrame`` of
    distinct ``key, model, prompt`` -> same rows plus ``body``) once per
    distinct key and gives ``live`` when readable; anything else is a
    ``stub``.  New cache rows (live replies and stubs) have the columns of
    ``replies``, for the caller to append; later runs then find them.  Their
    ``ticker`` and ``requested_at`` come from the requests where these have
    such columns; otherwise the ticker is null and the time is now.
    """
    ticker = F.min("ticker") if "ticker" in requests.columns else F.lit(None).cast("string")
    asked = F.max("requested_at") if "requested_at" in requests.columns else F.current_timestamp()
    req = (requests.groupBy("model", "prompt").agg(ticker.alias("ticker"), asked.alias("requested_at"))
           .withColumn("key", request_key()))
    cache = cache_entries(replies).where(F.col("error").isNull()).select(
        F.col("reply_key").alias("key"), "sentiment", "risk_scale", "do_not_trade", "note",
        F.lit(True).alias("_hit"))
    hit = req.join(cache, "key", "left")
    misses = hit.where(F.col("_hit").isNull())
    found = hit.where(F.col("_hit")).withColumn("source", F.lit("cache"))
    miss_keys = misses.select("key", "model", "prompt").dropDuplicates(["key"])
    if call is not None:
        def run(batches):
            for pdf in batches:
                try:
                    out = call(pdf[["key", "model", "prompt"]].copy())
                    bodies = list(out["body"])
                except Exception:
                    bodies = [None] * len(pdf)
                yield pdf.assign(body=bodies)
        live = miss_keys.mapInPandas(run, "key string, model string, prompt string, body string")
        # Written once: the replies feed both outputs, and a recomputation
        # would call the model again.
        from barsmith.session import materialize
        live = materialize(live, "replies")
        parsed = live.withColumn("_a", _parse_udf(F.col("body")))
        answered = parsed.select("key", "body", "_a.*")
    else:
        answered = miss_keys.select("key", F.lit(None).cast("string").alias("body"),
                                    *[F.lit(None).cast(f.dataType).alias(f.name) for f in ANNOTATION_TYPE.fields[:-1]],
                                    F.lit("no_model").alias("error"))
    ok = F.col("error").isNull()
    resolved = answered.select(
        "key", "body",
        F.when(ok, F.lit("live")).otherwise(F.lit("stub")).alias("source"),
        F.when(ok, F.col("sentiment")).otherwise(F.lit(STUB["sentiment"])).alias("sentiment"),
        F.when(ok, F.col("risk_scale")).otherwise(F.lit(STUB["risk_scale"])).cast("int").alias("risk_scale"),
        F.when(ok, F.col("do_not_trade")).otherwise(F.lit(STUB["do_not_trade"])).alias("do_not_trade"),
        F.when(ok, F.col("note")).otherwise(F.lit(STUB["note"])).alias("note"))
    fresh = misses.select("model", "prompt", "ticker", "requested_at", "key").join(resolved, "key")
    cols = ["model", "prompt", "key", "source", "sentiment", "risk_scale", "do_not_trade", "note"]
    annotations = found.select(*cols).unionByName(fresh.select(*cols))
    stub_body = F.to_json(F.struct(F.array(F.struct(F.struct(
        F.lit("assistant").alias("role"),
        F.to_json(F.struct("sentiment", "risk_scale", "do_not_trade", "note")).alias("content")
    ).alias("message"))).alias("choices")))
    body = F.coalesce(F.when(F.col("source") == "live", F.col("body")), stub_body)
    new_rows = fresh.select(F.col("key").alias("reply_key"), "model", "ticker", "requested_at", "prompt",
                            body.alias("body"))
    return annotations, new_rows


def annotate_stored(requests: DataFrame, store: str, call) -> DataFrame:
    """Annotations of ``requests``, from the reply table in folder ``store`` where it has them.

    The model (see :func:`annotate`) is asked once for each other prompt; its
    replies, and neutral stubs for those that failed, are added to the store, so
    that the next run finds an answer to every prompt.
    """
    annotations, new = annotate(requests, requests.sparkSession.read.parquet(store), call)
    new.write.mode("append").parquet(store)
    return annotations


def cache_key_audit(replies: DataFrame) -> DataFrame:
    """Keys whose stored request hashes differently, or that hold several bodies."""
    g = replies.groupBy("reply_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("reply_key") != request_key()).alias("mismatched"),
        F.count_distinct("body").alias("bodies"))
    return (g.select("reply_key", F.col("rows").cast("long"), F.col("mismatched").cast("long"),
                     F.col("bodies").cast("long"))
            .where((F.col("mismatched") > 0) | (F.col("bodies") > 1)))


def indicator_digest(drive: DataFrame, fine: DataFrame, rows: int = 3) -> DataFrame:
    """Per ticker: latest driving close and SMA, latest 1-minute VWAP and the
    last ``rows`` MACD triples (rounded to 4 places), plus the prompt text.

    Top-k per ticker by ``row_number() <= k`` (Spark applies the limit per
    task before the shuffle); the collected list holds at most k rows.
    """
    w = Window.partitionBy("ticker").orderBy(F.col("ts").desc())
    last_rows = drive.select("ticker", "ts", "close", "sma", "macd", "macd_signal", "macd_hist").withColumn(
        "_k", F.row_number().over(w)).where(F.col("_k") <= rows)
    triple = F.struct(round_away("macd", 4).alias("macd"), round_away("macd_signal", 4).alias("macd_signal"),
                      round_away("macd_hist", 4).alias("macd_hist"))
    g = last_rows.groupBy("ticker").agg(
        F.max_by(F.struct("close", "sma"), "ts").alias("_l"),
        F.array_sort(F.collect_list(F.struct("ts", triple.alias("t")))).alias("_m"))
    g = g.select("ticker", F.col("_l.close").alias("last_close"), F.col("_l.sma").alias("sma"),
                 F.transform("_m", lambda x: x["t"]).alias("macd_rows"))
    v = fine.groupBy("ticker").agg(F.max_by("vwap", "ts").alias("vwap"))
    j = g.join(v, "ticker", "left")
    prompt = F.format_string(
        "How risky is a new long position in %s right now? It trades at %s, against a 5-minute average of %s and "
        "a volume-weighted session price of %s. Its momentum over the last bars, oldest first: %s. Answer with one "
        "JSON object: sentiment (-1 to 1), risk_scale (1 to 5), do_not_trade (true or false) and a short note.",
        F.col("ticker"), F.col("last_close").cast("string"),
        F.coalesce(round_away("sma", 4).cast("string"), F.lit("n/a")),
        F.coalesce(round_away("vwap", 4).cast("string"), F.lit("n/a")), F.to_json("macd_rows"))
    return j.select("ticker", "last_close", "sma", "vwap", "macd_rows", prompt.alias("prompt"))


def session_digest(drive: DataFrame, fine: DataFrame, tz: str = NY) -> DataFrame:
    """Per ticker and session, what an annotator could know once its last bar had ended, as a prompt.

    Averages run across earlier sessions and never include a later bar.
    ``requested_at`` is the time of the last bar.
    """
    session = local_date("ts", tz).alias("session")
    last = drive.groupBy("ticker", session).agg(F.max_by(F.struct("close", "sma"), "ts").alias("_l"))
    minute = fine.groupBy("ticker", session).agg(F.max(F.struct("ts", "vwap")).alias("_m"))
    rows = last.join(minute, ["ticker", "session"]).select(
        "ticker", "session", F.col("_m.ts").alias("requested_at"), F.col("_l.close").alias("last_close"), "_l.sma", "_m.vwap")
    prompt = F.format_string(
        "%s closed its session of %s at %s. The average of its latest twenty 5-minute closes is %s, the session's "
        "volume-weighted price %s. How risky is a long position in the next session? Answer with one JSON object: "
        "sentiment (-1 to 1), risk_scale (1 to 5), do_not_trade (true or false) and a short note.",
        "ticker", F.col("session").cast("string"), F.col("last_close").cast("string"),
        *[F.coalesce(round_away(c, 4).cast("string"), F.lit("unknown")) for c in ("sma", "vwap")])
    return rows.withColumn("prompt", prompt)


DAILY_KEYS = ["date", "open", "close", "high", "low", "volume", "return", "hl_range", "vwap", "intraday_vol"]


def feature_digest(daily: DataFrame, max_chars: int = 5000) -> DataFrame:
    """Per ticker, the daily feature rows as one JSON array (by date), cut to
    ``max_chars`` characters; ``truncated`` tells whether it was cut."""
    g = daily.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("days"),
        F.array_sort(F.collect_list(F.struct(*DAILY_KEYS))).alias("_d"))
    full = F.to_json("_d")
    g = g.select("ticker", F.col("days").cast("long"), full.alias("_j"))
    return g.select("ticker", "days", F.substring("_j", 1, max_chars).alias("digest"),
                    (F.length("_j") > max_chars).alias("truncated"))
