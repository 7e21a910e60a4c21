"""Prompt building for the rule-writing model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.operators.enrich import request_key

RULE_PROMPT = ("You write intraday entry rules. Daily features for {ticker} "
               "(JSON, one object per day): {digest}. Reply with JSON "
               "{{\"rules\": [{{name, timeframe, entries[], exits[], params, notes}}], \"meta\": {{}}}} "
               "using only close, vwap, sma, macd, macd_signal, macd_diff, high, low, hl_range, "
               "intraday_vol, ret.")


def rule_prompts(export: DataFrame, model: str, call=None) -> DataFrame:
    """One rule-writing request per ticker digest.  ``call`` (pandas
    DataFrame of ``key, model, prompt`` -> same plus ``text``) is invoked once
    per distinct key; without it the document text is NULL, status
    ``no_model``."""
    prompt = F.format_string(RULE_PROMPT.replace("{ticker}", "%s").replace("{digest}", "%s")
                             .replace("{{", "{").replace("}}", "}"), F.col("ticker"), F.col("digest"))
    req = export.select("ticker", F.lit(model).alias("model"), prompt.alias("prompt"))
    req = req.withColumn("key", request_key())
    if call is None:
        return req.withColumn("text", F.lit(None).cast("string")).withColumn("status", F.lit("no_model"))

    def run(batches):
        for pdf in batches:
            try:
                texts = list(call(pdf[["key", "model", "prompt"]].copy())["text"])
                status = ["ok" if t else "empty" for t in texts]
            except Exception:
                texts, status = [None] * len(pdf), ["failed"] * len(pdf)
            yield pdf.assign(text=texts, status=status)

    distinct = req.select("key", "model", "prompt").dropDuplicates(["key"])
    docs = distinct.mapInPandas(run, "key string, model string, prompt string, text string, status string")
    # Written once, so a later action does not call the model again.
    from barsmith.session import materialize
    docs = materialize(docs, "rule-docs")
    return req.join(docs.select("key", "text", "status"), "key", "left")


def write_rule_documents(export: DataFrame, model: str, store: str, call) -> DataFrame:
    """Ask a model for a rule document on each ticker's digest and keep what it writes.

    ``store`` is a folder of documents with the columns ``doc_id, created_at,
    model, text``, as the evaluation reads them.  A document's id follows from its
    request, so a request that was answered before is not sent again; failed and
    empty answers are not kept.  Returns each ticker with its ``doc_id`` and text.
    """
    doc_id = F.conv(F.substring("key", 1, 15), 16, 10).cast("long").alias("doc_id")
    asked = rule_prompts(export, model).select("ticker", "model", "prompt", doc_id)
    stored = asked.sparkSession.read.parquet(store)
    new = export.join(asked.join(stored, "doc_id", "left_anti"), "ticker", "left_semi")
    written = rule_prompts(new, model, call).where("status = 'ok'")
    (written.select(doc_id, F.current_timestamp().alias("created_at"), "model", "text").dropDuplicates(["doc_id"])
     .write.mode("append").parquet(store))
    texts = asked.sparkSession.read.parquet(store).select("doc_id", "created_at", "text")
    return asked.join(texts, "doc_id", "left").select("ticker", "model", "doc_id", "created_at", "text")
