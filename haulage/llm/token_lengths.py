"""Token totals for every context limit, from one exact histogram of document lengths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulage.llm.packing import byte_bpe
from haulage.llm.words import per_document

#: Lengths whose sums one task runs through; longer suffixes add the sums of whole spans.
SPAN = 1024


def length_histogram(docs: DataFrame, folder: str, by: Sequence[str] = ()) -> DataFrame:
    """``*by, length, docs``: how many documents encode to each number of tokens.

    Whole texts, by the byte-level BPE vocabulary in ``folder``; a NULL or
    empty text has length 0. Counts are summed before they are shuffled.
    """

    def length(text: bytes) -> tuple[int]:
        return (len(byte_bpe(folder).encode_ordinary(text.decode("utf-8", "replace"))),)

    return per_document(docs, "length long", length, *by).groupBy(*by, "length").agg(F.count(F.lit(1)).alias("docs"))


def limit_totals(histogram: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """What each length would mean as a context limit, one row per length that occurs.

    ``docs`` of exactly this length, ``docs_longer``, ``tokens_longer`` (their
    tokens), ``total_tokens``, ``truncated_tokens`` (what is left if longer
    documents are cut to this length) and ``quantile``, the share of
    documents that fit. Suffix sums run within spans of lengths and then over
    the sums of the spans, so no task sorts the whole histogram.
    """
    tokens = F.col("length") * F.col("docs")
    spans = histogram.withColumn("span", F.floor(F.col("length") / SPAN))
    longer = Window.partitionBy(*by, "span").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*by).orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    above = (
        spans.groupBy(*by, "span")
        .agg(F.sum("docs").alias("n"), F.sum(tokens).alias("t"))
        .select(
            *(F.col(c).alias(f"_{c}") for c in (*by, "span")),
            F.coalesce(F.sum("n").over(later), F.lit(0)).alias("docs_above"),
            F.coalesce(F.sum("t").over(later), F.lit(0)).alias("tokens_above"),
            F.sum("n").over(whole).alias("all_docs"),
            F.sum("t").over(whole).alias("total_tokens"),
        )
    )
    same = F.lit(True)
    for c in (*by, "span"):
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    docs_longer = F.col("docs_above") + F.coalesce(F.sum("docs").over(longer), F.lit(0))
    tokens_longer = F.col("tokens_above") + F.coalesce(F.sum(tokens).over(longer), F.lit(0))
    return (
        spans.join(above, same)
        .withColumns({"docs_longer": docs_longer, "tokens_longer": tokens_longer})
        .select(
            *by,
            "length",
            "docs",
            "docs_longer",
            "tokens_longer",
            "total_tokens",
            (F.col("total_tokens") - F.col("tokens_longer") + F.col("length") * F.col("docs_longer")).alias("truncated_tokens"),
            (1 - F.col("docs_longer") / F.col("all_docs")).alias("quantile"),
        )
    )
