"""Text quality rules judged per document and per host, in built-in Spark functions.

A document fails on its own when it is too short or repeats itself. Failures
are also counted per host; a host's failure rate is shrunk towards that of all
hosts with a beta prior fitted to them, and the documents of hosts that then
fail too often are not kept either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import save

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
PLACE_BITS = 24


def _repeated(hashes: str, shifted: bool) -> Column:
    """Places in the array ``hashes`` whose value occurs again, comparing 40 of its 64 bits.

    Each value is packed with its place into one long, and sorting brings
    equal ones together.
    """
    low = (1 << PLACE_BITS) - 1
    high = F.shiftleft if shifted else lambda value, _: value.bitwiseAND(F.lit(~low))
    return F.sort_array(F.transform(hashes, lambda value, place: high(value, PLACE_BITS).bitwiseOR(place.cast("long"))))


def _places(packed: str) -> Column:
    bits = lambda value: F.shiftright(value, PLACE_BITS)
    row = F.col(packed)
    again = F.transform(
        packed,
        lambda value, k: F.when(
            (bits(value) == bits(F.get(row, k + 1))) | (bits(value) == bits(F.get(row, k - 1))),
            value.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)),
        ),
    )
    return F.array_compact(again)


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    Words lie between ASCII blanks. ``n_dup_lines`` counts lines with a word
    that equal an earlier line; ``n_repeat_words`` counts the words inside
    three-word windows that occur at least twice in the text. A null text
    counts as empty. Columns of ``docs`` with these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    cut = docs.withColumn("_words", F.array_remove(F.split(body, BLANKS, -1), "")).withColumn("_lines", lines)
    word = lambda k: F.get(F.col("_words"), k)
    windows = F.transform(F.sequence(F.lit(0), F.size("_words") - 3), lambda k: F.xxhash64(word(k), word(k + 1), word(k + 2)))
    hashed = cut.withColumn("_windows", F.when(F.size("_words") > 3, windows))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    packed = hashed.withColumn("_again", repeats).withColumn("_one", F.when(F.col("_again"), _repeated("_windows", False))).withColumn(
        "_two", F.when(F.col("_again"), _repeated("_windows", True))
    )
    found = packed.withColumn("_starts", F.array_intersect(_places("_one"), _places("_two")))
    later = lambda by: F.transform("_starts", lambda place: place + by)
    covered = F.size(F.array_union(F.array_union("_starts", later(1)), later(2)))
    return found.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": (F.length(body) - F.length(F.regexp_replace(body, SYMBOLS, ""))).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.when(F.col("_again"), covered).otherwise(0).cast("long"),
        }
    ).drop("_words", "_lines", "_windows", "_again", "_one", "_two", "_starts")


def host_rates(judged: DataFrame, host: str, failed: str) -> DataFrame:
    """``host``, ``documents``, ``failures`` and ``failure_rate``, shrunk with an empirical beta prior.

    The prior has the mean and spread of the hosts' own rates (by moments).
    """
    counts = judged.groupBy(host).agg(F.count("*").alias("documents"), F.sum(F.col(failed).cast("long")).alias("failures"))
    rate = F.col("failures") / F.col("documents")
    prior = counts.agg(F.avg(rate).alias("mean"), F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("spread"))
    strength = F.greatest(F.col("mean") * (1 - F.col("mean")) / F.greatest("spread", F.lit(1e-6)) - 1, F.lit(1.0))
    shrunk = (F.col("failures") + F.col("mean") * F.col("strength")) / (F.col("documents") + F.col("strength"))
    return counts.join(F.broadcast(prior.withColumn("strength", strength))).select(host, "documents", "failures", shrunk.alias("failure_rate"))


def judge_quality(
    docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source",
    least_words: int = 50, most_repeated: int = 50, worst_host: float = 0.5,
) -> DataFrame:
    """Counts, ``base_failed``, ``host_failure_rate`` and ``kept`` for every document.

    ``base_failed``: fewer than ``least_words`` words, or more than
    ``most_repeated`` percent of them in repeated windows. A document is kept
    unless it failed or its host's shrunk rate exceeds ``worst_host``. Rows
    without a host are judged as one host. An empty table gives no rows.
    """
    counted = text_counts(docs.select(F.col(key).alias("_key"), F.col(host).alias("_host"), F.col(text).alias("_text")), "_text").drop("_text")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    judged = save(counted.withColumn("base_failed", failed), "quality-counts")
    rates = save(host_rates(judged, "_host", "base_failed"), "host-failure-rates").select(F.col("_host").alias("_other"), "failure_rate")
    return judged.join(rates, F.col("_host").eqNullSafe(F.col("_other")), "left").select(
        F.col("_key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("failure_rate") <= worst_host)).alias("kept"), F.col("failure_rate").alias("host_failure_rate"),
    )
