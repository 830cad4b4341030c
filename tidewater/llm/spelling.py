"""Spelling variants of words, by exact signatures of their letter multisets.

Two words that differ by one inserted, deleted or replaced letter have letter
multisets that differ in at most two elements. Every element, such as "the
second e", belongs to one of ``PARTS`` parts, so two such words agree on all
but two parts at most. A word's signatures name its letters outside each
choice of two parts. One edit also leaves the first or the last half of a word
as it was, so each signature is joined once with either half; words that meet
there are compared letter by letter.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import save

PARTS = 5
COMMONER = 5


def signed_words(words: DataFrame) -> DataFrame:
    """Each row of ``words(word, n)`` with the hash of each signature and half of its ``word``.

    Half a word is measured on the shorter of two words, which is either this
    one or one letter shorter, so there are two first halves and two last ones.
    """
    letters = F.array_sort(F.split("word", ""))
    repeat = lambda letter, at: at - F.array_position(letters, letter)
    part = lambda letter, at: F.pmod(F.xxhash64(letter, repeat(letter, at)), F.lit(PARTS))
    placed = words.withColumn("placed", F.transform(letters, lambda c, at: F.struct(c.alias("letter"), part(c, at).alias("part"))))
    outside = lambda pair: F.filter("placed", lambda x: ~x["part"].isin(*pair))["letter"]
    choices = [F.xxhash64(F.lit(k), outside(pair)) for k, pair in enumerate(combinations(range(PARTS), 2))]
    halves = []
    for shorter in (F.length("word"), F.length("word") - 1):
        size = F.floor(shorter / 2).cast("int")
        halves += [F.xxhash64(F.lit("first"), shorter, F.left("word", size)), F.xxhash64(F.lit("last"), shorter, F.right("word", size))]
    signed = placed.select("word", "n", F.array(*halves).alias("halves"), F.explode(F.array(*choices)).alias("letters"))
    return signed.select("word", "n", "letters", F.explode("halves").alias("half")).select("word", "n", F.xxhash64("letters", "half").alias("signature"))


def near_words(words: DataFrame) -> DataFrame:
    """``a``, ``b`` and their counts ``a_n`` and ``b_n`` for all pairs of ``words(word, n)`` one edit apart, each once."""
    signed = save(signed_words(words), "spelling-signatures")
    side = lambda name: signed.select("signature", F.col("word").alias(name), F.col("n").alias(f"{name}_n"))
    near = (F.col("a") < F.col("b")) & (F.levenshtein("a", "b", 1) == 1)
    return side("a").join(side("b"), "signature").filter(near).drop("signature").distinct()


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached from it over ``forms(word, form)``.

    Each round doubles the steps that a word has followed. Forms must not run
    in circles; forms of ever commoner words cannot.
    """
    reached = save(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = save(reached.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling-roots")
        reached = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return reached


def spelling_variants(words: DataFrame, commoner: int = COMMONER) -> DataFrame:
    """Group the distinct words of ``words(word, n)``, ``n`` being how often each occurs.

    A word's ``form`` is the most frequent word one edit away from it (the
    first in code-point order among equals), if that is at least ``commoner``
    times as frequent as the word; else null. ``root`` is the form's form and
    so on to the last, or the word itself. ``n_near`` counts all words one
    edit away and ``form_n`` is the form's ``n``.

    Rows that repeat a word add up. Rows without a word or count are left out,
    and an empty table gives no rows. Letters are code points, compared as
    they are. Other columns are ignored.
    """
    known = save(words.filter("word is not null and n is not null").groupBy("word").agg(F.sum("n").cast("long").alias("n")), "spelling-words")
    pairs = save(near_words(known), "spelling-pairs")
    near = lambda other, n: F.struct((-F.col(n)).alias("less"), F.col(other).alias("word")).alias("near")
    sides = pairs.select(F.col("a").alias("word"), near("b", "b_n")).unionByName(pairs.select(F.col("b").alias("word"), near("a", "a_n")))
    best = sides.groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("best"))
    joined = known.join(best, "word", "left")
    common = -F.col("best.less") >= commoner * F.col("n")
    found = save(
        joined.select(
            "word", F.when(common, F.col("best.word")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(common, -F.col("best.less")).alias("form_n"),
        ),
        "spelling-forms",
    )
    last = roots(found.filter("form is not null"))
    return found.join(last, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
