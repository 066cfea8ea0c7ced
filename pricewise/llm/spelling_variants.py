"""Spelling variants: words of a corpus that differ from a more frequent one by a single letter.

Every word gets an end mark and is turned through all its rotations.  Two
words that differ in one letter then share a rotation up to its last letter,
and a word that lacks a letter equals such a beginning as a whole:

* ``colour$`` and ``colonr$`` both have a rotation ``r$colo`` + one letter;
* ``color$`` has the rotation ``r$colo``, which is the same beginning.

So sorting all rotations by their beginning brings exactly the neighbours
together.  A group holds one word for each letter of the alphabet and the one
that lacks the letter, however large the corpus is, and only sums and the best
neighbour of each member leave it, never its pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MARK = "$"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case; all other letters stay."""
    return F.translate(text, _UPPER, _UPPER.lower())


def word_counts(words: DataFrame, min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """How often each ``word`` of at least ``min_letters`` occurs: ``word, n``, for ``min_count`` occurrences or more.

    Nulls aren't words.
    """
    long = words.where(F.length("word") >= min_letters)
    return long.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _rotations(vocabulary: DataFrame) -> DataFrame:
    """Each word under its rotations: ``beginning, word, n, whole, counts``.

    ``whole`` rows have the full rotation as their beginning, the others lack
    its last letter.  Without one of two equal letters in a row a word reads
    the same either way, so only the first of them ``counts`` as missing.
    """
    at = F.explode(F.expr("sequence(0, length(word))")).alias("at")
    turned = vocabulary.select("word", "n", at).select(
        "word", "n", "at", F.expr(f"concat(substr(word, at + 1), '{_MARK}', substr(word, 1, at))").alias("turned")
    )
    last, before = F.expr("substr(word, at, 1)"), F.expr("if(at > 1, substr(word, at - 1, 1), '')")
    # The rotation that ends with the mark has no letter to leave out.
    shorter = F.when(F.col("at") > 0, F.struct(F.expr("left(turned, length(turned) - 1)").alias("beginning"), F.lit(False).alias("whole"), (last != before).alias("counts")))
    full = F.struct(F.col("turned").alias("beginning"), F.lit(True).alias("whole"), F.lit(True).alias("counts"))
    return turned.select("word", "n", F.explode(F.array_compact(F.array(full, shorter))).alias("r")).select("r.*", "word", "n")


def neighbours(vocabulary: DataFrame) -> DataFrame:
    """Words one letter away from each word: ``word, n, n_near, best_n, best``.

    ``vocabulary`` has distinct words and their counts ``n``.  ``best`` is the
    neighbour with the largest count (of equal ones the first in code-point
    order); words without neighbours are missing.
    """
    group = Window.partitionBy("beginning")
    # Largest count first, then by word: the smallest pair is the best.
    place = F.struct((-F.col("n")).alias("minus"), "word")
    one, other = ~F.col("whole"), F.col("whole")
    members = (
        _rotations(vocabulary)
        .withColumn("replaced", F.count_if(one).over(group))
        .withColumn("inserted", F.count_if(one & F.col("counts")).over(group))
        .withColumn("shorter", F.count_if(other).over(group))
        .where("replaced + shorter > 1")
        .withColumn("first", F.min(F.when(one, place)).over(group))
        .withColumn("second", F.min(F.when(one & (place != F.col("first")), place)).over(group))
        .withColumn("lacking", F.min(F.when(other, place)).over(group))
    )
    other_one = F.when(place == F.col("first"), F.col("second")).otherwise(F.col("first"))
    near = F.when(other, F.col("inserted")).otherwise(F.col("replaced") - 1 + F.when(F.col("counts"), F.col("shorter")).otherwise(0))
    # A struct never loses against null: least() skips nulls.
    best = F.when(other, F.col("first")).otherwise(F.least(other_one, "lacking"))
    found = members.groupBy("word", "n").agg(F.sum(near).alias("n_near"), F.min(best).alias("best"))
    return found.where("n_near > 0").select("word", "n", "n_near", (-F.col("best.minus")).alias("best_n"), F.col("best.word").alias("best"))


def spelling_variants(vocabulary: DataFrame, factor: int = 5) -> DataFrame:
    """The more frequent spelling of each word: ``word, form, root, n, n_near, form_n``.

    ``vocabulary`` has distinct words and their counts ``n``.  A word's
    ``form`` is its best neighbour, if that occurs ``factor`` times as often
    at least; ``root`` is where the forms lead in the end, the word itself if
    it has none.  Words without neighbours stay, with ``n_near`` 0.
    """
    vocabulary = vocabulary.checkpoint()
    near = neighbours(vocabulary).drop("n")
    often = F.col("best_n") >= factor * F.col("n")
    words = vocabulary.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(often, F.col("best")).alias("form"),
        F.when(often, F.col("best_n")).alias("form_n"),
    )
    words = words.checkpoint()
    # Each step doubles how far a word looks along its forms.  Counts grow by
    # the factor from form to form, so there are few steps.
    links = words.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("end"))
        longer = links.join(further, "root", "left").select("word", F.coalesce("end", "root").alias("root"), F.col("end").isNotNull().alias("moved"))
        longer = longer.checkpoint()
        links = longer.drop("moved")
        if longer.where("moved").isEmpty():
            break
    return words.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
