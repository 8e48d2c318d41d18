"""Spelling variants: words that differ by one character, and the form most texts use.

The words of the corpus are counted first. Every word is then marked with a
terminator and rotated (a permuterm index). Rotated so that a character comes
last, a word starts with all its other characters; words that differ in that
character share this prefix, and so does the full rotation of the word that lacks
it. Sorting the rotations brings such words together, and one scan over each group
finds every word's neighbours. A group is bounded by the alphabet, not by the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.session import written

#: Characters of words: Latin letters and the upper half of Latin-1.
WORD = r"[A-Za-zÀ-ÿ]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Marks the end of a word in its rotations; it stands in no word.
END = "$"
LEAST_LENGTH, LEAST_COUNT = 5, 3
#: How many times as frequent as a word its form has to be.
FORM_RATIO = 2


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, all else unchanged."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))


def find_words(docs: DataFrame) -> DataFrame:
    """Every occurrence of a word: ``doc_id, word``."""
    found = F.explode(F.regexp_extract_all(F.col("text"), F.lit(WORD), F.lit(0)))
    return docs.select("doc_id", found.alias("word")).select("doc_id", lower_ascii(F.col("word")).alias("word"))


def count_words(words: DataFrame) -> DataFrame:
    """``word, n`` of the words that are long and frequent enough to be judged."""
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    return counts.where((F.length("word") >= LEAST_LENGTH) & (F.col("n") >= LEAST_COUNT))


def rotate(counts: DataFrame) -> DataFrame:
    """The groups that each word's rotations fall into: ``start, word, n, skipped, first``.

    With a character ``skipped``, ``start`` is the rotation that ends in it, without
    it; otherwise it is a full rotation. ``first`` is false where the character before
    the skipped one is the same, since leaving out either gives the same word.
    """
    turned = f"concat(substr(word, at + 1), '{END}', substr(word, 1, at - if(skipped, 1, 0)))"
    rows = counts.withColumn("at", F.expr("explode(sequence(0, length(word)))")).withColumn(
        "skipped", F.expr("explode(if(at > 0, array(true, false), array(false)))"))
    return rows.select(F.expr(turned).alias("start"), "word", "n", "skipped", F.expr(
        "NOT skipped OR at = 1 OR substr(word, at, 1) != substr(word, at - 1, 1)").alias("first"))


def scan_groups(rotations: DataFrame) -> DataFrame:
    """Per word and group its number of new neighbours and the most frequent one: ``word, n_near, best``.

    ``best`` orders by falling frequency, then by spelling.
    """
    group = Window.partitionBy("start")
    ranked = group.orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    entry = F.struct((-F.col("n")).alias("less"), F.col("word").alias("form"))
    scanned = rotations.select(
        "word", "skipped", "first", F.count("*").over(group).alias("size"),
        F.count_if("skipped").over(group).alias("n_skipped"),
        F.count_if(F.expr("skipped AND first")).over(group).alias("n_first"),
        F.first(entry).over(ranked).alias("top"), F.nth_value(entry, 2).over(ranked).alias("second")).where("size > 1")
    # A shorter word meets a longer one once per equal character in a row; only the first meeting counts.
    n_near = F.expr("if(skipped, n_skipped - 1 + if(first, size - n_skipped, 0), n_first)")
    return scanned.select("word", n_near.alias("n_near"), F.expr("if(top.form = word, second, top)").alias("best"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where a chain of forms ends, for the words that have a form.

    Every step doubles the distance that a word looks ahead. A form is at least
    ``FORM_RATIO`` times as frequent as its word, so chains are short and end.
    """
    roots = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def group_variants(words: DataFrame) -> DataFrame:
    """The usual form of every word: ``word, form, root, n, n_near, form_n``.

    ``words`` has a row per occurrence. Judged are words of at least 5 characters
    that occur 3 times or more (``n``). ``n_near`` words differ from one by one
    inserted, deleted or replaced character. The most frequent of them (of equals
    the first in code-point order) is its ``form`` if it is at least twice as
    frequent. ``root`` follows the forms to the last one. Null words are left out.
    """
    counts = written(count_words(words.where("word IS NOT NULL")), "word-counts")
    near = scan_groups(rotate(counts)).withColumn("n", F.lit(None).cast("long"))
    alone = counts.select("word", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast(near.schema["best"].dataType).alias("best"), "n")
    judged = near.union(alone).groupBy("word").agg(
        F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    usual = F.expr(f"-best.less >= {FORM_RATIO} * n")
    judged = written(judged.select("word", F.when(usual, F.col("best.form")).alias("form"), "n", "n_near",
                                   F.when(usual, -F.col("best.less")).alias("form_n")), "variants")
    roots = follow_forms(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
