"""Quality rules for documents, tightened for hosts whose documents often fail.

Every document is measured and checked against fixed rules. The failures are
counted per host, and each host's failure rate is shrunk towards the rate of
all hosts with a beta prior fitted to them, so that a host with few documents
isn't judged by chance. Signs that can be harmless, such as the bars of a table,
are judged by the stricter rules, whose limits are the wider the less a host fails
compared with the prior's mean; clean documents stay on any host.
All steps are built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.session import written

SPACE = r"\x20\x09-\x0D"
#: Words in a window; windows found twice in a text count as repetition.
WINDOW = 5

RULES = {
    "too_short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
}
#: Signs that are clear on any host, although the text may be long enough and varied.
CLEAR_RULES = {"mostly_symbols": "4 * n_symbols > word_chars"}
#: The limits hold for a ``tolerance`` of 1 and grow with it.
STRICT_RULES = {
    "symbols": "10 * n_symbols > tolerance * word_chars",
    "repeated_lines": "10 * n_dup_lines > 3 * tolerance * n_lines",
    "odd_words": "tolerance * word_chars < 2 * n_words or word_chars > 15 * tolerance * n_words",
}
#: Times the mean failure rate from which a host gets no tolerance.
POOR_HOST = 2


def measure(docs: DataFrame) -> DataFrame:
    """One row per document with its host (``source``; null: empty) and the measures.

    ``n_words`` space-separated words, ``word_chars`` code points in them,
    ``n_symbols`` markup and table characters, ``n_lines`` lines with a word,
    ``n_dup_lines`` those equal to an earlier one, ``n_repeat_words`` words in
    a five-word window that the text holds twice or more. A null text has no
    words and all measures 0.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    cut = docs.select(
        "doc_id", F.coalesce(F.col("source"), F.lit("")).alias("source"),
        F.regexp_extract_all(text, F.lit(f"[^{SPACE}]+"), F.lit(0)).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]")).alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"))
    windows = F.expr(f"""CASE WHEN size(words) > {WINDOW}
        THEN transform(sequence(1, size(words) - {WINDOW - 1}), i -> xxhash64(slice(words, i, {WINDOW}))) END""")
    measured = cut.select(
        "doc_id", "source", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"))
    # Few texts repeat a window; only theirs are sorted, so that equal ones become neighbours.
    placed = measured.withColumn("windows", F.expr("""CASE WHEN size(array_distinct(windows)) < size(windows)
        THEN sort_array(transform(windows, (code, i) -> struct(code, i))) END"""))
    starts = placed.withColumn("windows", F.expr("""sort_array(transform(
        filter(windows, (w, i) -> w.code <=> get(windows, i - 1).code OR w.code <=> get(windows, i + 1).code),
        w -> w.i))"""))
    return starts.withColumn("n_repeat_words", F.expr(f"""coalesce(aggregate(windows,
        struct(0L AS words, -{WINDOW} AS last),
        (so_far, i) -> struct(so_far.words + least({WINDOW}, i - so_far.last) AS words, i AS last),
        so_far -> so_far.words), 0L)""")).drop("windows")


def judge_hosts(measured: DataFrame, worst_rate: float = 0.5) -> DataFrame:
    """``source, n_docs, n_failed, failure_rate, tolerance`` per host, the rate shrunk towards all hosts'.

    The prior is the beta distribution with the mean and variance of the hosts'
    own rates, held to the weight of 1 to 1,000 documents. The tolerance is 1 for
    hosts that fail at twice the prior's mean or at ``worst_rate``, and grows as the
    rate falls below that.
    """
    failed = " OR ".join(f"({rule})" for rule in [*RULES.values(), *CLEAR_RULES.values(), *STRICT_RULES.values()])
    hosts = measured.withColumn("tolerance", F.lit(1)).groupBy("source").agg(
        F.count("*").alias("n_docs"), F.count_if(F.expr(failed)).alias("n_failed"))
    spread = hosts.agg(F.avg(F.expr("n_failed / n_docs")).alias("mean"),
                       F.var_pop(F.expr("n_failed / n_docs")).alias("variance")).first()
    mean, variance = spread["mean"] or 0.0, spread["variance"] or 0.0
    weight = min(max(mean * (1 - mean) / variance - 1, 1.0), 1000.0) if variance else 1000.0
    hosts = hosts.withColumn("failure_rate", (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight))
    poor = min(POOR_HOST * mean, worst_rate)
    return hosts.withColumn("tolerance", F.expr(f"greatest(1D, try_divide({poor!r}D, failure_rate))"))


def judge_documents(docs: DataFrame, worst_rate: float = 0.5) -> DataFrame:
    """The measures of every document with ``base_failed``, ``host_failure_rate`` and ``kept``.

    ``base_failed`` tells whether a document fails one of ``RULES``. It goes then, or if it
    fails one of ``CLEAR_RULES``, or one of ``STRICT_RULES`` with its host's tolerance; from ``worst_rate`` a host has none. Repeated rows are
    judged alike and each counts for its host. An empty table gives no rows.
    """
    measured = written(measure(docs), "document-measures")
    # Written, so that the join can split a host that very many documents come from.
    hosts = written(judge_hosts(measured, worst_rate).select(
        "source", F.col("failure_rate").alias("host_failure_rate"), "tolerance"), "hosts")
    base_failed = " OR ".join(f"({rule})" for rule in RULES.values())
    strict_failed = " OR ".join(f"({rule})" for rule in [*CLEAR_RULES.values(), *STRICT_RULES.values()])
    return (measured.join(hosts, "source")
            .withColumn("base_failed", F.expr(base_failed))
            .withColumn("kept", F.expr(f"NOT base_failed AND NOT ({strict_failed})")).drop("tolerance"))
