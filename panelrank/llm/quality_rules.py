"""Quality rules whose cutoffs are proven, on labelled documents, to reject few good ones.

A rule rejects a document whose measure exceeds a cutoff.  Per language and
measure, cutoffs are tested from the mildest down: the test is the exact
binomial tail, the chance of seeing so few good documents rejected if the true
share were ``risk``.  Testing stops at the first cutoff that fails, and the
allowed error is divided by the number of languages and measures, so with
probability 1 - ``error`` no language loses more than ``risk`` of its good
documents per measure.

Languages with too few labelled documents for a proof of their own share one
cutoff per measure.  It is proven on all languages together: under the same
``error``, at most ``risk`` of all good documents exceed it.  Where they are too
few to prove that, the smallest share that they can prove applies, up to
``POOLED_RISK``.  Where more than that share of a language's own good documents
exceeds the cutoff, a milder one or none applies.  Everything is built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelrank.llm.intermediate import saved

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8
RISK, ERROR = 0.005, 0.05
POOLED_RISK = 0.02
CUTOFFS = [1.0, 0.7, 0.5, 0.35, 0.25, 0.18, 0.12, 0.08, 0.05]
MEASURES = {
    "symbols": "n_symbols / n_words",
    "repeated_words": "n_repeat_words / n_words",
    "repeated_lines": "n_dup_lines / n_lines",
}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]


def _repeated_words(placed: Column) -> Column:
    """Words inside windows that occur twice or more, from ``(hash, place)`` pairs in order.

    ``placed`` must be a plain column: neighbours are looked up once per window.
    """

    def twice(x: Column, at: Column) -> Column:
        return F.coalesce(F.get(placed, at - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(
            F.get(placed, at + 1)["h"] == x["h"], F.lit(False)
        )

    starts = F.array_sort(F.transform(F.filter(placed, twice), lambda x: x["i"]))
    none = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
    return F.aggregate(
        starts,
        none,
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n")),
        lambda a: a["n"],
    )


def _paired(step: int) -> Column:
    return F.transform("__h", lambda h, i: F.xxhash64(h, F.get(F.col("__h"), i + step)))


def with_counts(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by counts over the whole text; a null text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = docs.withColumns(
        {
            "__words": F.filter(F.split(text, SPACE), lambda w: w != ""),
            "__lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
            "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
        }
    ).drop("text")
    # Hashes of 1, 2, 4 and then 8 words: each step pairs neighbours.
    hashed = words.withColumn("__h", F.transform("__words", lambda w: F.xxhash64(w)))
    for step in (1, 2, 4):
        hashed = hashed.withColumn("__h", _paired(step))
    size = F.size("__words")
    windows = hashed.withColumn("__h", F.slice("__h", 1, F.greatest(size - WINDOW + 1, F.lit(0))))
    repeated = F.size(F.array_distinct("__h")) < F.size("__h")
    pairs = F.array_sort(F.transform("__h", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    windows = windows.withColumn("__placed", F.when(repeated, pairs))
    return windows.withColumns(
        {
            "n_words": size.cast("long"),
            "word_chars": F.aggregate("__words", F.lit(0).cast("long"), lambda n, w: n + F.length(w)),
            "n_lines": F.size("__lines").cast("long"),
            "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
            "n_repeat_words": F.coalesce(_repeated_words(F.col("__placed")), F.lit(0)).cast("long"),
        }
    ).drop("__words", "__lines", "__h", "__placed")


def binomial_tail(k: Column, n: Column, p: Column | float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), summed term by term in logarithms."""
    odds, n = F.lit(p / (1 - p)), n.cast("double")
    first = n * F.log1p(F.lit(-p))
    start = F.struct(first.alias("term"), first.alias("sum"))

    def add(a: Column, i: Column) -> Column:
        term = a["term"] + F.log((n - i + 1) / i * odds)
        high = F.greatest(a["sum"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(F.least(a["sum"], term) - high))).alias("sum"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<long>"))
    return F.aggregate(steps, start, add, lambda a: F.exp(a["sum"]))


def select_cutoffs(counts: DataFrame, labels: DataFrame, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """The cutoff per ``lang`` and ``measure``, null where none holds; a null ``lang`` stands for unlabelled languages.

    ``labels`` needs ``doc_id`` and ``quality``, 1 for good documents.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    measured = counts.join(good, "doc_id", "left_semi").where("n_words > 0 AND NOT base_failed").select(
        F.coalesce("lang", F.lit("")).alias("lang"),
        F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.expr(e).alias("value")) for m, e in MEASURES.items()])),
    )
    rejected = [F.sum((F.col("value") > c).cast("long")).alias(f"r{i}") for i, c in enumerate(CUTOFFS)]
    # Per language, and with a null language over all of them.
    tests = measured.rollup("measure", "lang").agg(F.count("*").alias("n"), *rejected).where("measure IS NOT NULL")
    share = error / len(MEASURES) / (F.count_distinct("lang") + 1)
    # The share that all languages together prove when none of their good documents is rejected.
    provable = F.ceil((1 - F.pow(F.col("allowed"), 1 / F.col("most"))) * 1000) / 1000
    allowed = tests.agg(share.alias("allowed"), F.max("n").alias("most")).select(
        "allowed", F.greatest(provable, F.lit(risk)).alias("pooled_risk")
    )
    cutoffs = F.array(*[F.struct(F.lit(c).alias("cutoff"), F.col(f"r{i}").alias("k")) for i, c in enumerate(CUTOFFS)])
    k, n, p, pooled = F.col("k"), F.col("n"), F.col("pooled_risk"), F.col("lang").isNull()
    tail = (
        F.when(pooled & (p <= max(risk, POOLED_RISK)) & (k < p * n), binomial_tail(k, n, p))
        .when(~pooled & (k < risk * n), binomial_tail(k, n, risk))
        .otherwise(1.0)
    )
    milder = Window.partitionBy("lang", "measure").orderBy(F.desc("cutoff"))
    shared = F.max(F.when(pooled, F.col("proven"))).over(Window.partitionBy("measure"))
    return (
        tests.select("lang", "measure", "n", F.inline(cutoffs))
        .join(F.broadcast(allowed))  # one row
        .withColumn("failed", F.max(tail > F.col("allowed")).over(milder))
        .groupBy("lang", "measure")
        .agg(
            F.min(F.when(~F.col("failed"), F.col("cutoff"))).alias("proven"),
            F.min(F.when(k <= p * n, F.col("cutoff"))).alias("likely"),
        )
        .withColumn("shared", shared)
        .withColumn("cutoff", F.expr("coalesce(proven, CASE WHEN shared > likely THEN shared WHEN shared <= likely THEN likely END)"))
        .select("lang", "measure", "cutoff")
    )


def judge(docs: DataFrame, labels: DataFrame, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """Per document its counts, whether the fixed rules reject it, and whether it is kept.

    ``docs`` needs ``doc_id``, ``text`` and ``lang`` (null is a language of its
    own); other columns are ignored.  Rows without a ``doc_id`` are judged like
    others.  The fixed rules reject texts of under 20 words and texts with over
    30 % of their words in repeated eight-word windows.
    """
    counts = saved(
        with_counts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), "lang"))
        .withColumn("base_failed", F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")),
        "quality-counts",
    )
    cutoffs = saved(select_cutoffs(counts, labels, risk, error), "quality-cutoffs")
    # At most one row per language, with a cutoff per measure, and one row for all other languages.
    limits = cutoffs.where("lang IS NOT NULL").groupBy("lang").pivot("measure", list(MEASURES)).agg(F.first("cutoff"))
    limits = limits.withColumnRenamed("lang", "__lang")
    others = cutoffs.where("lang IS NULL").agg(
        *[F.max(F.when(F.col("measure") == m, F.col("cutoff"))).alias(f"other_{m}") for m in MEASURES]
    )
    failed = [
        F.coalesce(F.expr(f"n_words > 0 AND {e} > if(__lang IS NULL, other_{m}, {m})"), F.lit(False))
        for m, e in MEASURES.items()
    ]
    rejected = failed[0] | failed[1] | failed[2]
    judged = counts.join(limits, F.coalesce("lang", F.lit("")) == F.col("__lang"), "left").join(F.broadcast(others))
    return judged.select(
        "doc_id", *COUNTS[:-1], "base_failed", (~F.col("base_failed") & ~rejected).alias("kept")
    )


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the whole ``documents`` table with cutoffs proven on ``labels``."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    return judge(docs, labels)
