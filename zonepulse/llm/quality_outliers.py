"""Documents whose text statistics are far from their language and source.

For every group of language and source, a minimum-covariance-determinant
estimate of centre and spread is refined on the half of the rows nearest to the
last estimate until it settles, so bad texts can't shape it while they are fewer
than half. Texts at a large Mahalanobis distance are rejected. All steps are
Spark expressions and grouped sums; a large group is summed in parts.
"""

from __future__ import annotations

from functools import reduce
from math import exp, factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.llm.tables import corpus_table, staged

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: Spread below which a difference in a statistic means nothing, by statistic.
FLOORS = {"word_length": 0.10, "symbols": 0.12, "capitals": 0.12, "marks": 0.15, "repeated": 0.20, "repeated_lines": 0.20}
STATISTICS = list(FLOORS)


def text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the word, symbol and repetition counts of each whole text (null: empty) to ``docs``.

    ``n_dup_lines`` counts lines with a word that equal an earlier line,
    ``n_repeat_words`` the words covered by 5-word windows found twice or more.
    ``n_capitals``, ``n_marks`` and ``n_lines`` serve the outlier test only.
    """
    text = F.coalesce(text_column, F.lit(""))
    removed = lambda pattern: (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\n\x0b\f\r"))) > 0)
    counted = (docs.withColumn("_words", F.filter(F.split(text, SPACES), lambda w: w != ""))
               .withColumn("_lines", lines)
               .withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w))))
    at = lambda i: [F.get("_hashes", i + k) for k in range(5)]
    windows = F.when(F.size("_hashes") > 5, F.transform(
        F.sequence(F.lit(0), F.size("_hashes") - 5), lambda i: F.xxhash64(*at(i))))
    counted = counted.withColumn("_windows", windows)
    # Windows sorted by hash stand beside their copies; most texts have none and skip the sort.
    order = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    counted = counted.withColumn("_sorted", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), order))
    same = lambda w, i: F.coalesce(F.get("_sorted", i)["h"] == w["h"], F.lit(False))
    twice = F.filter("_sorted", lambda w, i: same(w, i - 1) | same(w, i + 1))
    counted = counted.withColumn("_twice", F.sort_array(F.transform(twice, lambda w: w["i"])))
    covered = F.aggregate(F.transform("_twice", lambda p, i: F.least(F.lit(5), F.coalesce(
        F.get("_twice", i + 1) - p, F.lit(5)))), F.lit(0), lambda a, b: a + b)
    return counted.select(
        *docs.columns, F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"), removed(SYMBOLS).alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        removed(r"\p{Lu}+").alias("n_capitals"), removed(r"[!?.,;:]+").alias("n_marks"),
        F.size("_lines").cast("long").alias("n_lines"))


def _statistics() -> list[Column]:
    """The counts as comparable numbers: square roots of shares have a steady spread."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    share = lambda c, of: F.sqrt(F.col(c) / of)
    return [F.log((F.col("word_chars") + 5) / (words + 1)).alias("word_length"), share("n_symbols", words).alias("symbols"),
            share("n_capitals", words).alias("capitals"), share("n_marks", words).alias("marks"),
            share("n_repeat_words", words).alias("repeated"),
            share("n_dup_lines", F.greatest(F.col("n_lines"), F.lit(1))).alias("repeated_lines")]


def _inverse_root(estimates: DataFrame) -> DataFrame:
    """Turn covariances ``c_i_j`` into the inverse ``w_i_j`` of their lower triangular root.

    ``volume`` is half the logarithm of their determinant.
    """
    p = len(STATISTICS)
    for j in range(p):
        for i in range(j, p):
            rest = F.col(f"c_{i}_{j}")
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            value = F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l_{j}_{j}")
            estimates = estimates.withColumn(f"l_{i}_{j}", value)
    for j in range(p):
        for i in range(j, p):
            value = F.lit(1.0 if i == j else 0.0)
            for k in range(j, i):
                value = value - F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}")
            estimates = estimates.withColumn(f"w_{i}_{j}", value / F.col(f"l_{i}_{i}"))
    volume = sum((F.log(f"l_{i}_{i}") for i in range(p)), F.lit(0.0)).alias("volume")
    return estimates.select("group", volume, *[f"m_{i}" for i in range(p)], *[f"w_{i}_{j}" for i in range(p) for j in range(i + 1)])


def _within(distance: float, degrees: int) -> float:
    """Chance that the sum of an even number of squared standard normal values is at most ``distance``."""
    return 1 - exp(-distance / 2) * sum((distance / 2) ** k / factorial(k) for k in range(degrees // 2))


def _shortfall(core: float) -> float:
    """Share of the variance of normal rows that the nearest ``core`` of them show."""
    low, high = 0.0, 200.0
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if _within(mid, len(STATISTICS)) < core else (low, mid)
    return _within(low, len(STATISTICS) + 2) / core


def _beside(rows: DataFrame, groups: DataFrame, how: str = "inner", most: int = 200_000) -> DataFrame:
    """Join one row per group to all rows, without moving these unless there are over ``most`` groups."""
    return rows.join(F.broadcast(groups) if groups.count() <= most else groups, "group", how)


def _with_distance(rows: DataFrame, estimates: DataFrame, how: str = "inner") -> DataFrame:
    """Add the squared Mahalanobis distance of each row to its group's estimate."""
    joined, total = _beside(rows, estimates, how), F.lit(0.0)
    for i in range(len(STATISTICS)):
        part = F.lit(0.0)
        for j in range(i + 1):
            part = part + F.col(f"w_{i}_{j}") * (F.col(STATISTICS[j]) - F.col(f"m_{j}"))
        total = total + part * part
    return joined.select(*rows.columns, total.alias("distance"))


def _groups(rows: DataFrame, least_rows: int) -> DataFrame:
    """Group each row by language and source, or more widely where too few rows of these passed the base rules."""
    sizes = rows.groupBy(F.col("lang").alias("_lang"), F.col("source").alias("_source")).agg(
        F.count_if(~F.col("base_failed")).alias("count"))
    wide = sizes.groupBy(F.col("_lang").alias("_wide")).agg(F.sum("count").alias("lang_count"))
    text = lambda *names: F.to_json(F.struct(*[F.coalesce(n, F.lit("")).alias(n) for n in names]))
    names = sizes.join(wide, F.col("_lang").eqNullSafe(F.col("_wide"))).select(
        "_lang", "_source", F.when(F.col("count") >= least_rows, text("_lang", "_source"))
        .when(F.col("lang_count") >= least_rows, text("_lang")).otherwise("").alias("group"))
    match = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    return rows.join(staged(names, "outlier-groups"), match, "left").drop("_lang", "_source")


def find_outliers(rows: DataFrame, core: float = 0.5, cutoff: float = 28.0, least_rows: int = 200,
                  settled: float = 1e-3) -> DataFrame:
    """Add ``distance`` and ``outlier`` to rows with lang, source, base_failed and the counts of ``text_statistics``.

    Each group starts from medians; every step estimates centre and covariance
    from the share ``core`` of rows nearest to the last estimate, until the
    covariance's ``volume`` falls by less than ``settled``. Rows with
    ``base_failed`` are measured but shape no estimate. A squared distance
    above ``cutoff`` (chance 1 in 10,000 for six normal statistics) is an
    outlier. Groups of fewer than ``least_rows`` other rows are joined with the
    rest of their language, and small languages with each other. Null languages
    and sources are groups as well. ``distance`` is null where a whole group failed.
    """
    kept = rows.columns
    rows = _groups(staged(rows.select("*", *_statistics()), "text-statistics"), least_rows)
    usable = rows.where(~F.col("base_failed"))
    p = range(len(STATISTICS))
    floor, shown = [FLOORS[s] ** 2 for s in STATISTICS], _shortfall(core)
    middle = usable.groupBy("group").agg(*[F.percentile_approx(s, 0.5).alias(f"m_{i}") for i, s in enumerate(STATISTICS)])
    moving = staged(middle.select("group", F.lit(float("inf")).alias("volume"), *[f"m_{i}" for i in p], *[
        F.lit(floor[i] ** -0.5 if i == j else 0.0).alias(f"w_{i}_{j}") for i in p for j in range(i + 1)]), "outlier-estimates")
    found = [moving]
    while not moving.isEmpty():
        near = _with_distance(usable, moving)
        limits = staged(near.groupBy("group").agg(F.percentile_approx("distance", core).alias("limit")), "outlier-limits")
        near = _beside(near, limits).where(F.col("distance") <= F.col("limit"))
        sums = near.groupBy("group").agg(
            *[F.avg(s).alias(f"m_{i}") for i, s in enumerate(STATISTICS)],
            *[F.covar_pop(STATISTICS[i], STATISTICS[j]).alias(f"c_{i}_{j}") for i in p for j in range(i + 1)])
        # The nearest rows understate the spread; the floors keep rare features from dividing by nothing.
        estimates = staged(_inverse_root(sums.withColumns({
            f"c_{i}_{j}": F.col(f"c_{i}_{j}") / shown + (floor[i] if i == j else 0.0) for i in p for j in range(i + 1)})),
            "outlier-estimates")
        last = moving.select("group", F.col("volume").alias("last"))
        moving = staged(estimates.join(last, "group").where(F.col("volume") < F.col("last") - settled).drop("last"),
                        "outlier-estimates")
        found.append(moving)
    best = reduce(DataFrame.union, found).groupBy("group").agg(
        F.min(F.struct(*found[0].columns[1:])).alias("best")).select("group", "best.*")
    measured = _with_distance(rows, staged(best, "outlier-estimates"), "left")
    return measured.select(*kept, "distance", F.coalesce(F.col("distance") > cutoff, F.lit(False)).alias("outlier"))


def judge_quality(docs: DataFrame, row: str = "doc_id") -> DataFrame:
    """Column ``row`` and the text counts of each document, with ``base_failed`` and the final verdict ``kept``.

    ``docs`` has text, lang and source; other columns are ignored and repeated
    rows stay. Fewer than 10 words, or more than a fifth of them in repeated
    windows, fail; so do outliers among the rest.
    """
    counts = text_statistics(docs.select(row, "lang", "source", "text")).drop("text")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = find_outliers(counts.withColumn("base_failed", failed))
    return judged.withColumn("kept", ~F.col("base_failed") & ~F.col("outlier"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(corpus_table(spark, data_dir, "documents")).select(
        "doc_id", *COUNTS, "base_failed", "kept", "distance")
