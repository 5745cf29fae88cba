"""Quality rules with thresholds that follow each language and source, in Spark SQL functions only.

Every text is measured once. A few fixed rules reject what no corpus keeps. For the rest, KLL
sketches of each measure are built per language and source, which merge across tasks, so a source
with a third of all rows costs one small sketch a task. A group's upper fence for a measure is its
third quartile plus ``width`` times its interquartile range, yet never under the measure's floor;
a text beyond two fences, or one by far, goes. Groups with fewer than ``least_docs`` texts use the
fences of their language, and languages with fewer those of all texts.

Where over a quarter of a group's texts are junk, the third quartile is junk too. A fence is thus
never above both of two others: one that mirrors the group's lower half, which stays where it is
until half of the texts are junk, and one of the language with equal weight for each source. A
source that differs as a whole, such as one of program code, keeps its own level by the first.

Defined cases: a null or empty text has zero in every measure and fails the fixed rules. Null
languages and sources are groups like others. Rows are kept as they are, repeated ones too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repo_activity.llm.rows import row_key
from repo_activity.session import shared_dir

SEPARATORS = "[\\x20\\x09-\\x0D]+"
MEASURES = ("symbol_share", "dup_line_share", "repeat_share", "long_words", "upper_share")
#: A fence is never lower than this, so that a group of clean texts rejects none of them.
FLOORS = {"symbol_share": 0.1, "dup_line_share": 0.3, "repeat_share": 0.1, "long_words": 14.0, "upper_share": 0.3}
#: Values by which a source of ``least_docs`` texts or more counts among the sources of its language.
VOTES = 20
#: A language with fewer sources is compared with all sources: one of them could hold over a quarter of the votes.
LEAST_SOURCES = 5
BASE = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column, window: int = 5) -> Column:
    """Words that lie in a run of ``window`` words found twice or more in the text."""

    def covered(starts: Column) -> Column:
        # Each start covers up to the next one, and at most a whole window.
        following = F.concat(F.slice(starts, 2, F.size(starts)), F.array(F.lit(1 << 30)))
        return F.aggregate(F.zip_with(starts, following, lambda a, b: F.least(b - a, F.lit(window))), F.lit(0), lambda x, y: x + y)

    def starts(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(ordered, lambda o: F.sort_array(F.transform(
            F.filter(F.transform(o, lambda x, i: F.struct(
                x["i"].alias("i"), ((x["h"] == F.get(o, i - 1)["h"]) | (x["h"] == F.get(o, i + 1)["h"])).alias("again"))),
                lambda x: x["again"]), lambda x: x["i"])))

    runs = F.transform(F.sequence(F.lit(0), F.size(words) - window), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(window))))
    repeated = let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(let(starts(r), covered)))
    return F.when(F.size(words) > window, repeated).otherwise(0)


def measures(docs: DataFrame) -> DataFrame:
    """The columns of BASE and MEASURES for each document, the text left out."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, SEPARATORS), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    counted = (docs.withColumn("_words", words).withColumn("_lines", lines)
               .withColumn("n_words", F.size("_words").cast("long"))
               .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
               .withColumn("n_symbols", (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]", ""))).cast("long"))
               .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
               .withColumn("n_repeat_words", let(F.col("_words"), lambda w: _repeated_words(w)).cast("long"))
               .withColumn("_upper", F.length(text) - F.length(F.regexp_replace(text, "[A-Z]", "")))
               .withColumn("_n_lines", F.size("_lines")).drop("_words", "_lines", "text"))
    share = lambda a, b: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))
    return counted.withColumns({
        "symbol_share": share("n_symbols", "n_words"), "dup_line_share": share("n_dup_lines", "_n_lines"),
        "repeat_share": share("n_repeat_words", "n_words"), "long_words": share("word_chars", "n_words"),
        "upper_share": share("_upper", "word_chars")}).drop("_upper", "_n_lines")


def fences(measured: DataFrame, width: float = 3.0, least_docs: int = 100) -> DataFrame:
    """The upper fence of every measure for each language and source: lang, source, fence_<measure>."""
    groups = measured.where("not base_failed").groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES))
    by_lang = groups.groupBy("lang").agg(F.sum("n").alias("lang_n"), *(F.kll_merge_agg_double(m).alias(f"lang_{m}") for m in MEASURES))
    overall = groups.agg(*(F.kll_merge_agg_double(m).alias(f"all_{m}") for m in MEASURES))
    # Evenly spaced quantiles of each source, fewer for a small one, make sketches that a large source can't fill.
    ranks = F.array(*(F.lit((i + 0.5) / VOTES) for i in range(VOTES)))
    share = F.ceil(VOTES * F.least("n", F.lit(least_docs)) / F.lit(least_docs))
    votes = (groups.select("lang", "source", share.alias("share"), F.posexplode(F.arrays_zip(
        *(F.kll_sketch_get_quantile_double(m, ranks).alias(m) for m in MEASURES))).alias("i", "vote"))
        .where(F.col("i") * F.col("share") % VOTES < F.col("share")).select("lang", "source", "vote.*"))
    even = lambda label: [F.kll_sketch_agg_double(m).alias(f"{label}_{m}") for m in MEASURES]
    by_lang = (by_lang.withColumnRenamed("lang", "_lang").join(
        votes.groupBy("lang").agg(F.count_distinct(F.struct("source")).alias("sources"), *even("even")), F.col("_lang").eqNullSafe(F.col("lang"))).drop("lang"))
    overall = overall.crossJoin(F.broadcast(votes.agg(*even("all_even"))))

    def fence(m: str) -> Column:
        sketch = (F.when(F.col("n") >= least_docs, F.col(m)).when(F.col("lang_n") >= least_docs, F.col(f"lang_{m}"))
                  .otherwise(F.col(f"all_{m}")))
        low, middle, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5, 0.75))
        sources = F.when(F.col("sources") >= LEAST_SOURCES, F.col(f"even_{m}")).otherwise(F.col(f"all_even_{m}"))
        even_low, even_high = (F.kll_sketch_get_quantile_double(sources, F.lit(q)) for q in (0.25, 0.75))
        beyond = lambda low, high: high + width * (high - low)
        most = F.greatest(beyond(low, 2 * middle - low), beyond(even_low, even_high))
        return F.greatest(F.least(beyond(low, high), most), F.lit(FLOORS[m])).alias(f"fence_{m}")

    langs = by_lang.crossJoin(F.broadcast(overall))  # one row of sketches
    return groups.join(langs, F.col("lang").eqNullSafe(F.col("_lang"))).select("lang", "source", *map(fence, MEASURES))


def judge(docs: DataFrame, width: float = 3.0, least_docs: int = 100, least_words: int = 10, most_repeated: int = 20) -> DataFrame:
    """doc_id, row, lang and source of every document, with its measures, ``base_failed`` (under ``least_words`` words, or more than
    ``most_repeated`` percent of them in repeated runs) and ``kept``."""
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    shared_dir(docs.sparkSession)
    rows = docs.select("doc_id", row_key().alias("row"), "lang", "source", "text")
    measured = measures(rows).withColumn("base_failed", failed).checkpoint()  # both uses below read the small rows
    limits = fences(measured, width, least_docs).withColumnsRenamed({"lang": "_lang", "source": "_source"})
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    beyond = sum(((F.col(m) > F.col(f"fence_{m}")).cast("int") + (F.col(m) > 2 * F.col(f"fence_{m}")).cast("int") for m in MEASURES), F.lit(0))
    joined = measured.join(limits, same, "left")
    return (joined.withColumn("kept", ~F.col("base_failed") & (F.coalesce(beyond, F.lit(0)) < 2))
            .drop("_lang", "_source", *(f"fence_{m}" for m in MEASURES)))
