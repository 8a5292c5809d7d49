"""Quality rules whose cutoffs keep the share of wrongly rejected texts within a limit.

Text measures are computed with Spark functions alone.  Labelled good texts are split in two.
The first part gives, for every level of strictness, a cutoff per measure and stratum: the
value that only that share of the good texts exceeds.  The second, held-out part tests the
levels: a level is safe for a stratum if so few of its good texts are rejected there that, by
the exact binomial distribution, a true rejection rate above the limit can be ruled out.  The
error probability is divided by the number of tests, and the strictest safe level is taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.expressions import bound_to
from cinelake.operators.common import materialise
from cinelake.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
#: Shares of the good texts of a stratum that one measure's cutoff may lie below.
LEVELS = (0.0002, 0.0005, 0.001, 0.002, 0.005, 0.01)
#: Measures that reject a text when they are high.
MEASURES = {
    "symbols": "n_symbols / nullif(word_chars, 0)",
    "repeated_lines": "n_dup_lines / nullif(n_lines, 0)",
    "repeated_words": "n_repeat_words / nullif(n_words, 0)",
    "capitals": "n_capitals / nullif(word_chars, 0)",
    "digits": "n_digits / nullif(word_chars, 0)",
    "long_words": "word_chars / nullif(n_words, 0)",
    "short_words": "n_words / nullif(word_chars, 0)",
}


def repeated_words(words: Column) -> Column:
    """Words that lie in a run of three words found twice or more among ``words``."""

    def covered(runs: Column) -> Column:
        numbered = F.array_sort(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))

        def count(ordered: Column) -> Column:
            same = lambda a, i: F.coalesce(F.get(ordered, i)["run"] == a["run"], F.lit(False))
            twice = F.filter(ordered, lambda a, i: same(a, i - 1) | same(a, i + 1))
            places = F.array_sort(F.transform(twice, lambda a: a["at"]))
            start = F.struct(F.lit(0).alias("total"), F.lit(-3).alias("last"))
            step = lambda done, at: F.struct((done["total"] + F.least(F.lit(3), at - done["last"])).alias("total"), at.alias("last"))
            return F.aggregate(places, start, step, lambda done: done["total"])

        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(bound_to(numbered, count))

    starts = F.sequence(F.lit(0), F.size(words) - 3)
    runs = F.transform(starts, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 4, 0).otherwise(bound_to(runs, covered))


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts over every whole text, in place of the text.

    Words are runs of characters other than ASCII white space.  Adds ``n_words``,
    ``word_chars``, ``n_symbols`` (of ``#*$%&|<>``), ``n_lines`` and ``n_dup_lines`` (lines with
    a word, and those equal to an earlier one), ``n_repeat_words`` (words in a run of three
    words that the text has twice or more), ``n_capitals`` and ``n_digits``.  Null and empty
    texts have zeros.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def of_words(w: Column) -> Column:
        joined = F.array_join(w, "")
        return F.struct(F.size(w).cast("bigint").alias("n_words"), F.char_length(joined).cast("bigint").alias("word_chars"), repeated_words(w).cast("bigint").alias("n_repeat_words"))

    def of_lines(each: Column) -> Column:
        return F.struct(F.size(each).cast("bigint").alias("n_lines"), (F.size(each) - F.size(F.array_distinct(each))).cast("bigint").alias("n_dup_lines"))

    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("bigint")
    counted = docs.select(
        *[c for c in docs.columns if c != "text"],
        bound_to(words, of_words).alias("of_words"),
        bound_to(lines, of_lines).alias("of_lines"),
        count(r"[#*$%&|<>]").alias("n_symbols"),
        count(r"\p{Lu}").alias("n_capitals"),
        count(r"[0-9]").alias("n_digits"),
    )
    return counted.select("*", "of_words.*", "of_lines.*").drop("of_words", "of_lines")


def binomial_tail(hits: Column, trials: Column, rate: float) -> Column:
    """Exact probability of at most ``hits`` in ``trials`` at a true ``rate``, summed in logarithms."""
    odds = F.log(F.lit(rate / (1 - rate)))
    none = trials * F.log(F.lit(1 - rate))
    start = F.struct(none.alias("term"), none.alias("total"))

    def step(done: Column, i: Column) -> Column:
        term = done["term"] + F.log((trials - i + 1) / i) + odds
        high, low = F.greatest(term, done["total"]), F.least(term, done["total"])
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    counts = F.when(hits > 0, F.sequence(F.lit(1).cast("bigint"), hits)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(counts, start, step, lambda done: F.exp(done["total"]))


def safe_cutoffs(measured: DataFrame, labels: DataFrame, most_rejected: float, error: float, levels: tuple[float, ...] = LEVELS) -> DataFrame:
    """Cutoffs of every measure for each ``stratum`` that has a safe level.

    ``measured`` has ``doc_id``, ``stratum`` and the measures of texts that pass the base rules,
    ``labels`` has ``doc_id`` and ``quality``.  Returns ``name`` (the stratum), the ``level``,
    the number of held-out good texts and of those rejected, and a column per measure.
    """
    good = measured.join(labels.filter("quality = 1").select("doc_id").distinct(), "doc_id")
    good = materialise(good.select("stratum", (F.crc32(F.col("doc_id").cast("string")) % 2 == 0).alias("held_out"), *MEASURES))
    shares = F.array(*[F.lit(1 - level) for level in levels])
    grid = good.filter("not held_out").groupBy("stratum").agg(*[F.percentile_approx(m, shares, 100_000).alias(m) for m in MEASURES])
    grid = grid.select(F.col("stratum").alias("name"), F.posexplode(shares).alias("place", "share"), *[F.col(m).alias(f"all_{m}") for m in MEASURES])
    grid = materialise(grid.select("name", (1 - F.col("share")).alias("level"), *[F.get(f"all_{m}", F.col("place")).alias(f"most_{m}") for m in MEASURES]))

    held_out = good.filter("held_out").join(grid, F.col("stratum").eqNullSafe(F.col("name")))
    tested = held_out.groupBy("name", "level").agg(F.count("*").alias("texts"), F.count_if(_exceeds()).alias("rejected"))
    possible = F.col("rejected") <= most_rejected * F.col("texts")
    proven = F.when(possible, binomial_tail(F.col("rejected"), F.col("texts"), most_rejected) <= error / F.greatest(F.lit(1), F.lit(grid.count()))).otherwise(False)
    best = tested.filter(proven).groupBy("name").agg(F.max_by(F.struct("level", "texts", "rejected"), "level").alias("best")).select(F.col("name").alias("safe"), "best.*")
    same = F.col("name").eqNullSafe(F.col("safe")) & (grid["level"] == best["level"])
    return grid.join(best, same).select("name", best["level"], "texts", "rejected", *[f"most_{m}" for m in MEASURES])


def _exceeds() -> Column:
    over = F.lit(False)
    for measure in MEASURES:
        over = over | F.coalesce(F.col(measure) > F.col(f"most_{measure}"), F.lit(False))
    return over


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang", most_rejected: float = 0.02, error: float = 0.05) -> DataFrame:
    """Measure every text and decide whether to keep it.

    A text fails the base rules with fewer than 50 words, or if more than half of its words lie
    in repeated runs.  Of the others, those above a cutoff of their stratum are rejected; with a
    probability of at least ``1 - error``, no stratum loses more than the share
    ``most_rejected`` of its good texts that way.  A stratum with too few labelled good texts
    to prove that loses none.  Returns ``doc_id``, the counts of ``text_measures``,
    ``base_failed`` and ``kept``; null and empty texts fail the base rules.
    """
    measured = text_measures(docs.select("doc_id", F.col(stratum).cast("string").alias("stratum"), "text"))
    measured = materialise(measured.withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")))
    rated = measured.select("*", *[F.expr(rule).alias(name) for name, rule in MEASURES.items()])
    cutoffs = materialise(safe_cutoffs(rated.filter("not base_failed"), labels, most_rejected, error))
    judged = rated.join(cutoffs, F.col("stratum").eqNullSafe(F.col("name")), "left")
    return judged.withColumn("kept", ~F.col("base_failed") & ~_exceeds()).select(*measured.columns, "kept")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdicts of all documents, with cutoffs by language."""
    judged = judge_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
