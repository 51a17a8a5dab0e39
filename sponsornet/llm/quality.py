"""Quality rules: plain limits on words, then outliers against robust estimates per language and source.

Every text gets a few statistics from built-in functions. For each language
and source the minimum covariance determinant estimate finds the half of its
documents that lie closest together and takes their mean and covariance, so
junk does not distort what counts as usual there. Documents far from it, by
Mahalanobis distance, are rejected. Small sources and languages use a wider
estimate. Every step is an aggregation of all
documents per group; only one row per group is kept between steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsornet.operators.common import BROADCAST_MAX_ROWS, broadcast_if_small
from sponsornet.session import materialize, materialize_counted

BLANKS = r"[\x20\x09-\x0D]+"
# An estimate's documents: one source of a language, a whole language (empty source), or all (both empty).
GROUP = ["level", "lang", "source"]
ALL, LANGUAGE, SOURCE = range(3)

FEATURES = ["word_length", "symbols", "capitals", "repetition", "repeated_lines"]
# Standard deviation that is always tolerated in each feature, also where a group's documents do not vary at all.
LEAST_SPREAD = 0.08
# A squared distance beyond this is an outlier: the 99.99% quantile of the chi-square distribution with five degrees of freedom.
MAX_DISTANCE_SQ = 25.74
# Words and lines added to every text where repeats are counted, so that a single repeat in a short text is no outlier.
ADDED_WORDS, ADDED_LINES = 200, 20
# The median of the squared distance for normal data with five features.
NORMAL_MEDIAN_SQ = 4.351
# Share of a group's documents that the estimate rests on, and how often it is refined.
CORE_SHARE = 0.5
STEPS = 6
# Sources with fewer usable documents are judged by their whole language, and such languages by all documents.
MIN_GROUP = 50


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Word, symbol and repetition counts of every text; a missing text has no words.

    Repeated words are those in three-word windows that occur at least twice
    in the text: windows are sorted by hash and position, equal neighbours
    give the repeated positions, and overlapping windows count a word once.
    """
    def column(name):
        return F.col(name) if name in docs.columns else F.lit(None).cast("string")

    texts = docs.select(F.col(id_col).alias("doc_id"), column("lang").cast("string").alias("lang"),
                        column("source").cast("string").alias("source"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    cut = texts.withColumn("words", F.array_remove(F.split("text", BLANKS), ""))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = cut.select(
        "doc_id", "lang", "source", "words", lines.alias("lines"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"))
    windows = counted.withColumn("windows", F.when(F.col("n_words") >= 3, F.sort_array(F.transform(
        F.sequence(F.lit(0), (F.col("n_words") - 3).cast("int")),
        lambda i: F.struct(F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("h"),
                           i.alias("at"))))))
    twice = F.zip_with("windows", F.expr("slice(windows, 2, size(windows))"),
                       lambda a, b: F.when(a["h"] == b["h"], F.array(a["at"], b["at"])))
    repeated = windows.withColumn("at", F.sort_array(F.array_distinct(F.flatten(F.filter(
        twice, lambda x: x.isNotNull())))))
    steps = F.zip_with("at", F.expr("slice(at, 2, size(at))"), lambda a, b: F.least(F.lit(3), b - a))
    return repeated.select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_capitals",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").alias("n_lines"),
        F.coalesce(F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + F.coalesce(x, F.lit(3))),
                   F.lit(0).cast("long")).alias("n_repeat_words"))


def features(stats: DataFrame) -> DataFrame:
    """The transformed statistics that distances are taken over, one column each.

    Ratios of rare events are square-rooted, which evens out their spread.
    """
    words = F.greatest("n_words", F.lit(1))
    return stats.withColumns({
        "word_length": F.log(F.greatest("word_chars", F.lit(1)) / words),
        "symbols": F.sqrt(F.col("n_symbols") / words),
        "capitals": F.sqrt(F.col("n_capitals") / F.greatest("word_chars", F.lit(1))),
        "repetition": F.sqrt(F.col("n_repeat_words") / (F.col("n_words") + ADDED_WORDS)),
        "repeated_lines": F.sqrt(F.col("n_dup_lines") / (F.col("n_lines") + ADDED_LINES)),
    })


def _inverse_root(spread: DataFrame) -> DataFrame:
    """Per group the mean and ``w_i_j``, the inverse of the covariance's Cholesky factor."""
    names = FEATURES
    out = spread
    for i in range(len(names)):
        for j in range(i + 1):
            value = F.col(f"c_{i}_{j}") + (F.lit(LEAST_SPREAD ** 2) if i == j else F.lit(0.0))
            for k in range(j):
                value = value - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            out = out.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(value, F.lit(1e-12))) if i == j
                                 else value / F.col(f"l_{j}_{j}"))
    for j in range(len(names)):
        for i in range(j, len(names)):
            if i == j:
                value = 1 / F.col(f"l_{i}_{i}")
            else:
                value = -sum((F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}") for k in range(j + 1, i)),
                             F.col(f"l_{i}_{j}") * F.col(f"w_{j}_{j}")) / F.col(f"l_{i}_{i}")
            out = out.withColumn(f"w_{i}_{j}", value)
    return out.select(*GROUP, *[f"m_{i}" for i in range(len(names))],
                      *[f"w_{i}_{j}" for i in range(len(names)) for j in range(i + 1)])


def _distance_sq():
    """Squared Mahalanobis distance of a row joined with its group's estimate."""
    names = FEATURES
    return sum(F.pow(sum(F.col(f"w_{i}_{j}") * (F.col(names[j]) - F.col(f"m_{j}")) for j in range(i + 1)), F.lit(2))
               for i in range(len(names)))


def _bin(distance_sq):
    """Distances in steps of about 2%, so that exact quantiles need few distinct values."""
    return F.floor(F.log(distance_sq + 1e-9) * 50)


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Per group of ``rows`` the robust mean, inverse root of the covariance and ``scale``.

    Starts from the median and the median deviation from it, then repeatedly
    keeps the ``CORE_SHARE`` of documents closest to the estimate and takes
    the estimate from them; each step lowers the covariance's determinant.
    ``scale`` makes distances comparable with those of normal data.
    """
    names = FEATURES
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    centre = rows.groupBy(*GROUP).agg(
        *[F.percentile(F.round(n, 3), 0.5).alias(f"m_{i}") for i, n in enumerate(names)])
    centre, seen = materialize_counted(centre)
    # One row per group: with few groups, the rows of a large source need not meet in one task.
    beside = F.broadcast if seen["rows"] <= BROADCAST_MAX_ROWS else (lambda groups: groups)
    away = rows.join(beside(centre), GROUP).groupBy(*GROUP).agg(
        *[F.percentile(F.round(F.abs(F.col(n) - F.col(f"m_{i}")), 3), 0.5).alias(f"d_{i}") for i, n in enumerate(names)])
    # For normal data the standard deviation is 1.4826 times the median deviation.
    estimate = materialize(_inverse_root(centre.join(away, GROUP).select(
        *GROUP, *[f"m_{i}" for i in range(len(names))],
        *[(F.pow(1.4826 * F.col(f"d_{i}"), F.lit(2)) if i == j else F.lit(0.0)).alias(f"c_{i}_{j}") for i, j in pairs])))
    for _ in range(STEPS):
        near = rows.join(beside(estimate), GROUP).select(*GROUP, *names, _bin(_distance_sq()).alias("bin"))
        core = near.groupBy(*GROUP).agg(F.percentile("bin", CORE_SHARE).alias("most"))
        inner = near.join(beside(core), GROUP).where(F.col("bin") <= F.col("most"))
        spread = inner.groupBy(*GROUP).agg(
            *[F.avg(n).alias(f"m_{i}") for i, n in enumerate(names)],
            *[F.covar_pop(names[i], names[j]).alias(f"c_{i}_{j}") for i, j in pairs])
        estimate = materialize(_inverse_root(spread))
    half = rows.join(beside(estimate), GROUP).groupBy(*GROUP).agg(F.percentile(_bin(_distance_sq()), 0.5).alias("bin"))
    return estimate.join(half, GROUP).withColumn(
        "scale", F.least(F.lit(1.0), NORMAL_MEDIAN_SQ / F.exp(F.col("bin") / 50))).drop("bin")


def _levels(rows: DataFrame) -> DataFrame:
    """Per ``lang`` and ``source`` the ``level`` it is judged at, and which wider estimates its documents are needed for."""
    sources = materialize(rows.groupBy("lang", "source").agg(F.count_if(~F.col("base_failed")).alias("usable")))
    small = F.col("usable") < MIN_GROUP
    languages = sources.groupBy("lang").agg(F.sum("usable").alias("in_language"), F.max(small).alias("any_small"))
    few = F.col("in_language") < MIN_GROUP
    for_all = not languages.where(few).isEmpty()
    return sources.join(broadcast_if_small(languages), "lang").select(
        "lang", "source", F.when(~small, SOURCE).when(~few, LANGUAGE).otherwise(ALL).alias("level"),
        (F.col("any_small") & ~few).alias("for_language"), F.lit(for_all).alias("for_all"))


def _members(rows: DataFrame) -> DataFrame:
    """The features of every row, once for each group whose estimate it belongs to."""
    def group(level, lang, source):
        return F.struct(F.lit(level).alias("level"), lang.alias("lang"), source.alias("source"))

    groups = F.array(F.when(F.col("level") == SOURCE, group(SOURCE, F.col("lang"), F.col("source"))),
                     F.when(F.col("for_language"), group(LANGUAGE, F.col("lang"), F.lit(""))),
                     F.when(F.col("for_all"), group(ALL, F.lit(""), F.lit(""))))
    return (rows.select(F.explode(F.filter(groups, lambda x: x.isNotNull())).alias("group"), *FEATURES)
            .select("group.*", *FEATURES))


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its statistics, ``base_failed``, ``distance_sq`` and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of the words in
    repeated three-word windows. Other documents are kept unless they are
    outliers of their language and source (missing ones count as empty
    names). Documents of small sources are compared with their whole language,
    those of small languages with all documents. An empty table gives an empty
    result.
    """
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = materialize(features(text_statistics(docs, id_col, text_col))
                       .withColumn("base_failed", base_failed)
                       .fillna("", ["lang", "source"]).drop("n_lines", "n_capitals"))
    rows = rows.join(broadcast_if_small(_levels(rows)), ["lang", "source"])
    estimates = robust_estimates(materialize(_members(rows.where(~F.col("base_failed")))))
    own = rows.withColumns({"source": F.when(F.col("level") == SOURCE, F.col("source")).otherwise(""),
                            "lang": F.when(F.col("level") != ALL, F.col("lang")).otherwise("")})
    joined = own.join(broadcast_if_small(estimates), GROUP, "left")
    return joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.coalesce(F.col("scale") * _distance_sq(), F.lit(0.0)) <= MAX_DISTANCE_SQ))
        .alias("kept"), (F.col("scale") * _distance_sq()).alias("distance_sq"))
