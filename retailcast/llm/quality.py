"""Quality rules for documents: fixed limits, then robust outlier rejection.

Documents that pass the fixed limits are compared with the others of their
language and source. Each group's centre and covariance come from the minimum
covariance determinant: from several starts, the estimate is taken again and
again from the three quarters of the documents nearest to it, and the start that
ends at the smallest determinant wins. A document is rejected if its squared
Mahalanobis distance from the centre exceeds a limit.

Null texts count as empty and fail the fixed limits. Documents of a source with
few texts of their language are compared with the whole language, those of a rare
language with the whole table; only a table of fewer than fifty documents rejects
nothing by distance. Documents without language or source form groups of their own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailcast.llm.columns import let
from retailcast.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
WHITE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

CORE_SHARE = 0.75
STEPS = 4
SMALLEST_GROUP = 50
# Squared distance, in units where half of a group lies within the median of a
# chi-squared distribution of four degrees of freedom.
MAX_DISTANCE = 25.0
CHI_MEDIAN = 3.357
# Statistics compared, with the least standard deviation taken for each, so that
# a group of near-constant documents does not reject small deviations.
FLOORS = {"x_length": 0.25, "x_letters": 0.15, "x_symbols": 0.05, "x_lines": 0.2}


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows of eight words that occur twice or more."""
    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(hashes) - WINDOW + 1),
                           lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)))

    def covered(starts: Column) -> Column:
        return F.aggregate(F.transform(starts, lambda p, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b)

    def repeated(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda w, i: (w["h"] == F.get(ordered, i - 1)["h"]) | (
            F.coalesce(w["h"] == F.get(ordered, i + 1)["h"], F.lit(False))))
        return let(F.sort_array(F.transform(twice, lambda w: w["i"])), covered)

    def count(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(
            let(F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), repeated))

    return F.when(F.size(words) < WINDOW, 0).otherwise(
        let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: let(windows(hashes), count)))


def text_statistics(text: Column) -> Column:
    """A struct of counts: n_words, word_chars (code points in words), n_symbols,
    n_dup_lines (lines with a word that equal an earlier one), n_repeat_words
    (words in repeated eight-word windows)."""
    text = F.coalesce(text, F.lit(""))
    letters = F.length(F.translate(text, WHITE, ""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    return F.struct(
        let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda words: F.struct(
            F.size(words).cast("long").alias("n"), _repeated_words(words).cast("long").alias("repeated"))).alias("words"),
        letters.cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.size(F.split(text, "\n", -1)).alias("n_lines"))


def _moments(rows: DataFrame, keys: list[str], centre: dict[str, Column], around: dict[str, Column]) -> DataFrame:
    """Per group, the centre and the covariances of the given columns."""
    names = list(FLOORS)
    return _factor(rows.groupBy(*keys).agg(
        *[centre[x].alias(f"c_{x}") for x in names],
        *[F.covar_pop(around[a], around[b]).alias(f"v_{a}_{b}") for i, a in enumerate(names) for b in names[:i + 1]]))


def _starts(stats: DataFrame, keys: list[str]) -> DataFrame:
    """Three first estimates for each group, numbered by ``start``: medians with
    absolute deviations, all documents alike, and directions from the medians, in
    which far documents weigh no more than near ones."""
    names = list(FLOORS)
    plain = {x: F.col(x) for x in names}
    middle = materialize(stats.groupBy(*keys).agg(
        *[F.percentile_approx(x, 0.5, 1000).alias(f"m_{x}") for x in names]), "quality-medians")
    spread = materialize(_with(stats, middle, keys).groupBy(*keys).agg(
        *[F.first(f"m_{x}").alias(f"m_{x}") for x in names],
        *[F.greatest(1.4826 * F.percentile_approx(F.abs(F.col(x) - F.col(f"m_{x}")), 0.5, 1000), F.lit(FLOORS[x])).alias(f"d_{x}")
          for x in names]), "quality-spread")
    medians = spread.select(*keys, *[F.col(f"m_{x}").alias(f"c_{x}") for x in names], *[
        (F.col(f"d_{a}") if a == b else F.lit(0.0)).alias(f"l_{a}_{b}") for i, a in enumerate(names) for b in names[:i + 1]])
    away = {x: F.col(x) - F.col(f"m_{x}") for x in names}
    length = F.sqrt(reduce(lambda x, y: x + y, [(away[x] / F.col(f"d_{x}")) ** 2 for x in names]))
    starts = [medians, _moments(stats, keys, {x: F.avg(x) for x in names}, plain),
              _moments(_with(stats, spread, keys), keys, {x: F.first(f"m_{x}") for x in names},
                       {x: away[x] / F.greatest(length, F.lit(1e-9)) for x in names})]
    return reduce(DataFrame.unionByName, [start.withColumn("start", F.lit(i)) for i, start in enumerate(starts)])


def score_groups(stats: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``distance``, the squared robust distance of each row from its group.

    ``stats`` is a written table with the statistics of FLOORS. Each step is one
    aggregation with a row per group and start, however large the groups are.
    """
    names, each = list(FLOORS), [*keys, "start"]
    values = stats.select(*keys, *names)
    model = _starts(values, keys)
    for _ in range(STEPS):
        near = _distances(_with(values, materialize(model, "quality-model"), keys))
        limit = materialize(near.groupBy(*each).agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("limit")),
                            "quality-limit")
        core = _with(near, limit, each).where(F.col("distance") <= F.col("limit"))
        model = _moments(core, each, {x: F.avg(x) for x in names}, {x: F.col(x) for x in names})
    determinant = reduce(lambda x, y: x * y, [F.col(f"l_{x}_{x}") for x in names])
    fields = [c for c in model.columns if c not in each]
    best = model.groupBy(*keys).agg(F.min(F.struct(determinant.alias("determinant"), "start", *fields)).alias("best"))
    best = materialize(best.select(*keys, *[f"best.{c}" for c in fields]), "quality-model")
    scored = _distances(_with(stats, best, keys))
    scale = scored.groupBy(*keys).agg((F.percentile_approx("distance", 0.5, 1000) / CHI_MEDIAN).alias("scale"))
    # Never below 1: the floors keep tight groups from being scaled up.
    return _with(scored, materialize(scale, "quality-scale"), keys).withColumn(
        "distance", F.col("distance") / F.greatest("scale", F.lit(1.0))).drop("scale")


def _with(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Add the columns of a table with one row per group."""
    return rows.join(groups, keys, "left")


def _factor(moments: DataFrame) -> DataFrame:
    """The Cholesky factor of each group's covariance, its variances floored."""
    names, out = list(FLOORS), moments
    for i, a in enumerate(names):
        for j, b in enumerate(names[:i + 1]):
            rest = reduce(lambda x, c: x - F.col(f"l_{a}_{c}") * F.col(f"l_{b}_{c}"), names[:j], F.col(f"v_{a}_{b}"))
            # The floor is added, not swapped in, so the matrix stays positive.
            value = F.sqrt(F.greatest(rest, F.lit(0.0)) + FLOORS[a] ** 2) if a == b else rest / F.col(f"l_{b}_{b}")
            out = out.withColumn(f"l_{a}_{b}", value)
    return out.drop(*[c for c in out.columns if c.startswith("v_")])


def _distances(rows: DataFrame) -> DataFrame:
    """Add the squared distance by forward substitution."""
    names = list(FLOORS)
    for i, a in enumerate(names):
        rest = reduce(lambda x, b: x - F.col(f"l_{a}_{b}") * F.col(f"z_{b}"), names[:i], F.col(a) - F.col(f"c_{a}"))
        rows = rows.withColumn(f"z_{a}", rest / F.col(f"l_{a}_{a}"))
    rows = rows.withColumn("distance", reduce(lambda x, y: x + y, [F.col(f"z_{a}") ** 2 for a in names]))
    return rows.drop(*[c for c in rows.columns if c[:2] in ("z_", "l_", "c_")])


def _pools(passed: DataFrame) -> DataFrame:
    """For each language and source, the groups that its documents belong to.

    They are judged in one: their source, if it has enough documents of the
    language, else the language, else the whole table. They also count in the
    wider groups that judge others.
    """
    by_source = materialize(passed.groupBy("g_lang", "g_source").agg(F.count("*").alias("n")), "quality-sizes")
    by_lang = by_source.groupBy("g_lang").agg(F.sum("n").alias("total"), F.min("n").alias("least"))
    whole = by_lang.agg(F.sum("total").alias("n"), F.min("total").alias("least")).first()
    enough = (whole.n or 0) >= SMALLEST_GROUP
    level = F.when(F.col("total") < SMALLEST_GROUP, 3).when(F.col("n") < SMALLEST_GROUP, 2).otherwise(1)
    wide = F.lit("*")

    def pool(number: int, used: Column) -> Column:
        return F.when(used, F.struct(F.col("g_lang").alias("p_lang") if number < 3 else wide.alias("p_lang"),
                                     F.col("g_source").alias("p_source") if number < 2 else wide.alias("p_source"),
                                     (level == number).alias("judged")))

    pools = F.array_compact(F.array(
        pool(1, level == 1), pool(2, (F.col("total") >= SMALLEST_GROUP) & (F.col("least") < SMALLEST_GROUP)),
        pool(3, F.lit(enough and whole.least < SMALLEST_GROUP))))
    return materialize(by_source.join(by_lang, "g_lang").where(F.lit(enough)).select("g_lang", "g_source", pools.alias("pools")),
                       "quality-pools")


def judge(documents: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
          keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """A row for each document: the columns in ``keep``, its statistics,
    ``base_failed``, ``distance`` (null if not compared) and ``kept``."""
    stats = text_statistics(F.col(text))
    words, repeated = F.col("s.words.n"), F.col("s.words.repeated")
    failed = (words < 20) | (100 * repeated > 30 * words)
    counted = materialize(
        documents.select(*keep, F.col(lang).alias("g_lang"), F.col(source).alias("g_source"), stats.alias("s"))
        .select(*keep, "g_lang", "g_source", words.alias("n_words"), "s.word_chars", "s.n_symbols",
                "s.n_dup_lines", repeated.alias("n_repeat_words"), failed.alias("base_failed"),
                F.log1p(words).alias("x_length"),
                F.log(F.greatest(F.col("s.word_chars") / F.greatest(words, F.lit(1)), F.lit(0.1))).alias("x_letters"),
                F.sqrt(F.col("s.n_symbols") / F.greatest("s.word_chars", F.lit(1))).alias("x_symbols"),
                # One repeated heading is nothing odd in a short text.
                F.sqrt(F.col("s.n_dup_lines") / (F.col("s.n_lines") + 5)).alias("x_lines")), "quality-statistics")
    # Null keys would not join; a prefix keeps them apart from every value.
    named = counted.withColumns({c: F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("")) for c in ("g_lang", "g_source")})
    named = named.join(_pools(named.where(~F.col("base_failed"))), ["g_lang", "g_source"], "left")
    compared = ~F.col("base_failed") & F.col("pools").isNotNull()
    members = named.where(compared).withColumn("pool", F.explode("pools")).select(
        "*", "pool.p_lang", "pool.p_source", "pool.judged").drop("pools", "pool")
    scored = score_groups(materialize(members, "quality-groups"), ["p_lang", "p_source"]).where("judged").drop(
        "p_lang", "p_source", "judged")
    rest = named.where(~F.coalesce(compared, F.lit(False))).drop("pools").withColumn("distance", F.lit(None).cast("double"))
    out = scored.unionByName(rest)
    return out.select(*keep, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                      (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE)).alias("kept"),
                      "distance")
