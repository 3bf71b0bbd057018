"""Quality rules: base limits, and robust multivariate outliers per language and source.

Every text is described by a few counts. Rates made of them form a statistic
vector, and for each language and source a minimum-covariance-determinant
estimate says what is usual: mean and covariance are fitted to the nearest 75 % of rows
and the rows chosen anew, a few times over. This is done from several starting
points, and each group keeps the estimate whose covariance has the least determinant. A document far from its group by Mahalanobis distance fails, as
does one beyond the base limits.

NULL texts have no words and fail the base limits. NULL languages and sources
are groups like others. A group of a few rows has too little to tell an
outlier by, so its rows are near their own mean and pass. Everything here is
built-in column functions; only counts are shuffled, never texts.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.words import words
from tierflow.sources.tables import checkpointed

MIN_WORDS = 50
MOST_REPEATED = 0.5  # share of words in repeated windows
WINDOW = 3

STEPS = 4  # times the nearest rows are chosen anew
CORE = 0.75  # share of a group's rows that the estimate is fitted to
# What the covariance of the nearest 75 % of a normal sample in four dimensions is multiplied by to be that of all.
CORE_SCALE = 1.49
CUTOFF = 25.0  # squared distance; a normal sample goes beyond it once in 20,000

# The statistics, and the standard deviation that each has at least. Most texts have no symbols or
# repeats at all, so their own spread would be 0, and sound texts repeat a heading or footer now and then.
STATISTICS = {"word_length": 0.05, "symbols": 0.04, "repeated_lines": 0.1, "repeated_words": 0.2}
GROUP = ("lang", "source")


def text_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """`df` without its text, with the counts that the rules use.

    n_words; word_chars, code points in words; n_symbols, of `#*$%&|<>`;
    n_dup_lines, lines with a word that equal an earlier line; n_repeat_words,
    words in windows of three that the text holds more than once.
    """
    rest = [c for c in df.columns if c != text]
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    cut = df.select(
        *rest, words(F.col(text)).alias("_w"), lines.alias("_lines"),
        F.length(F.regexp_replace(body, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        (F.length(body) - F.length(F.regexp_replace(body, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"))
    # Hash and position of every window share one number, so that sorting numbers brings equal windows
    # together. The position takes as many low bits as the text's number of words needs, so in
    # a long text too few bits are left to tell windows apart: full hashes have the last word.
    cut = cut.withColumn("_low", F.expr("shiftleft(1L, length(bin(size(_w)))) - 1"))

    def at(place: str) -> str:
        return ", ".join(f"get(_w, {place} + {i})" for i in range(WINDOW))

    packed = cut.select(
        *rest, "word_chars", "n_symbols", "_low", "_w", F.size("_w").cast("long").alias("n_words"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.expr(f"""CASE WHEN size(_w) > {WINDOW} THEN sort_array(transform(sequence(0, size(_w) - {WINDOW}),
                   i -> (xxhash64({at("i")}) & ~_low) | i)) ELSE cast(array() AS array<bigint>) END""").alias("_s"))
    likely = packed.withColumn("_c", F.expr(f"""sort_array(transform(filter(_s, (x, k) ->
        (x ^ coalesce(get(_s, k + 1), ~x)) BETWEEN 0 AND _low OR (x ^ coalesce(get(_s, k - 1), ~x)) BETWEEN 0 AND _low),
        x -> struct(xxhash64({at("int(x & _low)")}) AS h, hash({at("int(x & _low)")}) AS g, x & _low AS p)))"""))
    twice = likely.withColumn("_p", F.expr("""sort_array(transform(filter(_c, (x, k) ->
        (x.h = get(_c, k + 1).h AND x.g = get(_c, k + 1).g) IS TRUE OR (x.h = get(_c, k - 1).h AND x.g = get(_c, k - 1).g) IS TRUE), x -> x.p))"""))
    covered = F.expr(f"aggregate(transform(_p, (p, k) -> least({WINDOW}L, coalesce(get(_p, k + 1) - p, {WINDOW}L))), 0L, (a, b) -> a + b)")
    return twice.select(*rest, "n_words", "word_chars", "n_symbols", "n_dup_lines", covered.alias("n_repeat_words"))


def _rate(part: str, whole: str) -> Column:
    """A share between 0 and 1, stretched near both ends so that its spread is about even."""
    return F.asin(F.sqrt(F.least(F.col(part) / F.greatest(F.col(whole), F.lit(1)), F.lit(1.0))))


def statistics(counts: DataFrame) -> DataFrame:
    """`counts` with the statistic vector of every row."""
    return counts.withColumns({
        "word_length": F.log1p(F.col("word_chars") / F.greatest("n_words", F.lit(1))),
        "symbols": _rate("n_symbols", "word_chars"),
        "repeated_lines": _rate("n_dup_lines", "n_words"),
        "repeated_words": _rate("n_repeat_words", "n_words"),
    })


def _factor(fit: DataFrame) -> DataFrame:
    """The groups' covariances as lower triangular factors l_i_j (Cholesky), next to the means m_i."""
    n, spread = len(STATISTICS), list(STATISTICS.values())
    for j in range(n):
        done = sum((F.col(f"l_{j}_{k}") ** 2 for k in range(j)), F.lit(0.0))
        fit = fit.withColumn(f"l_{j}_{j}", F.sqrt(F.greatest(F.col(f"c_{j}_{j}") - done, F.lit(spread[j] ** 2 / 4))))
        fit = fit.withColumns({
            f"l_{i}_{j}": (F.col(f"c_{j}_{i}") - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))) / F.col(f"l_{j}_{j}")
            for i in range(j + 1, n)}) if j + 1 < n else fit
    return fit.select(*[F.col(g).alias(f"_{g}") for g in GROUP], *[f"m_{i}" for i in range(n)],
                      *[f"l_{i}_{j}" for i in range(n) for j in range(i + 1)])


def _distances(rows: DataFrame, fit: DataFrame) -> DataFrame:
    """`rows` with their squared Mahalanobis distance to their group's estimate."""
    same = F.lit(True)
    for g in GROUP:
        same = same & F.col(g).eqNullSafe(F.col(f"_{g}"))
    out = rows.drop("distance").join(fit, same, "left")
    for i, name in enumerate(STATISTICS):
        solved = sum((F.col(f"l_{i}_{k}") * F.col(f"z_{k}") for k in range(i)), F.lit(0.0))
        out = out.withColumn(f"z_{i}", (F.col(name) - F.col(f"m_{i}") - solved) / F.col(f"l_{i}_{i}"))
    total = sum((F.col(f"z_{i}") ** 2 for i in range(1, len(STATISTICS))), F.col("z_0") ** 2)
    return out.select(*rows.drop("distance").columns, total.alias("distance"))


def _fit(core: DataFrame, scale: float) -> DataFrame:
    """Mean and covariance of every group's rows."""
    names, spread = list(STATISTICS), list(STATISTICS.values())
    pairs = combinations_with_replacement(range(len(names)), 2)
    return _factor(core.groupBy(*GROUP).agg(
        *[F.avg(s).alias(f"m_{i}") for i, s in enumerate(names)],
        *[(F.covar_pop(names[i], names[j]) * scale + F.lit(spread[i] ** 2 if i == j else 0.0)).alias(f"c_{i}_{j}") for i, j in pairs]))


def _concentrated(rows: DataFrame, fit: DataFrame) -> DataFrame:
    """The estimate after choosing the nearest rows and fitting them anew, a few times."""
    for _ in range(STEPS):
        near = _distances(rows, fit)
        limit = near.groupBy(*GROUP).agg(F.percentile_approx("distance", CORE, 1000).alias("_limit")).select(
            "_limit", *[F.col(g).alias(f"_{g}") for g in GROUP])
        same = F.col("distance") <= F.col("_limit")
        for g in GROUP:
            same = same & F.col(g).eqNullSafe(F.col(f"_{g}"))
        fit = checkpointed(_fit(near.join(limit, same), CORE_SCALE))
    return fit


def with_distance(rows: DataFrame) -> DataFrame:
    """`rows` (groups and statistics) with the squared robust distance of each from its group."""
    n, groups = range(len(STATISTICS)), [F.col(g).alias(f"_{g}") for g in GROUP]

    def from_quantile(share: float) -> DataFrame:
        """Start from a quantile of every statistic, with the least spread in every direction."""
        middle = rows.groupBy(*GROUP).agg(*[F.percentile_approx(s, share, 1000).alias(f"m_{i}") for i, s in enumerate(STATISTICS)])
        return middle.select(*groups, *[f"m_{i}" for i in n], *[
            F.lit(spread if i == j else 0.0).alias(f"l_{i}_{j}") for i, spread in enumerate(STATISTICS.values()) for j in range(i + 1)])

    starts = [from_quantile(0.5), from_quantile(0.25), _fit(rows, 1.0)]
    volume = sum((F.log(f"l_{i}_{i}") for i in n), F.lit(0.0))
    found = [_concentrated(rows, checkpointed(start)).select(F.struct(volume.alias("volume"), F.lit(k).alias("start")).alias("_rank"), "*") for k, start in enumerate(starts)]
    every = found[0].unionByName(found[1]).unionByName(found[2])
    values = [c for c in every.columns if c != "_rank" and c not in [f"_{g}" for g in GROUP]]
    best = every.groupBy(*[f"_{g}" for g in GROUP]).agg(F.min_by(F.struct(*values), "_rank").alias("_fit")).select(*[f"_{g}" for g in GROUP], "_fit.*")
    return _distances(rows, checkpointed(best))


def judged(docs: DataFrame) -> DataFrame:
    """Counts, base_failed, distance and kept for every row of `docs` (doc_id, lang, source, text)."""
    rows = checkpointed(statistics(text_counts(docs.select("doc_id", *GROUP, "text"))))
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return with_distance(rows).withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("distance") <= CUTOFF))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts and whether it passes the quality rules."""
    return judged(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
