"""Quality rules for web text: a table of thresholds over ratios of each text.

Everything is one Spark projection without user functions: the table is
compiled into a condition over metric columns, so a rule is changed or added
by editing the table.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it with as was on are this by be from or at "
    "der die das und zu in den von mit ist nicht ein eine auf im für des sich als auch "
    "de la le et les des en un une du que est pour dans au sur pas plus par qui "
    "el los las y del se con por una su para es al lo como no más o pero sus"
).split()


class Rule(NamedTuple):
    """A text fails if ``metric`` is below ``least`` or above ``most``."""

    metric: str
    least: float | None
    most: float | None


RULES = (
    Rule("mean_word_length", 2.0, 15.0),
    Rule("symbols_per_word", None, 0.1),
    Rule("exclamations_per_word", None, 0.3),
    Rule("stop_word_ratio", 0.02, None),
    Rule("duplicate_line_ratio", None, 0.5),
    Rule("bullet_line_ratio", None, 0.9),
    Rule("ellipsis_line_ratio", None, 0.3),
)


def _metrics() -> dict[str, Column]:
    words, lines = F.col("n_words"), F.greatest(F.size("lines"), F.lit(1))
    stop = F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))
    return {
        "mean_word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "exclamations_per_word": F.length(F.regexp_replace("text", "[^!]+", "")) / words,
        "stop_word_ratio": F.size(stop) / words,
        "duplicate_line_ratio": F.col("n_dup_lines") / lines,
        "bullet_line_ratio": F.size(F.filter("lines", lambda x: F.ltrim(x).rlike("^[-•*‣●]"))) / lines,
        "ellipsis_line_ratio": F.size(F.filter("lines", lambda x: F.rtrim(x).rlike(r"(\.\.\.|…)$"))) / lines,
    }


def _passes(rules: tuple[Rule, ...]) -> Column:
    metrics = _metrics()
    verdict = F.lit(True)
    for rule in rules:
        value = metrics[rule.metric]
        if rule.least is not None:
            verdict &= value >= rule.least
        if rule.most is not None:
            verdict &= value <= rule.most
    return verdict


def _joined(grams: str, step: int) -> Column:
    """Hash of each run of words together with the one ``step`` words on.

    The last runs have no partner. They are shorter than all others and differ
    from each other in length, so they equal none.
    """
    return F.transform(grams, lambda x, i: F.xxhash64(x, F.get(grams, i + step)))


def _repeated_words(words: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words that lie in a window of 8 words found twice or more.

    A text without a repeated run of 4 words, as most are, has no such window.
    """
    fours = words.withColumn("twos", _joined("words", 1)).withColumn("fours", _joined("twos", 2))
    windows = fours.withColumn(
        "windows", F.when(F.size(F.array_distinct("fours")) < F.size("fours"), _joined("fours", 4)))
    ordered = windows.withColumn("ordered", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
    twice = F.filter("ordered", lambda x, i: (
        x["hash"].eqNullSafe(F.get("ordered", i - 1)["hash"]) | x["hash"].eqNullSafe(F.get("ordered", i + 1)["hash"])))
    covered = F.aggregate(
        F.sort_array(F.transform(twice, lambda x: x["at"])),
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("words")),
        lambda so_far, at: F.struct(
            at.alias("last"), (so_far["words"] + F.least(F.lit(WINDOW), at - so_far["last"])).alias("words")),
        lambda so_far: so_far["words"])
    return ordered.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)))


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _judged(docs: DataFrame, carried: str, text_col: str, rules: tuple[Rule, ...]) -> DataFrame:
    """The column ``carried`` of every row with the text's counts and verdict."""
    trimmed = F.btrim("text", F.lit(SPACES))
    read = docs.select(F.expr(carried).alias("carried"), F.coalesce(text_col, F.lit("")).alias("text")).select(
        "carried", "text",
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACE}]+")).alias("words"),
        F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "").alias("lines"))
    counted = read.select(
        "*", F.size("words").alias("n_words"), F.length(F.array_join("words", "")).alias("word_chars"),
        F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words").cast("long") > 30 * F.col("n_words").cast("long"))
    judged = _repeated_words(counted).withColumn("base_failed", failed)
    verdict = F.struct(
        *(F.col(c).cast("long").alias(c) for c in COUNTS), "base_failed",
        F.when(F.col("base_failed"), False).otherwise(_passes(rules)).alias("kept"))
    # A filter on the verdict would otherwise move down and work it out anew for every word.
    return judged.select("carried", F.explode(F.array(verdict)).alias("verdict")).select("carried", "verdict.*")


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Counts of each whole text, and whether it passes the rules.

    Returns a row for each row of ``docs``: ``id_col``, ``n_words`` (runs of
    characters other than ASCII white space), ``word_chars`` (code points in
    them), ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (lines with a
    word that equal an earlier line), ``n_repeat_words`` (words in windows of 8
    words found twice or more in the text), ``base_failed`` (fewer than 20
    words, or over 30 % repeated ones) and ``kept`` (not failed, and within all
    thresholds). Null, empty and blank texts have no words and fail. Ids are
    passed on as they are, null and repeated ones too; other columns are ignored.
    """
    return _judged(docs, f"`{id_col}`", text_col, rules).withColumnRenamed("carried", id_col)


def passing_documents(docs: DataFrame, text_col: str = "text", *, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` whose text passes, with their columns as they are; see ``quality_verdicts``."""
    rows = _judged(docs, "struct(*)", text_col, rules).where("kept")
    return rows.select(*(F.col("carried").getField(c).alias(c) for c in docs.columns))
