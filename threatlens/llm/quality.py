"""Quality rules for documents: a table of thresholds compiled into one projection of built-in functions."""

from __future__ import annotations

import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

#: Frequent function words of English, German, French, Spanish, Italian, Portuguese, Dutch, Swedish, Danish, Norwegian,
#: Finnish and Indonesian.
STOP_WORDS = (
    "a an and are as at be but by for from has have he in is it of on or that the their they this to was were which will with you "
    "aber als auch auf aus bei das dem den der des die ein eine einer er es für ich im ist mit nicht sich sie sind und von war wie wird zu "
    "au aux avec ce dans de du elle en est et il la le les mais ne ou par pas plus pour qui que se sur un une "
    "al como con del el ella las lo los más no para pero por se sin su sus y "
    "che della di e gli i il non per sono "
    "com do da não os uma "
    "dat een het niet op te van voor zijn "
    "och att det som på är av för med till inte "
    "og er af ikke har jeg "
    "ja ei se että oli mutta hän "
    "yang dan di untuk dengan ini itu dari"
).split()

#: Letters that those languages do not use. A text with more than one in a hundred is in a language without a list.
OTHER_LETTERS = r"[\p{L}&&[^\x00-\xFF\u0152\u0153]]"


@dataclass(frozen=True)
class Rule:
    """Keep a text only if ``measure`` (a ratio or count named below) is within the limits, or null: unknown for the text."""

    measure: str
    least: float | None = None
    most: float | None = None


#: Limits wide enough for lists, tables and technical prose; base failures are decided before them.
RULES = (
    Rule("n_words", least=50),
    Rule("mean_word_chars", least=2, most=25),
    Rule("symbols_per_word", most=0.3),
    Rule("stop_word_share", least=0.02),
    Rule("duplicate_line_share", most=0.5),
)


def _words_in_repeated_windows(ranked: Column, bits: Column) -> Column:
    """How many words lie in 3-word windows that occur twice or more.

    ``ranked`` holds the windows in order: each one's hash, with its place in the text in the lowest ``bits``.
    """
    n = F.size(ranked)
    same = lambda x, y: F.call_function("shiftright", x.bitwiseXOR(y), bits) == 0
    repeated = F.filter(ranked, lambda x, i: (
        ((i > 0) & same(x, F.get(ranked, i - 1))) | ((i + 1 < n) & same(x, F.get(ranked, i + 1)))
    ))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
    starts = F.transform(repeated, lambda x: x.bitwiseAND(mask))
    return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda at: F.array(at, at + 1, at + 2)))))


def measured(docs: DataFrame) -> DataFrame:
    """``row`` (all columns of ``docs``) and the struct ``m`` of counts of its text; null counts as empty.

    Each step is a projection of its own, since the next ones use its array more than once. Windows
    are compared by their hashes, and only texts with a repeated window sort theirs.
    """
    stops = [*STOP_WORDS, *(w.capitalize() for w in STOP_WORDS)]
    text, words, lines, windows = F.col("text"), F.col("words"), F.col("lines"), F.col("windows")
    codes, bits = F.col("codes"), F.col("bits")
    placed = F.transform(windows, lambda w, i: F.call_function("shiftleft", w, bits).bitwiseOR(i.cast("long")))
    return (
        docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("words", F.array_remove(F.split(text, SPACES, -1), ""))
        .withColumn("lines", F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
        .withColumn("codes", F.transform(words, lambda w: F.xxhash64(w)))
        .withColumn("bits", F.ceil(F.log2(F.size(words) + 2)).cast("int"))
        .withColumn("windows", F.transform(
            F.slice(codes, F.lit(1), F.greatest(F.size(codes) - 2, F.lit(0))),
            lambda c, i: F.xxhash64(c, F.get(codes, i + 1), F.get(codes, i + 2)),
        ))
        .withColumn("ranked", F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.sort_array(placed)))
        .withColumn("n_stop_words", F.size(F.filter(words, lambda w: w.isin(stops))).cast("long"))
        .select("row", F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            F.when(F.col("ranked").isNull(), 0).otherwise(_words_in_repeated_windows(F.col("ranked"), bits)).cast("long").alias("n_repeat_words"),
            "n_stop_words",
            # Only texts with few stop words need it.
            F.when(F.col("n_stop_words") * 10 < F.size(words), F.regexp_count(text, F.lit(OTHER_LETTERS))).otherwise(0).alias("n_other_letters"),
        ).alias("m"))
    )


def judged(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``row`` (all columns of ``docs``) and ``quality``: the counts of its text, ``base_failed`` and ``kept``.

    A text without words fails. Rules see ratios of the counts, so they treat long and short texts alike.
    """
    m = F.col("m")
    n = F.greatest(m["n_words"], F.lit(1))
    ratios = {
        "n_words": m["n_words"],
        "mean_word_chars": m["word_chars"] / n,
        "symbols_per_word": m["n_symbols"] / n,
        "stop_word_share": F.when(100 * m["n_other_letters"] <= m["word_chars"], m["n_stop_words"] / n),
        "duplicate_line_share": m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)),
    }
    failed = (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
    kept = ~failed
    for rule in rules:
        for limit, within in ((rule.least, operator.ge), (rule.most, operator.le)):
            if limit is not None:
                kept = kept & F.coalesce(within(ratios[rule.measure], F.lit(limit)), F.lit(True))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return measured(docs).select("row", F.struct(
        *(m[c].alias(c) for c in counts), failed.alias("base_failed"), kept.alias("kept"), m["n_stop_words"].alias("n_stop_words")
    ).alias("quality"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Every document's counts and verdict: ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, n_stop_words``. Null texts have no words; repeated rows each give a row."""
    return judged(docs.select("doc_id", "text")).select("row.doc_id", "quality.*")


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` whose text passes every rule, with the columns they had."""
    # A filter that moved below the counts would compute them again within each of its terms; the task's number,
    # which is not a function of the row, holds it in place.
    marked = judged(docs, rules).withColumn("task", F.spark_partition_id())
    return marked.filter(F.col("quality.kept") & (F.col("task") >= 0)).select("row.*")
