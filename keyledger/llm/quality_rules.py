"""Quality rules: a table of thresholds compiled into one Spark projection.

The measures of a text (lengths, symbols, stop words, repeated lines and
words) are column expressions over built-in functions, so the filter runs
inside the scan's stage: no shuffle, no Python, and no state between rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.llm.inputs import read_table

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"

# Frequent function words of English, German, French and Spanish, lower case.
STOP_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "als auf das dem den der des die ein eine für ich im ist mit nicht sich sie und von zu "
    "au aux avec dans de des du en est et la le les ou par pas pour que qui sur un une "
    "al con del el en es las lo los no para por que se su un una y"
).split()


class Rule(NamedTuple):
    """Keep a text only if ``low <= measure <= high``; either bound may be None."""

    measure: str
    low: float | None
    high: float | None


# Measures are those of `measures` and ratios derived in `ratios`.
DEFAULT_RULES = (
    Rule("chars_per_word", 2.0, 15.0),
    Rule("symbols_per_word", None, 0.2),
    Rule("stop_word_ratio", 0.04, None),
    Rule("dup_line_ratio", None, 0.5),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where the body uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """Words covered by 3-word windows that occur at least twice in the text.

    Each window becomes one long: some bits of its hash, then its position.
    Sorting the longs puts equal windows side by side; their words are then
    compared, so a collision of the hashes changes nothing.
    """
    zero = F.lit(0).cast("long")

    def windows(w: Column) -> Column:
        # 24 bits hold the positions of all but enormous texts; those get 31.
        bits = F.when(F.size(w) < (1 << 24), 24).otherwise(31)

        def keyed(b: Column) -> Column:
            def key(i: Column) -> Column:
                h = F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
                return F.call_function("shiftleft", h, b).bitwiseOR(i.cast("long"))

            keys = F.sort_array(F.transform(F.sequence(F.lit(0), F.size(w) - 3), key))
            return _let(keys, lambda s: positions(s, b))

        def positions(s: Column, b: Column) -> Column:
            high = lambda x: F.call_function("shiftright", x, b)
            at = lambda x: (x - F.call_function("shiftleft", high(x), b)).cast("int")

            def same(x: Column, j: Column) -> Column:
                y = F.get(s, j)
                words_equal = F.get(w, at(x)) == F.get(w, at(y))
                for k in (1, 2):
                    words_equal = words_equal & (F.get(w, at(x) + k) == F.get(w, at(y) + k))
                return F.coalesce((high(x) == high(y)) & words_equal, F.lit(False))

            near = lambda x, j: same(x, j - 1) | same(x, j + 1) | same(x, j - 2) | same(x, j + 2)
            found = F.sort_array(F.transform(F.filter(s, near), at))
            return _let(found, covered)

        def covered(p: Column) -> Column:
            step = lambda x, j: F.least(F.lit(3), F.coalesce(F.get(p, j + 1) - x, F.lit(3))).cast("long")
            return F.aggregate(F.transform(p, step), zero, lambda a, x: a + x)

        return _let(bits, keyed)

    return F.when(F.size(words) < 4, zero).otherwise(windows(words))


def measures(text: str | Column) -> Column:
    """Struct of the counts of a text; a null text has no words, lines or symbols.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier
    one), ``n_repeat_words`` (words in 3-word windows found twice or more) and
    ``n_stop_words``.
    """
    t = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))

    def counts(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.size(F.filter(w, lambda x: x.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
            _repeat_words(w).alias("n_repeat_words"),
        )

    lines = F.filter(F.split(t, "\n", -1), lambda x: x.rlike(WORD))
    line_counts = _let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ))
    return F.struct(
        _let(F.regexp_extract_all(t, F.lit(WORD), F.lit(0)), counts).alias("words"),
        line_counts.alias("lines"),
        F.regexp_count(t, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
    )


def ratios(m: Callable[[str], Column]) -> dict[str, Column]:
    """The ratios that rules may bound; 0 where a text has no words or lines."""
    per = lambda a, b: F.when(m(b) > 0, m(a) / m(b)).otherwise(F.lit(0.0))
    return {
        "chars_per_word": per("word_chars", "n_words"),
        "symbols_per_word": per("n_symbols", "n_words"),
        "stop_word_ratio": per("n_stop_words", "n_words"),
        "repeat_word_ratio": per("n_repeat_words", "n_words"),
        "dup_line_ratio": per("n_dup_lines", "n_lines"),
    }


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stop_words", "n_lines")


def apply_rules(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, id_col: str = "doc_id",
                text_col: str = "text", min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """One row per input row: its id, counts, ratios, ``base_failed``, ``failed_rules`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` per cent of them in repeated 3-word windows. Such a
    text is not kept; any other is kept if it breaks no rule. Repeated rows
    give repeated results; other columns of ``docs`` are ignored.
    """
    m = docs.select(F.col(id_col), measures(text_col).alias("m"))
    m = m.select(id_col, "m.words.*", "m.lines.*", "m.n_symbols")
    values = ratios(F.col)
    known = values | {c: F.col(c) for c in COUNTS}
    broken = []
    for r in rules:
        bad = F.lit(False)
        if r.low is not None:
            bad = bad | (known[r.measure] < r.low)
        if r.high is not None:
            bad = bad | (known[r.measure] > r.high)
        broken.append(F.when(bad, F.lit(r.measure)))
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    failed = F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")
    return m.select(
        id_col, *COUNTS, *[v.alias(k) for k, v in values.items()],
        base_failed.alias("base_failed"), failed.alias("failed_rules"),
    ).withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def documents_by_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its counts and whether the default rules keep it."""
    return apply_rules(read_table(spark, tables_dir, "documents"))
