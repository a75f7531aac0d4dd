"""Quality rules for text: a threshold table compiled into one projection.

Every measure and every rule is a Spark expression, so the whole check is one
scan without user functions or shuffles."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates words, and the symbols that prose seldom holds.
WHITE_SPACE = r"[ \t-\r]+"
SYMBOL = "[#*$%&|<>]"

#: Frequent function words of English, French, German and Spanish. Texts in
#: capitals hold none of them, as the comparison minds the case.
STOP_WORDS = (
    "the of and to in is that for it as was with be by on not he his but at are this have from or had an they which "
    "le la les de des du et un une en que qui dans pour par sur pas au est ce "
    "der die das und zu den von mit sich auf ist im dem nicht ein eine als auch es "
    "el los las y del se no por con su para una al lo como"
).split()


MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words")


@dataclass(frozen=True)
class Rule:
    """Keep a text whose ``measure`` lies within the bounds (null: no bound)."""

    measure: str
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("n_words", least=50),
    Rule("repeat_word_ratio", most=0.5),
    Rule("mean_word_length", least=2, most=14),
    Rule("symbol_ratio", most=0.1),
    Rule("stop_word_ratio", least=0.06),
    Rule("duplicate_line_ratio", most=0.3),
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the
    body, or a lambda inside it, reads it."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, WHITE_SPACE), "")


def repeated_window_words(words: Column, size: int = 3) -> Column:
    """Number of words inside runs of ``size`` words that the text holds twice or more."""

    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        return let(
            placed,
            lambda p: F.size(
                F.array_distinct(
                    F.flatten(
                        F.transform(
                            F.filter(
                                p,
                                lambda x, i: (F.get(p, i - 1)["run"] == x["run"]).eqNullSafe(True)
                                | (F.get(p, i + 1)["run"] == x["run"]).eqNullSafe(True),
                            ),
                            lambda x: F.sequence(x["at"], x["at"] + (size - 1)),
                        )
                    )
                )
            ),
        )

    def runs(join: Callable[..., Column]) -> Column:
        return F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - (size - 1), F.lit(0))),
            lambda x, i: join(x, *(F.get(words, i + k) for k in range(1, size))),
        )

    # Most texts repeat no run, which distinct hashes already prove.
    return let(
        runs(F.xxhash64),
        lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            covered(runs(lambda *parts: F.concat_ws(" ", *parts)))
        ),
    )


def measures(text: Column) -> Column:
    """Struct of all counts and ratios of one text (null text: empty text)."""

    def counts(words: Column, body: Column) -> Column:
        lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(body, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
            F.size(lines).cast("long").alias("n_lines"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_window_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))).alias("n_stop_words"),
        )

    body = F.coalesce(text, F.lit(""))
    return let(split_words(body), lambda words: counts(words, body))


def ratios(m: Column) -> dict[str, Column]:
    words = F.greatest(m["n_words"], F.lit(1))
    return {
        "n_words": m["n_words"],
        "mean_word_length": m["word_chars"] / words,
        "symbol_ratio": m["n_symbols"] / words,
        "stop_word_ratio": m["n_stop_words"] / words,
        "duplicate_line_ratio": m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)),
        "repeat_word_ratio": m["n_repeat_words"] / words,
    }


def broken_rules(m: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Names of the measures that lie outside their bounds, in table order."""
    values = ratios(m)
    tests = []
    for rule in rules:
        value = values[rule.measure]
        if rule.least is not None:
            tests.append(F.when(value < rule.least, F.lit(f"{rule.measure} below {rule.least:g}")))
        if rule.most is not None:
            tests.append(F.when(value > rule.most, F.lit(f"{rule.measure} above {rule.most:g}")))
    return F.array_compact(F.array(*tests))


def assess(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All columns of ``docs`` plus ``quality``: the measures, ``broken`` (the
    rules that the text breaks) and ``kept``.

    A null or empty text has no words and so breaks the length rule. Repeated
    rows are judged alike. A column of ``docs`` named quality is replaced."""

    def verdict(m: Column) -> Column:
        return let(
            broken_rules(m, rules),
            lambda b: F.struct(*(m[x].alias(x) for x in MEASURES), b.alias("broken"), (F.size(b) == 0).alias("kept")),
        )

    return docs.withColumn("quality", let(measures(docs[text]), verdict))
