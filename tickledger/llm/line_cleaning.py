"""Cleans documents line by line and rejects those that lose too much text.

Each line is judged by itself: navigation bars, shouting, symbol noise,
boilerplate notices, and words without any punctuation or sentence are removed.
A document that loses more than half of its text this way is rejected, and so
is one that fails two rules on the whole text: too few words, or too many words
in phrases that the text repeats.

Everything runs as built-in column expressions within a row, so documents are
never split into rows or shuffled. Only a text that does repeat a phrase pays
for locating it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import open_table, text_or_empty

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
PHRASE_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MAX_LOST_PERCENT = 50

#: Notices that belong to a site, not to a text: a short line with RIGHTS goes, and one that NOTICES make up most of.
RIGHTS = r"(?i)\ball rights reserved\b"
NOTICES = (
    r"(?i)\b(cookie (policy|settings)|privacy policy|terms of (use|service)|accept (all )?cookies"
    r"|sign (in|up)|log in|subscribe (now|to)|share this|follow us|read more|click here|enable javascript|powered by"
    r"|skip to content|back to top)\b"
)
BOILERPLATE_WORDS = 25


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, also where ``body`` uses it inside a lambda."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _with_computed(rows: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Adds columns that are computed once per row, whatever later uses or filters them.

    A generator of one row does this: the optimiser copies plain expressions
    into their uses, here into lambdas that run for every word.
    """
    others = [c for c in rows.columns if c not in columns]
    return rows.select(*others, F.inline(F.array(F.struct(*[v.alias(k) for k, v in columns.items()]))))


def _without(text: Column, characters: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(_without(text, characters))


def words_of(text: Column) -> Column:
    """The text's runs of characters other than ASCII white space."""
    for c in WHITE_SPACE[1:]:
        text = F.replace(text, F.lit(c), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _words_in_repeated_phrases(words: Column) -> Column:
    """How many words lie in a phrase of PHRASE_WORDS words that the text holds twice or more."""
    at = F.sequence(F.lit(0), F.size(words) - PHRASE_WORDS)
    phrases = F.transform(at, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(PHRASE_WORDS)]))

    def covered(phrases: Column) -> Column:
        placed = F.array_sort(F.transform(phrases, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = _let(placed, lambda p: F.filter(p, lambda x, k: (
            F.coalesce(x["h"] == F.get(p, k - 1)["h"], F.lit(False)) | F.coalesce(x["h"] == F.get(p, k + 1)["h"], F.lit(False))
        )))
        starts = F.array_sort(F.transform(repeated, lambda x: x["i"]))
        # Each phrase adds the words up to the next one's start, or all of its own.
        added = _let(starts, lambda s: F.transform(s, lambda i, k: F.least(F.lit(PHRASE_WORDS), F.coalesce(F.get(s, k + 1) - i, F.lit(PHRASE_WORDS)))))
        return F.aggregate(added, F.lit(0), lambda total, n: total + n)

    counted = _let(phrases, lambda p: F.when(F.size(F.array_distinct(p)) < F.size(p), covered(p)).otherwise(0))
    return F.when(F.size(words) > PHRASE_WORDS, counted).otherwise(0).cast("long")


def _mostly_notices(line: Column) -> Column:
    """Whether a line's notices are at least as long as what else it says."""
    return line.rlike(NOTICES) & (F.length(F.regexp_replace(line, NOTICES, "")) * 2 <= F.length(line))


def _is_bad_line(line: Column) -> Column:
    """A line that is navigation, noise or boilerplate; a line without words is kept."""
    gaps = _count(F.trim(line), " \t") + 1
    return (
        ((_count(line, "|»›•·") - line.rlike(r"^\s*[»›•·]").cast("int")) * 4 > gaps)  # menu entries between separators, after any bullet
        | (_count(line, SYMBOLS) * 2 > gaps)  # symbols in every other word
        | ((_count(line, "!") > 2) & (_count(line, "!") * 2 > gaps))
        | ((gaps >= 4) & (F.upper(line) == line) & (F.lower(line) != line))  # all in capitals
        | ((gaps <= BOILERPLATE_WORDS) & (line.rlike(RIGHTS) | _mostly_notices(line)))
        | ((gaps >= 40) & ~line.rlike(r"[\p{P}]"))  # a long run of words without a sentence
    )


def clean_lines(docs: DataFrame) -> DataFrame:
    """Every row's ``doc_id``, its text without bad lines, its measures and ``kept``.

    A null or empty text has no words, so it is rejected. Repeated rows are
    judged alike. Other columns pass through unless they have the name of a
    column made here.
    """
    text = text_or_empty()
    made = _with_computed(docs, {"words": words_of(text), "lines": F.split(text, "\n")})
    worded = F.filter("lines", lambda x: F.length(_without(x, WHITE_SPACE)) > 0)
    made = _with_computed(made, {
        "n_words": F.size("words").cast("long"),
        "word_chars": F.length(_without(text, WHITE_SPACE)).cast("long"),
        "n_symbols": _count(text, SYMBOLS).cast("long"),
        "n_dup_lines": _let(worded, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": _words_in_repeated_phrases(F.col("words")),
        "clean_text": F.array_join(F.filter("lines", lambda x: ~_is_bad_line(x)), "\n"),
    }).drop("words", "lines")
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT)
    lost = F.col("word_chars") - F.length(_without(F.col("clean_text"), WHITE_SPACE))
    return made.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (lost * 100 <= F.col("word_chars") * MAX_LOST_PERCENT)
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = open_table(spark, folder, "documents").select("doc_id", "text")
    return clean_lines(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
