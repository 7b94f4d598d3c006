r"""Cleans texts line by line and rejects those that lose too much, in built-in expressions only.

A line fails if it has no end of a sentence or too many marks for its words (punctuation), if it lists
entries between separators (navigation), or if it is a notice that pages repeat (boilerplate).  Failed lines
go.  A document goes if the failed lines held more than half its letters, if it has fewer than ten words,
or if more than a fifth of its words stand in five-word sequences that the text holds twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.texts import read_table

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: The end of a sentence, perhaps closed by quotes or brackets, in the last letters of a line.
SENTENCE_END = r"[.!?…。！？।؟:;][\"'”’»)\]]*$"
#: Marks that prose uses sparingly.
MARKS = r"[#*$%&|<>{}\[\]=~^_\\/!?›»•·→]"
SEPARATORS = r"[|›»•·→]"
#: Notices of rights, consent, scripts and page controls; a longer line is prose that mentions them.
NOTICE_LETTERS = 300
BOILERPLATE = (r"(?i)\b(all rights reserved|terms of (use|service)|privacy policy|cookie policy|we use cookies|accept cookies|"
               r"enable javascript|licensed under|copyright (©|\(c\)|\d{4})|powered by|sign up for|subscribe to|click here|"
               r"read more|share this|log ?in|add to cart)\b")


def measured(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` (all long).

    Words are separated by blanks and the control characters tab to carriage return.  ``n_dup_lines`` counts
    lines with a word that equal an earlier line, ``n_repeat_words`` the words inside five-word windows that
    the text holds at least twice.  A null text has no words.  Existing columns of these names are replaced.
    """
    text = F.coalesce(F.col("_row")[text_column], F.lit(""))
    words = F.array_remove(F.split(text, BLANKS), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    out = _apart(docs, MEASURES).withColumns({"_words": words, "_lines": lines, "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long")})
    windows = F.transform("_words", lambda w, i: F.xxhash64(w, *[F.get("_words", i + k) for k in range(1, WINDOW)]))
    out = out.withColumns({"n_words": F.size("_words").cast("long"), "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
                           "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                           "_windows": F.slice(windows, F.lit(1), F.greatest(F.size("_words") - (WINDOW - 1), F.lit(0)))})
    # Only texts with a repeated window are sorted: equal windows then stand side by side.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    out = out.withColumn("_sorted", F.when(repeats, F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda x, k: x["h"].eqNullSafe(F.get("_sorted", k)["h"])
    places = F.sort_array(F.filter(F.transform("_sorted", lambda x, k: F.when(same(x, k - 1) | same(x, k + 1), x["i"])), lambda i: i.isNotNull()))
    covered = F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda a, i: F.struct(
        (a["n"] + i + WINDOW - F.greatest(a["end"], i)).alias("n"), (i + WINDOW).alias("end")))["n"]
    out = out.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
    return _settled(out, MEASURES)


def _apart(docs: DataFrame, replaced: list[str]) -> DataFrame:
    """Each row in one column, where working columns cannot clash with it, without the columns that are ``replaced``."""
    return docs.select(F.struct(*[c for c in docs.columns if c not in replaced]).alias("_row"))


def _settled(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The rows as they were, with ``columns`` behind a generator, so that no later filter computes them a second time."""
    return rows.select("_row.*", F.inline(F.array(F.struct(*columns))))


def cleaned(docs: DataFrame, text_column: str = "text", marks_per_word: float = 0.5, separators_per_word: float = 0.2) -> DataFrame:
    """Adds ``clean_text``, the lines that pass every rule, and ``lost``, the share of letters in failed lines.

    Lines without a word are left out of both.  A text without words has an empty ``clean_text`` and lost nothing.
    """
    def passes(line):
        words = F.regexp_count(line, F.lit(r"[\x20\x09-\x0D][^\x20\x09-\x0D]")) + 1
        marks = F.regexp_count(line, F.lit(MARKS))
        return (F.right(F.rtrim(line, F.lit(" \t\n\v\f\r")), F.lit(6)).rlike(SENTENCE_END)
                & ((marks == 0) | (marks <= words * marks_per_word) & (F.regexp_count(line, F.lit(SEPARATORS)) <= words * separators_per_word))
                & ((F.char_length(line) > NOTICE_LETTERS) | ~line.rlike(BOILERPLATE)))

    lines = F.filter(F.split(F.coalesce(F.col("_row")[text_column], F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    out = _apart(docs, ["clean_text", "lost"]).withColumn("_lines", lines).withColumn("_kept", F.filter("_lines", passes))
    letters = lambda c: F.char_length(F.array_join(c, ""))
    out = out.withColumns({"clean_text": F.array_join("_kept", "\n"),
                             "lost": F.coalesce(1 - F.try_divide(letters("_kept"), letters("_lines")), F.lit(0.0))})
    return _settled(out, ["clean_text", "lost"])


def judged(docs: DataFrame, text_column: str = "text", most_lost: float = 0.5) -> DataFrame:
    """``docs`` with the measures of :func:`measured`, those of :func:`cleaned`, ``base_failed`` and ``kept``.

    Every row is judged on its own, so nulls, repeated rows and extra columns change nothing for others;
    columns of the same names are replaced.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (cleaned(measured(docs, text_column), text_column).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= most_lost)))


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the line rules for every document."""
    return judged(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost")
