"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too much text.

Implemented entirely in Spark SQL. The first pass computes each line's document frequency (see ``boilerplate``), and
the second evaluates each row independently.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenstep.llm import WHITESPACE_CHARS
from evenstep.llm.boilerplate import line_hash, shared_lines, text_hash
from evenstep.operators.lookups import Lookup

_SYMBOLS = "#*$%&|<>"
_EMPHASIS_CHARS = "!?"
_MENU_SEPARATORS = "|»›·•>"
_SPECIAL_CHARS_PATTERN = f"[{_SYMBOLS}{_EMPHASIS_CHARS}{_MENU_SEPARATORS}]+"
_SENTENCE_END_PATTERN = "[.!?…。！？؟।][\"'”’»)\\]]*+"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and phrase lists for the quality rules.

    Attributes:
        min_words: a document with fewer words is rejected.
        max_repeat_percent: a document is rejected if a higher percentage of its words are in repeated trigrams.
        paragraph_words: a line with at least this many words may lack terminal punctuation if a sentence ends in it.
        max_marks_per_word: maximum symbols and runs such as ``!!`` per word in a line. Two per line are always allowed.
        max_menu_item_words: a line with three or more delimited items is a menu if they average at most this many words.
        navigation_labels: a line consisting only of one of these labels is navigation.
        boilerplate_phrases: a line of at most ``notice_words`` words that contains one of these is boilerplate.
        boilerplate_documents: a line shared by this many unrelated documents is boilerplate. Exact duplicates of a text
            count once, and its near-duplicates do not make its lines boilerplate.
        max_loss_percent: a document is rejected if a higher percentage of its word characters are in failed lines.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    paragraph_words: int = 20
    max_marks_per_word: float = 0.25
    max_menu_item_words: int = 4
    navigation_labels: tuple[str, ...] = (
        "back to top",
        "click here",
        "log in",
        "next page",
        "previous page",
        "read more",
        "share this",
        "sign in",
        "sign up",
        "skip to content",
    )
    boilerplate_phrases: tuple[str, ...] = (
        "accept cookies",
        "all rights reserved",
        "cookie policy",
        "enable javascript",
        "lorem ipsum",
        "privacy policy",
        "subscribe to our newsletter",
        "terms of service",
        "terms of use",
        "use cookies",
        "uses cookies",
    )
    notice_words: int = 30
    boilerplate_documents: int = 20
    max_loss_percent: int = 50


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns, ensuring each is evaluated exactly once per row.

    With a plain alias, the optimizer may inline an expression into a filter or a lambda body, where it would run once
    per word. A generator acts as an optimization barrier that prevents this.
    """
    other_columns = (name for name in df.columns if name not in columns)
    return df.withColumns(columns).select(
        *other_columns, F.inline(F.array(F.struct(*columns)))
    )


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def _alternation_pattern(phrases: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases)) or '(?!)'})"


def _sum_field(lines: Column, field: str) -> Column:
    return F.aggregate(
        lines[field], F.lit(0).cast("long"), lambda total, value: total + value
    )


def _words(line: Column) -> Column:
    for character in "\t\x0b\x0c\r":
        line = F.replace(line, F.lit(character), F.lit(" "))
    return F.array_remove(F.split(line, " "), "")


def _measure_line(line: Column, words: Column) -> Column:
    return F.struct(
        line.alias("text"),
        F.size(words).alias("n_words"),
        F.length(F.array_join(words, "")).alias("word_chars"),
        # Extract all special characters in one pass, so later checks scan a string that is almost always empty.
        F.array_join(
            F.regexp_extract_all(line, F.lit(_SPECIAL_CHARS_PATTERN), 0), " "
        ).alias("marks"),
    )


def _first_failed_rule(
    line: Column, shared_hashes: Column, rules: QualityRules
) -> Column:
    """Return the first rule that a ``_measure_line`` struct fails, or null. Blank lines always pass."""
    text = line["text"]
    n_words = line["n_words"]
    special_chars = line["marks"]
    n_separators = _count_matches(special_chars, f"[{_MENU_SEPARATORS}]")
    is_short = n_words <= rules.notice_words
    is_menu = (n_separators >= 2) & (
        n_words - n_separators <= rules.max_menu_item_words * (n_separators + 1)
    )
    is_nav_label = is_short & text.rlike(
        rf"(?i)\A\W*+{_alternation_pattern(rules.navigation_labels)}\W*+\z"
    )
    is_notice = is_short & text.rlike(
        rf"(?i){_alternation_pattern(rules.boilerplate_phrases)}\b"
    )
    has_sentence = F.when(
        n_words >= rules.paragraph_words,
        text.rlike(rf"{_SENTENCE_END_PATTERN}(?![^{WHITESPACE_CHARS}])"),
    ).otherwise(text.rlike(rf"{_SENTENCE_END_PATTERN}[{WHITESPACE_CHARS}]*+\z"))
    n_marks = _count_matches(special_chars, f"[{_SYMBOLS}]|[{_EMPHASIS_CHARS}]{{2,}}")
    is_noisy = n_marks > F.greatest(F.lit(2), n_words * rules.max_marks_per_word)
    return (
        F.when(n_words == 0, F.lit(None))
        .when(is_menu | is_nav_label, "navigation")
        .when(
            F.array_contains(shared_hashes, line_hash(text)) | is_notice, "boilerplate"
        )
        .when(~has_sentence | is_noisy, "punctuation")
    )


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the number of words in repeated trigrams. Sorting makes duplicate trigrams adjacent.

    Trigrams are first sorted as integers, with the hash in the high bits and the position in the low bits. Only the
    few with matching hashes are then sorted and compared as text.
    """
    hash_lambda = (
        "(word, i) -> shiftleft(xxhash64(word, words[i + 1], words[i + 2]), 32) | i"
    )
    first_words = "slice(words, 1, greatest(size(words) - 2, 0))"
    df = _with_columns_evaluated_once(
        df, hashes=F.expr(f"sort_array(transform({first_words}, {hash_lambda}))")
    )
    matches_neighbor = "shiftright(hash ^ get(hashes, i {} 1), 32) = 0".format
    starts = f"transform(filter(hashes, (hash, i) -> {matches_neighbor('-')} OR {matches_neighbor('+')}), hash -> int(hash & 2147483647))"
    trigram_lambda = (
        "i -> struct(concat_ws(' ', words[i], words[i + 1], words[i + 2]) AS text, i)"
    )
    df = _with_columns_evaluated_once(
        df, windows=F.expr(f"sort_array(transform({starts}, {trigram_lambda}))")
    )
    repeat_starts = "filter(windows, (own, n) -> own.text IN (get(windows, n - 1).text, get(windows, n + 1).text)).i"
    repeat_positions = f"array_distinct(flatten(transform({repeat_starts}, start -> array(start, start + 1, start + 2))))"
    return _with_columns_evaluated_once(
        df, n_repeat_words=F.expr(f"bigint(size({repeat_positions}))")
    )


def _evaluate_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each input record as a ``row`` struct, with its quality metrics and pass/fail flags."""
    text = F.expr("coalesce(string(row.text), '')")
    lines = F.col("lines")
    shared_hashes = F.col("shared")
    df = docs.select(F.struct("*").alias("row"))
    boilerplate = Lookup.of(
        shared_lines(df.select(text.alias("text")), rules.boilerplate_documents)
    )
    df = boilerplate.join_to(
        df.withColumn("document", text_hash(text)), ["document"], "left"
    )
    df = _with_columns_evaluated_once(
        _with_columns_evaluated_once(df, lines=F.split(text, "\n")),
        words=F.transform(lines, _words),
    )
    df = _with_columns_evaluated_once(
        df, lines=F.zip_with(lines, "words", _measure_line), words=F.flatten("words")
    )
    labeled_lines = F.transform(
        lines,
        lambda line: line.withField(
            "rule", _first_failed_rule(line, shared_hashes, rules)
        ),
    )
    df = _with_columns_evaluated_once(
        _with_repeat_words(_with_columns_evaluated_once(df, lines=labeled_lines)),
        filled=F.filter(lines, lambda line: line["n_words"] > 0)["text"],
        failed=F.filter(lines, lambda line: line["rule"].isNotNull()),
    )
    df = _with_columns_evaluated_once(
        df,
        n_words=_sum_field(lines, "n_words"),
        word_chars=_sum_field(lines, "word_chars"),
        n_symbols=_count_matches(F.array_join(lines["marks"], ""), f"[{_SYMBOLS}]"),
        n_dup_lines=(F.size("filled") - F.size(F.array_distinct("filled"))).cast(
            "long"
        ),
        lost_chars=_sum_field(F.col("failed"), "word_chars"),
    )
    base_failed = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    return df.selectExpr(
        "row",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"{base_failed} AS base_failed",
        f"NOT ({base_failed}) AND 100 * lost_chars <= {rules.max_loss_percent} * word_chars AS kept",
        "lost_chars",
        *(
            f"bigint(size(filter(failed.rule, rule -> rule = '{rule}'))) AS n_{rule}_lines"
            for rule in ("punctuation", "navigation", "boilerplate")
        ),
        r"array_join(filter(lines, line -> line.rule IS NULL).text, '\n') AS clean_text",
    )


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return quality metrics for every row of ``docs`` (``doc_id``, ``text``), including duplicates and null ids.

    Columns:
        n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words: metrics of the original text.
        base_failed: the text is too short or too repetitive. A null or empty text has no words and fails.
        kept: the text passed the base checks and its failed lines are within ``max_loss_percent`` (inclusive).
        lost_chars, n_punctuation_lines, n_navigation_lines, n_boilerplate_lines: counts of removed characters and lines.
        clean_text: the text with failed lines removed, or unchanged if no lines failed.
    """
    return _evaluate_rules(docs, rules).select("row.doc_id", "*").drop("row")


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return all columns of the rows ``evaluate_documents`` keeps, with ``text`` cleaned and ``n_chars`` updated."""
    row = F.col("row").withField("text", F.col("clean_text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length("clean_text").cast(docs.schema["n_chars"].dataType)
        )
    return (
        _evaluate_rules(docs, rules)
        .filter("kept")
        .select(row.alias("row"))
        .select("row.*")
    )
