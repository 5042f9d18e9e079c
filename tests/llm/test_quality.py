import math
import re
import zlib
from collections import Counter, defaultdict

import pytest

from evenstep.llm import quality, queries
from tests.helpers import assert_result, get_final_plan, collect_rows, sample_dir
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_words,
    make_prose,
    query_sample_tables,
    split_words,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
WHITESPACE_CHARS = " \t\v\f\r"


def expected_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeat > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat,
        failed,
    )


def lot(line):
    return (
        -math.log((zlib.crc32(line[:24].encode()) + 1) / 2**32)
        / len(line.encode()) ** 2
    )


def shared_lines(texts, min_documents):
    context_counts = defaultdict(Counter)
    for text in set(texts):
        lines = {line.strip(WHITESPACE_CHARS) for line in (text or "").split("\n")} - {
            ""
        }
        sampled_lines = sorted(lines, key=lot)[:2]
        for line in lines:
            context_counts[line][
                next((other[:24] for other in sampled_lines if other != line), None)
            ] += 1
    return {
        line
        for line, counts in context_counts.items()
        if counts.total() >= max(min_documents, 2 * max(counts.values()))
    }


def fails_line_rules(line, boilerplate_lines, rules):
    n_words = len(split_words(line))
    n_separators = len(re.findall("[|»›·•>]", line))
    is_menu = n_separators >= 2 and n_words - n_separators <= 4 * (n_separators + 1)
    is_label = (
        re.sub(r"\A\W+|\W+\Z", "", line.lower(), flags=re.ASCII)
        in rules.navigation_labels
    )
    is_notice = any(
        re.search(rf"{phrase}\b", line.lower()) for phrase in rules.boilerplate_phrases
    )
    ends_sentence = [
        word.rstrip("\"'”’»)]").endswith(tuple(".!?…。！？؟।"))
        for word in split_words(line)
    ]
    is_prose = any(ends_sentence if n_words >= 20 else ends_sentence[-1:])
    is_noisy = len(re.findall("[#*$%&|<>]|[!?]{2,}", line)) > max(2, n_words / 4)
    is_boilerplate = (
        line.strip(WHITESPACE_CHARS) in boilerplate_lines
        or n_words <= 30
        and (is_label or is_notice)
    )
    return n_words > 0 and (is_menu or is_boilerplate or is_noisy or not is_prose)


def verdicts(rows, rules=quality.QualityRules()):
    boilerplate_lines = shared_lines(
        (text for _, text in rows), rules.boilerplate_documents
    )
    for doc_id, text in rows:
        clean_text = "\n".join(
            line
            for line in (text or "").split("\n")
            if not fails_line_rules(line, boilerplate_lines, rules)
        )
        _, _, word_chars, *_, base_failed = expected_metrics(doc_id, text)
        yield doc_id, not base_failed and 2 * sum(
            map(len, split_words(clean_text))
        ) >= word_chars, clean_text


@pytest.mark.usefixtures("as_if_huge")
def test_removes_lines_shared_by_unrelated_documents_but_keeps_lines_shared_by_duplicates(
    spark,
):
    # The notices are synthetic test data.
    notices = [
        "Alle Rechte bei der Redaktion.",
        "Suivez-nous partout.",
        "Síguenos cada día.",
        make_prose("licence", 40),
    ]
    rare_line = "Only nineteen documents say this."
    duplicated_text = f"{make_prose('popular', 400)}\nA short last line."
    texts = [
        f"{notices[i % 4]}\n{make_prose(i, 50 + i % 9)}\n {notices[0]}\r"
        for i in range(80)
    ]
    texts += [f"{make_prose(-i, 60)}\n{rare_line}" for i in range(1, 20)] * 2
    texts += [
        *[duplicated_text] * 50,
        *(replace_words(duplicated_text, i, 4) for i in range(50)),
        *EDGE_CASE_TEXTS,
        "\n".join(notices),
    ]
    rows = [*enumerate(texts), (None, texts[1]), (1, texts[1])]
    result_df = quality.evaluate_documents(documents(spark, rows)).select(
        "doc_id", "kept", "clean_text"
    )
    result_df = spark.createDataFrame(result_df.toArrow())
    assert_result(result_df, verdicts(rows))
    clean_texts = collect_by_id(result_df, "clean_text")
    assert all(clean_texts[i] == make_prose(i, 50 + i % 9) for i in range(80))
    assert all(clean_texts[i] == texts[i] for i in range(80, 168))
    assert sum("A short last line." in clean_texts[i] for i in range(168, 218)) > 40


def test_computes_metrics_for_edge_case_repetitive_and_very_long_texts(spark):
    half_repeated = " ".join(["a"] * 30 + [f"b{i}" for i in range(30)])
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b\na b\n \n \na b \na b",
        half_repeated,
        f"a {half_repeated}",
    ]
    rows = [
        *enumerate([*texts, make_prose("long", 300_000, 100)]),
        (None, "no id"),
        (3, "one"),
        (3, "other"),
    ]
    assert_result(
        quality.evaluate_documents(documents(spark, rows)).select(BASE_COLUMNS),
        [expected_metrics(*row) for row in rows],
    )


def test_each_rule_removes_matching_lines(spark):
    body = make_prose("body", 120)
    low_quality_lines = [
        "Home | News | About us | Contact.",
        "« Read more!",
        "This site uses cookies to serve you.",
        "A heading without a stop",
        "BUY!! NOW!! CHEAP!! SHOES!!",
        "win$$$ big### today.",
    ]
    unterminated_text = make_prose("unfinished", 30).removesuffix(".")
    clean_text = f"{body}\n\n{unterminated_text}\nShe said: “Yes.”"
    rows = [
        (1, clean_text),
        (2, "\n".join([*low_quality_lines[:3], clean_text, *low_quality_lines[3:]])),
        (3, "\n".join([*low_quality_lines * 30, body])),
    ]
    count_columns = ["n_navigation_lines", "n_boilerplate_lines", "n_punctuation_lines"]
    assert collect_by_id(
        quality.evaluate_documents(documents(spark, rows)),
        "kept",
        *count_columns,
        "clean_text",
    ) == {
        1: (True, 0, 0, 0, clean_text),
        2: (True, 2, 1, 3, clean_text),
        3: (False, 60, 30, 90, body),
    }


def test_keeps_document_exactly_at_removal_threshold(spark):
    body = make_prose("tie", 80)
    n_chars = sum(map(len, split_words(body)))
    docs_df = documents(
        spark,
        [
            (extra, f"{body}\n{'x' * (n_chars + extra)}", "en", None, 0)
            for extra in (0, 1)
        ],
    )
    cleaned_df = quality.clean_documents(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert collect_rows(cleaned_df.select("doc_id", "text", "n_chars", "words")) == [
        (0, body, len(body), "extra")
    ]


def test_handles_empty_input(spark):
    assert quality.evaluate_documents(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_brute_force(spark):
    rows = query_sample_tables("SELECT doc_id, text FROM documents")
    docs_df = queries.read_documents(spark, sample_dir())
    assert len(shared_lines((text for _, text in rows), 20)) > 3
    assert_result(
        quality.evaluate_documents(docs_df).select("doc_id", "kept", "clean_text"),
        verdicts(rows),
    )


def test_sample_corpus_matches_quality_labels_without_python_udfs_or_text_shuffle(
    spark,
):
    result_df = queries.quality_verdicts(spark, sample_dir())
    assert not re.search(
        "(?<!Broadcast)Exchange|Python|Arrow", get_final_plan(result_df)
    )
    assert_result(
        result_df.select(BASE_COLUMNS),
        [
            expected_metrics(*row)
            for row in query_sample_tables("SELECT doc_id, text FROM documents")
        ],
    )
    outcomes = collect_by_id(result_df, "base_failed", "kept")
    labels = query_sample_tables("SELECT doc_id, quality FROM labels")
    labelled_outcomes = [
        (is_good, outcomes[doc_id][1])
        for doc_id, is_good in labels
        if not outcomes[doc_id][0]
    ]
    assert all(is_kept for is_good, is_kept in labelled_outcomes if is_good)
    assert not any(is_kept for is_good, is_kept in labelled_outcomes if not is_good)
