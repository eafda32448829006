import re
from collections import defaultdict

from tests.llm.corpora import make_documents_df, generate_text, read_rows, words_of
from tests.support.compare import assert_same_rows, collect_rows
from wardflow.llm.jobs import repetition_report
from wardflow.llm.repetition import apply_repetition_rules, measure_repetition


def reference_repetition_report(text):
    words, text = words_of(text), text or ""
    word_chars = len("".join(words))

    def find_dup_ngram_positions(n, n_skipped):
        ngram_starts = defaultdict(list)
        for start in range(len(words) - n + 1):
            ngram_starts[tuple(words[start : start + n])].append(start)
        dup_starts = (
            start
            for starts in ngram_starts.values()
            if len(starts) > 1
            for start in starts[n_skipped:]
        )
        return {start + offset for start in dup_starts for offset in range(n)}

    seen, dup_lines = set(), []
    for line in filter(words_of, text.split("\n")):
        dup_lines += [line] * (line in seen)
        seen.add(line)
    dup_word_lists = [words_of(" ".join(dup_lines))]
    dup_word_lists += [
        [words[i] for i in find_dup_ngram_positions(n, 1)] for n in (3, 5, 7, 10)
    ]
    dup_ratios = [
        len("".join(dup_words)) / max(word_chars, 1) for dup_words in dup_word_lists
    ]
    n_repeats = len(find_dup_ngram_positions(3, 0))
    base_failed = len(words) < 50 or 100 * n_repeats > 50 * len(words)
    is_kept = not base_failed and all(
        a <= b for a, b in zip(dup_ratios, (0.25, 0.35, 0.30, 0.27, 0.25))
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        word_chars,
        n_symbols,
        len(dup_lines),
        n_repeats,
        base_failed,
        is_kept,
        *dup_ratios,
    )


def test_report_matches_brute_force_reference(spark, corpus):
    expected = [
        (doc_id, *reference_repetition_report(text))
        for doc_id, text in read_rows(corpus)
    ]
    assert_same_rows(collect_rows(repetition_report(spark, corpus)), expected)


def test_repetition_metrics_for_known_text(spark):
    docs = make_documents_df(
        spark, [(1, "é bb #\n \n \né bb #\né bb # \nc c c c")]
    ).select("text")
    metrics = measure_repetition(docs, [2]).drop("text")
    assert_same_rows(collect_rows(metrics), [(13, 16, 3, 1, 13, 4 / 16, 11 / 16)])


def test_rejects_long_repeated_words_that_pass_word_count_rule(spark):
    rows = [
        (1, generate_text(1, 50)),
        (2, generate_text(2, 49)),
        (3, generate_text(3, 60) + f" {'x' * 40}" * 12),
    ]
    result = apply_repetition_rules(make_documents_df(spark, rows)).select(
        "base_failed", "kept"
    )
    assert collect_rows(result) == [(False, True), (True, False), (False, False)]
