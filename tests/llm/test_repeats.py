import hashlib
import random
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    make_documents_df,
    generate_text,
    read_rows,
    words_of,
    write_corpus,
)
from tests.support.compare import assert_same_rows, collect_rows
from wardflow.llm.batches import CHUNK_BYTES
from wardflow.llm.jobs import repeated_passage_report
from wardflow.llm.repeats import WORD_CODE_BYTES, remove_repeats, strip_repeats
from wardflow.llm.scratch import staged
from wardflow.llm.suffix_sort import SuffixSorter


def reference_remove_repeats(rows, size):
    """Yield (doc_id, text bytes, removed spans, kept bytes) by counting every byte window."""
    texts = [(text or "").encode() for _, text in rows]
    windows = [[hash(t[i : i + size]) for i in range(len(t) - size + 1)] for t in texts]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows):
        is_removed = np.zeros(len(text), bool)
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                is_removed[start : start + size] = True
        spans = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).reshape(-1, 2)
        yield doc_id, text, spans.tolist(), np.frombuffer(text, np.uint8)[
            ~is_removed
        ].tobytes()


def reference_word_spans(rows, n_words):
    """Yield each row's word spans covered by duplicate n-grams, using brute-force counting."""
    words = [tuple(words_of(text)) for _, text in rows]
    ngrams = [
        [hash(doc_words[i : i + n_words]) for i in range(len(doc_words) - n_words + 1)]
        for doc_words in words
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    for doc_words, doc_ngrams in zip(words, ngrams):
        is_repeated = np.zeros(len(doc_words), bool)
        for start, ngram in enumerate(doc_ngrams):
            if counts[ngram] > 1:
                is_repeated[start : start + n_words] = True
        yield np.flatnonzero(np.diff(is_repeated, prepend=0, append=0)).reshape(
            -1, 2
        ).tolist()


def reference_strip_repeats(rows, size, n_words):
    """Yield the (doc_id, text) rows left after removing duplicate byte windows and word n-grams."""
    matches = [
        list(re.finditer(rb"[^ \t-\r]+", (text or "").encode())) for _, text in rows
    ]
    words = [tuple(match[0] for match in doc_matches) for doc_matches in matches]
    ngrams = [
        [hash(doc_words[i : i + n_words]) for i in range(len(doc_words) - n_words + 1)]
        for doc_words in words
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    for (doc_id, text, spans, _), doc_matches, doc_ngrams in zip(
        reference_remove_repeats(rows, size), matches, ngrams
    ):
        dup_starts = {i for i, ngram in enumerate(doc_ngrams) if counts[ngram] > 1}
        spans += [
            (doc_matches[i].start(), doc_matches[i + n_words - 1].end())
            for i in dup_starts
        ]
        spans += [
            (doc_matches[i - 1].end(), doc_matches[i].start())
            for i in dup_starts
            if i - n_words in dup_starts
        ]
        is_kept = np.ones(len(text), bool)
        for start, end in spans:
            is_kept[start:end] = False
        if is_kept.any() or not spans:
            yield doc_id, np.frombuffer(text, np.uint8)[is_kept].tobytes().decode(
                errors="ignore"
            )


def assert_removal_matches_reference(spark, rows, size, **options):
    result = remove_repeats(make_documents_df(spark, rows), size, **options)
    expected = [
        (doc_id, spans, kept_bytes)
        for doc_id, _, spans, kept_bytes in reference_remove_repeats(rows, size)
    ]
    assert_same_rows(
        collect_rows(result.select("doc_id", "removed_spans", "kept_bytes")), expected
    )


BYTE_FRAGMENTS = st.sampled_from(
    [b"\0", b"\xff", b"a" * 37, b"ab" * 40, b"\0" * 50, bytes(range(90))]
)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(BYTE_FRAGMENTS, min_size=1, max_size=25),
    st.sampled_from([1, 30, 31, 61, 62, 100, 400]),
)
def test_suffix_order_and_ties_match_naive_sort(parts, depth):
    text = b"".join(parts).ljust(depth, b"\0")
    starts = np.arange(len(text) - depth + 1)
    buckets = SuffixSorter(np.frombuffer(text, np.uint8), depth).sorted_buckets(
        starts, 100
    )
    entries = [
        (text[start : start + depth], (bucket_id, tie_group))
        for bucket_id, bucket in enumerate(buckets)
        for start, tie_group in zip(*bucket)
    ]
    windows, tie_groups = zip(*entries)
    assert list(windows) == sorted(text[start : start + depth] for start in starts)
    assert len(set(windows)) == len(set(tie_groups)) == len(set(entries))


def test_report_matches_brute_force_reference(spark, corpus):
    rows = read_rows(corpus)
    n_repeated = [
        sum(end - start for start, end in word_spans)
        for word_spans in reference_word_spans(rows, 50)
    ]
    expected = [
        (
            doc_id,
            len(text),
            len(text) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
            n,
        )
        for (doc_id, text, spans, kept_bytes), n in zip(
            reference_remove_repeats(rows, 400), n_repeated
        )
    ]
    assert_same_rows(collect_rows(repeated_passage_report(spark, corpus)), expected)


def test_report_counts_duplicate_ngrams_below_byte_threshold(spark, tmp_path):
    a, b = ([f"{letter}{i}" for i in range(55)] for letter in "ab")
    rows = [
        (1, " ".join(["one", *a, "end"])),
        (2, "\n".join(["two", *a])),
        (3, " ".join([*a[:50], "and", *a[5:]])),
        *((4, " ".join([marker, *b[:49], marker])) for marker in "#%"),
        (5, generate_text("alone", 200)),
    ]
    report = repeated_passage_report(spark, write_corpus(tmp_path, rows))
    assert_same_rows(
        collect_rows(report.select("doc_id", "n_removed", "n_repeated_words")),
        [(1, 0, 55), (2, 0, 55), (3, 0, 100), (4, 0, 0), (4, 0, 0), (5, 0, 0)],
    )


def test_splitting_skewed_word_buckets_preserves_word_spans(spark):
    rng = random.Random(0)
    shared_words = words_of(generate_text("common", 70))
    rows = [
        (
            i,
            " ".join(
                [
                    generate_text(i, 15),
                    *shared_words[rng.randrange(5) : rng.randrange(60, 70)],
                    str(i),
                ]
            ),
        )
        for i in range(60)
    ]
    rows += [(100 + i, " ".join(rng.choices("ab", [30, 1], k=200))) for i in range(10)]
    result = remove_repeats(
        make_documents_df(spark, rows), 5000, block_bytes=3000, mark_words=62
    )
    expected = [
        (doc_id, spans)
        for (doc_id, _), spans in zip(rows, reference_word_spans(rows, 62))
    ]
    assert_same_rows(
        collect_rows(result.select("doc_id", "repeated_word_spans")), expected
    )


def test_matches_at_length_threshold_and_across_boundaries(spark):
    a, b, c, long_text = (
        generate_text(seed, n).replace("é", "e")
        for seed, n in enumerate([90] * 3 + [99_000])
    )
    rows = [
        *((1, f"{marker}{a[:400]}{marker}") for marker in "#%"),
        *((2, f"{marker}{b[:399]}{marker}") for marker in "#%"),
        (3, c[:450]),
        (4, b[::-1] + c[:225]),
        (5, c[225:450] + a[::-1]),
        (6, "x" * 400),
        (7, "y" * 401),
        (8, long_text),
        (9, long_text[CHUNK_BYTES - 300 : CHUNK_BYTES + 500]),
    ]
    assert_removal_matches_reference(spark, rows, 400)


def test_splitting_skewed_buckets_preserves_result(spark):
    rng = random.Random(0)
    shared_text = generate_text("common", 40)
    rows = [
        (
            i,
            generate_text(i, 15)
            + shared_text[rng.randrange(5) : rng.randrange(90, 125)]
            + generate_text(-i - 99, 15),
        )
        for i in range(150)
    ]
    rows += [(200 + i, "".join(rng.choices("ab", [30, 1], k=600))) for i in range(20)]
    assert_removal_matches_reference(spark, rows, 100, block_bytes=3000)


def test_fetching_passages_shuffles_texts_once(
    spark, as_on_a_cluster, monkeypatch, capsys
):
    def explain_and_stage(df, name):
        if name == "passages":
            df.explain()
        return staged(df, name)

    monkeypatch.setattr("wardflow.llm.repeats.staged", explain_and_stage)
    remove_repeats(
        make_documents_df(
            spark, [(1, generate_text(1, 100)), (2, generate_text(1, 100))]
        )
    )
    # The other two shuffles group the requested positions and carry no text.
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 3


def test_stripping_preserves_valid_utf8_and_drops_emptied_documents(spark):
    shared_text = generate_text(1, 100)
    # U+00E9 and U+00E8 share their first UTF-8 byte, so the duplicate span includes that byte.
    rows = [
        (1, f"A{shared_text}é one"),
        (2, f"B{shared_text}è two"),
        (3, shared_text),
        (4, None),
        (5, ""),
    ]
    result = strip_repeats(make_documents_df(spark, rows)).select(
        "doc_id", "text", "n_chars"
    )
    assert_same_rows(
        collect_rows(result),
        [(1, "A one", 5), (2, "B two", 5), (4, None, 0), (5, "", 0)],
    )


def test_stripping_by_words_and_bytes_matches_brute_force_reference(spark):
    a, b, c = ([f"{letter}{i}" for i in range(60)] for letter in "abé")
    unspaced_text = generate_text(2, 100).replace(" ", "_")
    long_text = generate_text(3, 99_000)
    chunk_boundary = CHUNK_BYTES // WORD_CODE_BYTES
    rows = [
        *((1, " ".join([marker, *a[:50], marker])) for marker in "#%"),
        *((2, " ".join([marker, *b[:49], marker])) for marker in "#%"),
        (None, " ".join([*c, unspaced_text, "one"])),
        (None, "\n\t".join([*c, f"{unspaced_text}s", "two"])),
        (3, " ".join(c)),
        (4, "x " * 50),
        (5, "y " * 51),
        (6, long_text),
        (
            7,
            "  ".join(
                ["start", *long_text.split()[chunk_boundary - 25 : chunk_boundary + 25]]
            ),
        ),
        *((8, text) for text in (None, "", " ")),
    ]
    result = strip_repeats(make_documents_df(spark, rows), min_words=50).select(
        "doc_id", "text"
    )
    actual = Counter((doc_id, text or "") for doc_id, text in collect_rows(result))
    assert actual == Counter(reference_strip_repeats(rows, 400, 50))
    assert actual[1, "#  #"] == actual[rows[2]] == 1
