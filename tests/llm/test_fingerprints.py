import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import generate_text, read_rows
from tests.support.compare import assert_same_rows, collect_rows
from wardflow.llm.batches import TextBatch
from wardflow.llm.corpus import read_documents
from wardflow.llm.fingerprints import (
    MAX_PIECES,
    add_fingerprints,
    compare_fingerprints,
    compare_texts,
    edit_distance,
    fingerprint_texts,
    fingerprint_similarity,
)


def fingerprint_of(text):
    return fingerprint_texts(TextBatch.of(pa.array([text or ""])))[0].as_py()


@given(st.text("abc", max_size=80), st.text("abc", max_size=80))
def test_edit_distance_matches_dynamic_programming_reference(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(prev_row[j] if a == b else 1 + min(row[j], prev_row[j + 1]))
    assert edit_distance(left, right) == row[-1]


def test_fingerprint_is_independent_of_other_rows(spark, corpus):
    result = add_fingerprints(read_documents(spark, corpus)).select(
        "doc_id", "fingerprint"
    )
    expected = [(doc_id, fingerprint_of(text)) for doc_id, text in read_rows(corpus)]
    assert_same_rows(collect_rows(result), expected)


def test_similarity_decreases_as_more_text_is_replaced():
    text = generate_text(1, 900)
    replacement = generate_text(2, 900)
    edits = [
        replacement[:size] + text[size:] for size in (0, 200, 1500, 3500, len(text))
    ]
    scores = [
        compare_fingerprints(fingerprint_of(text), fingerprint_of(edit))
        for edit in edits
    ]
    assert scores == sorted(set(scores), reverse=True)
    assert (scores[0], scores[-1]) == (1, 0) and scores[1] > 0.85


def test_insertion_preserves_later_chunk_boundaries():
    text = generate_text(3, 700)
    assert compare_fingerprints(fingerprint_of(text), fingerprint_of("x" + text)) > 0.95


def test_suffix_of_long_text_affects_fingerprint():
    text = generate_text(4, 50_000)
    assert len({fingerprint_of(text + suffix) for suffix in ("a", "b", "c")}) > 1


def test_only_equal_or_adjacent_block_sizes_are_compared():
    assert compare_fingerprints("6:abcdefgh:ijklmnop", "12:ijklmnXY:qrst") == 0.75
    assert compare_fingerprints("6:abcdefgh:abcdefgh", "24:abcdefgh:abcdefgh") == 0
    assert compare_fingerprints("6:abcXefgY:", "6:abcdefgh:") == 0


def test_signature_length_is_bounded_for_repetitive_and_empty_texts():
    assert fingerprint_of("") == "3::"
    for period in range(1, 40):
        assert (
            len(fingerprint_of(generate_text(period, period) * 500).split(":")[1])
            <= MAX_PIECES
        )


def test_fingerprint_similarity_compares_columns(spark):
    pairs = spark.createDataFrame(
        [("3::", "3::"), ("3:a:a", "3::"), (None, "3::")], ["a", "b"]
    )
    assert collect_rows(pairs.select(fingerprint_similarity("a", "b"))) == [
        (1.0,),
        (0.0,),
        (None,),
    ]


def test_compare_texts_adds_fingerprints_and_similarity(spark):
    pairs = [(generate_text(5, 300), generate_text(5, 280)), (None, "")]
    result = compare_texts(spark.createDataFrame(pairs, ["text", "draft"]), ["draft"])
    fingerprint_pairs = [tuple(map(fingerprint_of, pair)) for pair in pairs]
    actual = result.select("fingerprint", "draft_fingerprint", "near_draft")
    assert collect_rows(actual) == [
        (*fp_pair, compare_fingerprints(*fp_pair)) for fp_pair in fingerprint_pairs
    ]
