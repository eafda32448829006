import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import make_documents_df, generate_text, read_rows
from tests.support.compare import assert_same_rows
from wardflow.errors import WardflowError
from wardflow.llm.batches import TextBatch
from wardflow.llm.jobs import packing_report
from wardflow.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    pack_sum_of_squares,
)
from wardflow.llm.tokens import CachingEncoder, read_tokenizer


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return CachingEncoder(read_tokenizer(), max_words=200)


def get_sequence_lengths(pieces):
    """Return each sequence's token count, asserting that pieces and sequence IDs are contiguous."""
    seq_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
    assert sorted(seq_lengths) == list(range(len(seq_lengths)))
    return list(seq_lengths.values())


FRAGMENTS = [*" \n\t\r\x0b\x1c\x00\x85\xa0\u2003\u3000'sté1.😀漢"]
FRAGMENTS += ["  ", "the", "'ll", "<|endoftext|>"]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
@example(texts=["\n\n", "'"])
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    ids, bounds = encoder.encode(TextBatch.of(pa.array(texts)))
    assert [token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])] == list(
        map(plain_ids, texts)
    )


def test_whitespace_words_cached_in_same_batch_are_not_merged(plain_ids):
    texts = [".\n", "\n", "'", "s", " a", " ", "b"]
    ids, bounds = CachingEncoder(read_tokenizer()).encode(TextBatch.of(pa.array(texts)))
    assert [token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])] == list(
        map(plain_ids, texts)
    )


def test_token_ids_are_unaffected_by_worker_reuse(spark, plain_ids):
    rows = [(i, generate_text(i, 30)) for i in range(96)]
    pieces = tokenize_and_split(
        make_documents_df(spark, rows).repartition(32)
    ).collect()
    actual = {
        piece.doc_id: np.frombuffer(piece.ids, "<u4").tolist() for piece in pieces
    }
    assert actual == {doc_id: [*plain_ids(text), 1] for doc_id, text in rows}


def test_rejects_tokenizer_with_normalizer(tmp_path):
    (tmp_path / "lower.json").write_text('{"normalizer": {"type": "Lowercase"}}')
    with pytest.raises(WardflowError, match="byte-level"):
        read_tokenizer(str(tmp_path / "lower.json"))


@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimises_sum_of_squares(lengths):
    seq_lengths = Counter()
    for length, seq_id, offset in zip(lengths, *pack_sum_of_squares(lengths, 12)):

        def placement_cost(candidate):
            level_counts = Counter(
                (seq_lengths + Counter({candidate: length})).values()
            )
            return sum(count**2 for level, count in level_counts.items() if level < 12)

        candidates = [
            s for s in range(len(seq_lengths) + 1) if seq_lengths[s] + length <= 12
        ]
        best = min(candidates, key=lambda s: (placement_cost(s), -seq_lengths[s]))
        assert offset == seq_lengths[seq_id] == seq_lengths[best]
        seq_lengths[seq_id] += length


def test_long_stream_has_low_padding_overhead():
    rng = random.Random(0)
    lengths = [int(rng.lognormvariate(6.4, 1)) % 2048 + 1 for _ in range(20_000)]
    assert sum(lengths) > 0.98 * 2048 * (
        pack_sum_of_squares(lengths, 2048)[0].max() + 1
    )


def test_every_token_is_in_exactly_one_piece(spark, corpus, plain_ids):
    expected = []
    for doc_id, text in read_rows(corpus):
        ids = np.array([*plain_ids(text), 1], "<u4")
        for start in range(0, len(ids), 2048):
            piece = ids[start : start + 2048]
            expected.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids)))
    pieces = packing_report(spark, corpus).collect()
    assert_same_rows([piece[:5] for piece in pieces], expected)
    assert max(get_sequence_lengths(pieces), default=0) <= 2048


def test_multi_stream_packing_round_trips_document_tokens(spark, plain_ids):
    rows = [(i, generate_text(i, i % 9)) for i in range(80)] + [(None, "again")] * 40
    packed = pack_pieces(
        tokenize_and_split(make_documents_df(spark, rows), 64), 64, stream_pieces=50
    )
    assert max(get_sequence_lengths(packed.collect())) <= 64
    actual = []
    for sequence in assemble_sequences(packed, 64, pad_id=7).collect():
        ids = np.frombuffer(sequence.ids, "<u4")
        *parts, padding = np.split(ids, np.cumsum(sequence.lengths))
        assert len(ids) == 64 and set(padding) <= {7}
        actual += zip(sequence.doc_ids, (part.tolist() for part in parts))
    assert_same_rows(actual, [(doc_id, [*plain_ids(text), 1]) for doc_id, text in rows])
