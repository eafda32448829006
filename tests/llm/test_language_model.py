import math
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    make_documents_df,
    split_lowercase_words,
    generate_text,
    read_rows,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.settings import LARGE_CLUSTER_CONF, session_settings
from tests.support.work import executed_plans, get_shuffle_columns
from wardflow.llm.gru import END_UNIT, UNIT_DTYPE, GRUNetwork
from wardflow.llm.jobs import language_model_report
from wardflow.llm.language_model import fit_language_model

TINY_MODEL_PARAMS = {
    "hidden": 4,
    "classes": 3,
    "slots": 4,
    "phases": 2,
    "shard_tokens": 500,
}


@pytest.fixture
def network():
    template = GRUNetwork.untrained(np.ones((3, 4)), hidden=5, seed=0)
    return template.with_flat(
        np.random.default_rng(1).normal(0, 0.7, len(template.flat()))
    )


def reference_log_likelihood(network, units):
    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    state, total = np.zeros(5), 0.0
    for prev_unit, unit in zip([END_UNIT, *units], units):
        input_proj = network.inputs[:, prev_unit]
        hidden_proj = state @ network.recurrent
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, slot = divmod(unit, 4)
        total += log_softmax(network.class_weights @ state + network.class_biases)[
            class_id
        ]
        total += log_softmax(
            network.slot_weights[class_id] @ state + network.slot_biases[class_id]
        )[slot]
    return total


def test_batched_log_likelihoods_match_per_document_reference(network):
    rng = np.random.default_rng(2)
    lengths = [0, 1, 15, 16, 17, 70, 70, 33, 2, 64, 50]
    docs = [
        np.append(rng.integers(1, 12, n), END_UNIT).astype(UNIT_DTYPE) for n in lengths
    ]
    expected = [reference_log_likelihood(network, units) for units in docs]
    assert network.log_likelihoods(docs) == pytest.approx(expected)


def test_large_weights_do_not_overflow(network):
    shifted = network._replace(
        class_biases=network.class_biases + 1000, slot_biases=network.slot_biases + 1000
    )
    docs = [np.array([3, 11, 7, END_UNIT], UNIT_DTYPE)]
    assert shifted.log_likelihoods(docs) == pytest.approx(network.log_likelihoods(docs))


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(3)
    window = (*rng.integers(0, 12, (2, 6, 7)), rng.normal(size=(7, 5)))
    params = network.flat()

    def loss(delta):
        return network.with_flat(params + delta).gradients(*window)[0]

    numeric_grads = [
        (loss(delta) - loss(-delta)) / 2e-6 for delta in 1e-6 * np.eye(len(params))
    ]
    assert network.gradients(*window)[1].flat() == pytest.approx(
        numeric_grads, abs=1e-6
    )


def test_training_learns_long_range_dependency():
    docs = [np.array([first, 5, 5, 5, first, END_UNIT], UNIT_DTYPE) for first in (1, 9)]
    stream = np.concatenate(
        [docs[i] for i in np.random.default_rng(4).integers(0, 2, 20_000)]
    )
    network = GRUNetwork.untrained(np.ones((3, 4)), hidden=8, seed=0).trained(
        stream, 0.2
    )
    assert np.exp(network.log_likelihoods(docs)).sum() > 0.9


def test_counts_are_exact_and_model_beats_unigram_baseline_on_held_out_text(
    spark, corpus, small_dir
):
    docs = [
        (
            i,
            i is not None and zlib.crc32(b"%d" % i) % 5 == 1,
            [*split_lowercase_words(text), None],
        )
        for i, text in read_rows(corpus)
    ]
    counts = Counter(
        token for _, held_out, tokens in docs if not held_out for token in tokens
    )
    n_train_tokens = counts.total()
    smoothed_total = n_train_tokens + (len(counts) + 1) / 2

    def unigram_score(tokens):
        return math.fsum(math.log10((counts[t] + 0.5) / smoothed_total) for t in tokens)

    expected = [
        (
            i,
            held_out,
            len(tokens),
            sum(t in counts for t in tokens),
            n_train_tokens,
            unigram_score(tokens),
        )
        for i, held_out, tokens in docs
    ]
    report = language_model_report(spark, corpus).collect()
    assert_same_rows([row[:6] for row in report], expected)
    assert all(-math.inf < row.score < 0 for row in report)
    if corpus == small_dir:
        beats_baseline = [row.score > row.base_score for row in report if row.held_out]
        assert sum(beats_baseline) > 0.8 * len(beats_baseline)


def test_scores_are_independent_of_partitioning_and_shortlist_size(spark):
    rows = [(i, generate_text(i % 30, 40) + " a a b a b c" * 9) for i in range(40)]
    docs = make_documents_df(spark, rows).select("doc_id", "text")
    reference_model = fit_language_model(docs.coalesce(1), **TINY_MODEL_PARAMS)
    model = fit_language_model(
        docs.repartition(5), max_shortlist=10, **TINY_MODEL_PARAMS
    )
    assert (
        len(model.vocabulary.shortlist.tokens)
        <= 11
        < len(reference_model.vocabulary.shortlist.tokens)
    )
    assert np.array_equal(reference_model.network.flat(), model.network.flat())
    assert_same_rows(
        collect_rows(model.score(docs)), collect_rows(reference_model.score(docs))
    )

    # The masses include all token counts, plus one unseen word for each of the 8 suffix units.
    vocabulary = model.vocabulary
    assert (
        vocabulary.shortlist.masses.sum()
        == vocabulary.n_tokens + (vocabulary.n_types + 8) / 2
    )


def test_salts_tokens_that_are_skewed_only_in_scoring_data(spark):
    train_docs = make_documents_df(
        spark, [(0, "seldom"), *((i, "a b c " * 9) for i in range(1, 9))]
    )
    model = fit_language_model(train_docs, max_shortlist=4, **TINY_MODEL_PARAMS)
    docs = make_documents_df(
        spark, [(i, "seldom unseen " * 50 + f"word{i}") for i in range(600)]
    )
    with session_settings(spark, LARGE_CLUSTER_CONF):
        scored = model.score(docs)
        assert "_row_salt" in scored._jdf.queryExecution().optimizedPlan().toString()
        assert collect_rows(scored.select("n_tokens", "n_known")) == [(102, 51)] * 600


def test_small_corpus_is_repartitioned_once_for_all_passes(spark, small_dir):
    with executed_plans(spark) as plans:
        language_model_report(spark, small_dir).collect()
    assert sum("text" in columns for columns in get_shuffle_columns(plans)) == 1
