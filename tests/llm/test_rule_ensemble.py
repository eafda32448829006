import re
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import array, inline

from tests.llm.corpora import make_documents_df, read_rows, write_corpus
from tests.support.compare import assert_same_rows, collect_rows
from wardflow.llm.corpus import read_documents
from wardflow.llm.jobs import quality_report
from wardflow.llm.lasso import fit_lasso, sigmoid
from wardflow.llm.rule_ensemble import (
    Condition,
    RuleEnsemble,
    generate_candidate_rules,
    evaluate_rule,
    text_statistics,
)


def test_lasso_fit_is_optimal_and_sparse():
    rng = np.random.default_rng(0)
    feature_matrix = rng.random((600, 12)) < 0.3
    labels = rng.random(600) < sigmoid(
        3.0 * feature_matrix[:, 0] - 2.0 * feature_matrix[:, 1] - 0.5
    )
    features = [np.flatnonzero(column) for column in feature_matrix.T]
    intercept, weights = fit_lasso(
        features, labels.astype(int), np.ones(600), penalty=8
    )
    gradients = (
        sigmoid(intercept + feature_matrix @ weights) - labels
    ) @ feature_matrix
    is_active = weights != 0
    assert gradients[is_active] == pytest.approx(
        -8 * np.sign(weights[is_active]), abs=0.05
    )
    assert np.all(np.abs(gradients[~is_active]) <= 8)
    assert weights[0] > 1 > -1 > weights[1] and is_active.sum() <= 4


def test_candidate_rules_include_ground_truth_conjunction():
    statistics = dict(zip("abc", np.random.default_rng(1).integers(0, 10, (3, 500))))
    labels = (statistics["a"] > 6) & (statistics["b"] <= 3)
    rules = generate_candidate_rules(
        statistics, labels.astype(int), trees=10, depth=2, seed=0
    )
    assert any(
        np.array_equal(evaluate_rule(rule, statistics), labels) for rule in rules
    )


def test_statistics_for_known_and_null_text(spark):
    docs = make_documents_df(spark, [(1, "Ab 12 #|\n\nAb 12 #|\nÉnd."), (2, None)])
    text_stats, null_stats = collect_rows(docs.select(inline(array(text_statistics()))))
    assert text_stats == pytest.approx(
        (7, 23 / 7, 7 / 3, 2 / 7, 1 / 3, 1 / 3, 3 / 23, 4 / 23, 4 / 23)
    )
    assert set(null_stats) == {0}


def test_rules_compile_to_single_jvm_pass(spark, small_dir):
    is_short = Condition("n_words", False, 2.5)
    is_mostly_upper = Condition("upper_share", True, 0.5)
    model = RuleEnsemble(1.0, {(is_short,): -0.5, (is_short, is_mostly_upper): -3.0})
    assert str(model).splitlines()[1] == "-3.00 if n_words <= 2.5 and upper_share > 0.5"
    scored = model.classify(
        make_documents_df(spark, [(1, "ONE TWO THREE"), (2, "one"), (3, "ONE")])
    )
    expected = zip(sigmoid(np.array([1.0, 0.5, -2.5])).tolist(), [1, 1, 0])
    assert_same_rows(collect_rows(scored.select("score", "predicted")), expected)

    filtered_docs = model.classify(read_documents(spark, small_dir)).filter(
        "predicted = 1"
    )
    plan = filtered_docs._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan) and plan.count("split(") == 1


def test_every_row_is_scored(spark, corpus):
    report = quality_report(spark, corpus).collect()
    expected_split = [
        (i, i is not None and zlib.crc32(b"%d" % i) % 5 == 0)
        for i, _ in read_rows(corpus)
    ]
    assert_same_rows([row[:2] for row in report], expected_split)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in report
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    report = {row.doc_id: row for row in quality_report(spark, sample_dir).collect()}
    labels = read_rows(sample_dir, "labels", ("doc_id", "quality"))
    pairs = [
        (report[i].predicted, quality) for i, quality in labels if report[i].held_out
    ]
    assert sum(a == b for a, b in pairs) >= 0.97 * len(pairs)

    flipped_labels = [(i, quality ^ report[i].held_out, 0) for i, quality in labels]
    flipped_report = quality_report(
        spark, write_corpus(tmp_path, read_rows(sample_dir), flipped_labels)
    )
    assert_same_rows(collect_rows(flipped_report), report.values())
