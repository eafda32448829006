from collections import Counter

import pytest
from pyspark.sql.functions import isnull, lit, xxhash64

from tests.llm.corpora import make_documents_df, generate_text, read_rows, words_of
from tests.support.compare import assert_same_rows, collect_rows
from wardflow.llm.jobs import mixing_report
from wardflow.llm.mixing import MixConfig, compute_mix_stats, mix_documents


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[rank % 3] for rank, name in enumerate(names)}
    targets = {}
    while True:
        remaining_budget = 1.5 * sizes.total() - sum(targets.values())
        allocations = {
            name: remaining_budget * w / sum(weights.values())
            for name, w in weights.items()
        }
        over_cap = [
            name
            for name, allocation in allocations.items()
            if allocation > 2 * sizes[name]
        ]
        if not over_cap:
            return targets | allocations
        for name in over_cap:
            targets[name] = 2.0 * sizes[name]
            del weights[name]


def test_sampled_sizes_approximate_capped_source_targets(spark, corpus):
    rows = read_rows(corpus, columns=("doc_id", "text", "source"))
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    targets = reference_targets(sizes)
    report = mixing_report(spark, corpus).collect()
    expected = [
        (i, len(words_of(text)), sizes[name], targets[name]) for i, text, name in rows
    ]
    assert_same_rows([row[:4] for row in report], expected)

    assert all(row.taken in (0, row.size, 2 * row.size) for row in report)
    max_doc_size = max((row.size for row in report), default=0)
    for name, target in targets.items():
        assert (
            abs(sum(row.taken for row in report if row.source == name) - target)
            <= max_doc_size
        )
    assert 0 <= 1.5 * sizes.total() - sum(row.taken for row in report) <= max_doc_size


def test_order_matches_weighted_fair_queuing(spark):
    weights = {"a": 3, "b": 1, None: 2}
    rows = [
        (i, generate_text(i, 1 + i % 7), ["a", "b", "b", None, "unwanted"][i % 5])
        for i in range(60)
    ]
    docs = make_documents_df(spark, rows)
    shuffled = docs.orderBy(
        isnull("source"), "source", xxhash64(lit(4), "doc_id", "text")
    )
    queued_rows = [row for row in shuffled.collect() if row.source in weights] * 2
    cumulative_words, finish_times = Counter(), []
    for row in queued_rows:
        cumulative_words[row.source] += len(words_of(row.text))
        finish_times.append(cumulative_words[row.source] / weights[row.source])
    remaining_budget = sum(len(words_of(text)) for _, text, _ in rows)
    expected = []
    for _, row in sorted(zip(finish_times, queued_rows), key=lambda pair: pair[0]):
        if (remaining_budget := remaining_budget - len(words_of(row.text))) >= 0:
            expected.append((*row, len(expected)))

    mixed = mix_documents(docs.repartition(3), MixConfig(weights, max_epochs=2, seed=4))
    assert_same_rows(collect_rows(mixed), expected)


def test_oversized_budget_samples_weighted_sources_for_max_epochs(spark):
    docs = make_documents_df(
        spark, [(1, "x y z", "a"), (1, "x y z", "a"), (2, "x", "b"), (3, "x", "c")]
    )
    stats = compute_mix_stats(
        docs, MixConfig({"a": 1, "b": 9}, budget_share=10, max_epochs=3)
    )
    expected = [(1, 18.0, 9), (1, 18.0, 9), (2, 3.0, 3), (3, 0.0, 0)]
    assert_same_rows(collect_rows(stats.select("doc_id", "target", "taken")), expected)


def test_mix_config_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixConfig((1, -1))
