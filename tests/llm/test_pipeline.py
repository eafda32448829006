from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    generate_text,
    read_rows,
)
from tests.llm.test_repeats import reference_strip_repeats
from tests.llm.test_simhash import find_pairs_within_radius, reference_simhash
from tests.support.compare import collect_rows
from wardflow.functions.values import sql_name
from wardflow.llm.fingerprints import add_fingerprints
from wardflow.llm.language_model import fit_language_model
from wardflow.llm.repeats import remove_repeats
from wardflow.llm.repetition import apply_repetition_rules
from wardflow.llm.rule_ensemble import fit_rule_ensemble
from wardflow.llm.sharding import assign_shards

CONFLICTING_COLUMNS = (
    "score predicted fingerprint key row size shard slot position bytes spans kept root label "
    "draw number n_words kept_bytes epoch units _tasks a.b`c"
).split()


def make_docs_with_conflicting_columns(spark):
    docs = make_documents_df(spark, [(i, generate_text(i, 60)) for i in range(4)])
    return docs.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def test_each_stage_consumes_previous_stage_output(spark, corpus, small_dir, tmp_path):
    pieces = corpus_pipeline.run(spark, corpus, str(tmp_path)).collect()
    tables = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(table.columns == DOCUMENTS_SCHEMA.names for table in tables)
    clean, deduped, stripped, mixed = (
        collect_rows(t.select("doc_id", "text")) for t in tables
    )

    assert Counter(deduped) <= Counter(clean) <= Counter(read_rows(corpus))
    assert (
        find_pairs_within_radius([reference_simhash(text) for _, text in deduped], 2)
        == []
    )
    expected = Counter(reference_strip_repeats(deduped, 400, 50))
    assert Counter((i, text or "") for i, text in stripped) == expected
    assert Counter(mixed) <= Counter(stripped * 2)
    assert Counter(p.doc_id for p in pieces if p.start == 0) == Counter(
        i for i, _ in mixed
    )
    if corpus == small_dir:
        assert 200 > len(clean) > len(deduped) > 150 and len(mixed) > len(stripped)


def test_removes_duplicate_passage_that_meets_only_word_threshold(spark, small_dir):
    passage = " ".join(f"w{i}" for i in range(55))
    unique_text = generate_text(0, 80)
    assert len(passage) < 400
    docs = make_documents_df(
        spark,
        [(1, f"One {passage} two"), (2, f"Three {passage} four"), (3, unique_text)],
    )
    result = corpus_pipeline.cut_repeated_passages(spark, docs, small_dir).select(
        "doc_id", "text"
    )
    assert sorted(collect_rows(result)) == [
        (1, "One  two"),
        (2, "Three  four"),
        (3, unique_text),
    ]


def test_stages_preserve_extra_columns_with_conflicting_names(spark, small_dir):
    docs = make_docs_with_conflicting_columns(spark)
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        result = stage(spark, docs, small_dir)
        assert result.columns == docs.columns
        assert set(collect_rows(result)) == set(collect_rows(docs))
    assert pack_stage(spark, docs, small_dir).count() == 4


@pytest.mark.parametrize(
    "operator, outputs",
    [
        (add_fingerprints, {"fingerprint"}),
        (remove_repeats, {"kept_bytes"}),
        (apply_repetition_rules, {"n_words", "kept"}),
        (lambda docs: assign_shards(docs, 2), {"size", "shard", "slot"}),
        (lambda docs: fit_language_model(docs, phases=2).score(docs), {"score"}),
        (
            lambda docs: fit_rule_ensemble(docs, docs, label="doc_id").classify(docs),
            {"score", "predicted"},
        ),
    ],
)
def test_operators_overwrite_only_their_output_columns(spark, operator, outputs):
    result = (
        operator(make_docs_with_conflicting_columns(spark))
        .select(*map(sql_name, CONFLICTING_COLUMNS))
        .collect()
    )
    assert len(result) == 4
    assert {
        name for name in CONFLICTING_COLUMNS if result[0][name] != "mine"
    } == outputs
