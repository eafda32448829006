import random
import zlib
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpora import make_documents_df, generate_text, read_rows, write_corpus
from tests.support.compare import assert_same_rows, collect_rows
from wardflow.llm.batches import TextBatch
from wardflow.llm.deobfuscation import build_lattice
from wardflow.llm.jobs import toxicity_report
from wardflow.llm.toxicity import fit_toxicity_model

# The insults and their obfuscated spellings below are synthetic test data.
INSULTS = ["nitwit", "fool", "slimeball"]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    insults = [rng.choice(INSULTS) if i % 4 == 0 else "" for i in range(240)]
    rows = [
        (i, f"{generate_text(i, 20)} {insult} {generate_text(-i - 1, 9)}")
        for i, insult in enumerate(insults)
    ]
    labels = pa.table(
        {"doc_id": range(240), "toxic": [int(bool(word)) for word in insults]}
    )
    return fit_toxicity_model(
        make_documents_df(spark, rows), spark.createDataFrame(labels)
    )


def deobfuscate_texts(model, *texts):
    result = model.characters.restore(TextBatch.of(pa.array(texts)))
    return result.to_arrow().cast(pa.string()).to_pylist()


@pytest.mark.parametrize(
    "disguised, plain",
    [
        ("You N1TW1T!", "you nitwit!"),
        ("f00l, 5l1m3b@11", "fool, slimeball"),
        ("the n i t w i t left", "the nitwit left"),
        ("f.o.o.l", "fool"),
        ("niiiitwiiitttt foooool", "nitwit fool"),
        ("n-1-t-w-1-t", "nitwit"),
        ("“nit\u200bwit”", " nitwit "),
        ("bama 2024, (10%) kolé", "bama 2024, (10%) kolé"),
    ],
)
def test_restores_obfuscated_text(model, disguised, plain):
    assert deobfuscate_texts(model, "", disguised, "a", disguised) == [
        "",
        plain,
        "a",
        plain,
    ]


def test_deobfuscation_respects_document_boundaries(model):
    assert deobfuscate_texts(model, "f o", " o l", "ll", "0") == [
        "f o",
        " o l",
        "ll",
        "0",
    ]


@settings(deadline=None)
@given(st.text("ntl1$0 .", min_size=1, max_size=7))
def test_viterbi_finds_minimum_cost_path(model, obfuscated_text):
    lattice, paths = build_lattice(obfuscated_text.encode()), [(b"", 0.0)]
    for candidates in lattice:
        paths = [
            (text + suffix, cost + step_cost)
            for text, cost in paths
            for suffix, step_cost in candidates
        ]
    scored_paths = [
        (cost + model.characters.extend(0, text + b" ")[1], text)
        for text, cost in paths
    ]
    best_decodings = [
        text
        for total_cost, text in scored_paths
        if total_cost <= min(scored_paths)[0] + 1e-9
    ]
    assert model.characters.decode(lattice) in best_decodings


def test_flags_obfuscated_insults_at_any_position_and_keeps_clean_texts(spark, model):
    long_text = generate_text("long", 60_000)
    toxic_texts = [
        f"{generate_text(1, 30)} sl1m3ball",
        "n i t w i t",
        f"{long_text} f00000l",
    ]
    clean_texts = [generate_text("other", 30), long_text, "", None]
    docs_df = make_documents_df(spark, list(enumerate(toxic_texts + clean_texts)))
    predictions_df = model.classify(docs_df).orderBy("doc_id").select("predicted")
    assert collect_rows(predictions_df) == [(1,)] * 3 + [(0,)] * 4
    assert_same_rows(
        collect_rows(model.keep_clean(docs_df).select("text")),
        [(text,) for text in clean_texts],
    )
    restored_df = docs_df.filter("doc_id = 1").select(model.characters.restored_text())
    assert collect_rows(restored_df) == [("nitwit",)]


def test_malformed_utf8_is_scored(spark, model):
    # The 0xFF byte is intentionally invalid UTF-8.
    docs_df = spark.range(1).select(lit(b"a \xff fool").cast("string").alias("text"))
    assert model.classify(docs_df).select("predicted").first() == (1,)


def test_every_row_is_scored(spark, corpus):
    report = toxicity_report(spark, corpus).collect()
    expected_split = [
        (i, i is not None and zlib.crc32(b"%d" % i) % 4 == 2)
        for i, _ in read_rows(corpus)
    ]
    assert_same_rows([row[:2] for row in report], expected_split)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in report
    )


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    # Most toxic words are rare, so the larger sample is needed for the training labels to cover them.
    data_dir = Path(sample_dir).with_name("sf0.1")
    report = {row.doc_id: row for row in toxicity_report(spark, data_dir).collect()}
    labels = read_rows(data_dir, "labels", ("doc_id", "toxic"))
    predictions_and_labels = [
        (report[i].predicted, toxic) for i, toxic in labels if report[i].held_out
    ]
    assert sum(pred == label for pred, label in predictions_and_labels) >= 0.97 * len(
        predictions_and_labels
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    report = {row.doc_id: row for row in toxicity_report(spark, sample_dir).collect()}
    labels = read_rows(sample_dir, "labels", ("doc_id", "toxic"))
    flipped_labels = [(i, 0, toxic ^ report[i].held_out) for i, toxic in labels]
    rerun_df = toxicity_report(
        spark, write_corpus(tmp_path, read_rows(sample_dir), flipped_labels)
    )
    assert_same_rows(collect_rows(rerun_df), report.values())
