"""Toxicity scoring that is robust to obfuscated spelling.

Texts are first deobfuscated by :mod:`wardflow.llm.deobfuscation`, then scored by a sparse logistic
model over *terms*, the words and word stems in a text. Weights are non-negative, so a few insults
count as much in a long text as in a short one, and benign padding cannot dilute the score.

Null text is treated as empty, and malformed UTF-8 acts as a word separator. Rows with null or
duplicate ids are scored normally; null labels are ignored. Empty input produces empty output. Input
columns named ``score`` or ``predicted`` are overwritten.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, log

from wardflow.llm.batches import RollingHash, TextBatch, is_ascii_letter, map_texts
from wardflow.llm.corpus import sample_labelled_documents
from wardflow.llm.deobfuscation import (
    CharacterModel,
    fit_character_model,
    to_valid_utf8,
)
from wardflow.llm.lasso import fit_lasso, sigmoid
from wardflow.llm.scratch import materialize_checkpoint

# Word prefixes of these byte lengths serve as stems, so weights generalize to inflected forms.
STEM_BYTES = range(4, 9)
# Toxic terms are correlated. Without an L2 penalty, a few of them would absorb all the weight.
RIDGE = 0.05

_PREFILTER_BITS = 18


@dataclass(frozen=True)
class ToxicityModel:
    characters: CharacterModel
    terms: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self) -> Column:
        """Return the probability that ``text`` is toxic. Empty or null text scores lowest."""
        return map_texts(to_valid_utf8(), self._scores, "double")

    def classify(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add ``score`` and ``predicted`` (1 when ``score >= threshold``) without a shuffle."""
        scored = docs.withColumn("score", self.score())
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def keep_clean(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Return the rows that score below ``threshold``, unmodified."""
        return docs.filter(self.score() < threshold)

    def _scores(self, texts: TextBatch) -> pa.Array:
        text_indices, term_indices = _find_terms(
            self.characters.restore(texts), self.terms
        )
        weight_sums = np.bincount(text_indices, self.weights[term_indices], len(texts))
        return pa.array(sigmoid(self.intercept + weight_sums))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = 30_000,
    max_terms: int = 2_000,
    penalty: float = 0.02,
) -> ToxicityModel:
    """Fit the character model on all ``docs``, and term weights on those with a row in ``labels``.

    The classifier trains on at most ``max_examples`` labelled documents. Spark counts their terms
    and selects the ``max_terms`` most strongly associated with label 1; an elastic net then fits
    their weights. If there are no labels, every score is 0.5.
    """
    character_model = fit_character_model(docs)
    sample = sample_labelled_documents(docs, labels, label, max_examples)
    restored = character_model.restored_text().cast("binary").alias("restored")
    examples = materialize_checkpoint(sample.select("label", restored))
    terms = _select_candidate_terms(examples, max_terms)

    def list_term_indices(texts: TextBatch) -> pa.Array:
        text_indices, term_indices = _find_terms(texts, terms)
        bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(
            bounds.astype(np.int32), term_indices.astype(np.int32)
        )

    grouped_examples = (
        examples.withColumn(
            "terms", map_texts(col("restored"), list_term_indices, "array<int>")
        )
        .groupBy("terms")
        .agg(F.sum("label").alias("positives"), count("*").alias("examples"))
        .orderBy("terms")
        .limit(max_examples)
        .toArrow()
    )
    term_lists = grouped_examples["terms"].combine_chunks()
    rows = term_lists.value_parent_indices().to_numpy()
    term_indices = term_lists.flatten().to_numpy()
    term_order = np.argsort(term_indices, kind="stable")
    features = np.split(
        rows[term_order],
        np.searchsorted(term_indices[term_order], np.arange(len(terms))),
    )[1:]
    counts = (grouped_examples[name].to_numpy() for name in ("positives", "examples"))
    intercept, weights = fit_lasso(
        features, *counts, penalty, only_positive=True, ridge=RIDGE
    )
    return ToxicityModel(
        character_model, terms[weights > 0], weights[weights > 0], intercept
    )


def _select_candidate_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Select significant terms found mostly in toxic documents, ranked by log-likelihood ratio."""
    n_examples, base_rate = examples.agg(count("*"), avg("label")).first()
    if base_rate in (None, 0, 1):
        return np.empty(0, np.uint64)
    n_toxic, n_clean = col("toxic"), col("clean")
    toxic_rate = n_toxic / (n_toxic + n_clean)
    log_likelihood_ratio = n_toxic * log(toxic_rate / base_rate) + coalesce(
        n_clean * log((1 - toxic_rate) / (1 - base_rate)), lit(0.0)
    )
    ranked = (
        examples.mapInArrow(_count_terms, "term long, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(
            (toxic_rate >= max(0.5, base_rate))
            & (log_likelihood_ratio > math.log(n_examples))
        )
        .orderBy(log_likelihood_ratio.desc(), "term")
    )
    return ranked.limit(max_terms).toArrow()["term"].to_numpy().view(np.uint64)


def _extract_terms(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and stem. A word is a run of letters."""
    starts, ends = texts.runs(is_ascii_letter(texts.data) | (texts.data > 127))
    hasher = RollingHash(texts.data)
    text_indices = [texts.owners(starts)]
    terms = [hasher.spans(starts, ends)]
    for stem_length in STEM_BYTES:
        word_indices = np.flatnonzero(ends - starts > stem_length)
        text_indices.append(text_indices[0][word_indices])
        terms.append(
            ~hasher.spans(starts[word_indices], starts[word_indices] + stem_length)
        )
    return np.concatenate(text_indices), np.concatenate(terms)


def _find_terms(
    texts: TextBatch, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, vocabulary index) pairs for matching terms, sorted by text."""
    text_indices, terms = _extract_terms(texts)
    shift = np.uint64(64 - _PREFILTER_BITS)
    prefilter = np.zeros(2**_PREFILTER_BITS, bool)
    prefilter[vocabulary >> shift] = True
    candidates = np.flatnonzero(prefilter[(terms >> shift).view(np.int64)])
    order = np.argsort(vocabulary)
    term_indices = order[
        np.minimum(
            np.searchsorted(vocabulary[order], terms[candidates]), len(vocabulary) - 1
        )
    ]
    pairs = (text_indices[candidates] * len(vocabulary) + term_indices)[
        vocabulary[term_indices] == terms[candidates]
    ]
    return np.divmod(np.unique(pairs), max(len(vocabulary), 1))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's toxic and clean document frequencies, per chunk."""
    for batch in batches:
        labels = batch["label"].to_numpy()
        for texts in TextBatch.of(batch["restored"]).chunks(1 << 21):
            text_indices, terms = _extract_terms(texts)
            unique_terms, codes = np.unique(terms, return_inverse=True)
            codes, text_indices = np.divmod(
                np.unique(codes * len(texts) + text_indices), len(texts)
            )
            counts = np.bincount(
                2 * codes + labels[text_indices], minlength=2 * len(unique_terms)
            )
            yield pa.record_batch(
                {
                    "term": unique_terms.view(np.int64),
                    "toxic": counts[1::2],
                    "clean": counts[0::2],
                }
            )
            labels = labels[len(texts) :]
