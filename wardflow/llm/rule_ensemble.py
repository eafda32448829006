"""A quality classifier made of a few readable rules (Friedman and Popescu, 2008).

Boosted trees over text statistics propose rules: each path from a root is a conjunction of
thresholds. A lasso logistic fit keeps the few that matter. Statistics and rules are all column
expressions, so scoring is one pass in the JVM, without a shuffle.

A null text is an empty one, and long ones are measured whole. Rows with null or repeated ids are
scored like any others; null labels are ignored. An empty table gives no rows. Input columns named
``score`` or ``predicted`` are replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import add, and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    exp,
    explode,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    right,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wardflow.llm.corpus import WORD_PATTERN, sample_labelled_documents, text_or_empty
from wardflow.llm.lasso import fit_lasso, sigmoid

# Characters whose share of a text is a statistic.
CHARACTER_CLASSES = {
    "upper_share": r"\p{Lu}",
    "digit_share": r"[0-9]",
    "symbol_share": r"[#*$%&|<>{}\[\]\\^~=_]",
}

MIN_LEAF_SIZE = 3
SHRINKAGE = 0.3

Statistics = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    statistic: str
    is_above: bool
    threshold: float

    def holds(self, statistics: Statistics | Column) -> np.ndarray | Column:
        values = statistics[self.statistic]
        return values > self.threshold if self.is_above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """The log odds of label 1 are the intercept plus the weights of the rules that hold."""

    intercept: float
    weights: Mapping[Rule, float]

    def score(self) -> Column:
        """The chance that ``text`` has label 1. An empty or null text has all statistics 0."""

        def log_odds(statistics: Column) -> Column:
            terms = (
                when(evaluate_rule(rule, statistics), weight).otherwise(0.0)
                for rule, weight in self.weights.items()
            )
            return reduce(add, terms, lit(self.intercept))

        return 1 / (1 + exp(-_evaluate_once(text_statistics(), log_odds)))

    def classify(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add ``score``, and ``predicted``: 1 from the threshold on."""
        # Out of a generator, the score is not computed again for a later filter on it.
        scored = docs.withColumn("score", explode(array(self.score())))
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def __str__(self) -> str:
        rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}" for rule, weight in rules
        )
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def text_statistics() -> Column:
    """A struct of the measures of ``text`` that rules may test. None of them is ever null."""
    text = text_or_empty()

    def share(part: Column, whole: Column) -> Column:
        return part / greatest(whole, lit(1))

    def measure(parts: Column) -> Column:
        n_chars = parts.n_chars
        n_words = size(parts.words)
        n_lines = size(parts.lines)
        sentence_ends = F.filter(
            parts.lines, lambda line: right(line, lit(1)).isin(*'.!?"')
        )
        # Pairs, unlike single words, do not repeat much more often as a text gets longer.
        following = F.slice(parts.words, 2, n_words)
        pairs = zip_with(
            parts.words, following, lambda first, second: xxhash64(first, second)
        )
        measures = {
            "n_words": n_words.cast("double"),
            "chars_per_word": share(n_chars, n_words),
            "words_per_line": share(n_words, n_lines),
            "repeated_pair_share": share(
                n_words - size(array_distinct(pairs)), n_words
            ),
            "repeated_line_share": share(
                n_lines - size(array_distinct(parts.lines)), n_lines
            ),
            "sentence_line_share": share(size(sentence_ends), n_lines),
        }
        for name, pattern in CHARACTER_CLASSES.items():
            measures[name] = share(regexp_count(text, lit(pattern)), n_chars)
        return struct(*(value.alias(name) for name, value in measures.items()))

    parts = struct(
        length(text).alias("n_chars"),
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        array_remove(F.split(text, "\n"), "").alias("lines"),
    )
    return _evaluate_once(parts, measure)


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 30_000,
    trees: int = 40,
    depth: int = 3,
    penalty: float = 1.0,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit on the statistics of at most ``max_examples`` documents that have a row in ``labels``.

    A higher ``penalty`` keeps fewer rules. Without any labels every score is 0.5.
    """
    sample = sample_labelled_documents(docs, labels, label, max_examples)
    measured = sample.select("doc_id", "label", inline(array(text_statistics())))
    table = measured.toArrow().sort_by("doc_id")
    targets = table["label"].to_numpy()
    statistics = {name: table[name].to_numpy() for name in table.column_names[2:]}

    # Of the rules that pick the same examples, the shortest stands for all.
    distinct: dict[bytes, Rule] = {}
    for rule in sorted(
        generate_candidate_rules(statistics, targets, trees, depth, seed), key=len
    ):
        distinct.setdefault(
            np.packbits(evaluate_rule(rule, statistics)).tobytes(), rule
        )
    rules = list(distinct.values())

    # Examples on which the same rules hold are fitted as one row.
    patterns = np.zeros(len(targets), np.int64)
    for rule in rules:
        patterns = np.unique(
            2 * patterns + evaluate_rule(rule, statistics), return_inverse=True
        )[1]
    _, firsts, examples = np.unique(patterns, return_index=True, return_counts=True)
    features = [
        np.flatnonzero(evaluate_rule(rule, statistics)[firsts]) for rule in rules
    ]
    intercept, weights = fit_lasso(
        features, np.bincount(patterns, targets), examples, penalty
    )
    return RuleEnsemble(intercept, {r: w for r, w in zip(rules, weights.tolist()) if w})


def evaluate_rule(rule: Rule, statistics: Statistics | Column) -> np.ndarray | Column:
    return reduce(and_, (condition.holds(statistics) for condition in rule))


def generate_candidate_rules(
    statistics: Statistics, targets: np.ndarray, trees: int, depth: int, seed: int
) -> Iterator[Rule]:
    """The paths to all nodes of boosted trees, each grown on a part of the rows and statistics."""
    random = np.random.default_rng(seed)
    orders = {
        name: np.argsort(values, kind="stable") for name, values in statistics.items()
    }
    margins = np.zeros(len(targets))
    for _ in range(trees):
        chances = sigmoid(margins)
        errors = targets - chances
        curvatures = chances * (1 - chances)
        is_drawn = random.random(len(targets)) < 0.7
        names = random.choice(
            list(statistics), -(-2 * len(statistics) // 3), replace=False
        )
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.ones(len(targets), bool))]
        while nodes:
            path, is_member = nodes.pop()
            is_used = is_member & is_drawn
            splits = [(0.0, 0.0, "")]
            for name in names.tolist() if len(path) < depth else ():
                rows = orders[name][is_used[orders[name]]]
                split = _find_best_split(
                    statistics[name][rows], errors[rows], curvatures[rows]
                )
                splits.append((*split, name))
            gain, threshold, name = max(splits)
            if gain <= 0:
                newton_step = errors[is_used].sum() / (curvatures[is_used].sum() + 1)
                margins[is_member] += SHRINKAGE * newton_step
                continue
            for is_above in (False, True):
                condition = Condition(name, is_above, threshold)
                longer = (*path, condition)
                nodes.append((longer, is_member & condition.holds(statistics)))
                # A later bound on the same side of a statistic is the tighter one.
                yield tuple({(c.statistic, c.is_above): c for c in longer}.values())


def _find_best_split(
    values: np.ndarray, errors: np.ndarray, curvatures: np.ndarray
) -> tuple[float, float]:
    """The gain and the threshold of the best cut through ascending values, midway in its gap."""
    cuts = np.flatnonzero(values[1:] > values[:-1])
    cuts = cuts[(cuts >= MIN_LEAF_SIZE - 1) & (cuts < len(values) - MIN_LEAF_SIZE)]
    if not len(cuts):
        return 0.0, 0.0
    error = np.cumsum(errors)
    curvature = np.cumsum(curvatures)
    gains = (
        error[cuts] ** 2 / (curvature[cuts] + 1)
        + (error[-1] - error[cuts]) ** 2 / (curvature[-1] - curvature[cuts] + 1)
        - error[-1] ** 2 / (curvature[-1] + 1)
    )
    cut = cuts[gains.argmax()]
    return float(gains.max()), float((values[cut] + values[cut + 1]) / 2)


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once per row however often it is referred to."""
    return transform(array(value), use)[0]
