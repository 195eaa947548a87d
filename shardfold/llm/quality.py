"""A quality classifier built from a few interpretable rules (RuleFit; Friedman and Popescu, 2008).

Shallow trees are trained on document-level text statistics. The path to each node is a rule: a
conjunction of bounds on those statistics. Lasso logistic regression weights the rules and drops most of
them. The rest are compiled into one column expression, so scoring is a single scan inside the JVM.

A null text is treated as empty; all its statistics are zero, and it is scored normally. There is no length
limit. Identical texts get identical scores, one per row, and an empty table yields an empty result. Unless
the labels cover both classes, there are no rules and every score is 0.5. Scores depend only on `text`.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardfold.llm.arrays import sigmoid
from shardfold.llm.corpus import sanitize_text
from shardfold.llm.forest import (
    Split,
    Tree,
    train_forest,
    has_both_classes,
    sort_training_sample,
)
from shardfold.llm.training import labelled_sample
from shardfold.sources.workspace import materialize

THRESHOLD = 0.5
SAMPLE_PER_CLASS = 10_000

_LASSO_ITERATIONS = 1500


@dataclass(frozen=True, order=True)
class Rule:
    """A conjunction of bounds, each a statistic, `<=` or `>`, and a threshold. `str()` gives a SQL predicate."""

    bounds: tuple[tuple[str, str, float], ...]

    def __str__(self) -> str:
        return " AND ".join(
            f"{statistic} {op} {threshold!r}D"
            for statistic, op, threshold in self.bounds
        )

    def holds_for(self, sample: pa.Table) -> np.ndarray:
        masks = [
            (sample[statistic].to_numpy() > threshold) == (op == ">")
            for statistic, op, threshold in self.bounds
        ]
        return np.logical_and.reduce(masks)


@dataclass(frozen=True)
class RuleEnsemble:
    """A fitted RuleFit model. `weights` maps each rule to its log-odds contribution, largest magnitude first."""

    intercept: float
    weights: Mapping[Rule, float]

    def probability(self) -> Column:
        """Build the score expression over the text statistic columns."""
        terms = [
            f"if({rule}, {weight!r}D, 0D)" for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-F.expr(" + ".join([f"{self.intercept!r}D", *terms]))))


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    per_class: int = SAMPLE_PER_CLASS,
    trees: int = 30,
    depth: int = 4,
    penalty: float = 0.0005,
) -> RuleEnsemble:
    """Fit on at most `per_class` labelled documents of each class. A higher L1 `penalty` keeps fewer rules."""
    sample_df = labelled_sample(docs, labels, label, per_class)
    train_df = sort_training_sample(
        materialize(compute_text_statistics(sample_df, "label", "weight"), "statistics")
    )
    if not has_both_classes(train_df):
        return RuleEnsemble(0.0, {})
    forest = train_forest(
        train_df, train_df.drop("label", "weight").columns, trees=trees, depth=depth
    )
    table = train_df.toArrow()
    # Deduplicate rules that match the same sample rows, keeping the one with the fewest bounds.
    longest_first = sorted(
        {rule for tree in forest for rule in extract_path_rules(tree)},
        key=lambda r: (-len(r.bounds), r),
    )
    rules = list(
        {rule.holds_for(table).tobytes(): rule for rule in longest_first}.values()
    )
    rule_matrix = (
        np.array([rule.holds_for(table) for rule in rules], bool)
        .reshape(len(rules), len(table))
        .T
    )
    intercept, *weights = fit_lasso(
        rule_matrix, table["label"].to_numpy(), table["weight"].to_numpy(), penalty
    ).tolist()
    ranked_rules = sorted(zip(rules, weights), key=lambda pair: -abs(pair[1]))
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in ranked_rules if weight}
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return one row per document: doc_id, and the probability of label 1 as `score`."""
    return compute_text_statistics(docs, "doc_id").select(
        "doc_id", model.probability().alias("score")
    )


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows scoring at least `threshold`, with all their columns. Requires no join or shuffle."""
    stats_df = compute_text_statistics(
        docs.select(F.struct("*").alias("row"), "text"), "row"
    )
    # Without the explode, the filter would recompute each statistic for every rule that references it.
    scored_df = stats_df.select(
        "row", F.explode(F.array(model.probability())).alias("score")
    )
    return scored_df.filter(F.col("score") >= threshold).select("row.*")


def compute_text_statistics(docs: DataFrame, *keep_cols: str) -> DataFrame:
    """Return `keep_cols` along with language-independent statistics for each text."""
    texts_df = docs.select(*keep_cols, sanitize_text().alias("text"))
    tokenized_df = texts_df.withColumns(
        {"tokens": _split_text(r"\s+"), "rows": _split_text("\n")}
    )
    counts = {
        "characters": F.length("text"),
        "words": F.size("tokens"),
        "distinct_words": F.size(F.array_distinct("tokens")),
        "lines": F.size("rows"),
        "distinct_lines": F.size(F.array_distinct("rows")),
        "closed_lines": F.size(
            F.filter(
                "rows", lambda line: F.right(F.rtrim(line), F.lit(1)).isin(*'.!?"。')
            )
        ),
        "short_words": F.size(F.filter("tokens", lambda word: F.length(word) <= 3)),
        # Strip lowercase letters and whitespace. The result is short, so repeated regex counts over it are cheap.
        "marks": F.array_join(
            F.regexp_extract_all("text", F.lit(r"[^a-z\s\p{Ll}\p{Lo}\p{M}]+"), 0), ""
        ),
    }
    # The generator stops Spark from duplicating these counts in every expression that uses them.
    counts_df = tokenized_df.select(
        *keep_cols,
        F.inline(
            F.array(F.struct(*(count.alias(name) for name, count in counts.items())))
        ),
    )

    def count_marks(pattern: str) -> Column:
        return F.regexp_count("marks", F.lit(pattern))

    def safe_divide(numerator: Column, denominator_col: str) -> Column:
        return numerator / F.greatest(F.col(denominator_col), F.lit(1))

    statistics = {
        "words": F.col("words"),
        "characters_per_word": safe_divide(F.col("characters"), "words"),
        "words_per_line": safe_divide(F.col("words"), "lines"),
        "short_word_share": safe_divide(F.col("short_words"), "words"),
        "repeated_word_share": safe_divide(
            F.col("words") - F.col("distinct_words"), "words"
        ),
        "repeated_line_share": safe_divide(
            F.col("lines") - F.col("distinct_lines"), "lines"
        ),
        "closed_line_share": safe_divide(F.col("closed_lines"), "lines"),
        "symbols_per_word": safe_divide(count_marks(r"[\p{S}#%&*@_\\{}\[\]]"), "words"),
        "stops_per_word": safe_divide(count_marks(r"[.!?,;:。，]"), "words"),
        "digit_share": safe_divide(count_marks(r"\p{N}"), "characters"),
        "capital_share": safe_divide(count_marks(r"\p{Lu}"), "characters"),
    }
    return counts_df.select(
        *keep_cols,
        *(value.cast("double").alias(name) for name, value in statistics.items()),
    )


def extract_path_rules(
    tree: Tree, bounds: Mapping[tuple[str, str], float] | None = None
) -> Iterator[Rule]:
    """Yield a rule for the path to each non-root node. A deeper bound on a statistic replaces a looser one."""
    if bounds:
        yield Rule(
            tuple(
                sorted(
                    (*feature_op, threshold) for feature_op, threshold in bounds.items()
                )
            )
        )
    if isinstance(tree, Split):
        for op, branch in (("<=", tree.at_most), (">", tree.above)):
            yield from extract_path_rules(
                branch, {**(bounds or {}), (tree.feature, op): tree.threshold}
            )


def fit_lasso(
    rule_matrix: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit an intercept and one coefficient per Boolean column by accelerated proximal gradient descent (FISTA).

    Minimises the weighted mean logistic loss plus `penalty` times the L1 norm of the coefficients.
    """
    # Most documents match the same rules, so deduplicate rows and sum their weights first.
    rows = np.column_stack([rule_matrix, labels.astype(bool)])
    _, unique_idx, inverse_idx = np.unique(
        np.packbits(rows, axis=1), axis=0, return_index=True, return_inverse=True
    )
    row_weights = np.bincount(inverse_idx, weights) / weights.sum()
    labels = labels[unique_idx]
    means = row_weights @ rule_matrix[unique_idx]
    design = np.column_stack(
        [np.ones(len(row_weights)), rule_matrix[unique_idx] - means]
    )
    step_size = 4 / np.linalg.eigvalsh(design.T * row_weights @ design)[-1]
    shrinkage = step_size * penalty * (np.arange(design.shape[1]) > 0)
    coefs = lookahead = np.zeros(design.shape[1])
    for step in range(_LASSO_ITERATIONS):
        updated = lookahead - step_size * (
            (row_weights * (sigmoid(design @ lookahead) - labels)) @ design
        )
        prev_coefs = coefs
        coefs = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        lookahead = coefs + step / (step + 3) * (coefs - prev_coefs)
    return np.append(coefs[0] - means @ coefs[1:], coefs[1:])


def _split_text(separator: str) -> Column:
    return F.array_remove(F.split("text", separator), "")
