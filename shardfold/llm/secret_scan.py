"""Scan texts for credentials, using a random forest to filter out false positives.

A high-recall regex finds candidates: values assigned to names like "password", passwords in URLs, and any
long unbroken token. Most are harmless: long words, checksums, placeholders. A forest trained on labelled
findings classifies them by length, character class transitions, dictionary word coverage, document path
and surrounding words. Matching, feature extraction and scoring are all column expressions, so no row
passes through Python.

A null or empty text has no candidates, and long texts are scanned in full. A null path is treated as empty,
and a null id is reported as null. Rows are deduplicated on id, path and text; a value that recurs in a text
is reported at every position. Other columns are ignored, and an empty table yields an empty result.
Unless the training findings cover both classes, every candidate scores 0.5 and counts as a secret.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardfold.llm.corpus import row_key, sanitize_text
from shardfold.llm.forest import (
    Tree,
    train_forest,
    has_both_classes,
    sort_training_sample,
    tree_to_sql,
)
from shardfold.llm.training import NEUTRAL_SCORE
from shardfold.sources.workspace import materialize

THRESHOLD = 0.5
SAMPLE_FINDINGS = 20_000
# Number of characters on each side of a candidate to search for context words.
CONTEXT_CHARS = 48

# Words common in placeholders and identifiers. Training adds frequent words from the corpus.
COMMON_WORDS = tuple("""
    access account admin api application auth bearer builder cache change client config connection
    context controller credential data database default demo dummy empty enter env environ example factory
    fake false field file from get handler here hidden host input insert key list load local login manager
    name new none null old option pass password placeholder private provider public read redacted replace
    request required response sample secret server service session set setting some store string test
    the this todo token true type undefined user value variable with your
    """.split())

_CREDENTIAL = "pass(?:word|wd|phrase)|pwd|secret|token|credentials?|(?:api|access|auth|private|secret)[ _-]?key"
_ASSIGNMENT_PREFIX = (
    rf"""(?i:{_CREDENTIAL})["']?[ \t]{{0,8}}(?::=|=>|[:=])[ \t]{{0,8}}["']?"""
)
_URL_CREDENTIAL_PREFIX = r"://[\w.%-]{1,64}:"
_CANDIDATE = "|".join(
    (
        rf"""{_ASSIGNMENT_PREFIX}[^\s"'`,;]{{6,}}""",
        rf"{_URL_CREDENTIAL_PREFIX}[^\s@/]{{4,}}+(?=@)",
        # Skip long names ending in a credential keyword, so the first alternative matches the assigned value.
        rf"(?<![\w+/-])(?=[\w+/-]{{20}})(?![\w+/-]*?{_ASSIGNMENT_PREFIX})[\w+/-]++(?:==?(?![\w+/-]))?",
    )
)

_PATH_WORDS = {
    "path_is_example": "test|spec|fixture|mock|example|sample|docs?/|readme|tutorial",
    "path_is_settings": r"\.env|config|setting|credential|secret|deploy|prod",
    "path_is_generated": r"lock|vendor|\.sum|\.min\.|manifest|changelog",
}
_NEIGHBOUR_WORDS = {
    "near_credential": f"{_CREDENTIAL}|bearer|authoriz|login",
    "near_checksum": r"\b(?:sha\d*|md5|commit|revision|checksum|digest|hash|etag|integrity|uuid|trace)\b|[ _]id\b",
    "near_example": r"\b(?:example|sample|dummy|placeholder|replace|your|e\.g)\b",
}


@dataclass(frozen=True)
class SecretModel:
    dictionary: tuple[str, ...]
    trees: tuple[Tree, ...]


def train_secret_model(
    findings: DataFrame,
    *,
    sample_findings: int = SAMPLE_FINDINGS,
    learnt_words: int = 300,
    trees: int = 24,
    depth: int = 7,
) -> SecretModel:
    """Fit on at most `sample_findings` rows of path, before, candidate, after and a 0/1 `label`.

    The input is manually labelled output of `find_candidates`. The `learnt_words` most frequent context
    words are added to the dictionary to adapt it to the corpus's languages.
    """
    input_cols = ("path", "before", "candidate", "after")
    labelled_df = findings.select(
        *(sanitize_text(name).alias(name) for name in input_cols),
        F.col("label").cast("int"),
    )
    sample_df = (
        labelled_df.filter(F.col("label").isin(0, 1))
        .orderBy(F.xxhash64(*input_cols, "label"))
        .limit(sample_findings)
    )
    train_df = materialize(sample_df, "findings")
    if not has_both_classes(train_df):
        return SecretModel(COMMON_WORDS, (NEUTRAL_SCORE,))

    context_words = F.regexp_extract_all(
        F.lower(F.concat_ws(" ", "before", "after")), F.lit(r"\b[a-z]{3,12}\b"), 0
    )
    word_counts_df = (
        train_df.select(F.explode(context_words).alias("word")).groupBy("word").count()
    )
    top_words = [
        row["word"]
        for row in word_counts_df.orderBy(F.desc("count"), "word")
        .limit(learnt_words)
        .collect()
    ]
    dictionary = tuple(sorted({*COMMON_WORDS, *top_words}))

    features_df = materialize(
        _extract_features(train_df, dictionary).select("label", "features.*"),
        "features",
    )
    feature_cols = features_df.drop("label").columns
    return SecretModel(
        dictionary,
        train_forest(
            sort_training_sample(features_df), feature_cols, trees=trees, depth=depth
        ),
    )


def find_candidates(docs: DataFrame, path: str = "path") -> DataFrame:
    """Return one row per candidate: doc_id, path, start (0-based character offset), before, candidate and after."""
    texts_df = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        sanitize_text(path).alias("path"),
        sanitize_text().alias("text"),
    ).filter(F.col("text").rlike(_CANDIDATE))
    # Gaps and matches alternate, so a running sum of their lengths gives each match's offset.
    split_df = texts_df.select(
        "doc_id",
        "path",
        row_key().alias("row_key"),
        F.split("text", _CANDIDATE).alias("gap"),
        F.regexp_extract_all("text", F.lit(_CANDIDATE), 0).alias("match"),
    ).withColumn("next_gap", F.slice("gap", 2, F.size("gap")))
    exploded_df = split_df.select(
        "doc_id",
        "path",
        "row_key",
        F.posexplode(F.arrays_zip("gap", "match", "next_gap")),
    )
    matches_df = exploded_df.filter(F.isnotnull("col.match")).select(
        "doc_id",
        "path",
        "row_key",
        "pos",
        "col.match",
        F.regexp_extract(
            "col.match", f"^(?:{_ASSIGNMENT_PREFIX}|{_URL_CREDENTIAL_PREFIX})", 0
        ).alias("lead"),
        (F.length("col.gap") + F.length("col.match")).alias("advance"),
        F.right("col.gap", F.lit(CONTEXT_CHARS)).alias("gap_end"),
        F.left("col.next_gap", F.lit(CONTEXT_CHARS)).alias("after"),
    )
    end_offset = F.sum("advance").over(
        Window.partitionBy("row_key", "path").orderBy("pos")
    )
    candidate = F.substr("match", F.length("lead") + 1)
    return matches_df.distinct().select(
        "doc_id",
        "path",
        (end_offset - F.length(candidate)).alias("start"),
        F.right(F.concat("gap_end", "lead"), F.lit(CONTEXT_CHARS)).alias("before"),
        candidate.alias("candidate"),
        "after",
    )


def score_candidates(candidates: DataFrame, model: SecretModel) -> DataFrame:
    """Add `score`, the probability that the candidate is a real secret, averaged over the trees."""
    features_df = _extract_features(candidates, model.dictionary).select(
        F.struct(*candidates.columns).alias("row"), "features.*"
    )
    tree_scores = F.array(*(F.expr(tree_to_sql(tree)) for tree in model.trees))
    total = F.aggregate(tree_scores, F.lit(0.0), lambda acc, score: acc + score)
    # Without the explode, predicate pushdown on the score would duplicate the feature expressions in every tree node.
    return features_df.select(
        "row.*", F.explode(F.array(total / len(model.trees))).alias("score")
    )


def find_secrets(
    docs: DataFrame,
    model: SecretModel,
    *,
    path: str = "path",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return candidates scoring at least `threshold`: doc_id, start, length, preview and score. Secrets are redacted."""
    secrets_df = score_candidates(find_candidates(docs, path), model).filter(
        F.col("score") >= threshold
    )
    length = F.length("candidate")
    preview = F.concat(
        F.left("candidate", F.least(F.floor(length / 5).cast("int"), F.lit(4))),
        F.lit("…"),
    )
    return secrets_df.select(
        "doc_id",
        "start",
        length.cast("bigint").alias("length"),
        preview.alias("preview"),
        "score",
    )


def _extract_features(candidates: DataFrame, dictionary: Sequence[str]) -> DataFrame:
    """Add the `features` struct column."""
    safe_length = F.greatest(F.length("candidate"), F.lit(1))

    def match_rate(pattern: str) -> Column:
        return F.regexp_count("candidate", F.lit(pattern)) / safe_length

    dictionary_pattern = "|".join(
        rf"\Q{word}\E" for word in sorted(dictionary, key=len, reverse=True)
    )
    context = F.lower(F.concat_ws(" ", "before", "after"))
    features = {
        "length": F.length("candidate"),
        "letter_digit_turns": match_rate(r"\p{L}(?=\d)|\d(?=\p{L})"),
        "case_turns": match_rate(r"\p{Ll}(?=\p{Lu})"),
        "symbol_turns": match_rate(r"[\p{L}\d](?=[^\p{L}\d])|[^\p{L}\d](?=[\p{L}\d])"),
        "vowel_turns": match_rate(
            r"(?i)[aeiou](?=[a-z&&[^aeiou]])|[a-z&&[^aeiou]](?=[aeiou])"
        ),
        "digit_runs": match_rate(r"\d(?=\d)"),
        "repeats": match_rate(r"(.)(?=\1)"),
        "hex_runs": match_rate(r"\p{XDigit}(?=\p{XDigit})"),
        "dictionary_coverage": 1
        - F.length(F.regexp_replace(F.lower("candidate"), dictionary_pattern, ""))
        / safe_length,
        **{
            name: F.lower("path").rlike(pattern)
            for name, pattern in _PATH_WORDS.items()
        },
        **{name: context.rlike(pattern) for name, pattern in _NEIGHBOUR_WORDS.items()},
        "is_assigned": F.col("before").rlike(
            rf"(?:{_ASSIGNMENT_PREFIX}|{_URL_CREDENTIAL_PREFIX})\z"
        ),
    }
    features_struct = F.struct(
        *(value.cast("double").alias(name) for name, value in features.items())
    )
    return candidates.withColumn("features", features_struct)
