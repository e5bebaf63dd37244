"""Allow or block URLs using rules and logistic regression on hashed character n-grams.

MLlib fits the model in the JVM, and scoring is a single column expression with no shuffle.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Literal, NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.llm.frames import checkpoint
from stockwright.llm.texts import ascii_lower

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)
N_FEATURES = 1 << 16
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow or block rule for a lowercase host and its subdomains. ``path`` is a prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """Log-odds of blocking: the intercept plus the weights of a URL's distinct features."""

    intercept: float
    weights: dict[int, float] = field(default_factory=dict)

    def block_probability(self, url: Column) -> Column:
        weights_json = json.dumps(
            [self.weights.get(feature, 0) for feature in range(N_FEATURES)]
        )
        weights = F.from_json(F.lit(weights_json), "array<double>")
        log_odds = F.aggregate(
            url_features(url),
            F.lit(self.intercept),
            lambda acc, index: acc + F.get(weights, index),
        )
        return 1 / (1 + F.exp(-log_odds))


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def url_features(url: Column) -> Column:
    """Return the distinct character n-gram hashes, hashing the host and path separately."""

    def hash_ngrams(name: str, part: Column, size: int) -> Column:
        padded = F.concat(F.lit("^"), part, F.lit("$"))
        ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{size}}}))."), 1)
        return F.transform(
            ngrams, lambda ngram: F.pmod(F.hash(F.lit(name), ngram), N_FEATURES)
        )

    parts = {"host": url_host(url), "path": url_path(url)}
    hashes = (
        hash_ngrams(name, part, size)
        for name, part in parts.items()
        for size in NGRAM_SIZES
    )
    return F.array_distinct(F.concat(*hashes))


def fit_url_model(
    labelled_df: DataFrame, max_examples: int = 20_000, regularization: float = 0.01
) -> UrlModel:
    """Fit a URL classifier on a DataFrame with ``url`` and ``verdict`` columns.

    At most ``max_examples`` distinct rows are sampled by hash. Rows with a null URL or a verdict
    other than allow or block are ignored. If the sample has only one class, the model always
    predicts it; if the sample is empty, the model allows everything.
    """
    valid_df = labelled_df.filter(
        F.col("url").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK)
    )
    encoded_df = valid_df.select(
        "url", (F.col("verdict") == BLOCK).cast("double").alias("label")
    )
    sample_df = (
        encoded_df.distinct()
        .orderBy(F.xxhash64("url"), "url", "label")
        .limit(max_examples)
    )
    ngrams = url_features(F.col("url")).cast("array<string>")
    train_df = checkpoint(sample_df.select("label", ngrams.alias("ngrams")))
    labels = {row.label for row in train_df.select("label").distinct().collect()}
    if len(labels) < 2:
        return UrlModel(float("inf") if labels == {1.0} else float("-inf"))
    vectorizer = CountVectorizer(
        inputCol="ngrams", outputCol="features", vocabSize=N_FEATURES
    )
    vectorizer_model = vectorizer.fit(train_df)
    lr = LogisticRegression(regParam=regularization, standardization=False)
    lr_model = lr.fit(vectorizer_model.transform(train_df))
    weights = zip(
        map(int, vectorizer_model.vocabulary), lr_model.coefficients.toArray().tolist()
    )
    return UrlModel(lr_model.intercept, dict(weights))


def classify_urls(
    pages_df: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict`` for each ``url``.

    The longest matching rule applies, with ties going to the first. If none matches, ``rule`` is
    null and the model blocks above ``threshold``. A URL that is null or has no ``://`` has an empty
    host and path and falls back to the model. Rows are scored independently, regardless of length.
    """
    url = F.col("url")
    rule = _match_longest_rule(url, rules)
    scored_df = pages_df.withColumns(
        {
            "host": url_host(url),
            "path": url_path(url),
            "rule": rule["name"],
            "block_probability": model.block_probability(url),
        }
    )
    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return scored_df.withColumn("verdict", F.coalesce(rule["verdict"], model_verdict))


def _match_longest_rule(url: Column, rules: Sequence[UrlRule]) -> Column:
    dotted_host = F.concat(F.lit("."), url_host(url))
    path = url_path(url)
    matches = (
        F.when(
            dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    return F.coalesce(*matches, F.lit(None).cast("struct<name:string,verdict:string>"))
