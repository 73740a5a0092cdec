"""Incident type classifier trained on manually labelled posts.

Naive Bayes trains in a single pass and is as accurate on held-out posts as logistic regression,
which needs many iterations.
"""

import logging
from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, substring, when

from sirenlog.models.tokens import TokenClassifier, tokenize_text
from sirenlog.operators.lineage import checkpoint
from sirenlog.plans.facts import get_current_posts
from sirenlog.plans.readings import with_parsed_fields
from sirenlog.quality.rules import get_reviewed_types
from sirenlog.rules import STANDARD_RULES, ExtractionRules

log = logging.getLogger(__name__)

# Labelled posts whose id ends in one of these digits are held out for testing.
TEST_SPLIT_DIGITS = ("0", "1")

# Kept small because smoothing applies to every hashed feature, and most hash buckets are empty.
_SMOOTHING = 0.1


@dataclass(frozen=True)
class TypeClassifierResult:
    """The predicted type of every post, and test accuracies (None if the test set is empty)."""

    rows: DataFrame
    model_accuracy: float | None
    rule_accuracy: float | None


def train_type_classifier(
    posts: DataFrame,
    reviews: DataFrame,
    model_path: str,
    rules: ExtractionRules = STANDARD_RULES,
) -> TypeClassifierResult:
    """Train a model, save it to `model_path` and predict each post's type from its text alone."""
    split = (
        when(col("reviewed_type").isNull(), "unreviewed")
        .when(substring("tweet_id", -1, 1).isin(*TEST_SPLIT_DIGITS), "test")
        .otherwise("train")
    )
    joined = get_current_posts(posts).join(
        get_reviewed_types(reviews), "tweet_id", "left"
    )
    examples = checkpoint(
        with_parsed_fields(joined, rules).select(
            "tweet_id",
            split.alias("split"),
            _tokens_column(),
            col("reviewed_type").alias("truth"),
            col("tipo_incidente").alias("by_rules"),
        )
    )
    model = TokenClassifier.train(
        examples.filter(col("split") == "train"),
        lambda _: NaiveBayes(smoothing=_SMOOTHING),
        model_path,
        default=rules.unmatched_type,
    )
    test_predictions = model.apply(examples.filter(col("split") == "test"))
    accuracies = test_predictions.agg(
        _accuracy("predicted"), _accuracy("by_rules")
    ).first()
    log.info("accuracy on the test posts: model %s, keyword rules %s", *accuracies)
    predictions = model.apply(examples).withColumnRenamed("predicted", "tipo_incidente")
    return TypeClassifierResult(
        predictions.select("tweet_id", "split", "tipo_incidente"), *accuracies
    )


def predict_types(posts: DataFrame, model_path: str) -> DataFrame:
    """Predict the type of each raw post using a model saved by `train_type_classifier`."""
    tokenized = with_parsed_fields(posts).select("tweet_id", _tokens_column())
    predictions = TokenClassifier(posts.sparkSession, model_path).apply(tokenized)
    return predictions.select("tweet_id", col("predicted").alias("tipo_incidente"))


def _tokens_column() -> Column:
    return tokenize_text(col("core_upper")).alias("tokens")


def _accuracy(prediction_col: str) -> Column:
    return avg((col(prediction_col) == col("truth")).cast("int"))
