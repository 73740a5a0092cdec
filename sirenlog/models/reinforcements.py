"""Predict the probability that an episode will need reinforcements from its first post."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    floor,
    hour,
    lit,
    size,
    try_element_at,
    upper,
    when,
    zeroifnull,
)

from sirenlog.analytics.episodes import build_episodes
from sirenlog.functions.text import clean
from sirenlog.functions.times import parse_timestamp, to_local_time
from sirenlog.functions.units import split_units
from sirenlog.models.tokens import TokenClassifier, tokenize_text
from sirenlog.operators.lineage import checkpoint
from sirenlog.rules import DEFAULT_ZONE

log = logging.getLogger(__name__)

# L2 penalty relative to the summed (not mean) loss, so the number of episodes a token needs to
# influence the model is independent of the training set size.
_REGULARIZATION_STRENGTH = 8.0


def extract_alarm_tokens(zone: str = DEFAULT_ZONE) -> Column:
    """Build a post's feature tokens: words, unit count, dispatch flag, account and time of day."""
    features = {
        "units": size(split_units(col("units"))),
        "dispatch": col("is_dispatch"),
        "account": col("account"),
        "watch": floor(hour(to_local_time(col("posted_at"), zone)) / 3),
    }
    feature_tokens = (
        concat_ws("=", lit(name), value) for name, value in features.items()
    )
    return concat(tokenize_text(upper(clean(col("text")))), array(*feature_tokens))


def score_episodes(
    facts: DataFrame,
    model_path: str,
    test_from: str,
    zone: str = DEFAULT_ZONE,
    max_iterations: int = 1000,
) -> DataFrame:
    """Score each episode's `risk` with a model trained on those that started before `test_from`.

    The model is saved to `model_path`. `facts` must include the `text` column. If training reaches
    `max_iterations`, a warning is logged and the saved model is marked as not converged.
    """

    def build_estimator(num_examples: int) -> LogisticRegression:
        return LogisticRegression(
            regParam=_REGULARIZATION_STRENGTH / num_examples,
            standardization=False,
            tol=1e-4,
            maxIter=max_iterations,
        )

    facts = checkpoint(facts)
    is_train = col("started_at") < parse_timestamp(lit(test_from))
    outcomes = build_episodes(facts).select(
        col("first_id").alias("tweet_id"),
        when(is_train, "train").otherwise("test").alias("split"),
        (col("n_reinforcements") > 0).alias("truth"),
    )
    alarms = outcomes.join(facts, "tweet_id").withColumn(
        "tokens", extract_alarm_tokens(zone)
    )
    examples = checkpoint(alarms.select(*outcomes.columns, "tokens"))
    train_df = examples.filter(col("split") == "train")
    model = TokenClassifier.train(train_df, build_estimator, model_path, default=False)
    if not model.converged:
        log.warning(
            "the risk model has not converged after %d iterations", max_iterations
        )
    return model.apply(examples).select(
        col("tweet_id").alias("first_id"),
        "split",
        col("truth").alias("reinforced"),
        _risk_column(),
    )


def score_alarms(
    facts: DataFrame, model_path: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Score each post's `risk` as a new alarm, using a model saved by `score_episodes`."""
    model = TokenClassifier(facts.sparkSession, model_path)
    return model.apply(facts.withColumn("tokens", extract_alarm_tokens(zone))).select(
        "tweet_id", _risk_column()
    )


def _risk_column() -> Column:
    return zeroifnull(try_element_at("chances", lit(True))).alias("risk")
