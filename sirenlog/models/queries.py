"""Entry points that train and apply models on a data directory, saving them to a scratch path."""

from pyspark.sql import DataFrame, SparkSession

from sirenlog.folders import scratch_path
from sirenlog.models.forecast import backtest
from sirenlog.models.incident_types import train_type_classifier
from sirenlog.models.reinforcements import score_episodes
from sirenlog.models.topics import find_topics
from sirenlog.plans.facts import build_facts
from sirenlog.sources.tables import read_table


def learned_incident_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the type of every post using a model trained on the manually reviewed posts."""
    posts, reviews = (
        read_table(spark, data_dir, name) for name in ("raw_posts", "post_reviews")
    )
    return train_type_classifier(posts, reviews, scratch_path(spark, "model")).rows


def reinforcement_risk(
    spark: SparkSession, data_dir: str, test_from: str = "2025-04-01T00:00:00Z"
) -> DataFrame:
    """Predict the probability that each episode needs reinforcements from its first post alone."""
    facts = build_facts(read_table(spark, data_dir, "raw_posts"), keep=["text"])
    return score_episodes(facts, scratch_path(spark, "model"), test_from)


def unclassified_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topics of unclassified posts, each with its top words and an example."""
    return find_topics(read_table(spark, data_dir, "raw_posts")).themes
