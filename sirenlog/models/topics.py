"""Cluster the posts that no rule classifies into topics, as candidates for new incident types.

Dispatchers use stock phrases, so clustering runs on distinct token sets, weighted by post count.
There is no vocabulary cutoff. Each word is weighted by the log of its document frequency, so typos
and names have little effect on a feature vector.
"""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer, StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_repeat,
    asc,
    bool_or,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    flatten,
    lit,
    log2,
    max_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from sirenlog.functions.addresses import remove_addresses
from sirenlog.models.tokens import build_hashing_tf, tokenize_text
from sirenlog.operators.joins import lookup_join
from sirenlog.operators.lineage import checkpoint, filter_without_pushdown
from sirenlog.operators.numbering import top_n
from sirenlog.plans.facts import get_current_posts
from sirenlog.plans.readings import with_parsed_fields
from sirenlog.rules import CLOSING_PHRASES, STANDARD_RULES, ExtractionRules

# Number of hashed features. Every centroid is a dense vector of this size.
_NUM_FEATURES = 1 << 12

# Minimum share of a topic's posts that must contain a word for it to be a top word.
_MIN_TOP_WORD_SHARE = 0.2

# A poor initialization merges several topics into one cluster, so keep the best of a few runs.
_NUM_RESTARTS = 3

_MAX_COPIES = 10_000
_NO_TOKENS_CLUSTER = -1


@dataclass(frozen=True)
class TopicResult:
    """One summary row per topic, largest first, and the `topic` of each unclassified post."""

    themes: DataFrame
    posts: DataFrame


def find_topics(
    posts: DataFrame,
    topics: int = 40,
    num_top_words: int = 5,
    rules: ExtractionRules = STANDARD_RULES,
) -> TopicResult:
    """Group unclassified posts into up to `topics` clusters, each with top words and an example.

    Posts are compared by their words, excluding addresses and closing phrases, or by radio code if
    they contain nothing else. Posts with neither form one extra topic, so every post is assigned.
    """
    unclassified = checkpoint(_get_unclassified_posts(posts, rules))
    total_posts = unclassified.count()
    texts = checkpoint(_build_weighted_texts(unclassified))
    clustered = checkpoint(_assign_clusters(texts, total_posts, topics))

    largest_first = [desc("n_posts"), asc("typical_words"), asc("cluster")]
    summaries = top_n(
        _summarise_clusters(clustered, total_posts, num_top_words),
        "topic",
        largest_first,
        topics + 1,
    )
    topic_lookup = clustered.join(summaries, "cluster").select("said", "topic")
    assignments = lookup_join(unclassified, topic_lookup, ["said"]).select(
        "tweet_id", "topic"
    )
    return TopicResult(summaries.drop("cluster"), assignments)


def _get_unclassified_posts(posts: DataFrame, rules: ExtractionRules) -> DataFrame:
    stop_words = StopWordsRemover.loadDefaultStopWords("spanish")
    ignored_words = " ".join([*stop_words, *rules.unit_kinds, *CLOSING_PHRASES]).upper()
    tokens = tokenize_text(remove_addresses(col("core_upper")))
    content_tokens = sort_array(array_except(tokens, tokenize_text(lit(ignored_words))))
    parsed = with_parsed_fields(get_current_posts(posts), rules)
    return filter_without_pushdown(
        parsed, col("tipo_incidente") == rules.unmatched_type
    ).select("tweet_id", "text_clean", content_tokens.alias("said"))


def _build_weighted_texts(posts: DataFrame) -> DataFrame:
    """Return one row per distinct token set (`said`), with `tokens` repeated by their weight."""
    texts = checkpoint(
        posts.groupBy("said")
        .agg(count("*").alias("n_posts"), F.min("text_clean").alias("example"))
        .withColumn("wording", monotonically_increasing_id())
    )
    occurrences = texts.select("wording", "n_posts", explode("said").alias("token"))
    doc_freqs = occurrences.groupBy("token").agg(F.sum("n_posts").alias("n_with"))
    is_word = ~col("token").contains("-")
    repeated_token = array_repeat("token", log2(2 * col("n_with")).cast("int"))
    tokens = when(
        bool_or(is_word & (col("n_with") > 1)),
        collect_list(when(is_word, repeated_token)),
    ).otherwise(collect_list(repeated_token))
    with_doc_freqs = lookup_join(occurrences, doc_freqs, ["token"])
    weighted_tokens = with_doc_freqs.groupBy("wording").agg(
        flatten(tokens).alias("tokens")
    )
    return texts.join(weighted_tokens, "wording", "left").drop("wording")


def _assign_clusters(texts: DataFrame, total_posts: int, topics: int) -> DataFrame:
    """Assign each text a `cluster` using weighted k-means."""
    without_tokens = texts.filter(col("tokens").isNull()).withColumn(
        "cluster", lit(_NO_TOKENS_CLUSTER)
    )
    with_tokens = texts.filter(col("tokens").isNotNull())
    if with_tokens.isEmpty():
        return without_tokens
    term_freqs = (
        build_hashing_tf(_NUM_FEATURES).setOutputCol("counts").transform(with_tokens)
    )
    vectors = Normalizer(inputCol="counts", outputCol="features").transform(term_freqs)

    # Spark ignores weights when sampling initial centroids, so most would land on the many rare
    # texts. Replicate frequent texts, splitting their weight, so they are sampled proportionally.
    num_copies = ceil(col("n_posts") / total_posts * _MAX_COPIES)
    weights = array_repeat(col("n_posts") / num_copies, num_copies.cast("int"))
    points = vectors.select("features", explode(weights).alias("weight"))
    kmeans = KMeans(k=topics, weightCol="weight", predictionCol="cluster", tol=0.01)
    models = (kmeans.setSeed(seed).fit(points) for seed in range(_NUM_RESTARTS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return (
        best_model.transform(vectors)
        .select(without_tokens.columns)
        .union(without_tokens)
    )


def _summarise_clusters(
    clustered: DataFrame, total_posts: int, num_top_words: int
) -> DataFrame:
    """Return one row per cluster, with an `example` from its most frequent token set."""
    cluster_stats = clustered.groupBy("cluster").agg(
        F.sum("n_posts").alias("n_posts"),
        max_by("example", struct("n_posts", "example")).alias("example"),
    )
    ranked_words = sort_array(collect_list(struct(-col("n_with"), "word")))
    top_words = (
        clustered.withColumn("word", explode(array_distinct("tokens")))
        .groupBy("cluster", "word")
        .agg(F.sum("n_posts").alias("n_with"))
        .join(cluster_stats, "cluster")
        .filter(col("n_with") >= _MIN_TOP_WORD_SHARE * col("n_posts"))
        .groupBy("cluster")
        .agg(F.slice(ranked_words["word"], 1, num_top_words).alias("typical"))
    )
    return cluster_stats.join(top_words, "cluster", "left").select(
        "cluster",
        "n_posts",
        (col("n_posts") / total_posts).alias("share"),
        concat_ws(", ", "typical").alias("typical_words"),
        "example",
    )
