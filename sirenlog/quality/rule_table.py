"""Per-rule audit of the operator-maintained keyword table, used to prune ineffective rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, get, inline_outer, struct, when

from sirenlog.operators.keywords import with_all_rules
from sirenlog.plans.facts import get_current_posts
from sirenlog.plans.readings import with_parsed_fields
from sirenlog.quality.rules import get_reviewed_types


def audit_rules(
    posts: DataFrame, reviews: DataFrame, rule_table: DataFrame
) -> DataFrame:
    """Count the posts each rule matches and classifies, and how often reviewers agree with it.

    A rule is `unmatched` if no post contains its keyword, and `shadowed` if higher-priority rules
    classify every post it matches. Either kind can be removed without changing any post's type.
    `loses_to` is the rule that overrides it most often.
    """
    labelled_df = get_current_posts(posts).join(
        get_reviewed_types(reviews), "tweet_id", "left"
    )
    texts_df = with_parsed_fields(labelled_df).select("text_core", "reviewed_type")
    match_counts_df = (
        with_all_rules(texts_df, "text_core", rule_table)
        .withColumn("winner", get("rules", 0)["rule_id"])
        .select("reviewed_type", "winner", inline_outer("rules"))
        .groupBy("rule_id", "winner")
        .agg(
            count("*").alias("n_posts"),
            count("reviewed_type").alias("n_reviewed"),
            count_if(col("reviewed_type") == col("label")).alias("n_agreed"),
        )
    )
    is_winner = col("winner") == col("rule_id")
    winner_metrics = {
        "n_decided": "n_posts",
        "n_reviewed": "n_reviewed",
        "n_agreed": "n_agreed",
    }
    rule_stats_df = match_counts_df.groupBy("rule_id").agg(
        F.sum("n_posts").alias("n_matched"),
        *(
            F.sum(when(is_winner, col(source))).alias(name)
            for name, source in winner_metrics.items()
        ),
        F.min(when(~is_winner, struct(-col("n_posts"), "winner")))["winner"].alias(
            "loses_to"
        ),
    )
    verdict = (
        when(col("n_matched") == 0, "unmatched")
        .when(col("n_decided") == 0, "shadowed")
        .otherwise("active")
    )
    return (
        rule_table.join(rule_stats_df, "rule_id", "left")
        .fillna(0, ["n_matched", *winner_metrics])
        .withColumn("verdict", verdict)
    )
