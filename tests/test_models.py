"""Tests for model quality on held-out data and for data leakage into training."""

from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from statistics import mean

import pytest

from sirenlog.analytics.sql import EPISODES
from sirenlog.functions.times import DAY
from sirenlog.models import queries
from sirenlog.models.forecast import backtest
from sirenlog.models.incident_types import predict_types, train_type_classifier
from sirenlog.models.reinforcements import score_alarms, score_episodes
from sirenlog.models.tokens import TokenClassifier
from sirenlog.models.topics import find_topics
from sirenlog.plans.facts import build_facts
from sirenlog.plans.sql import CURRENT_POSTS
from sirenlog.quality.sql import REVIEWED_POSTS
from sirenlog.schemas import CURATED_SCHEMA, POST_SCHEMA, REVIEW_SCHEMA
from sirenlog.sources.tables import read_table
from tests.compare import collect_sorted_column, fetch_sql_rows
from tests.rows import NOON, make_df, make_incident, make_post, format_api_timestamp


def make_reviews_df(spark, labels):
    rows = [
        {"tweet_id": tweet_id, "reviewed_at": NOON, "label": labels[tweet_id]}
        for tweet_id in labels
    ]
    return make_df(spark, REVIEW_SCHEMA, rows)


def test_type_classifier_outperforms_rules_on_held_out_posts(
    spark, supplied_dir, tmp_path
):
    tables = (
        read_table(spark, supplied_dir, name) for name in ("raw_posts", "post_reviews")
    )
    result = train_type_classifier(*tables, f"{tmp_path}/model")
    predictions = dict(result.rows.filter("split = 'test'").drop("split").collect())
    reviewed_sql = f"select tweet_id, tipo_incidente, label from {REVIEWED_POSTS}"
    held_out = [
        row
        for row in fetch_sql_rows(reviewed_sql, supplied_dir)
        if row[0].endswith(("0", "1"))
    ]

    assert len(predictions) == len(held_out)
    model_accuracy = mean(
        predictions[tweet_id] == label for tweet_id, _, label in held_out
    )
    rule_accuracy = mean(rule_type == label for _, rule_type, label in held_out)
    assert (result.model_accuracy, result.rule_accuracy) == pytest.approx(
        (model_accuracy, rule_accuracy)
    )
    assert model_accuracy >= rule_accuracy + 0.1


def test_type_classifier_uses_only_training_labels_and_is_saved(spark, tmp_path):
    texts = {
        "2": "panal",
        "3": "panal",
        "4": "granizo",
        "5": "granizo",
        "10": "Panal",
        "99": None,
    }
    labels = {
        "2": "Abejas",
        "3": "Abejas",
        "4": "Temporal",
        "5": "Temporal",
        "10": "Reservada",
    }
    posts_df = make_df(
        spark,
        POST_SCHEMA,
        [make_post(None), *(make_post(*pair) for pair in texts.items())],
    )
    result = train_type_classifier(
        posts_df, make_reviews_df(spark, labels), str(tmp_path)
    )

    predictions = {
        tweet_id: (split, label) for tweet_id, split, label in result.rows.collect()
    }
    assert predictions.keys() == texts.keys()
    assert (predictions["4"], predictions["10"]) == (
        ("train", "Temporal"),
        ("test", "Abejas"),
    )
    assert predictions["99"] in {("unreviewed", "Abejas"), ("unreviewed", "Temporal")}
    new_posts_df = make_df(spark, POST_SCHEMA, [make_post("7", "Mucho granizo")])
    assert predict_types(new_posts_df, str(tmp_path)).collect() == [("7", "Temporal")]


def test_type_classifier_handles_many_classes_with_one_example_each(spark, tmp_path):
    words = {
        f"{n}5": "".join(chr(ord("a") + int(digit)) for digit in str(n))
        for n in range(101)
    }
    posts_df = make_df(spark, POST_SCHEMA, [make_post(*pair) for pair in words.items()])
    result = train_type_classifier(
        posts_df, make_reviews_df(spark, words), str(tmp_path)
    )
    assert dict(result.rows.drop("split").collect()) == words


def test_type_classifier_falls_back_to_default_type_without_training_labels(
    spark, tmp_path
):
    posts_df = make_df(spark, POST_SCHEMA, [make_post("1"), make_post("2")])
    result = train_type_classifier(
        posts_df, make_reviews_df(spark, {"1": "Reservada"}), str(tmp_path)
    )
    assert collect_sorted_column(result.rows, "tipo_incidente") == ["Incidente"] * 2


def test_risk_model_meets_auc_threshold_on_held_out_episodes(spark, supplied_dir):
    scored_rows = queries.reinforcement_risk(spark, supplied_dir).collect()
    outcomes_sql = f"""
        select first_id, if(started_at < '2025-04-01', 'train', 'test'), n_reinforcements > 0
        from ({EPISODES})"""
    assert sorted(row[:3] for row in scored_rows) == sorted(
        fetch_sql_rows(outcomes_sql, supplied_dir)
    )
    assert all(0 <= row.risk <= 1 for row in scored_rows)

    held_out = [row for row in scored_rows if row.split == "test"]
    negative_scores = sorted(row.risk for row in held_out if not row.reinforced)
    positive_scores = [row.risk for row in held_out if row.reinforced]
    ranks = [
        (bisect_left(negative_scores, risk) + bisect_right(negative_scores, risk)) / 2
        for risk in positive_scores
    ]
    assert mean(ranks) / len(negative_scores) >= 0.7


def test_later_posts_of_held_out_episodes_do_not_leak_into_risk_scores(spark, tmp_path):
    texts = ["BODEGA SUR B-1", "BASURA SUR B-1"] * 10
    alarms = [
        make_post(f"a{day}", text, at=day * DAY) for day, text in enumerate(texts)
    ]
    reinforcements = [
        make_post(f"r{day}", f"SALE Q-1 A {texts[0]}", at=day * DAY + 9)
        for day in range(0, 20, 2)
    ]

    def compute_risks(posts, model_dir):
        facts_df = build_facts(make_df(spark, POST_SCHEMA, posts), keep=["text"])
        scored_df = score_episodes(
            facts_df,
            f"{tmp_path}/{model_dir}",
            test_from=format_api_timestamp(12 * DAY),
        )
        return dict(scored_df.select("first_id", "risk").collect())

    full_data_risks = compute_risks(alarms + reinforcements, "knowing")
    assert full_data_risks == pytest.approx(
        compute_risks(alarms + reinforcements[:6], "blind")
    )
    assert full_data_risks["a18"] > 0.5 > full_data_risks["a19"]

    alarm_scores_df = score_alarms(
        build_facts(make_df(spark, POST_SCHEMA, alarms), keep=["text"]),
        f"{tmp_path}/blind",
    )
    assert full_data_risks == pytest.approx(dict(alarm_scores_df.collect()))


def test_risk_model_learns_low_volume_account_and_reports_convergence(spark, tmp_path):
    accounts = ["chico"] * 20 + ["norte"] * 5000
    posts = [
        make_post(f"a{n}", f"SUR {n}", source_username=account)
        for n, account in enumerate(accounts)
    ]
    reinforced_indices = (
        n for n, account in enumerate(accounts) if account == "chico" or n % 10 == 0
    )
    posts += [
        make_post(f"r{n}", f"SALE Q-1 A SUR {n}", at=9, source_username=accounts[n])
        for n in reinforced_indices
    ]
    facts_df = build_facts(make_df(spark, POST_SCHEMA, posts), keep=["text"])

    scored_df = score_episodes(facts_df, f"{tmp_path}/whole", format_api_timestamp(DAY))
    risks = dict(scored_df.select("first_id", "risk").collect())
    unseen_account_df = build_facts(
        make_df(spark, POST_SCHEMA, [make_post("1", "SUR 1", source_username="x")]),
        keep=["text"],
    )
    assert (
        risks["a0"]
        > 1.5 * score_alarms(unseen_account_df, f"{tmp_path}/whole").first().risk
    )
    assert TokenClassifier(spark, f"{tmp_path}/whole").converged

    score_episodes(
        facts_df, f"{tmp_path}/cut", format_api_timestamp(DAY), max_iterations=1
    )
    assert not TokenClassifier(spark, f"{tmp_path}/cut").converged


def test_held_out_days_do_not_leak_into_forecast(spark):
    def compute_forecasts(days):
        rows = [make_incident(fecha=date(2024, 1, 1) + timedelta(day)) for day in days]
        return dict(
            backtest(make_df(spark, CURATED_SCHEMA, rows))
            .select("fecha", "forecast")
            .collect()
        )

    baseline = compute_forecasts(range(90))
    assert list(baseline.values()) == [1.0] * 28
    assert compute_forecasts([*range(90), *[62, 80, 89] * 50]) == baseline
    assert list(compute_forecasts(range(5)).values()) == [0.0] * 5


def test_topics_group_posts_by_description_not_address(spark):
    descriptions = ["ENJAMBRE DE ABEJAS"] * 12 + ["Árbol caído"] * 8 + ["INCENDIO"] * 5
    texts = [
        f"{description} - CALLE {('SUR', 'NORTE')[n % 2]} {n}"
        for n, description in enumerate(descriptions)
    ]
    posts_df = make_df(
        spark,
        POST_SCHEMA,
        [make_post(str(n), text) for n, text in enumerate([*texts, None])],
    )
    result = find_topics(posts_df, topics=2)
    assert result.themes.select("topic", "n_posts", "typical_words").collect() == [
        (1, 12, "ABEJAS, ENJAMBRE"),
        (2, 8, "ARBOL, CAIDO"),
        (3, 1, ""),
    ]
    topic_by_id = dict(result.posts.collect())
    assert [topic_by_id.get(str(n)) for n in range(26)] == [1] * 12 + [2] * 8 + [
        None
    ] * 5 + [3]


def test_rare_topic_has_typical_words(spark):
    descriptions = ["ENJAMBRE DE ABEJAS"] * 12_000 + ["ASCENSOR DETENIDO"] * 20
    posts_df = make_df(
        spark,
        POST_SCHEMA,
        [make_post(str(n), text) for n, text in enumerate(descriptions)],
    )
    topics_df = find_topics(posts_df).themes.select("n_posts", "typical_words")
    assert dict(topics_df.collect()) == {
        12_000: "ABEJAS, ENJAMBRE",
        20: "ASCENSOR, DETENIDO",
    }


def test_each_common_phrase_in_supplied_posts_has_a_topic(spark, supplied_dir):
    topic_words = collect_sorted_column(
        queries.unclassified_topics(spark, supplied_dir), "typical_words"
    )
    expected_phrases = {
        "ABEJAS, ENJAMBRE",
        "ARBOL, CAIDO",
        "ANEGADA, CALZADA",
        "GAS, OLOR",
        "SOCAVON",
    }
    assert expected_phrases <= set(topic_words)


def test_topic_sizes_sum_to_unclassified_post_count(spark, data_dir):
    unclassified_count_sql = (
        f"select count(*) from {CURRENT_POSTS} where tipo_incidente = 'Incidente'"
    )
    sizes = collect_sorted_column(
        queries.unclassified_topics(spark, data_dir), "n_posts"
    )
    assert [(sum(sizes),)] == fetch_sql_rows(unclassified_count_sql, data_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.learned_incident_types,
        queries.reinforcement_risk,
        queries.unclassified_topics,
    ],
)
def test_empty_input_returns_empty_output(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
