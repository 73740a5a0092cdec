"""Tests for closings, edits, rule audits and polling intervals, with hand-computed expected results."""

from sirenlog.analytics.closings import summarise_outcomes_by_type, with_closings
from sirenlog.functions.times import DAY, HOUR
from sirenlog.loads.polling import compute_safe_intervals
from sirenlog.plans.facts import build_facts
from sirenlog.quality.edits import find_edited_posts
from sirenlog.quality.rule_table import audit_rules
from sirenlog.schemas import KEYWORD_RULE_SCHEMA, POST_SCHEMA, REVIEW_SCHEMA
from tests.rows import make_df, make_post, format_api_timestamp


def test_closing_note_matches_latest_episode_by_account_and_place(spark):
    posts = [
        make_post("never closed", "CASA SUR 12 B-1"),
        make_post("closed", "CASA SUR 12 B-1", at=2 * HOUR),
        make_post("1", "SALE Q-1 A CASA SUR 12", at=3 * HOUR),
        make_post("2", "FALSO AVISO: CASA SUR 12", at=4 * HOUR, source_username="sur"),
        make_post("3", "Controlado: casa sur 12", at=5 * HOUR),
        make_post("false alarm", "CASA NORTE 3"),
        make_post("4", "FALSO AVISO: CASA NORTE 3", at=HOUR),
        make_post("long before", "CASA ESTE 4"),
        make_post("5", "CONTROLADO: CASA ESTE 4", at=DAY + 1),
    ]
    episodes_df = with_closings(build_facts(make_df(spark, POST_SCHEMA, posts)))
    assert {
        row.first_id: (row.outcome, row.seconds_open) for row in episodes_df.collect()
    } == {
        "never closed": (None, None),
        "closed": ("CONTROLADO", 3 * HOUR),
        "false alarm": ("FALSO AVISO", HOUR),
        "long before": (None, None),
    }
    assert summarise_outcomes_by_type(episodes_df).collect() == [
        ("Incendio estructural", 4, 2, 0.5, 120, 168)
    ]


def test_closely_spaced_closing_notes_match_separate_episodes(spark):
    posts = []
    for place, last_note_minute in (("CASA SUR 12", 130), ("CASA NORTE 3", 110)):
        posts += [
            make_post(f"{place} first", place),
            make_post(f"{place} note", f"CONTROLADO: {place}", at=90 * 60),
            make_post(f"{place} again", place, at=100 * 60),
            make_post(
                f"{place} last note", f"FALSO AVISO: {place}", at=last_note_minute * 60
            ),
        ]
    episodes_df = with_closings(build_facts(make_df(spark, POST_SCHEMA, posts)))
    assert {
        row.first_id: (row.outcome, row.seconds_open // 60)
        for row in episodes_df.collect()
    } == {
        "CASA SUR 12 first": ("CONTROLADO", 90),
        "CASA SUR 12 again": ("FALSO AVISO", 30),
        "CASA NORTE 3 first": ("CONTROLADO", 90),
        "CASA NORTE 3 again": ("FALSO AVISO", 10),
    }


def test_edited_posts_report_changed_fields(spark):
    suffixes = {
        "unit": " Z-1",
        "type": " RESCATE",
        "place": " B",
        "dash": " -",
        "space": " ",
    }
    original_posts = [
        make_post(tweet_id, "CASA SUR 12") for tweet_id in (*suffixes, "fetched once")
    ]
    edited_posts = [
        make_post(tweet_id, f"CASA SUR 12{suffix}", ingest_ts=format_api_timestamp(DAY))
        for tweet_id, suffix in suffixes.items()
    ]
    edits_df = find_edited_posts(
        make_df(spark, POST_SCHEMA, edited_posts + original_posts)
    ).select("tweet_id", "changes")
    assert dict(edits_df.collect()) == {
        "unit": "units",
        "type": "type",
        "place": "place",
        "dash": "",
    }


def test_audit_classifies_rules_as_active_shadowed_or_unmatched(spark):
    rules = [
        (1, 1, "gas", "Gas"),
        (2, 2, "olor a gas", "Olor"),
        (3, 3, "panal", "Abejas"),
    ]
    posts_df = make_df(
        spark,
        POST_SCHEMA,
        [
            make_post("1", "OLOR A GAS"),
            make_post("2", "GASOLINA"),
            make_post("3", "GAS"),
        ],
    )
    labels = [{"tweet_id": "1", "label": "Gas"}, {"tweet_id": "2", "label": "Incendio"}]
    rules_df = spark.createDataFrame(rules, KEYWORD_RULE_SCHEMA)
    audit_df = audit_rules(posts_df, make_df(spark, REVIEW_SCHEMA, labels), rules_df)
    assert sorted(audit_df.drop("priority", "keyword", "label").collect()) == [
        (1, 3, 3, 2, 1, None, "active"),
        (2, 1, 0, 0, 0, 1, "shadowed"),
        (3, 0, 0, 0, 0, None, "unmatched"),
    ]


def test_safe_polling_interval_is_min_time_a_post_stays_on_first_page(spark):
    posts = [make_post(str(second), at=second) for second in (0, 100, 130, 135, 400)]
    facts_df = build_facts(
        make_df(
            spark,
            POST_SCHEMA,
            [*posts, make_post("other", at=131, source_username="sur")],
        )
    )
    intervals_df = compute_safe_intervals(facts_df, page_sizes=[1, 2, 5]).filter(
        "account = 'norte'"
    )
    assert {row.page_size: row.safe_interval_s for row in intervals_df.collect()} == {
        1: 5,
        2: 35,
        5: None,
    }
