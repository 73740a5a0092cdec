"""Match text against a keyword rule table of any size.

The table has the columns rule_id, priority, keyword and label. Rules are ordered by ascending
priority, then id. Keywords match as literal, case-insensitive substrings, and an empty keyword
matches nothing. A match is a struct of the rule's `priority`, `rule_id` and `label`.

A table with at most `max_inline_rules` rules is inlined as a literal to avoid a shuffle. Larger
tables are joined. Both strategies give the same result.
"""

import json
import logging

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    from_json,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sort_array,
    struct,
    upper,
    when,
)
from pyspark.sql.types import ArrayType

from sirenlog.operators.joins import lookup_join
from sirenlog.operators.lineage import checkpoint
from sirenlog.schemas import INT, LONG, TEXT, record

log = logging.getLogger(__name__)

# The join looks up several hundred n-grams per text, so testing this many keywords costs no more.
MAX_INLINE_RULES = 500

# A keyword's join key (anchor) is its prefix, using the largest of these widths that fits.
_ANCHOR_WIDTHS = (16, 8, 4, 2, 1)

_MATCH_SCHEMA = record(priority=INT, rule_id=LONG, label=TEXT)
_RULE_LIST_SCHEMA = ArrayType(record(match=_MATCH_SCHEMA, keyword=TEXT))


def with_first_rule(
    df: DataFrame,
    text_col: str,
    rules: DataFrame,
    max_inline_rules: int = MAX_INLINE_RULES,
) -> DataFrame:
    """Add `rule`: the first rule whose keyword occurs in `text_col`, or null if none matches."""
    matched = _with_matches(
        df, text_col, rules, array(F.min("match")), max_inline_rules
    )
    return matched.withColumn("rule", get("_matches", 0)).drop("_matches")


def with_all_rules(
    df: DataFrame,
    text_col: str,
    rules: DataFrame,
    max_inline_rules: int = MAX_INLINE_RULES,
) -> DataFrame:
    """Add `rules`: all rules whose keyword occurs in `text_col`, in priority order."""
    matched = _with_matches(
        df, text_col, rules, sort_array(collect_list("match")), max_inline_rules
    )
    return matched.withColumn("rules", coalesce("_matches", array())).drop("_matches")


def _with_matches(
    df: DataFrame,
    text_col: str,
    rules: DataFrame,
    match_agg: Column,
    max_inline_rules: int,
) -> DataFrame:
    """Add the sorted array `_matches`. The join strategy keeps only what `match_agg` returns."""
    valid_rules = rules.filter(col("keyword") != "").select(
        struct(*_MATCH_SCHEMA.names).cast(_MATCH_SCHEMA).alias("match"),
        upper("keyword").alias("keyword"),
    )
    uppercased = df.withColumn("_upper", upper(text_col))
    rule_rows = valid_rules.take(max_inline_rules + 1)
    if len(rule_rows) <= max_inline_rules:
        return uppercased.withColumn("_matches", _match_inline_rules(rule_rows)).drop(
            "_upper"
        )
    log.info(
        "joining the keyword table, as it has more than %d rules", max_inline_rules
    )
    matches = (
        _join_matching_rules(uppercased, valid_rules)
        .groupBy("_upper")
        .agg(match_agg.alias("_matches"))
    )
    return lookup_join(uppercased, matches, ["_upper"]).drop("_upper")


def _match_inline_rules(rule_rows: list[Row]) -> Column:
    """Build an expression that tests each of `rule_rows` against a row's text."""
    rules_json = json.dumps([rule.asDict(recursive=True) for rule in rule_rows])
    sorted_rules = sort_array(from_json(lit(rules_json), _RULE_LIST_SCHEMA))
    upper_text = col("_upper")
    matching_rules = F.filter(
        sorted_rules, lambda rule: upper_text.contains(rule["keyword"])
    )
    # If only the filter referenced the text, Spark would inline its cleanup and rerun it per rule.
    return when(upper_text.isNotNull(), matching_rules["match"])


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join distinct texts to candidate rules on keyword prefix, then check the full keyword."""
    width = coalesce(*(when(length("keyword") >= n, n) for n in _ANCHOR_WIDTHS))
    anchored_rules = rules.withColumn("anchor", left("keyword", width))
    widths = [
        row[0] for row in rules.select(width).distinct().collect()
    ] or _ANCHOR_WIDTHS[:1]
    ngrams = [
        regexp_extract_all("_upper", lit(f"(?s)(?=(.{{{n}}}))."), 1) for n in widths
    ]

    distinct_texts = df.select("_upper").distinct()
    texts = checkpoint(
        distinct_texts.withColumn("text_id", monotonically_increasing_id())
    )
    text_ngrams = texts.select(
        "text_id", explode(array_distinct(concat(*ngrams))).alias("anchor")
    )
    return (
        text_ngrams.join(anchored_rules, "anchor")
        .join(texts, "text_id")
        .filter(col("_upper").contains(col("keyword")))
        .select("_upper", "match")
    )
