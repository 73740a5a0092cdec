"""Incident type classification using the built-in keyword rules.

Pass a column reference rather than an expression, which would be re-evaluated for each keyword.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, lit, when

from sirenlog.rules import STANDARD_RULES, ExtractionRules


def _labels_if_matched(upper_text: Column, rules: ExtractionRules) -> list[Column]:
    return [
        when(reduce(or_, map(upper_text.contains, keywords)), label)
        for label, keywords in rules.type_keywords.items()
        if keywords
    ]


def classify_incident_type(
    upper_text: Column, rules: ExtractionRules = STANDARD_RULES
) -> Column:
    """Return the label of the first matching rule. Keywords match as substrings."""
    return coalesce(*_labels_if_matched(upper_text, rules), lit(rules.unmatched_type))


def matching_types(
    upper_text: Column, rules: ExtractionRules = STANDARD_RULES
) -> Column:
    """Return an array with one element per rule, in order: its label if it matches, else null."""
    return array(*_labels_if_matched(upper_text, rules))
