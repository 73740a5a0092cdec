"""Parse each post's address into components for geocoding."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    min_by,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    when,
)

from sirenlog.functions.addresses import (
    NAME_STOPWORDS,
    parse_address_fields,
    extract_address,
    remove_addresses,
)
from sirenlog.functions.text import any_of
from sirenlog.operators.joins import lookup_join
from sirenlog.operators.lineage import checkpoint
from sirenlog.plans.facts import get_current_posts
from sirenlog.plans.readings import with_parsed_fields
from sirenlog.rules import STANDARD_RULES, ExtractionRules

# Word stems that dispatchers use to report casualties, and the words that typically precede them.
CASUALTY_STEMS = (
    "ATRAPAD",
    "FALLECID",
    "HERID",
    "LESIONAD",
    "PERSONA",
    "VICTIMA",
    "VÍCTIMA",
)
LEAD_IN_WORDS = (
    "UN",
    "UNA",
    "DOS",
    "TRES",
    "CUATRO",
    "VARIOS",
    "VARIAS",
    "SIN",
    "HAY",
    "Y",
)

# Address components with no closing delimiter, which can pick up trailing text.
_OPEN_ENDED_PARTS = ("cross_street", "town")


def _extract_words(text: Column) -> Column:
    return array_distinct(regexp_extract_all(text, lit(r"\p{L}{3,}"), 0))


def _find_incident_words(addresses: DataFrame) -> DataFrame:
    """Return casualty terms and words that more posts use outside their address than inside it."""
    votes = addresses.select(
        explode("outside").alias("word"), lit(1).alias("vote")
    ).union(addresses.select(explode(_extract_words(col("address"))), lit(-1)))
    is_casualty_word = col("word").rlike(rf"\A{any_of(CASUALTY_STEMS)}")
    is_non_address_word = (col("lead") > 0) & ~col("word").isin(
        *NAME_STOPWORDS, *LEAD_IN_WORDS
    )
    return (
        votes.groupBy("word")
        .agg(F.sum("vote").alias("lead"))
        .filter(is_casualty_word | is_non_address_word)
    )


def _strip_incident_words(addresses: DataFrame) -> DataFrame:
    """Truncate cross streets and towns where the incident description begins."""
    names = addresses.select(
        explode(array(*_OPEN_ENDED_PARTS)).alias("name")
    ).distinct()
    words = names.select("name", posexplode(split("name", " ")).alias("at", "word"))
    prefix = array_join(F.slice(split("name", " "), 1, F.min("at")), " ")
    truncated_name = regexp_replace(
        prefix, rf"(?:(?:\A| ){any_of((*NAME_STOPWORDS, *LEAD_IN_WORDS))})+\z", ""
    )
    incident_words = lookup_join(
        words, _find_incident_words(addresses), ["word"], "semi"
    )
    replacements = checkpoint(incident_words.groupBy("name").agg(truncated_name))
    for part in _OPEN_ENDED_PARTS:
        addresses = lookup_join(addresses, replacements.toDF(part, "cut"), [part])
        addresses = addresses.withColumn(
            part, nullif(coalesce("cut", part), lit(""))
        ).drop("cut")
    return addresses


def extract_addresses(
    posts: DataFrame, rules: ExtractionRules = STANDARD_RULES
) -> DataFrame:
    """Return one row per post id with its latest address components and a geocoding `map_query`.

    Dispatchers usually omit their own town. The query then falls back to the account's most
    frequent town and `town_assumed` is true. Address fields are null for posts without an address.
    """
    fields = parse_address_fields(col("address"))
    parsed = checkpoint(
        with_parsed_fields(get_current_posts(posts), rules)
        .withColumn("address", extract_address(col("core_upper")))
        .withColumns(fields)
        .withColumn("outside", _extract_words(remove_addresses(col("core_upper"))))
        .select("tweet_id", "source_username", "address", "outside", *fields)
    )
    addresses = checkpoint(_strip_incident_words(parsed).drop("address", "outside"))
    home_towns = (
        addresses.dropna(subset="town")
        .groupBy("source_username", "town")
        .count()
        .groupBy("source_username")
        .agg(min_by("town", struct(-col("count"), "town")).alias("home_town"))
    )
    fallback_town = when(
        col("street").isNotNull() & col("town").isNull(), col("home_town")
    )
    street_address = concat_ws(
        " & ", concat_ws(" ", "street", "number"), "cross_street"
    )
    query = concat_ws(", ", nullif(street_address, lit("")), "town", fallback_town)
    return lookup_join(addresses, home_towns, ["source_username"]).select(
        "tweet_id",
        *fields,
        concat(nullif(query, lit("")), lit(rules.location_suffix)).alias("map_query"),
        fallback_town.isNotNull().alias("town_assumed"),
    )
