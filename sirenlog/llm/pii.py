"""Replace PII and credentials with surrogates, consistently across a corpus.

All mentions of an entity map to the same surrogate. Surrogates are unique per entity and never
collide with a real entity in the corpus. Both constraints are enforced by joins over the distinct
entities, so an address that appears in every document adds only one row to those joins.

Only documents with mentions are materialized and shuffled; the rest stream through. The original
values remain in the checkpoint directory until the application ends, so secure it like the input.
"""

from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    col,
    collect_list,
    explode,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    xxhash64,
)

from sirenlog.llm import entities, surrogates
from sirenlog.llm.documents import unwrap_rows, utf8_bytes, wrap_rows
from sirenlog.llm.tasks import (
    make_batch_udf,
    make_row_udf,
    materialize_and_clean_shuffles,
)
from sirenlog.operators.joins import lookup_join

SPANS_SCHEMA = "array<struct<start:long, end:long, kind:string>>"

_MENTIONS_SCHEMA = "array<struct<start:long, end:long, kind:string, value:string>>"
_MAX_ATTEMPTS_PER_ROUND = 16


def _detect_mentions(texts: pa.Array) -> list[list]:
    texts = texts.cast(pa.binary())
    prefilter_matches = pc.match_substring_regex(
        texts.view(pa.string()), entities.PREFILTER_PATTERN
    ).to_pylist()
    return [
        (
            entities.find_mentions(text.as_py().decode(errors="surrogateescape"))
            if is_match
            else []
        )
        for text, is_match in zip(texts, prefilter_matches)
    ]


def _generate_candidates(
    kind: str, value: str, key: bytes, attempts: range
) -> list[str]:
    return [
        surrogates.generate_surrogate(key, kind, value, attempt) for attempt in attempts
    ]


def _derive_corpus_key(entities_df: DataFrame) -> bytes:
    digests = (bit_xor(xxhash64(lit(salt), "value")) for salt in range(4))
    return repr(tuple(entities_df.agg(*digests).first())).encode()


def assign_surrogates(mentions: DataFrame, key: bytes | None = None) -> DataFrame:
    """Assign a unique `surrogate` to each distinct `value` in `mentions`, based on its `kind`.

    Candidates are generated in rounds until every entity has an unused one. Collisions are resolved
    by earliest attempt and then smallest value, so the result doesn't depend on partitioning.
    """
    pending_df = materialize_and_clean_shuffles(
        mentions.groupBy("value").agg(F.min("kind").alias("kind"))
    )
    key = key or _derive_corpus_key(pending_df)
    reserved_df = pending_df.select(col("value").alias("surrogate"))
    assigned_dfs = []
    attempts = range(1)
    while not (assigned_dfs and pending_df.isEmpty()):
        candidates_fn = partial(_generate_candidates, key=key, attempts=attempts)
        candidates_udf = make_row_udf(
            mentions.sparkSession, candidates_fn, "array<string>"
        )
        accepted_df = (
            pending_df.select(
                "value", candidates_udf("kind", "value").alias("candidates")
            )
            .select("value", posexplode("candidates").alias("attempt", "surrogate"))
            .transform(lookup_join, reserved_df, ["surrogate"], "anti")
            .groupBy("surrogate")
            .agg(F.min(struct("attempt", "value")).alias("claim"))
            .groupBy("claim.value")
            .agg(min_by("surrogate", "claim.attempt").alias("surrogate"))
        )
        round_df = materialize_and_clean_shuffles(
            pending_df.join(accepted_df, "value", "left")
        )
        assigned_dfs.append(
            round_df.filter(col("surrogate").isNotNull()).select("value", "surrogate")
        )
        pending_df = round_df.filter(col("surrogate").isNull()).drop("surrogate")
        reserved_df = reserved_df.union(assigned_dfs[-1].select("surrogate"))
        num_attempts = min(4 * len(attempts), _MAX_ATTEMPTS_PER_ROUND)
        attempts = range(attempts.stop, attempts.stop + num_attempts)
    return reduce(DataFrame.union, assigned_dfs)


def _apply_surrogates(
    content: bytes, mentions: list[dict], chosen: list[dict]
) -> tuple[bytes, list]:
    text = content.decode(errors="surrogateescape")
    surrogate_by_value = {entry["value"]: entry["surrogate"] for entry in chosen}
    parts, spans, prev_end, shift = [], [], 0, 0
    for start, end, kind, value in (
        entities.Mention(**mention) for mention in mentions
    ):
        replacement = surrogates.match_original_format(
            text[start:end], kind, surrogate_by_value[value]
        )
        parts += text[prev_end:start], replacement
        spans.append((start + shift, start + shift + len(replacement), kind))
        prev_end = end
        shift = shift + len(replacement) - (end - start)
    return "".join([*parts, text[prev_end:]]).encode(errors="surrogateescape"), spans


def replace_entities(docs: DataFrame, key: bytes | None = None) -> DataFrame:
    """Replace PII in `text` with surrogates and add their character `spans` in the new text.

    Detects email, IP and street addresses; phone, card, bank account and social security numbers;
    keys and passwords; dates identified as birth dates; and names that follow a title or a known
    given name.

    Keep `key` secret, since it can be used to confirm a guess at an original value. If omitted, it
    is derived from all entities in the corpus, so output is reproducible for the same corpus but
    differs between corpora.

    All rows and their other columns are preserved, and ids are not used. Texts that are null, empty
    or have no mentions are unchanged and have no spans. Empty input produces empty output.
    """
    spark = docs.sparkSession
    scanned_df = wrap_rows(
        docs,
        make_batch_udf(spark, _detect_mentions, _MENTIONS_SCHEMA)(utf8_bytes()).alias(
            "mentions"
        ),
    )
    # Materialize first so that a task retry can't assign a document a different row id.
    pii_docs_df = materialize_and_clean_shuffles(
        scanned_df.filter(size("mentions") > 0).withColumn(
            "number", monotonically_increasing_id()
        )
    )
    mapping_df = assign_surrogates(pii_docs_df.select(inline("mentions")), key)
    doc_entities_df = pii_docs_df.select(
        "number", explode(array_distinct("mentions.value")).alias("value")
    )
    doc_surrogates_df = (
        lookup_join(doc_entities_df, mapping_df, ["value"], "inner")
        .groupBy("number")
        .agg(collect_list(struct("value", "surrogate")).alias("chosen"))
    )
    rewrite_udf = make_row_udf(
        spark, _apply_surrogates, f"struct<text:binary, spans:{SPANS_SCHEMA}>"
    )
    rewritten_df = pii_docs_df.join(doc_surrogates_df, "number").select(
        "row", rewrite_udf(utf8_bytes("row.text"), "mentions", "chosen").alias("new")
    )
    unchanged_df = unwrap_rows(
        scanned_df.filter(size("mentions") == 0), spans=array().cast(SPANS_SCHEMA)
    )
    return unchanged_df.union(
        unwrap_rows(
            rewritten_df, text=col("new.text").cast("string"), spans=col("new.spans")
        )
    )
