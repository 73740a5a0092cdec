"""Bounded sampling of labelled texts for classifier training."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, shiftrightunsigned, xxhash64

from sirenlog.llm.documents import utf8_bytes
from sirenlog.llm.tasks import materialize_and_clean_shuffles
from sirenlog.operators.joins import lookup_join
from sirenlog.parameters import require_positive


def with_digest_and_size(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` plus each text's `digest` and `size`, which are cheaper to shuffle."""
    return docs.select(
        *columns,
        xxhash64(utf8_bytes()).alias("digest"),
        length(utf8_bytes()).alias("size"),
    )


@dataclass(frozen=True)
class SampleLimits:
    """The maximum number of labelled texts and total bytes collected to the driver for training."""

    texts: int
    size: int

    def __post_init__(self):
        require_positive(texts=self.texts, size=self.size)

    def draw(
        self, docs: DataFrame, labelled_digests: DataFrame, balanced: bool = False
    ) -> list[tuple]:
        """Collect a sample of (full text, label) pairs from `docs`.

        `labelled_digests` is the output of `with_digest_and_size` with a `label` column. Duplicates
        count once. Texts are selected in hash order, skipping any that exceed the remaining byte
        budget, so the sample is independent of ids and partitioning. With `balanced`, each label
        gets roughly the same number of texts.
        """
        candidates = labelled_digests.filter(col("label").isNotNull()).select(
            "digest", "size", "label"
        )
        candidates = candidates.distinct()
        priority = shiftrightunsigned("digest", 1)
        if balanced:
            candidates = materialize_and_clean_shuffles(candidates)
            candidates = lookup_join(
                candidates, candidates.groupBy("label").count(), ["label"], "inner"
            )
            priority = priority.cast("double") * col("count")
        sampled_rows, remaining_bytes = [], self.size
        for row in (
            candidates.orderBy(priority, "digest", "label").limit(self.texts).collect()
        ):
            if row["size"] <= remaining_bytes:
                sampled_rows.append(row)
                remaining_bytes -= row["size"]
        if not sampled_rows:
            return []
        texts = docs.select(
            xxhash64(utf8_bytes()).alias("digest"), utf8_bytes().alias("text")
        )
        sampled_texts = texts.filter(
            f"digest in ({', '.join(str(row.digest) for row in sampled_rows)})"
        )
        text_by_digest = dict(sampled_texts.dropDuplicates(["digest"]).collect())
        return [(bytes(text_by_digest[row.digest]), row.label) for row in sampled_rows]
