"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last return the columns of `docs`. Edge cases are handled as documented by each stage's operator.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from sirenlog.llm import language, packing, pii, simhash, substrings, tokens
from sirenlog.llm.documents import unwrap_rows, wrap_rows
from sirenlog.llm.queries import WORD_TOKENIZER, read_corpus_table, surrogate_key
from sirenlog.llm.tasks import materialize_and_clean_shuffles
from sirenlog.session import start_session


def _apply_rewritten_text(rewritten: DataFrame) -> DataFrame:
    """Unwrap documents with the rewritten `text`, recomputing `n_chars` where the text changed."""
    columns = {"text": col("text")}
    row_schema = rewritten.schema["row"].dataType
    if "n_chars" in row_schema.names:
        new_length = length("text").cast(row_schema["n_chars"].dataType)
        text_changed = col("text") != col("row.text")
        columns["n_chars"] = when(text_changed, new_length).otherwise(
            col("row.n_chars")
        )
    return unwrap_rows(rewritten, **columns)


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a language model trained on the corpus's own `lang` column.

    Null texts and texts without letters are always dropped. If no document has a `lang`, nothing
    else is dropped.
    """
    predictions = language.identify_language(
        wrap_rows(docs, "text"), language.train(docs)
    )
    return unwrap_rows(predictions.filter(~col("rejected")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def remove_duplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 20 words or more that occurred earlier. No documents are dropped."""
    return _apply_rewritten_text(
        substrings.remove_duplicate_spans(wrap_rows(docs, "doc_id", "text"))
    )


def replace_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and credentials with surrogate values. No documents are dropped."""
    return _apply_rewritten_text(
        pii.replace_entities(wrap_rows(docs, "text"), surrogate_key(spark))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a 2048-token sequence."""
    packer = packing.Packer()
    chunks = tokens.tokenize_into_chunks(
        docs, tokens.resolve_tokenizer_path(WORD_TOKENIZER), packer.longest_piece
    )
    return packing.pack(chunks, packer)


STAGES = [
    ("language_id", filter_by_language),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_duplicate_passages),
    ("pii", replace_pii),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_shuffles(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data", help="data folder that holds documents.parquet")
    parser.add_argument("out", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(start_session("corpus pipeline"), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
