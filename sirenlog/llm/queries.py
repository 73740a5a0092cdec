"""Queries that run the corpus operators on a data directory; most reduce large output to digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha1,
    sha2,
    size,
    trim,
)

from sirenlog.errors import raise_if_missing
from sirenlog.folders import scratch_path
from sirenlog.llm import (
    bpe,
    embedding_dedup,
    language,
    neighbours,
    packing,
    pii,
    quality,
    simhash,
    substrings,
    tokens,
    warc,
)
from sirenlog.operators.parallelism import repartition_small_scan
from sirenlog.sources.tables import resolve_table_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.sirenlog.surrogates.secret"
QUALITY_THRESHOLD = 0.3


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a full table from the data directory."""
    path = resolve_table_path(spark, data_dir, table_name)
    with raise_if_missing(f"there is no table {table_name} at {path}"):
        return repartition_small_scan(spark.read.parquet(path))


def surrogate_key(spark: SparkSession) -> bytes | None:
    """Return the secret key for generating PII surrogates, or None if it is not configured."""
    return spark.conf.get(SURROGATE_KEY_SETTING, "").encode() or None


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Flag documents whose id hashes to `fold`. Documents with a null id are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.assign_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2048-token sequences and return each chunk's position."""
    packer = packing.Packer()
    docs = read_corpus_table(spark, data_dir, "documents")
    chunks = tokens.tokenize_into_chunks(
        docs, tokens.resolve_tokenizer_path(WORD_TOKENIZER), packer.longest_piece
    )
    return packing.pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), packer
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through WARC archives, which store large duplicates as revisit records."""
    path = scratch_path(spark, "archives")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), path)
    payload_size = length("payload").cast("long")
    summary_cols = {"payload_bytes": payload_size, "payload_digest": sha1("payload")}
    records = warc.read_archives(spark, path).withColumns(summary_cols)
    records = records.select(
        "page_id", "record_id", "record_type", "refers_to_record", *summary_cols
    )
    resolved_records = warc.resolve_revisits(records, *summary_cols)
    return resolved_records.select("page_id", *summary_cols, "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbours among all vectors for each id divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(embeddings)
    return neighbours.search(index, embeddings.filter(col("vec_id") % 100 == 0))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(tokens.resolve_tokenizer_path(BYTE_RANKS))
    return bpe.encode(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2(bpe.decode(col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label matches at a cosine threshold of 0.93, and its group."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of 20+ words; return word counts and a digest of the remaining text."""
    deduplicated_docs = substrings.remove_duplicate_spans(
        read_corpus_table(spark, data_dir, "documents")
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduplicated_docs.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with PII and credentials replaced by surrogates, along with their spans."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymized_docs = pii.replace_entities(docs, surrogate_key(spark))
    return pseudonymized_docs.select(
        "doc_id", "text", size("spans").alias("n_entities"), "spans"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model trained with one of five folds held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(5, 0)
    model = quality.train(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return quality.score_documents(docs, model).select(
        "doc_id", held_out, "score", predicted
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with one of four folds held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(4, 2)
    predictions = language.identify_language(
        docs, language.train(docs.filter(~held_out))
    )
    return predictions.select("doc_id", held_out, "lang_pred", "score", "rejected")
