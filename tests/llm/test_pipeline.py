"""End-to-end tests for the corpus pipeline, and empty-input tests for every query."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from sirenlog.llm import queries
from sirenlog.llm.tasks import materialize_and_clean_shuffles
from tests.compare import collect_row_counts
from tests.llm.corpus import generate_text, table
from tests.stops import fail_first_attempt

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"


def test_chained_stages_clean_documents_and_preserve_other_columns(spark):
    clean_texts = {n: generate_text(n, 300) for n in range(20)}
    passage = " ".join(clean_texts[0].split()[100:160])
    # The email address is synthetic.
    dirty_texts = {
        20: "12345 67890",
        21: None,
        22: clean_texts[1].upper(),
        23: f"{generate_text(23, 50)} {passage}",
        24: f"{generate_text(24, 50)} ana@x.test",
    }
    rows = [
        (doc_id, text, "xx") for doc_id, text in {**clean_texts, **dirty_texts}.items()
    ]
    docs_df = table(spark, DOCUMENT_SCHEMA, rows + rows[:1]).withColumn(
        "n_chars", length("text")
    )
    docs_df = docs_df.withColumns(
        dict.fromkeys(["score", "rejected", "n_words", "spans"], lit("own"))
    )
    input_dtypes, stage_outputs = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_and_clean_shuffles(stage(spark, docs_df, ""))
        assert docs_df.dtypes == input_dtypes
        output_rows = docs_df.collect()
        assert all(
            row.n_chars == len(row.text) and {*row[-4:]} == {"own"}
            for row in output_rows
        )
        stage_outputs.append(sorted((row.doc_id, row.text) for row in output_rows))

    language_filtered, deduplicated, spans_removed, anonymized = stage_outputs
    assert [doc_id for doc_id, _ in language_filtered] == [0, *range(20), 22, 23, 24]
    assert [doc_id for doc_id, _ in deduplicated] == [*range(20), 23, 24]
    assert dict(spans_removed) == {
        **clean_texts,
        23: generate_text(23, 50),
        24: dirty_texts[24],
    }
    assert (
        anonymized[:-1] == spans_removed[:-1] and "ana@x.test" not in anonymized[-1][1]
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_output_is_unchanged_by_task_retries(spark, stage):
    # The email addresses are synthetic.
    texts = (
        f"{generate_text(n % 9, 200)} {generate_text('shared', 30)} a{n % 3}@x.test"
        for n in range(12)
    )
    docs_df = table(
        spark, DOCUMENT_SCHEMA, [(n, text, "xx") for n, text in enumerate(texts)]
    )
    docs_df = materialize_and_clean_shuffles(docs_df.select("doc_id", "text", "lang"))
    assert collect_row_counts(
        stage(spark, fail_first_attempt(docs_df), "")
    ) == collect_row_counts(stage(spark, docs_df, ""))


def test_pipeline_packs_every_retained_document(spark, tmp_path):
    rows = [(n, generate_text(n % 6, 500), "xx") for n in range(9)]
    table(spark, DOCUMENT_SCHEMA, rows).write.parquet(f"{tmp_path}/documents.parquet")
    chunks = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in chunks} == set(range(6))
    assert all(
        len(row.ids) == 4 * row.length <= 4 * (2048 - row.offset) for row in chunks
    )


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    schemas = {
        "documents": DOCUMENT_SCHEMA,
        "labels": "doc_id long, quality int",
        "pages": "page_id long, url string, html string",
        "embeddings": "vec_id long, embedding array<float>, label int",
    }
    for name, schema in schemas.items():
        table(spark, schema, []).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.simhash_groups,
        queries.packed_pieces,
        queries.archived_pages,
        queries.nearest_vectors,
        queries.bpe_round_trip,
        queries.embedding_groups,
        queries.removed_repeats,
        queries.surrogate_texts,
        queries.quality_scores,
        queries.predicted_languages,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
