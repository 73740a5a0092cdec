"""Schemas for all landed, staged and exported datasets."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()


def record(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the columns of `bases`, followed by `fields` as nullable columns."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


AUTHOR_SCHEMA = record(id=TEXT, username=TEXT, name=TEXT, verified=BOOLEAN)
PROFILE_SCHEMA = record(record(source_username=TEXT), AUTHOR_SCHEMA)

PAYLOAD_SCHEMA = record(
    data=ArrayType(
        record(id=TEXT, author_id=TEXT, created_at=TEXT, text=TEXT, lang=TEXT)
    ),
    includes=record(users=ArrayType(AUTHOR_SCHEMA)),
)

PAGE_SCHEMA = record(
    page_id=LONG,
    source_username=TEXT,
    fetched_at=TIMESTAMP,
    max_results=INT,
    http_status=INT,
    body=TEXT,
)

POST_SCHEMA = record(
    tweet_id=TEXT,
    author_id=TEXT,
    username=TEXT,
    name=TEXT,
    verified=BOOLEAN,
    created_at=TEXT,
    text=TEXT,
    lang=TEXT,
    ingest_ts=TEXT,
    source_username=TEXT,
)
RAW_SCHEMA = record(POST_SCHEMA, fecha=DATE)

REPORT_SCHEMA = record(
    fecha=DATE, username=TEXT, tipo_incidente=TEXT, ubicacion=TEXT, unidades=TEXT
)
NORMALISED_SCHEMA = record(REPORT_SCHEMA, text_clean=TEXT)
CURATED_SCHEMA = record(REPORT_SCHEMA, texto=TEXT)
CURATED_RUN_SCHEMA = record(CURATED_SCHEMA, run_ts=TEXT)
SHEET_SCHEMA = record(row_no=LONG, **dict.fromkeys(CURATED_SCHEMA.names, TEXT))

STAGE_FILE_SCHEMA = record(
    file_id=LONG,
    file_name=TEXT,
    header=ArrayType(TEXT),
    cells=ArrayType(ArrayType(TEXT)),
)
REVIEW_SCHEMA = record(review_id=LONG, tweet_id=TEXT, reviewed_at=TIMESTAMP, label=TEXT)
KEYWORD_RULE_SCHEMA = record(rule_id=LONG, priority=INT, keyword=TEXT, label=TEXT)

# Natural key of an incident: curated rows that match on these columns are the same incident.
INCIDENT_KEY = ("fecha", "username", "ubicacion", "texto")
