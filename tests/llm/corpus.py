"""Small test corpora. All texts, people and credentials in them are synthetic."""

import random
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType

from sirenlog.llm.tasks import prepare
from tests.rows import make_df

# Names of the operators' internal columns, plus one name that requires quoting.
COLLIDING_COLUMN_NAMES = (
    "row node first edition document number count seeds keys holder cut verdict mentions value "
    "digest size payload content name group shard block order a.b"
).split()


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from `rows`, adding columns that collide with the operators' internal ones."""
    struct_type = DataType.fromDDL(schema)
    df = make_df(
        spark, struct_type, [dict(zip(struct_type.names, row)) for row in rows]
    )
    return df.select("*", *(lit("own").alias(name) for name in COLLIDING_COLUMN_NAMES))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "doc_id long, text string", rows)


def generate_text(
    seed: object, num_words: int, alphabet: str = "aeioubcdfgklmnprst"
) -> str:
    """Generate a deterministic sequence of random words specific to `seed`."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


@contextmanager
def small_arrow_batches(spark: SparkSession, size: str = "2k") -> Iterator[None]:
    """Temporarily lower the Arrow batch size so small inputs span several batches, like real data."""
    prepare(spark)
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(config_key)
    spark.conf.set(config_key, size)
    try:
        yield
    finally:
        spark.conf.set(config_key, original_value)
