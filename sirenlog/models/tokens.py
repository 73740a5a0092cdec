"""Post tokenization, feature hashing and persisted token-based classifiers."""

from collections.abc import Callable

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    get,
    lit,
    map_from_arrays,
    regexp_extract_all,
)

from sirenlog.folders import Folder
from sirenlog.functions.text import fold_accents
from sirenlog.operators.lineage import checkpoint

# Tokens are hashed into this many features, so model size is independent of vocabulary size.
NUM_FEATURES = 1 << 16

_METADATA_FILE = "about.json"
_STAGES_DIR = "steps"


def tokenize_text(upper_text: Column) -> Column:
    """Extract the distinct words (without accents) and radio codes (without subcodes) of a text."""
    unaccented = fold_accents(coalesce(upper_text, lit("")))
    return array_distinct(
        regexp_extract_all(unaccented, lit(r"(?<![0-9])10-[0-9]+|\p{L}+"), 0)
    )


def build_hashing_tf(num_features: int = NUM_FEATURES) -> HashingTF:
    """Build a transformer that hashes `tokens` into `features`, with no minimum token frequency."""
    return HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features)


class TokenClassifier:
    """A classifier loaded from `path`. `converged` is False if training hit the iteration limit."""

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder(spark, path)
        metadata = folder.read_note(_METADATA_FILE)
        self.labels: list = metadata["labels"]
        self.converged: bool = metadata.get("converged", True)
        self._steps = (
            PipelineModel.load(folder / _STAGES_DIR) if len(self.labels) > 1 else None
        )

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        estimator_factory: Callable[[int], Estimator],
        path: str,
        default: object,
    ) -> "TokenClassifier":
        """Fit a model of `truth` on `tokens`, save it to the new directory `path`, and load it.

        `estimator_factory` receives the number of examples. With a single distinct label, the model
        always predicts that label; with no examples, it always predicts `default`.
        """
        spark = examples.sparkSession
        examples = checkpoint(examples.select("tokens", "truth"))
        label_counts = dict(examples.groupBy("truth").count().collect())
        labels = sorted(label_counts) or [default]
        folder = Folder(spark, path)
        converged = True
        if len(labels) > 1:
            label_index = array_position(lit(labels), col("truth")) - 1
            pipeline = Pipeline(
                stages=[
                    build_hashing_tf(),
                    estimator_factory(sum(label_counts.values())),
                ]
            )
            pipeline_model = pipeline.fit(examples.withColumn("label", label_index))
            pipeline_model.save(folder / _STAGES_DIR)
            if (model := pipeline_model.stages[-1]).hasParam("maxIter"):
                converged = model.summary.totalIterations < model.getMaxIter()
        folder.publish_note(_METADATA_FILE, {"labels": labels, "converged": converged})
        return cls(spark, path)

    def apply(self, df: DataFrame) -> DataFrame:
        """Score `tokens`, adding the `predicted` label and a label-to-probability map `chances`."""
        labels = lit(self.labels)
        if self._steps is None:
            scored = df
            label_index = lit(0)
            probabilities = lit([1.0])
        else:
            scored = self._steps.transform(df)
            label_index = col("prediction").cast("int")
            probabilities = vector_to_array(col("probability"))
        return scored.select(
            *df.columns,
            get(labels, label_index).alias("predicted"),
            map_from_arrays(labels, probabilities).alias("chances"),
        )
