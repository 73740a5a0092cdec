"""A quality classifier that learns which passages matter from document-level labels.

Each passage is encoded, gated attention weights the passages, and a logistic layer scores their
weighted mean (Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning", 2018).
Passage features are character-class bigram frequencies, repetition ratios, and learned embeddings
of hashed words.

The model is trained on a bounded sample and has a fixed size. Inference scores each full text
without a shuffle.
"""

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col
from xxhash import xxh3_64_intdigest

from sirenlog.llm.documents import unwrap_rows, utf8_bytes, wrap_rows
from sirenlog.llm.samples import SampleLimits, with_digest_and_size
from sirenlog.llm.tasks import make_row_udf
from sirenlog.operators.joins import lookup_join

PASSAGE_WORDS = 48

# Byte classes, whitespace first. All remaining bytes (control codes) form one extra class.
_BYTE_CLASSES = (
    b" \t\x0b\x0c",
    b"\n\r",
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    b"!?",
    b"\"'()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(0x80, 0x100)),
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = bytes(
    next(
        (class_id for class_id, members in enumerate(_BYTE_CLASSES) if byte in members),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
_NUM_SHAPE_FEATURES = _NUM_BYTE_CLASSES**2 + 4
_WORD_BUCKETS = 1 << 15
_WORD_SIZE = 4
_HIDDEN_SIZE = 32
_GATE_SIZE = 16
_WORD_SCALE = PASSAGE_WORDS**-0.5
_WORD_PENALTY = 1e-3
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PassageBag(NamedTuple):
    """Passage features: one `shapes` row per passage, plus each word's bucket and passage index."""

    shapes: np.ndarray
    words: np.ndarray
    passage_of_word: np.ndarray


def _flag_duplicates(keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true for every occurrence of a key after its first."""
    is_duplicate = np.ones(len(keys), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_duplicate


def build_bag(text: bytes) -> PassageBag:
    """Featurize a text as one or more evenly sized passages of at most `PASSAGE_WORDS` words."""
    hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    if not len(hashes):
        return PassageBag(
            np.zeros((1, _NUM_SHAPE_FEATURES), np.float32), *np.empty((2, 0), np.int32)
        )
    num_passages = -(-len(hashes) // PASSAGE_WORDS)
    passage_ids = np.arange(len(hashes)) * num_passages // len(hashes)
    word_counts = np.bincount(passage_ids)

    classes = np.frombuffer((b" " + text).translate(_BYTE_TO_CLASS), np.uint8)
    word_starts = np.flatnonzero((classes[:-1] < 2) & (classes[1:] >= 2))
    byte_counts = np.diff(
        word_starts[word_counts.cumsum()[:-1]], prepend=0, append=len(text)
    )
    bins = (np.arange(num_passages) * _NUM_BYTE_CLASSES**2).repeat(byte_counts) + (
        classes[:-1] * _NUM_BYTE_CLASSES + classes[1:]
    )
    bigram_freqs = (
        np.bincount(bins, minlength=num_passages * _NUM_BYTE_CLASSES**2).reshape(
            num_passages, -1
        )
        / byte_counts[:, None]
    )

    trigram_hashes = (
        hashes[:-2] * _HASH_MULTIPLIER + hashes[1:-1]
    ) * _HASH_MULTIPLIER + hashes[2:]
    ratios = [
        np.bincount(passage_ids[1:], hashes[1:] == hashes[:-1], num_passages)
        / word_counts,
        np.bincount(
            passage_ids,
            _flag_duplicates(hashes + passage_ids.astype(np.uint64)),
            num_passages,
        )
        / word_counts,
        np.bincount(passage_ids[2:], _flag_duplicates(trigram_hashes), num_passages)
        / word_counts,
        word_counts / PASSAGE_WORDS,
    ]
    shape_features = np.column_stack([np.sqrt(bigram_freqs), *ratios]).astype(
        np.float32
    )
    return PassageBag(
        shape_features,
        (hashes % _WORD_BUCKETS).astype(np.int32),
        passage_ids.astype(np.int32),
    )


def _stack_bags(bags: list[PassageBag]) -> tuple[PassageBag, np.ndarray]:
    """Concatenate bags and return the combined bag with the passage count of each input."""
    bag_sizes = np.array([len(bag.shapes) for bag in bags])
    reindexed_bags = (
        bag._replace(passage_of_word=bag.passage_of_word + offset)
        for bag, offset in zip(bags, bag_sizes.cumsum() - bag_sizes)
    )
    return PassageBag(*map(np.concatenate, zip(*reindexed_bags))), bag_sizes


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(x / 2)) / 2


@dataclass(frozen=True)
class QualityModel:
    """A gated-attention classifier with its weights keyed by name."""

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "QualityModel":
        """Initialize a model that scores every text 0.5."""
        random_init_shapes = {
            "encoder": (_NUM_SHAPE_FEATURES + _WORD_SIZE, _HIDDEN_SIZE),
            "signal": (_HIDDEN_SIZE, _GATE_SIZE),
            "gate": (_HIDDEN_SIZE, _GATE_SIZE),
            "attention": (_GATE_SIZE,),
        }
        zero_init_shapes = {
            "words": (_WORD_SIZE, _WORD_BUCKETS),
            "encoder_bias": (_HIDDEN_SIZE,),
            "output": (_HIDDEN_SIZE,),
            "output_bias": (1,),
        }
        return cls(
            {
                name: rng.normal(0, shape[0] ** -0.5, shape)
                for name, shape in random_init_shapes.items()
            }
            | {name: np.zeros(shape) for name, shape in zero_init_shapes.items()}
        )

    @classmethod
    def fit(
        cls,
        examples: list[tuple[bytes, float]],
        steps: int = 400,
        batch_size: int = 48,
        learning_rate: float = 0.02,
        seed: int = 0,
    ) -> "QualityModel":
        """Train on texts labelled in [0, 1], using Adam with linear learning rate decay to zero."""
        rng = np.random.default_rng(seed)
        model = cls.untrained(rng)
        if not examples:
            return model
        bags = [build_bag(text) for text, _ in examples]
        labels = np.array([y for _, y in examples])
        epochs = -(-steps * batch_size // len(bags))
        shuffled_indices = np.concatenate(
            [rng.permutation(len(bags)) for _ in range(epochs)]
        )
        moments = {
            name: np.zeros((2, *value.shape)) for name, value in model.weights.items()
        }
        for step, batch in enumerate(np.array_split(shuffled_indices, steps), 1):
            grads = model.gradients([bags[i] for i in batch], labels[batch])
            # Word features are numerous and sparse, so they would overfit without an L2 penalty.
            grads["words"] += _WORD_PENALTY * model.weights["words"]
            step_size = (
                learning_rate
                * (1 - step / (steps + 1))
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            for name, (first_moment, second_moment) in moments.items():
                first_moment += 0.1 * (grads[name] - first_moment)
                second_moment += 0.01 * (grads[name] ** 2 - second_moment)
                model.weights[name] -= (
                    step_size * first_moment / (np.sqrt(second_moment) + 1e-5)
                )
        return model

    def _forward(self, bag: PassageBag, bag_sizes: np.ndarray) -> tuple:
        """Return per-text scores, per-passage attention weights, and intermediate activations."""
        w = self.weights
        offsets = bag_sizes.cumsum() - bag_sizes
        num_passages = bag_sizes.sum()
        embedding_sums = (
            np.bincount(bag.passage_of_word, row[bag.words], num_passages)
            for row in w["words"]
        )
        inputs = np.column_stack(
            [bag.shapes, *(total * _WORD_SCALE for total in embedding_sums)]
        )
        encoded = np.tanh(inputs @ w["encoder"] + w["encoder_bias"])
        signal = np.tanh(encoded @ w["signal"])
        gate = _sigmoid(encoded @ w["gate"])
        attention_logits = (signal * gate) @ w["attention"]
        attention = np.exp(
            attention_logits
            - np.maximum.reduceat(attention_logits, offsets).repeat(bag_sizes)
        )
        attention /= np.add.reduceat(attention, offsets).repeat(bag_sizes)
        pooled = np.add.reduceat(attention[:, None] * encoded, offsets)
        scores = _sigmoid(pooled @ w["output"] + w["output_bias"])
        return scores, attention, (inputs, encoded, signal, gate, pooled)

    def gradients(
        self, bags: list[PassageBag], labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, keyed by weight name."""
        w, (bag, bag_sizes) = self.weights, _stack_bags(bags)
        scores, attention, (inputs, encoded, signal, gate, pooled) = self._forward(
            bag, bag_sizes
        )
        d_logit = (scores - labels) / len(bags)
        d_passage_logit = d_logit.repeat(bag_sizes) * attention
        d_attention_logits = d_passage_logit * (
            (encoded - pooled.repeat(bag_sizes, axis=0)) @ w["output"]
        )
        d_gated = np.outer(d_attention_logits, w["attention"])
        d_signal = d_gated * gate * (1 - signal**2)
        d_gate = d_gated * signal * gate * (1 - gate)
        d_encoded = (
            np.outer(d_passage_logit, w["output"])
            + d_signal @ w["signal"].T
            + d_gate @ w["gate"].T
        )
        d_hidden = d_encoded * (1 - encoded**2)
        d_embedding_sums = w["encoder"][_NUM_SHAPE_FEATURES:] @ d_hidden.T * _WORD_SCALE
        d_words = [
            np.bincount(bag.words, d[bag.passage_of_word], _WORD_BUCKETS)
            for d in d_embedding_sums
        ]
        return {
            "words": np.array(d_words, float),
            "encoder": inputs.T @ d_hidden,
            "encoder_bias": d_hidden.sum(axis=0),
            "signal": encoded.T @ d_signal,
            "gate": encoded.T @ d_gate,
            "attention": d_attention_logits @ (signal * gate),
            "output": d_logit @ pooled,
            "output_bias": d_logit.sum(keepdims=True),
        }

    def judge(self, text: bytes) -> tuple[float, np.ndarray]:
        """Return the probability that a text has label 1, and each passage's attention weight."""
        bag = build_bag(text)
        scores, attention, _ = self._forward(bag, np.array([len(bag.shapes)]))
        return float(scores[0]), attention


def train(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_limits: SampleLimits = SampleLimits(4000, 16 << 20),
) -> QualityModel:
    """Fit a model on a bounded sample of the documents labelled 0 or 1 in `label_col` of `labels`.

    Labels with a null `doc_id` or any other value are ignored, and multiple labels for one id are
    averaged. If there are no valid labels, the model scores every text 0.5.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col(label_col).isin(0, 1))
    mean_labels = valid_labels.groupBy("doc_id").agg(avg(label_col).alias("label"))
    labelled_digests = lookup_join(
        with_digest_and_size(docs, "doc_id"), mean_labels, ["doc_id"], "inner"
    )
    return QualityModel.fit(sample_limits.draw(docs, labelled_digests))


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality `score` in [0, 1] and per-passage `attention` weights to `docs`.

    Each row is scored independently from its text alone. A null text or one with no words is
    treated as a single empty passage. Empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    prediction_schema = "struct<score:double, attention:array<double>>"
    predict_udf = make_row_udf(
        docs.sparkSession,
        lambda text: broadcast_model.value.judge(text),
        prediction_schema,
    )
    scored_docs = wrap_rows(docs, predict_udf(utf8_bytes()).alias("verdict"))
    return unwrap_rows(
        scored_docs, score=col("verdict.score"), attention=col("verdict.attention")
    )
