"""Language identification using averaged subword embeddings and a linear softmax classifier.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification", 2017. It is
trained on a bounded sample and has a fixed size, so every text can be scored in full without a
shuffle.

A held-out part of the sample calibrates two rejection criteria. First, the predicted probability is
scaled to match the accuracy on texts with a similar subword count, and must reach a minimum
confidence. Second, the fraction of subwords seen in training must be at least half the 5th
percentile for the predicted language, which rejects unknown scripts and languages.
"""

import sys
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sirenlog.llm.documents import unwrap_rows, utf8_bytes, wrap_rows
from sirenlog.llm.samples import SampleLimits, with_digest_and_size
from sirenlog.llm.tasks import make_row_udf

UNDETERMINED = "und"

_MAX_SUBWORD_LENGTH = 4
_BUCKET_BITS, _SEEN_BITS, _DIMENSIONS = 17, 22, 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Lengths in characters. Training includes short passages; scoring splits long texts to bound memory.
_TRAINING_PASSAGES = (24, 96, 384)
_SCORING_PASSAGES = (8192,)
_LONGEST_UNCUT_WORD = 24
_LEAST_STEPS = 4000
_EMBEDDING_RATE = 20.0
_OUTPUT_RATE = 0.02
_CALIBRATION_ONE_IN = 8


@cache
def _build_word_char_mask() -> np.ndarray:
    """Return a mask, indexed by code point, that is true for Unicode letters and marks."""
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter((category[0] in "LM" for category in categories), bool)


def hash_subwords(text: str) -> np.ndarray:
    """Return 32-bit hashes of the character 1- to 4-grams of each lowercased word.

    The n-grams include word boundaries. The result is empty if the text has no letters.
    """
    if not any(map(str.isalpha, text)):
        return np.empty(0, np.uint32)
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_word_char = _build_word_char_mask().take(codes)
    codes = codes * is_word_char + np.uint32(1)
    hashes = codes * _HASH_MULTIPLIER
    is_valid_ngram = is_word_char[:-1] | is_word_char[1:]
    ngram_hashes = [hashes.compress(is_word_char)]
    for length in range(2, _MAX_SUBWORD_LENGTH + 1):
        hashes = (
            (hashes ^ (hashes >> 15))[:-1] + codes[length - 1 :]
        ) * _HASH_MULTIPLIER
        ngram_hashes.append(hashes.compress(is_valid_ngram))
        is_valid_ngram = is_valid_ngram[:-1] & is_word_char[length - 1 : -1]
    return np.concatenate(ngram_hashes)


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


def _iter_passage_subwords(text: str, lengths: tuple[int, ...]) -> Iterator[np.ndarray]:
    """Yield subword hashes per passage, splitting at spaces and cycling through `lengths`."""
    start, length_index = 0, len(text)
    while start < len(text):
        length_index += 1
        end = start + lengths[length_index % len(lengths)]
        end = max(end, text.find(" ", end, end + _LONGEST_UNCUT_WORD))
        if len(hashes := hash_subwords(text[start:end])):
            yield hashes
        start = end


@dataclass
class LanguageModel:
    """Trained weights and calibration parameters of the language classifier.

    Logits are multiplied by `sharpness` * sqrt(n / (n + `saturation`)) for a text of n subwords.
    """

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    seen: np.ndarray
    least_familiar: np.ndarray
    sharpness: float = 1.0
    saturation: float = 0.0

    @classmethod
    def fit(cls, examples: list[tuple[str, str]], seed: int = 0) -> "LanguageModel":
        """Train on (text, language) pairs, holding out every eighth per language for calibration."""
        rng = np.random.default_rng(seed)
        languages = sorted({language for _, language in examples})
        model = cls(
            languages,
            np.zeros((1 << _BUCKET_BITS, _DIMENSIONS), np.float32),
            rng.normal(0, _DIMENSIONS**-0.5, (_DIMENSIONS, len(languages))).astype(
                np.float32
            ),
            np.zeros(1 << _SEEN_BITS, bool),
            np.zeros(len(languages)),
        )
        training_set = []
        calibration_set = []
        language_counts = Counter()
        for text, language in examples:
            language_counts[language] += 1
            split = (
                training_set
                if language_counts[language] % _CALIBRATION_ONE_IN
                else calibration_set
            )
            split.extend(
                product(
                    _iter_passage_subwords(text, _TRAINING_PASSAGES),
                    [languages.index(language)],
                )
            )
        if training_set:
            model._descend(training_set, rng)
        if calibration_set:
            model._calibrate(*zip(*calibration_set))
        return model

    def _descend(self, passages: list[tuple], rng: np.random.Generator) -> None:
        """Minimize cross-entropy with SGD, decaying the learning rate linearly to zero."""
        epochs = -(-_LEAST_STEPS // len(passages))
        order = np.concatenate([rng.permutation(len(passages)) for _ in range(epochs)])
        for step, passage_index in enumerate(order):
            (hashes, label), decay = passages[passage_index], 1 - step / len(order)
            self.seen[hashes >> (32 - _SEEN_BITS)] = True
            buckets, counts = np.unique(
                hashes >> (32 - _BUCKET_BITS), return_counts=True
            )
            weights = counts.astype(np.float32) / len(hashes)
            vectors = self.embeddings.take(buckets, 0)
            mean = weights @ vectors
            error = _softmax(mean @ self.output)
            error[label] -= 1
            embedding_update = self.output @ error * (decay * _EMBEDDING_RATE)
            self.embeddings[buckets] = vectors - weights[:, None] * embedding_update
            self.output -= mean[:, None] * error * (decay * _OUTPUT_RATE)

    def _calibrate(self, passages: tuple[np.ndarray], labels: tuple[int]) -> None:
        sums = np.array(list(map(self._sums, passages)))
        labels, subword_counts = np.array(labels), sums[:, :1]
        seen_fractions = sums[:, 1] / sums[:, 0]
        logits = sums[:, 2:] / subword_counts @ self.output

        def loss(params: tuple[float, float]) -> float:
            probs = _softmax(
                logits
                * params[0]
                * np.sqrt(subword_counts / (subword_counts + params[1]))
            )
            # Smooth with one pseudo-error so an error-free sample doesn't favour unbounded sharpness.
            neg_log_probs = -np.log(probs + 1e-300)
            return (
                neg_log_probs[np.arange(len(labels)), labels].sum()
                + neg_log_probs.mean()
            )

        param_grid = product(np.geomspace(1 / 8, 16, 22), (0, 50, 200, 800))
        self.sharpness, self.saturation = min(param_grid, key=loss)
        for label in np.unique(labels):
            self.least_familiar[label] = (
                np.quantile(seen_fractions[labels == label], 0.05) / 2
            )

    def _sums(self, hashes: np.ndarray) -> np.ndarray:
        """Return the subword count, the count seen in training, and the summed embeddings."""
        seen_count = np.count_nonzero(self.seen.take(hashes >> (32 - _SEEN_BITS)))
        vectors = self.embeddings.take(hashes >> (32 - _BUCKET_BITS), 0)
        return np.concatenate(
            [[len(vectors), seen_count], np.ones(len(vectors), np.float32) @ vectors]
        )

    def predict(
        self, text: str, min_confidence: float = 0.5
    ) -> tuple[str, float, bool]:
        """Return the most likely language, its calibrated probability, and a rejection flag."""
        sums = sum(
            map(self._sums, _iter_passage_subwords(text, _SCORING_PASSAGES)),
            np.zeros(2 + _DIMENSIONS),
        )
        subword_count, seen_count = sums[:2]
        if not (subword_count and self.languages):
            return UNDETERMINED, 0.0, not subword_count
        length_scale = np.sqrt(subword_count / (subword_count + self.saturation))
        probs = _softmax(
            sums[2:] / subword_count @ self.output * self.sharpness * length_scale
        )
        best = probs.argmax()
        is_out_of_distribution = seen_count / subword_count < self.least_familiar[best]
        rejected = is_out_of_distribution or probs[best] < min_confidence
        return self.languages[best], float(probs[best]), bool(rejected)


def train(
    docs: DataFrame, sample_limits: SampleLimits = SampleLimits(4000, 3 << 20)
) -> LanguageModel:
    """Fit a model on a language-balanced sample of the texts whose `lang` is not null."""
    labelled_df = with_digest_and_size(docs, "lang").withColumn(
        "label", col("lang").cast("string")
    )
    sample = sample_limits.draw(
        docs, labelled_df.filter(col("size") > 0), balanced=True
    )
    return LanguageModel.fit(
        [(text.decode(errors="replace"), label) for text, label in sample]
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, min_confidence: float = 0.5
) -> DataFrame:
    """Add `lang_pred`, its `score` from 0 to 1, and a `rejected` flag to `docs`.

    Each row is classified independently from its text alone; ties go to the alphabetically first
    language. Texts that are null or have no letters are labelled `und`, score 0 and are rejected. A
    model trained without labels predicts `und` for every text but rejects no additional rows. Empty
    input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(text: bytes) -> tuple:
        return broadcast_model.value.predict(
            text.decode(errors="replace"), min_confidence
        )

    schema = "struct<lang_pred:string, score:double, rejected:boolean>"
    predictions_df = wrap_rows(
        docs,
        make_row_udf(docs.sparkSession, predict, schema)(utf8_bytes()).alias("verdict"),
    )
    field_names = predictions_df.schema["verdict"].dataType.names
    return unwrap_rows(
        predictions_df, **{name: col("verdict")[name] for name in field_names}
    )
