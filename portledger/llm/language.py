"""Language identification using averaged embeddings of hashed subwords and a linear softmax classifier.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). Executors extract subwords
from a bounded sample of labelled documents, NumPy fits the weights by stochastic gradient descent, and the
fixed-size model is broadcast to score each text in full without a shuffle.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, pmod, try_element_at, xxhash64

from portledger.llm.frames import nested_literal, pack_row, unpack_row
from portledger.llm.texts import decode_texts, map_texts

UNDETERMINED = "und"

_BUCKET_BITS = 17
# Odd 32-bit multipliers: one for the rolling hash, one to distribute hashes across buckets.
_ROLL = np.uint32(0x01000193)
_SPREAD = np.uint32(0x9E3779B1)
_NON_ALPHA_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_SUBWORD_BATCH_SIZE = 2**16
# Holdout examples are truncated to these subword counts, starting at about one word, so that some are misclassified.
_CALIBRATION_LENGTHS = (8, 16, 64, 256)
# Even with noisy labels, the threshold rejects at most this fraction of holdout examples at the longest length.
_MAX_REJECTION_RATE = 0.02


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The training data is at most `max_documents` times `subwords_per_document` integers.

    Documents are sampled equally from the `max_languages` most frequent languages, and their subwords are sampled
    at random from the whole text. A fifth of the documents is held out for calibration.
    """

    max_documents: int = 10_000
    max_languages: int = 500
    subwords_per_document: int = 512
    dimensions: int = 16
    steps: int = 1_500
    batch_size: int = 32
    subwords_per_step: int = 32
    learning_rate: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def probabilities(self, mean_embeddings: np.ndarray) -> np.ndarray:
        logits = mean_embeddings @ self.weights / self.temperature
        exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=-1, keepdims=True)

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Return the most probable language, its probability, and whether it is rejected as low-confidence."""
        buckets = subwords(text)
        if not len(buckets) or not self.languages:
            return UNDETERMINED, 0.0, not len(buckets)
        embedding_sum = np.zeros(len(self.weights))
        for start in range(0, len(buckets), _SUBWORD_BATCH_SIZE):
            batch = self.embeddings.take(
                buckets[start : start + _SUBWORD_BATCH_SIZE], axis=0
            )
            embedding_sum += np.ones(len(batch), np.float32) @ batch
        probabilities = self.probabilities(embedding_sum / len(buckets))
        score = float(probabilities.max())
        return self.languages[probabilities.argmax()], score, score < self.threshold


def subwords(text: str) -> np.ndarray:
    """Return the hash buckets of all character 2- to 4-grams in the lowercased words, including word boundaries."""
    if not any(map(str.isalpha, text)):
        return np.empty(0, np.uint32)
    words = text.lower().encode().translate(_NON_ALPHA_TO_SPACE).decode()
    code_points = np.frombuffer(f" {words} ".encode("utf-32-le"), "<u4")
    in_word = code_points != ord(" ")
    bigrams = code_points[:-1] * _ROLL + code_points[1:]
    trigrams = bigrams[:-1] * _ROLL + code_points[2:]
    fourgrams = trigrams[:-1] * _ROLL + code_points[3:]
    hashes = [
        bigrams[in_word[:-1] | in_word[1:]],
        trigrams[in_word[1:-1]],
        fourgrams[in_word[1:-2] & in_word[2:-1]],
    ]
    return np.concatenate(hashes) * _SPREAD >> (32 - _BUCKET_BITS)


def identify_languages(
    documents_df: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add `lang_pred`, its calibrated probability `score`, and `rejected`, overwriting columns with those names.

    Predictions use the full text and no other column, and all rows are kept. Null texts and texts without letters
    get `und` with score 0 and are rejected. Other texts get one of the model's languages (ties are broken
    alphabetically) and are rejected if the score is below the model's threshold. A model with no languages predicts
    `und` for those texts without rejecting them.
    """
    broadcast_model = documents_df.sparkSession.sparkContext.broadcast(vars(model))

    def predict_batch(texts: pa.Array) -> pa.Array:
        prediction_type = pa.struct(
            {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
        )
        return pa.array(
            map(LanguageModel(**broadcast_model.value).predict, decode_texts(texts)),
            prediction_type,
        )

    prediction = map_texts(
        predict_batch, col(text), "lang_pred string, score double, rejected boolean"
    )
    results = {
        name: col("verdict")[name] for name in ("lang_pred", "score", "rejected")
    }
    return unpack_row(pack_row(documents_df, verdict=prediction), results)


def train_language_model(
    documents_df: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text: str = "text",
    label: str = "lang",
    key: str = "doc_id",
) -> LanguageModel:
    """Fit and calibrate a model on labelled rows whose text contains a letter. `key` is used only for sampling."""
    input_df = documents_df.select(key, text, col(label).cast("string")).toDF(
        "key", "text", "label"
    )
    label_names, examples = _sample_examples(
        input_df.filter("label IS NOT NULL"), config
    )
    languages, labels = np.unique(label_names, return_inverse=True)
    rng = np.random.default_rng(config.seed)
    # Initialise embeddings to zero so that subwords unseen in training do not favour any language.
    model = LanguageModel(
        tuple(languages.tolist()),
        embeddings=np.zeros((2**_BUCKET_BITS, config.dimensions), np.float32),
        weights=rng.normal(size=(config.dimensions, len(languages))).astype(np.float32),
    )
    if len(languages) < 2:
        return model
    indices_by_language = [
        np.flatnonzero(labels == language) for language in range(len(languages))
    ]
    holdout_indices = np.concatenate(
        [
            indices[4::5] if len(indices) > 4 else indices
            for indices in indices_by_language
        ]
    )
    _run_sgd(
        model,
        [examples[np.delete(indices, np.s_[4::5])] for indices in indices_by_language],
        config,
        rng,
    )
    return _calibrate(model, examples[holdout_indices], labels[holdout_indices], rng)


def _sample_examples(
    labelled_df: DataFrame, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the labels and subwords of a stratified sample that is independent of row order and partitioning."""
    label_counts = (
        labelled_df.groupBy("label")
        .count()
        .orderBy(desc("count"), "label")
        .take(config.max_languages)
    )
    rate_by_label = {
        label: config.max_documents / len(label_counts) / count
        for label, count in label_counts
    }
    sampling_rates = nested_literal(rate_by_label, "map<string, double>")

    def sample_subwords(texts: pa.Array) -> pa.Array:
        sampled = [
            (
                np.random.default_rng(zlib.crc32(buckets)).choice(
                    buckets, config.subwords_per_document
                )
                if len(buckets)
                else None
            )
            for buckets in map(subwords, decode_texts(texts))
        ]
        return pa.array(sampled, pa.list_(pa.uint32())).cast(pa.list_(pa.int32()))

    uniform_hash = pmod(xxhash64("key", "text"), lit(2**53)) / 2**53
    sample = (
        labelled_df.withColumn(
            "lot", uniform_hash / try_element_at(sampling_rates, "label")
        )
        .filter("lot < 1")
        .select(
            "lot",
            "label",
            map_texts(sample_subwords, col("text"), "array<int>").alias("subwords"),
        )
        .filter("subwords IS NOT NULL")
        .orderBy("lot", "label")
        .limit(config.max_documents)
        .toArrow()
    )
    examples = sample["subwords"].combine_chunks().flatten().to_numpy()
    return sample["label"].to_numpy(), examples.reshape(
        -1, config.subwords_per_document
    )


def _run_sgd(
    model: LanguageModel,
    examples: list[np.ndarray],
    config: TrainingConfig,
    rng: np.random.Generator,
) -> None:
    """Minimise cross-entropy in place. Each mini-batch uses only a few subwords per example, to mimic short texts."""
    stacked = np.concatenate(examples)
    class_sizes = np.array([len(class_examples) for class_examples in examples])
    class_offsets = np.cumsum(class_sizes) - class_sizes
    dim_indices = np.arange(config.dimensions)
    for learning_rate in np.linspace(
        config.learning_rate,
        0,
        config.steps * max(1, len(class_sizes) // 4),
        dtype=np.float32,
    ):
        labels = rng.integers(len(class_sizes), size=config.batch_size)
        positions = rng.integers(
            stacked.shape[1], size=(config.batch_size, config.subwords_per_step)
        )
        buckets = stacked[
            (class_offsets[labels] + rng.integers(class_sizes[labels]))[:, None],
            positions,
        ]
        hidden = model.embeddings[buckets].mean(axis=1)
        error = model.probabilities(hidden)
        error[np.arange(len(labels)), labels] -= 1
        updates = np.repeat(
            learning_rate * error @ model.weights.T / config.subwords_per_step,
            buckets.shape[1],
            axis=0,
        )
        flat_indices = buckets.reshape(-1, 1) * config.dimensions + dim_indices
        np.subtract.at(
            model.embeddings.reshape(-1), flat_indices.ravel(), updates.ravel()
        )
        model.weights[:] -= learning_rate * hidden.T @ error / config.batch_size


def _calibrate(
    model: LanguageModel,
    examples: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> LanguageModel:
    """Choose the maximum-likelihood temperature, then the rejection threshold with the fewest errors.

    An error is rejecting a correct prediction, accepting an incorrect one, or accepting random buckets, which
    simulate text in an unknown script.
    """

    def mean_pool(buckets: np.ndarray, lengths: tuple[int, ...]) -> np.ndarray:
        return np.array(
            [
                model.embeddings[row[:length]].mean(axis=0)
                for length in lengths
                for row in buckets
            ],
            float,
        )

    hidden = mean_pool(examples, _CALIBRATION_LENGTHS)
    true_labels = np.tile(labels, len(_CALIBRATION_LENGTHS))
    # Label smoothing, as in Platt scaling, keeps the temperature finite when no example is misclassified.
    targets = (np.eye(len(model.languages))[true_labels] * len(true_labels) + 1) / (
        len(true_labels) + len(model.languages)
    )
    candidates = (
        replace(model, temperature=float(temperature))
        for temperature in np.geomspace(0.25, 16, 37)
    )
    model = max(
        candidates,
        key=lambda candidate: (
            targets * np.log(candidate.probabilities(hidden) + 1e-300)
        ).sum(),
    )

    noise = mean_pool(
        rng.integers(len(model.embeddings), size=examples.shape),
        _CALIBRATION_LENGTHS[-1:],
    )
    probabilities = model.probabilities(np.concatenate([hidden, noise]))
    is_correct = probabilities.argmax(axis=1) == np.append(
        true_labels, np.full(len(noise), -1)
    )
    scores = probabilities.max(axis=1)
    threshold = min(
        np.linspace(0, 0.99, 100),
        key=lambda cutoff: ((scores >= cutoff) != is_correct).sum(),
    )
    max_threshold = np.quantile(
        scores[len(hidden) - len(examples) : len(hidden)], _MAX_REJECTION_RATE
    )
    return replace(model, threshold=float(min(threshold, max_threshold)))
