"""Language identification by averaged hashed subword embeddings and a linear softmax, with calibrated rejection."""

from dataclasses import dataclass, replace
from functools import cached_property, partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuedex.llm.arrays import list_array, list_sums, mix64, lengths_to_offsets
from venuedex.llm.tasks import Columns, WorkerCache, with_text_columns
from venuedex.llm.texts import Texts
from venuedex.operators.ranking import first_per_group
from venuedex.sources.scratch import materialize

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_SUBWORD_BYTES = (2, 3, 5)
_BUCKET_BITS = 17
_DIMENSIONS = 16
# Length range of training spans, in bytes. Short spans teach the model to classify texts of only a few words.
_SPAN_BYTES = (16, 256)
_LEARNING_RATE = 0.5
# Number of labelled spans per negative (unknown-language) training sample.
_SPANS_PER_NEGATIVE_SAMPLE = 4
_CALIBRATION_SHARE = 5
_TEMPERATURES = np.geomspace(0.25, 8, 61)
_POSITIONS_PER_BATCH = 1 << 15

# This byte never occurs in UTF-8. It is appended to each text so that subwords cannot cross text boundaries.
_PADDING = b"\xff" * (max(_SUBWORD_BYTES) - 1)
_LETTERS_ONLY_TABLE = bytes(
    value if value >= 0x80 or chr(value).isalpha() else ord(" ") for value in range(256)
)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Language classifier whose size (about 8 MB) is fixed by the hash bucket count, regardless of training data.

    The softmax has one class per language, plus a final class for text in an unknown language.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return the mean subword embedding of each full text, multiplied by the output weights."""
        texts, (table, weights) = _normalize_texts(texts), self._narrowest_factors
        sums = np.zeros((len(texts), table.shape[1]))
        for start in range(0, len(texts.data), _POSITIONS_PER_BATCH):
            block = slice(start, min(start + _POSITIONS_PER_BATCH, len(texts.data)))
            vectors = sum(
                table.take(buckets, axis=0)
                for buckets in _subword_buckets(texts.octets[block])
            )
            vectors[texts.data[block] == _PADDING[0]] = 0
            rows = slice(texts.owner_of(start), texts.owner_of(block.stop - 1) + 1)
            sums[rows] += np.add.reduceat(
                vectors, np.maximum(texts.offsets[rows] - start, 0), dtype=np.float64
            )
        return (
            sums
            / ((texts.lengths - len(_PADDING)) * len(_SUBWORD_BYTES))[:, None]
            @ weights
        )

    def predict(self, texts: pa.Array, has_letter: pa.Array) -> Columns:
        if not self.languages:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                np.ones(len(texts), bool),
            )
        is_classifiable = has_letter.fill_null(False).to_numpy(zero_copy_only=False)
        probabilities = _softmax(self.logits(texts) / self.temperature)[:, :-1]
        predictions = np.where(
            is_classifiable, probabilities.argmax(axis=1), len(self.languages)
        )
        scores = np.where(is_classifiable, probabilities.max(axis=1), 0).round(9)
        return (
            pa.array([*self.languages, UNDETERMINED]).take(predictions),
            scores,
            scores <= self.threshold,
        )

    @cached_property
    def _narrowest_factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Fold the output layer into the embeddings when there are few languages, as it commutes with averaging."""
        if len(self.languages) < _DIMENSIONS:
            return self.embeddings @ self.weights, np.eye(len(self.languages) + 1)
        return self.embeddings, self.weights


def train_language_model(
    docs: DataFrame,
    *,
    max_examples: int = 10_000,
    spans_per_example: int = 2,
    min_spans: int = 8000,
    false_reject_rate: float = 0.001,
    threshold_range: tuple[float, float] = (0.5, 0.6),
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on the ``text`` and ``lang`` of a bounded sample. ``doc_id`` is used only for sampling.

    The sample has at most ``max_examples`` rows, split evenly across languages. Texts are not truncated and stay on
    the executors. Four fifths of the rows are used for training, with one stochastic gradient descent step on each of
    ``spans_per_example`` random spans per text, or more if needed to reach ``min_spans`` across the sample.
    The rest are held out for calibration: the softmax temperature minimises log loss, and the threshold is the score
    that rejects ``false_reject_rate`` of the correct predictions, clipped to ``threshold_range``.

    Rows with a null ``lang`` or no letters in their text are ignored, and duplicate texts count once.
    If no rows remain, the model has no languages and rejects every text.
    """
    examples = _sample_examples(
        docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)),
        max_examples,
        seed,
    )
    count = max(
        spans_per_example, ceil(min_spans / max(min(examples.count(), max_examples), 1))
    )
    with_spans = with_text_columns(
        examples,
        "spans array<binary>",
        partial(_sample_spans, count=count),
        ["text", "example"],
    )
    sample = (
        with_spans.drop("text")
        .orderBy("turn", "example")
        .limit(max_examples)
        .toArrow()
        .sort_by("lang")
    )
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    # The sample is sorted by language. Each language's first rows go to training, even if it has very few.
    is_holdout = (
        np.arange(len(labels)) - np.searchsorted(labels, labels) + 1
    ) % _CALIBRATION_SHARE == 0
    spans = Texts.of(
        pc.list_flatten(sample["spans"].combine_chunks().filter(~is_holdout))
    )
    factors = _fit(spans, np.repeat(labels[~is_holdout], count), len(languages), seed)
    model = LanguageModel(tuple(languages), *factors, threshold=threshold_range[0])
    if not is_holdout.any():
        return model
    holdout = examples.filter(
        f"example IN ({', '.join(map(str, sample['example'].to_numpy()[is_holdout]))})"
    )
    temperature, threshold = _calibrate(
        *_collect_logits_and_labels(holdout, model), false_reject_rate
    )
    return replace(
        model,
        temperature=temperature,
        threshold=float(np.clip(threshold, *threshold_range)),
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and ``rejected`` (score at or below the threshold).

    The prediction uses the full ``text``, regardless of length, and no other column. A text that is null or has no
    letters is labelled ``und`` with score 0 and rejected. Ties are broken alphabetically by language. Duplicate rows
    get the same prediction, empty input returns no rows, and existing columns with these names are overwritten.
    """
    model_cache = WorkerCache(docs.sparkSession, lambda: model)
    return with_text_columns(
        docs,
        "lang_pred string, score double, rejected boolean",
        lambda texts, has_letter: model_cache.get().predict(texts, has_letter),
        [F.make_valid_utf8("text"), F.col("text").rlike(_LETTER)],
    )


def _sample_examples(labelled: DataFrame, max_examples: int, seed: int) -> DataFrame:
    """Sample about ``max_examples`` distinct rows. ``turn`` is a row's random position within its language."""
    lang_counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    sizes = dict(lang_counts.limit(max_examples).collect()) or {UNDETERMINED: 0}
    size = F.try_element_at(
        F.map_from_arrays(F.lit(list(sizes)), F.lit(list(sizes.values()))),
        F.col("lang"),
    )
    sample_hash = F.pmod(
        F.xxhash64(F.lit(seed), F.coalesce("doc_id", F.xxhash64("text"))),
        F.lit(1 << 52),
    )
    ranked = labelled.select(
        "lang",
        F.make_valid_utf8("text").alias("text"),
        (sample_hash / (1 << 52) * size).alias("turn"),
        F.xxhash64(F.lit(seed), "lang", "text").alias("example"),
    )
    return materialize(
        first_per_group(
            ranked.filter(F.col("turn") < max_examples / len(sizes)),
            ["example"],
            "turn",
        )
    )


def _sample_spans(texts: pa.Array, seeds: pa.Array, count: int) -> Columns:
    """Sample ``count`` spans per normalised text, including the trailing bytes that complete their last subwords."""
    texts, rows = _normalize_texts(texts), np.repeat(np.arange(len(texts)), count)
    random_bits = mix64(
        mix64(seeds.to_numpy())[:, None] + np.arange(count, dtype=np.uint64)
    ).ravel()
    available, (min_bytes, max_bytes) = texts.lengths[rows] - len(_PADDING), _SPAN_BYTES
    lengths = np.minimum(
        (min_bytes * (max_bytes / min_bytes) ** ((random_bits >> 32) / 2**32)).astype(
            np.int64
        ),
        available,
    )
    starts = texts.offsets[rows] + (mix64(random_bits) >> 1).astype(np.int64) % (
        available - lengths + 1
    )
    return [
        list_array(
            np.arange(len(texts) + 1) * count,
            texts.slices(starts, lengths + len(_PADDING)).to_arrow(),
        )
    ]


def _collect_logits_and_labels(
    examples: DataFrame, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    model_cache = WorkerCache(examples.sparkSession, lambda: model)
    scored = with_text_columns(
        examples,
        "logits array<double>",
        lambda texts: [model_cache.get().logits(texts).tolist()],
    )
    rows = scored.select("example", "lang", "logits").toArrow().sort_by("example")
    model_cache.release()
    return (
        np.stack(rows["logits"].to_numpy()),
        pc.index_in(rows["lang"], pa.array(model.languages)).to_numpy(),
    )


def _normalize_texts(texts: pa.Array) -> Texts:
    """Lowercase each text, add a space at both ends, and collapse each run of ASCII non-letters to one space."""
    lowered = pc.utf8_lower(texts.fill_null("")).cast(pa.binary())
    padded = Texts.of(
        pc.binary_join_element_wise(b"", lowered, _PADDING, b" ")
    ).translate(_LETTERS_ONLY_TABLE)
    is_space = padded.data == ord(" ")
    keep_mask = ~(is_space & np.roll(is_space, 1))
    return Texts(
        padded.data[keep_mask], lengths_to_offsets(list_sums(keep_mask, padded.offsets))
    )


def _subword_buckets(octets: np.ndarray) -> list[np.ndarray]:
    """Return the bucket of the subword at each position, one array per subword length, using multiplicative hashing."""
    octets = np.ascontiguousarray(octets)
    subwords = ((octets & (256**length - 1)) | 256**length for length in _SUBWORD_BYTES)
    return [
        (subword * 0x9E3779B97F4A7C15 >> 64 - _BUCKET_BITS).view(np.int64)
        for subword in subwords
    ]


def _fit(
    spans: Texts, labels: np.ndarray, num_languages: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the embeddings and output weights by stochastic gradient descent.

    Subwords of an unknown language hash to random buckets, so random buckets serve as negative samples. Every
    embedding is initialised to predict the unknown class until training moves it towards a language.
    """
    rng = np.random.default_rng(seed)
    weights = rng.normal(
        0, _DIMENSIONS**-0.5, (_DIMENSIONS, num_languages + 1)
    ).astype(np.float32)
    embeddings = np.tile(weights[:, -1], (1 << _BUCKET_BITS, 1))
    negative_spans = rng.permutation(len(spans))[
        : len(spans) // _SPANS_PER_NEGATIVE_SAMPLE
    ]
    steps = rng.permutation(
        [*enumerate(labels), *((span, num_languages) for span in negative_spans)]
    )
    learning_rates = np.linspace(
        _LEARNING_RATE, 0, len(steps), endpoint=False, dtype=np.float32
    )
    for (span, label), learning_rate in zip(steps, learning_rates, strict=True):
        octets = spans.octets[
            spans.offsets[span] : spans.offsets[span + 1] - len(_PADDING)
        ]
        buckets, counts = np.unique(_subword_buckets(octets), return_counts=True)
        if label == num_languages:
            buckets ^= rng.integers(1, len(embeddings))
        freqs = (counts / counts.sum()).astype(np.float32)
        vectors = embeddings[buckets]
        mean = freqs @ vectors
        error = _softmax(mean @ weights)
        error[label] -= 1
        # Scale the update so that the change in the mean embedding is independent of span length.
        embeddings[buckets] = vectors - np.outer(
            freqs * (learning_rate / (freqs @ freqs)), weights @ error
        )
        weights -= np.outer(mean * (learning_rate / (_DIMENSIONS + mean @ mean)), error)
    return embeddings, weights


def _calibrate(
    logits: np.ndarray, labels: np.ndarray, false_reject_rate: float
) -> tuple[float, float]:
    """Return the softmax temperature and rejection threshold.

    Labels are smoothed with one pseudo-count, so an error-free sample doesn't make the model overconfident.
    """
    targets = (np.eye(logits.shape[1])[labels] * len(labels) + 1 / logits.shape[1]) / (
        len(labels) + 1
    )
    temperature = min(
        _TEMPERATURES,
        key=lambda value: -(targets * np.log(_softmax(logits / value) + 1e-30)).sum(),
    )
    correct_scores = np.sort(
        _softmax(logits / temperature).max(axis=1)[logits.argmax(axis=1) == labels]
    )
    num_rejected = int(false_reject_rate * len(correct_scores))
    return float(temperature), correct_scores[num_rejected - 1] if num_rejected else 0.0


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
