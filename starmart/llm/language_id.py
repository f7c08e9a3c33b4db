"""Language identification with error-correcting output codes (ECOC).

Each language is assigned a codeword of +1 and -1 values. For each bit, a binary naive Bayes classifier over
hashed character n-grams separates the +1 languages from the -1 languages. The predicted language is the one
whose codeword minimizes the weighted logistic loss against the classifier margins, with each bit weighted by
its classifier's accuracy on that language. A prediction is ambiguous if the runner-up has a similar score.

Fitting counts n-grams on the executors and collects only the totals per language and hash bucket.
Prediction processes the full text of each row and requires no shuffle.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.arrays import parent_indices, rebatch_by_bytes, sums
from starmart.llm.runtime import (
    Batches,
    map_batches,
    materialize_to_storage,
    make_text_udf,
)
from starmart.llm.text import CACHE_SIZED_BYTES, NormalizedTexts, normalize_texts

UNDETERMINED = "und"
LONGEST_NGRAM = 4
BUCKET_BITS = 17
# Caps the data collected and broadcast: at this many languages, the weights take 128 MB.
MAX_LANGUAGES = 256

_NUM_BUCKETS = 2**BUCKET_BITS
_SMOOTHING = 0.02
_PREDICTION_SCHEMA = "lang_pred string, score double, ambiguous boolean"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model.

    Attributes:
        languages: Sorted language labels.
        code: Code matrix of +1 and -1 values, with shape (languages, bits).
        weights: Classifier weights, with shape (bits, buckets + 1). The last bucket has zero weight and is used
            for n-grams that extend past the end of a text.
        reliability: Weight of each bit's loss, with shape (languages, bits).
    """

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def margins(self, normalized: NormalizedTexts) -> np.ndarray:
        """Return margins of shape (texts, bits), divided by sqrt(n-gram count) because n-grams overlap."""
        buckets = _ngram_buckets(normalized)
        margins = np.zeros((len(normalized.offsets) - 1, len(self.weights)))
        for bit, weights in enumerate(self.weights):
            margins[:, bit] = sums(
                weights.take(buckets).sum(axis=0), normalized.offsets, np.float64
            )
        return margins / np.sqrt(LONGEST_NGRAM * np.diff(normalized.offsets))[:, None]

    def posteriors(self, margins: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (texts, languages), using loss-weighted decoding followed by a softmax."""
        positive_loss = np.logaddexp(0, -margins)
        negative_loss = np.logaddexp(0, margins)
        losses = positive_loss @ (self.reliability * (self.code > 0)).T
        losses += negative_loss @ (self.reliability * (self.code < 0)).T
        odds = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return odds / odds.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array, min_score_gap: float) -> pa.Array:
        """Predict the language of each text in a batch. See `predict_language` for the output fields."""
        normalized = normalize_texts(texts, keep_digits=False)
        scores = np.zeros((len(texts), len(self.languages) + 2))
        if self.languages:
            scores[:, 2:] = (
                self.posteriors(self.margins(normalized)).round(9)
                * normalized.has_letter()[:, None]
            )
        runner_up, best = np.sort(scores)[:, -2:].T
        labels = pa.array([UNDETERMINED, UNDETERMINED, *self.languages]).take(
            scores.argmax(axis=1)
        )
        columns = [
            labels,
            pa.array(best),
            pa.array((best > 0) & (best - runner_up < min_score_gap)),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "ambiguous"])


def build_codewords(num_languages: int) -> np.ndarray:
    """Build a (languages, bits) code matrix in which any two codewords differ in at least half of their bits.

    Uses an exhaustive code for up to five languages, and the rows of a Hadamard matrix otherwise.
    """
    if num_languages <= 5:
        rows = (1 << np.arange(num_languages)) >> 1
        order = 2 ** max(num_languages - 1, 0)
    else:
        rows = np.arange(num_languages)
        order = 2 ** (num_languages - 1).bit_length()
    return 1 - 2 * (np.bitwise_count(rows[:, None] & np.arange(1, order)) % 2).astype(
        np.int8
    )


def fit_language_model(
    labelled_docs: DataFrame, docs_per_language: int = 5_000
) -> LanguageModel:
    """Fit a model on the `text` and `lang` columns, ignoring rows where either is null.

    Languages with more than `docs_per_language` rows are downsampled by text hash to about that many, and the
    sample is deduplicated. Empty input produces a model with no languages, which labels every text undetermined.
    """
    labelled_docs = labelled_docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    doc_counts = dict(
        sorted(labelled_docs.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = list(doc_counts)
    code = build_codewords(len(doc_counts))
    model = LanguageModel(
        languages,
        code,
        np.zeros((0, _NUM_BUCKETS + 1), np.float32),
        np.ones(code.shape),
    )
    if not code.size:
        return model
    language_id = (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")
    sample_fraction = F.get(
        F.lit([docs_per_language / count for count in doc_counts.values()]), language_id
    )
    downsampled = labelled_docs.filter(
        F.pmod(F.xxhash64("text"), 2**52) < sample_fraction * 2**52
    )
    sample = materialize_to_storage(
        downsampled.select(language_id.alias("language"), "text").distinct()
    )
    model = replace(
        model, weights=_bit_weights(_ngram_counts(sample, len(languages)), code)
    )
    return replace(model, reliability=_bit_reliability(sample, model))


def predict_language(
    spark: SparkSession,
    model: LanguageModel,
    text: Column | str,
    min_score_gap: float = 0.2,
) -> Column:
    """Return a struct column with the predicted language `lang_pred`, a `score` in [0, 1] and an `ambiguous` flag.

    A prediction is ambiguous if the top two scores differ by less than `min_score_gap`. Exact ties resolve to the
    first label in order. Texts that are null or have no letters are labelled "und", score 0 and are not ambiguous.
    """
    broadcast_model = spark.sparkContext.broadcast(model)
    predict_udf = make_text_udf(
        spark,
        lambda texts: broadcast_model.value.predict(texts, min_score_gap),
        _PREDICTION_SCHEMA,
        CACHE_SIZED_BYTES,
    )
    return predict_udf(text)


def filter_identified_languages(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.2
) -> DataFrame:
    """Keep rows whose `text` is unambiguously in a known language, preserving all columns and duplicates."""
    prediction = predict_language(docs.sparkSession, model, "text", min_score_gap)
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & ~prediction["ambiguous"]
    )


def _ngram_buckets(normalized: NormalizedTexts) -> np.ndarray:
    """Return the hash bucket of each n-gram, with shape (n-gram lengths, start positions)."""
    num_chars = len(normalized.codes)
    codes = np.pad(normalized.codes, (0, LONGEST_NGRAM))
    buckets = np.empty((LONGEST_NGRAM, num_chars), np.intp)
    hashes = np.zeros(num_chars, np.uint32)
    for shift in range(LONGEST_NGRAM):
        hashes = (
            hashes ^ (hashes >> np.uint32(15)) ^ codes[shift : shift + num_chars]
        ) * np.uint32(0x9E3779B1)
        buckets[shift] = hashes >> np.uint32(32 - BUCKET_BITS)
    for shift in range(1, LONGEST_NGRAM):
        buckets[
            shift:, np.maximum(normalized.offsets[1:] - shift, normalized.offsets[:-1])
        ] = _NUM_BUCKETS
    return buckets


def _ngram_counts(sample: DataFrame, num_languages: int) -> np.ndarray:
    def count_ngrams(
        counts: np.ndarray, language_ids: np.ndarray, normalized: NormalizedTexts
    ) -> None:
        flat_indices = (
            _ngram_buckets(normalized)
            + language_ids[parent_indices(normalized.offsets)] * counts.shape[1]
        )
        np.add.at(counts.ravel(), flat_indices.ravel(), 1)

    return _tally(sample, (num_languages, _NUM_BUCKETS + 1), count_ngrams)[
        :, :_NUM_BUCKETS
    ]


def _bit_weights(counts: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Compute log-odds weights per bit, shifted so zero is midway between the closest +1 and -1 languages."""
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    probs = (1 - _SMOOTHING) * probs + _SMOOTHING / _NUM_BUCKETS
    weights = np.zeros((code.shape[1], _NUM_BUCKETS + 1), np.float32)
    for bit, is_positive in enumerate(code.T > 0):
        log_odds = np.log(
            probs[is_positive].mean(axis=0) / probs[~is_positive].mean(axis=0)
        )
        expected = probs @ log_odds
        weights[bit, :_NUM_BUCKETS] = (
            log_odds - (expected[is_positive].min() + expected[~is_positive].max()) / 2
        )
    weights[:, :_NUM_BUCKETS] *= counts.any(axis=0)
    return weights


def _bit_reliability(sample: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute each bit classifier's accuracy on each language, normalized to a mean of 1 per language."""
    broadcast_model = sample.sparkSession.sparkContext.broadcast(model)

    def count_correct(
        counts: np.ndarray, language_ids: np.ndarray, normalized: NormalizedTexts
    ) -> None:
        np.add.at(
            counts,
            language_ids,
            broadcast_model.value.margins(normalized)
            * broadcast_model.value.code[language_ids]
            > 0,
        )

    correct_counts = _tally(sample, model.code.shape, count_correct) + 1
    return correct_counts / correct_counts.mean(axis=1, keepdims=True)


def _tally(sample: DataFrame, shape: tuple[int, int], update_counts) -> np.ndarray:
    """Aggregate a count matrix over the sample, calling `update_counts(counts, language_ids, normalized)` per batch."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(shape, np.int64)
        for batch in rebatch_by_bytes(batches, CACHE_SIZED_BYTES):
            update_counts(
                counts,
                batch["language"].to_numpy(),
                normalize_texts(batch["text"], keep_digits=False),
            )
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": flat_indices, "count": counts.ravel()[flat_indices]}
        )

    partial_counts = map_batches(sample, count_partition, "cell long, count long")
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    matrix = np.zeros(shape, np.int64)
    matrix.ravel()[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return matrix
