"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword. Each bit splits the languages into two groups and has its own binary classifier
over hashed character n-grams. The predicted language is the one whose codeword is nearest to the classifier margins
under loss-weighted decoding (Escalera, Pujol and Radeva, 2010), which tolerates a few misclassified bits.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    get,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from driftwell.llm.batches import (
    with_kernel_columns,
    arrow_schema,
    limit_arrow_batch_size,
    iter_chunk_slices,
    sanitize_text,
    to_record_batch,
)
from driftwell.llm.characters import to_lowercase_code_points
from driftwell.llm.frames import checkpoint_and_release

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 17
N_FEATURES = 1 << FEATURE_BITS
HASH_FACTOR = np.uint32(0x9E3779B1)
MAX_LANGUAGES = 256
# Smoothing term added to every n-gram frequency, so that a single unseen n-gram cannot dominate the score.
FREQUENCY_FLOOR = 1e-6
# Margins are scaled to this magnitude for a typical training text, and shrink towards zero for short texts.
TYPICAL_MARGIN = 4.0
PRIOR_CHARACTERS = 4
CHARACTERS_PER_SUM = 1 << 14


@dataclass(frozen=True)
class OutputCodeModel:
    """A trained model. Codewords and loss weights have shape (languages, bits); weights have shape (features, bits)."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    loss_weights: np.ndarray


def codewords(n_languages: int) -> np.ndarray:
    """Build a +1/-1 code matrix: exhaustive for up to six languages, else the best separated of 100 random codes."""
    if n_languages <= 6:
        splits = np.arange(1, 1 << max(n_languages - 1, 0))
        return 1 - 2 * ((splits >> np.arange(n_languages)[:, None]) & 1)
    rng = np.random.default_rng(0)
    balanced_code = np.tile(
        np.resize([1, -1], n_languages)[:, None], math.ceil(10 * math.log2(n_languages))
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(
        candidates,
        key=lambda code_matrix: (code_matrix @ code_matrix.T)[
            np.triu_indices(n_languages, 1)
        ].max(),
    )


def ngram_features(texts: pa.Array) -> list[np.ndarray]:
    """Return a matrix of hashed n-grams for each text, with a row per n-gram length and a column per end position.

    Letters are lower-cased and each run of non-letters collapses to one separator. A text without letters has no
    columns.
    """
    code_points, offsets = to_lowercase_code_points(texts, str.isalpha)
    keep_mask = code_points != 0
    keep_mask[1:] |= code_points[:-1] != 0
    keep_mask[offsets[:-1]] = True
    starts = np.searchsorted(np.flatnonzero(keep_mask), offsets)
    code_points = code_points[keep_mask] + np.uint32(1)
    hashes = np.tile(code_points * HASH_FACTOR, (MAX_NGRAM_LENGTH, 1))
    for prefix_hashes, ngram_hashes in zip(hashes, hashes[1:]):
        ngram_hashes[1:] = (
            (prefix_hashes[:-1] ^ (prefix_hashes[:-1] >> 15)) + code_points[1:]
        ) * HASH_FACTOR
        ngram_hashes[starts[:-1]] = prefix_hashes[starts[:-1]]
    hashes >>= 32 - FEATURE_BITS
    return [hashes[:, start + 1 : end] for start, end in zip(starts, starts[1:])]


def _compute_margins(
    texts: pa.Array, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's length-normalised log-odds per bit, and a mask of the texts that contain a letter."""
    features = ngram_features(texts)
    sums = np.zeros((len(texts), weights.shape[1]))
    ones = np.ones(MAX_NGRAM_LENGTH * CHARACTERS_PER_SUM, np.float32)
    for total, ngrams in zip(sums, features):
        for start in range(0, ngrams.shape[1], CHARACTERS_PER_SUM):
            chunk = ngrams[:, start : start + CHARACTERS_PER_SUM].ravel()
            total += ones[: len(chunk)] @ weights.take(chunk, axis=0)
    lengths = np.array([ngrams.shape[1] for ngrams in features])
    return sums / (lengths[:, None] + PRIOR_CHARACTERS), lengths > 0


def decode(
    margins: np.ndarray, code_matrix: np.ndarray, loss_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the language probabilities and the distance to the nearest codeword for each row of margins.

    Probabilities are the softmax of the codewords' negated weighted logistic losses. The distance is the minimum loss
    divided by the loss for all-zero margins.
    """
    losses = sum(
        np.logaddexp(0, -bit * margins) @ (loss_weights * (code_matrix == bit)).T
        for bit in (1, -1)
    )
    min_loss = losses.min(axis=1)
    likelihoods = np.exp(min_loss[:, None] - losses)
    return likelihoods / likelihoods.sum(axis=1, keepdims=True), min_loss / (
        max(code_matrix.shape[1], 1) * math.log(2)
    )


def _sample_training_data(
    labelled: DataFrame, rows_per_language: int
) -> tuple[list[str], DataFrame]:
    row_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    languages = sorted(row_counts)
    label = (
        array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    ).cast("int")
    fractions = lit(
        [rows_per_language / row_counts[language] for language in languages]
    ).cast("array<double>")
    sample = labelled.filter(
        pmod(xxhash64("id", "text"), lit(1 << 40)) / (1 << 40) < get(fractions, label)
    )
    return languages, checkpoint_and_release(
        sample.select(
            label.alias("label"), sanitize_text("text").alias("text")
        ).distinct()
    )


def _ngram_frequencies(sample: DataFrame, n_languages: int) -> np.ndarray:
    """Return smoothed n-gram frequencies with shape (languages, features).

    Counts are aggregated on the executors, so the driver collects at most one row per (language, feature) pair.
    """
    fields = "label int, feature int, n long"
    schema = arrow_schema(fields)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((n_languages, N_FEATURES), np.int64)
        for batch in batches:
            for rows in iter_chunk_slices(batch["text"]):
                for label, ngrams in zip(
                    batch["label"][rows].to_pylist(),
                    ngram_features(batch["text"][rows]),
                ):
                    np.add.at(counts[label], ngrams.ravel(), 1)
        nonzero_indices = np.nonzero(counts)
        yield to_record_batch([*nonzero_indices, counts[nonzero_indices]], schema)

    totals = (
        sample.mapInArrow(count_ngrams, fields)
        .groupBy("label", "feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((n_languages, N_FEATURES), np.float32)
    counts[totals["label"].to_numpy(), totals["feature"].to_numpy()] = totals[
        "n"
    ].to_numpy()
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1) + FREQUENCY_FLOOR


def _bit_performance(
    sample: DataFrame, code_matrix: np.ndarray, weights: Broadcast
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bit classifier's accuracy per language and its mean absolute margin, both smoothed."""

    def kernel(texts: pa.Array) -> list:
        margins, has_letter = _compute_margins(texts, weights.value)
        return [margins.tolist(), has_letter]

    scored = with_kernel_columns(
        sample, col("text"), "margins array<double>, has_letter boolean", lambda: kernel
    )
    bit_stats = (
        scored.filter("has_letter")
        .select("label", posexplode("margins").alias("bit", "margin"))
        .groupBy("label", "bit")
        .agg(
            count("*"),
            count_if(col("margin") > 0),
            F.sum(F.abs("margin").cast("decimal(20, 6)")),
        )
    )
    n_rows, n_positive, abs_margin_sum = np.zeros((3, *code_matrix.shape))
    for label, bit, *totals in bit_stats.collect():
        n_rows[label, bit], n_positive[label, bit], abs_margin_sum[label, bit] = totals
    n_correct = np.where(code_matrix > 0, n_positive, n_rows - n_positive)
    return (n_correct + 1) / (n_rows + 2), (abs_margin_sum.sum(axis=0) + 1) / (
        n_rows.sum(axis=0) + 1
    )


def train_language_model(
    docs: DataFrame,
    rows_per_language: int = 5_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> OutputCodeModel:
    """Fit one naive Bayes classifier per bit on a hash-based sample of about ``rows_per_language`` rows per language.

    Rows with a null label or text are dropped, and texts are deduplicated per language. The id is only used in the
    sampling hash. Model size depends only on the number of languages, which must not exceed ``MAX_LANGUAGES``.
    """
    limit_arrow_batch_size(docs.sparkSession)
    labelled = docs.select(
        col(id_col).alias("id"),
        col(text_col).alias("text"),
        col(lang_col).cast("string").alias("lang"),
    ).dropna(subset=["text", "lang"])
    languages, sample = _sample_training_data(labelled, rows_per_language)
    code_matrix = codewords(len(languages))
    if len(languages) < 2:
        return OutputCodeModel(
            languages,
            code_matrix,
            np.zeros((N_FEATURES, 0), np.float32),
            np.zeros(code_matrix.shape),
        )
    freqs = _ngram_frequencies(sample, len(languages))
    # Take the maximum frequency on each side of a split, so that it is not diluted by the side's other languages.
    weights = np.stack(
        [
            np.log(freqs[bit > 0].max(axis=0) / freqs[bit < 0].max(axis=0))
            for bit in code_matrix.T
        ],
        1,
    )
    accuracy, mean_abs_margin = _bit_performance(
        sample, code_matrix, docs.sparkSession.sparkContext.broadcast(weights)
    )
    scaled_weights = (weights * TYPICAL_MARGIN / mean_abs_margin).astype(np.float32)
    return OutputCodeModel(
        languages,
        code_matrix,
        scaled_weights,
        accuracy / accuracy.mean(axis=1, keepdims=True),
    )


def identify_language(
    docs: DataFrame,
    model: OutputCodeModel,
    min_score_gap: float = 0.1,
    max_distance: float = 0.7,
    text_col: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` columns, predicted only from each row's full text.

    A prediction is ambiguous if its score exceeds the runner-up's by less than ``min_score_gap`` (e.g. mixed
    languages), or if the text is farther than ``max_distance`` from every codeword (e.g. an unknown language). Ties
    are broken alphabetically. Null texts and texts without letters get ``und`` with score 0 and are flagged as
    ambiguous, as are all texts if the model has no languages. Duplicate rows get identical results, and existing
    columns with the same names are overwritten.
    """
    languages = np.array(model.languages, object)
    code_matrix = model.codewords
    loss_weights = model.loss_weights
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    def kernel(texts: pa.Array) -> list:
        if not len(languages):
            return [[value] * len(texts) for value in (UNDETERMINED, 0.0, True)]
        margins, has_letter = _compute_margins(texts, weights.value)
        probs, distance = decode(margins, code_matrix, loss_weights)
        probs *= has_letter[:, None]
        second_score, top_score = np.sort(np.pad(probs, ((0, 0), (1, 0))), axis=1)[
            :, -2:
        ].T
        ambiguous = (
            ~has_letter
            | (top_score - second_score < min_score_gap)
            | (distance > max_distance)
        )
        return [
            np.where(has_letter, languages[probs.argmax(axis=1)], UNDETERMINED),
            top_score,
            ambiguous,
        ]

    return with_kernel_columns(
        docs,
        sanitize_text(text_col),
        "lang_pred string, score double, ambiguous boolean",
        lambda: kernel,
    )
