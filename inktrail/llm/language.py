"""Language identification using multinomial naive Bayes over hashed character n-grams."""

import unicodedata
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inktrail.llm.batches import lengths_to_offsets, iter_text_slices, text_udf
from inktrail.llm.columns import nest, text_or_empty, unnest

UNDETERMINED = "und"
# Maximum number of log-probabilities (languages * buckets) in a model. Limits the broadcast size.
MAX_MODEL_CELLS = 2**25

_WINDOW_CHARS = 2**16
# A task flushes its partial counts once it has buffered this many languages.
_OPEN_LANGUAGES = 64
# Odd multipliers for the rolling hash and the bucket hash.
_ROLL, _SPREAD = 0x01000193, 0x9E3779B1


def _normalize_code_point(code_point: int) -> int:
    """Lowercase letters and marks; map other characters, which carry little signal, to 0."""
    char = chr(code_point)
    return ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else 0


@dataclass(frozen=True)
class NgramHasher:
    """Hashes character n-grams of length 1 to `longest` into 2 ** `bits` buckets.

    N-grams with no letters map to bucket 0, which models ignore.
    """

    longest: int = 4
    bits: int = 17

    def windows(
        self, texts: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield compressed sparse row (CSR) blocks that sum to the text-by-bucket count matrix.

        Each block is a tuple of the slice of texts it covers, their row start offsets and the
        bucket indices. Block size is bounded regardless of text length.
        """
        padding = self.longest - 1
        joined_text = " " * padding + (" " * self.longest).join(
            [*texts.to_pylist(), ""]
        )
        code_points = np.frombuffer(joined_text.encode("utf-32-le"), "<u4")
        char_map = np.zeros(code_points.max() + 1, np.uint32)
        char_map[code_points] = 1
        alphabet = np.flatnonzero(char_map)
        char_map[alphabet] = [
            _normalize_code_point(code_point) for code_point in alphabet.tolist()
        ]
        offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + self.longest)
        for start in range(0, offsets[-1], _WINDOW_CHARS):
            chars = char_map.take(code_points[start : start + padding + _WINDOW_CHARS])
            first_row = np.searchsorted(offsets, start, "right") - 1
            rows = slice(
                first_row, np.searchsorted(offsets, start + len(chars) - padding)
            )
            row_starts = np.maximum(offsets[rows] - start, 0)
            hashes = np.zeros(len(chars) - padding, np.uint32)
            for lag in range(self.longest):
                hashes = (
                    hashes * np.uint32(_ROLL) + chars[padding - lag : len(chars) - lag]
                )
                buckets = (hashes * np.uint32(_SPREAD)) >> np.uint32(32 - self.bits)
                yield rows, row_starts, buckets.astype(np.intp)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with one row of bucket `log_probabilities` per language, sorted by name."""

    hasher: NgramHasher
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as Parquet, with one row per language."""
        columns = {
            "language": pa.array(self.languages, pa.string()),
            "log_prior": self.log_priors,
            "log_probabilities": pa.array(
                list(self.log_probabilities), pa.list_(pa.float32())
            ),
        }
        hasher_params = {
            name: F.lit(value) for name, value in asdict(self.hasher).items()
        }
        spark.createDataFrame(pa.table(columns)).withColumns(
            hasher_params
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a saved model, which must contain at least one language."""
        table = spark.read.parquet(path).toArrow().sort_by("language")
        hasher = NgramHasher(table["longest"][0].as_py(), table["bits"][0].as_py())
        matrix = np.stack(table["log_probabilities"].to_numpy())
        return cls(
            hasher, table["language"].to_pylist(), table["log_prior"].to_numpy(), matrix
        )


def _count_ngrams(examples: DataFrame, hasher: NgramHasher) -> DataFrame:
    """Return the `total` per `(lang, bucket)`, pre-aggregating in each task to avoid hot keys."""

    def flush_counts(counts: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        while counts:
            language, totals = counts.popitem()
            nonzero = np.flatnonzero(totals)
            languages = pa.repeat(language, len(nonzero))
            yield pa.record_batch(
                {"lang": languages, "bucket": nonzero, "total": totals[nonzero]}
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                totals = counts.setdefault(language, np.zeros(2**hasher.bits, np.int64))
                language_texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for _, texts in iter_text_slices(language_texts):
                    for _, _, buckets in hasher.windows(texts):
                        np.add.at(totals, buckets, 1)
                if len(counts) >= _OPEN_LANGUAGES:
                    yield from flush_counts(counts)
        yield from flush_counts(counts)

    partial_counts = examples.mapInArrow(
        count_partition, "lang string, bucket bigint, total bigint"
    )
    return (
        partial_counts.where("bucket > 0")
        .groupBy("lang", "bucket")
        .agg(F.sum("total").alias("total"))
    )


def fit_language_model(
    labelled_docs: DataFrame,
    hasher: NgramHasher = NgramHasher(),
    smoothing: float = 0.01,
) -> LanguageModel:
    """Fit a model on the full `text` of every row with a non-null `lang`.

    A `smoothing` fraction of each language's probability is spread uniformly over all buckets,
    so unseen n-grams penalize well-sampled and rare languages equally. Null texts are treated as
    empty, and duplicate rows are each counted. Empty input gives a model with no languages.
    Raises ValueError if the model would exceed `MAX_MODEL_CELLS`; use fewer bits in that case.
    """
    examples = labelled_docs.select(F.col("lang").cast("string"), text_or_empty()).toDF(
        "lang", "text"
    )
    examples = examples.where(F.isnotnull("lang"))
    n_buckets = 2**hasher.bits
    max_languages = MAX_MODEL_CELLS // n_buckets
    doc_counts = dict(sorted(examples.groupBy("lang").count().take(max_languages + 1)))
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"a model of {hasher.bits} bits holds at most {max_languages} languages"
        )

    cells = _count_ngrams(examples, hasher).toArrow()
    counts = np.zeros((len(doc_counts), n_buckets), np.float32)
    row_indices = pc.index_in(
        cells["lang"], pa.array(list(doc_counts), cells["lang"].type)
    )
    counts[row_indices.to_numpy(), cells["bucket"].to_numpy()] = cells[
        "total"
    ].to_numpy()
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    log_probabilities = np.log((1 - smoothing) * frequencies + smoothing / n_buckets)
    log_probabilities[:, 0] = 0
    priors = np.array(list(doc_counts.values()), float)
    return LanguageModel(
        hasher, list(doc_counts), np.log(priors / priors.sum()), log_probabilities
    )


def _predict(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    predictions = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    if model.languages:
        logits = np.tile(model.log_priors, (len(texts), 1))
        for rows, row_starts, buckets in model.hasher.windows(texts):
            for language_index, weights in enumerate(model.log_probabilities):
                terms = weights.take(buckets)
                logits[rows, language_index] += np.add.reduceat(
                    terms, row_starts, dtype=float
                )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        logits = logits[has_letter]
        predictions[has_letter] = logits.argmax(axis=1)
        scores[has_letter] = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(
            axis=1
        )
    labels = pa.array([*model.languages, UNDETERMINED]).take(predictions)
    return pa.StructArray.from_arrays([labels, pa.array(scores)], ["language", "score"])


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its posterior probability `score`, based only on the full `text`.

    Returns `und` with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties go to the language that sorts first. Each row is classified independently,
    including duplicates. Existing `lang_pred` and `score` columns are overwritten, and all
    others are preserved.
    """
    hasher, languages = model.hasher, model.languages
    broadcast_params = docs.sparkSession.sparkContext.broadcast(
        (model.log_priors, model.log_probabilities)
    )
    predict_udf = text_udf(
        lambda texts: _predict(
            texts, LanguageModel(hasher, languages, *broadcast_params.value)
        ),
        "language string, score double",
    )
    predictions = nest(docs, best=predict_udf(text_or_empty()))
    return unnest(
        predictions, lang_pred=F.col("best.language"), score=F.col("best.score")
    )
