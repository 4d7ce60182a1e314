"""Quality filtering: remove non-prose lines, then reject documents that lose too much text."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.llm.batches import (
    EncodedWords,
    lengths_to_offsets,
    offsets_to_parent_indices,
    to_byte_buffer,
    split_words,
    text_udf,
)
from inktrail.llm.columns import nest, text_or_empty, unnest

SYMBOLS = b"#*$%&|<>"
# Sentence-ending punctuation in Latin, Arabic, Devanagari and East Asian scripts.
SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”’»)\]]*(?:\s|$)|[。！？]"""
# Separators between menu or breadcrumb entries.
MENU_SEPARATOR_PATTERN = r"\||\s[>/›·•]\s"
NAVIGATION_PATTERN = (
    r"(?i)^\PL*(?:skip to (?:main )?content|back to top|read more|(?:next|previous) (?:page|post)"
    r"|(?:log|sign) ?(?:in|out|up)|share (?:this|on \w+)|page \d+ of \d+|home|menu|search)\PL*$"
)
BOILERPLATE_PATTERN = (
    r"(?i)\b(?:(?:uses?|accept(?: all)?) cookies|(?:cookie|privacy) policy|terms of (?:use|service)"
    r"|enable javascript|javascript (?:is|must be) (?:disabled|required|enabled)|lorem ipsum"
    r"|subscribe to our newsletter|click here|verwendet cookies|utilise des cookies"
    r"|utiliza cookies)\b"
)

LINE_RULES = ("punctuation", "navigation", "boilerplate")
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_RESULT_TYPES = {
    **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
    "base_failed": "boolean",
    "kept": "boolean",
    "lost_share": "double",
    **{f"n_{rule}_lines": "bigint" for rule in LINE_RULES},
    "clean_text": "string",
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality rules.

    A line fails *punctuation* if it has no sentence-ending punctuation, or if it has at least
    `min_marks` symbols and exclamation marks and more than `max_marks_per_word` per word. It
    fails *navigation* if it is a common link label, or if separators split it into three or more
    entries averaging at most `menu_entry_words` words. It fails *boilerplate* if it has at most
    `notice_words` words and contains a known boilerplate phrase.

    A document fails the base checks if it has fewer than `min_words` words or if more than
    `max_repeat_percent` percent of them are in repeated word trigrams. It is also rejected if
    the failing lines contain more than `max_lost_share` of its word characters.
    """

    min_marks: int = 4
    max_marks_per_word: float = 0.5
    menu_entry_words: int = 4
    notice_words: int = 40
    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.3


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of `values` delimited by `offsets`."""
    return np.diff(lengths_to_offsets(values)[offsets])


def _count_bytes(lines: pa.Array, target_bytes: bytes) -> np.ndarray:
    data, offsets = to_byte_buffer(lines)
    is_target = data.tobytes().translate(
        bytes(byte in target_bytes for byte in range(256))
    )
    return np.diff(
        np.searchsorted(np.flatnonzero(np.frombuffer(is_target, bool)), offsets)
    )


def _failing_lines(
    lines: pa.Array, n_words: np.ndarray, n_symbols: np.ndarray, rules: QualityRules
) -> dict[str, np.ndarray]:
    def matches(pattern: str) -> np.ndarray:
        return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)

    n_marks = n_symbols + _count_bytes(lines, b"!")
    has_excess_marks = (n_marks >= rules.min_marks) & (
        n_marks > rules.max_marks_per_word * n_words
    )
    n_separators = pc.count_substring_regex(lines, MENU_SEPARATOR_PATTERN).to_numpy()
    is_menu = (n_separators >= 2) & (
        n_words - n_separators <= rules.menu_entry_words * (n_separators + 1)
    )
    return {
        "punctuation": (n_words > 0)
        & (has_excess_marks | ~matches(SENTENCE_END_PATTERN)),
        "navigation": is_menu | matches(NAVIGATION_PATTERN),
        "boilerplate": (n_words <= rules.notice_words) & matches(BOILERPLATE_PATTERN),
    }


def _count_repeated_words(words: EncodedWords) -> np.ndarray:
    """Count the words in each text's repeated trigrams. Matching is exact, with no hash collisions."""
    doc_indices = offsets_to_parent_indices(words.offsets)
    codes = words.codes
    radix = len(words.vocabulary)
    starts = np.flatnonzero(doc_indices[:-2] == doc_indices[2:])
    bigrams, _ = pd.factorize(
        (doc_indices[starts] * radix + codes[starts]) * radix + codes[starts + 1]
    )
    is_repeated = np.bincount(bigrams)[bigrams] > 1
    starts = starts[is_repeated]
    bigrams = bigrams[is_repeated]
    trigrams, _ = pd.factorize(bigrams * radix + codes[starts + 2])
    repeated_starts = starts[np.bincount(trigrams)[trigrams] > 1]
    is_covered = np.zeros(len(codes), bool)
    for offset in range(3):
        is_covered[repeated_starts + offset] = True
    return _segment_sums(is_covered, words.offsets)


def _evaluate_rules(texts: pa.Array, rules: QualityRules) -> pa.StructArray:
    doc_lines = pc.split_pattern(texts, "\n")
    lines = doc_lines.flatten()
    doc_offsets = doc_lines.offsets.to_numpy()
    words = split_words(lines)
    line_words = np.diff(words.offsets)
    line_chars = _segment_sums(
        pc.utf8_length(words.vocabulary).to_numpy()[words.codes], words.offsets
    )
    line_symbols = _count_bytes(lines, SYMBOLS)
    line_keys = (
        offsets_to_parent_indices(doc_offsets) * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    )

    failure_masks = _failing_lines(lines, line_words, line_symbols, rules)
    keep_mask = ~np.logical_or.reduce(list(failure_masks.values()))
    clean_lines = pa.LargeListArray.from_arrays(
        lengths_to_offsets(keep_mask)[doc_offsets], lines.filter(keep_mask)
    )

    n_words = _segment_sums(line_words, doc_offsets)
    word_chars = _segment_sums(line_chars, doc_offsets)
    n_repeated = _count_repeated_words(
        words._replace(offsets=words.offsets[doc_offsets])
    )
    is_repetitive = 100 * n_repeated > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    lost_share = _segment_sums(line_chars * ~keep_mask, doc_offsets) / np.maximum(
        word_chars, 1
    )
    result = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": _segment_sums(line_symbols, doc_offsets),
        "n_dup_lines": _segment_sums(
            pd.Index(line_keys).duplicated() & (line_words > 0), doc_offsets
        ),
        "n_repeat_words": n_repeated,
        "base_failed": base_failed,
        "kept": ~base_failed & (lost_share <= rules.max_lost_share),
        "lost_share": lost_share,
        **{
            f"n_{rule}_lines": _segment_sums(failure_masks[rule], doc_offsets)
            for rule in LINE_RULES
        },
        "clean_text": pc.binary_join(clean_lines, pa.scalar("\n", lines.type)).cast(
            pa.string()
        ),
    }
    return pa.record_batch(result).to_struct_array()


def _with_verdicts(docs: DataFrame, rules: QualityRules) -> DataFrame:
    result_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RESULT_TYPES.items()
    )
    # Marked nondeterministic so that filtering on the verdict does not make Spark run the UDF twice.
    quality_udf = text_udf(
        lambda texts: _evaluate_rules(texts, rules), result_schema
    ).asNondeterministic()
    return nest(docs, verdict=quality_udf(text_or_empty()))


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics, verdicts and `clean_text` for each row's `text`.

    Metrics are computed before cleaning: `n_words`, `word_chars` (code points in words),
    `n_symbols`, `n_dup_lines` (lines that contain a word and duplicate an earlier line),
    `n_repeat_words`, the number of lines failing each rule and their `lost_share`. The verdicts
    are `base_failed` and `kept`; a value exactly at a threshold passes. Lines without words pass
    every rule.

    A null text is treated as empty: its metrics are 0 and it fails the minimum length. Rows are
    evaluated independently, including duplicates, without a shuffle. Existing columns with the
    added names are overwritten and all others are preserved.
    """
    result_columns = {name: F.col("verdict")[name] for name in _RESULT_TYPES}
    return unnest(_with_verdicts(docs, rules), **result_columns)


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass `judge_quality`, with the input columns and cleaned `text`."""
    accepted = _with_verdicts(docs, rules).where("verdict.kept")
    return unnest(accepted, text=F.col("verdict.clean_text"))
