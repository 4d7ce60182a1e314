"""Finding license statements by ordered signature rules, with built-in functions only.

A text is reduced to its words. Only the signatures whose keyword is among them are run, so most
documents meet none of the hundreds of patterns. From there on only word counts are shuffled.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inktrail.llm.columns import lower_ascii, named, text_or_empty
from inktrail.llm.signatures import SIGNATURES, Signature

# A word is a run of digits, letters a to z and characters beyond ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_DOC_COLUMNS = ["doc_id", "version", "n_words"]


def _large_literal(value: object, ddl: str) -> Column:
    """A large constant as one literal; thousands of small ones would slow down planning."""
    return F.from_json(F.lit(json.dumps(value)), ddl)


def _split_segments(docs: DataFrame, signatures: Sequence[Signature]) -> DataFrame:
    """Per document and candidate `rule`: the word counts of gap, match, gap and so on.

    A document without candidates keeps one row, with nulls.
    """
    by_keyword: dict[str, list[int]] = {}
    for number, signature in enumerate(signatures):
        by_keyword.setdefault(signature.keyword, []).append(number)
    rules_of = _large_literal(by_keyword, "map<string, array<int>>")
    patterns = _large_literal(
        [f" (?:{rule.pattern})(?= )" for rule in signatures], "array<string>"
    )

    text = text_or_empty()
    words = F.regexp_extract_all(lower_ascii(text), F.lit(WORD_PATTERN), 0)
    split = docs.select("doc_id", *named(version=F.xxhash64(text), words=words))
    keywords = F.array_intersect("words", F.map_keys(rules_of))
    gated = split.withColumns(
        {
            "n_words": F.size("words").cast("bigint"),
            "spaced": F.concat_ws(" ", F.lit(""), "words", F.lit("")),
            "rules": F.flatten(
                F.transform(keywords, lambda keyword: rules_of[keyword])
            ),
        }
    )
    candidates = gated.select(
        *_DOC_COLUMNS, "spaced", F.explode_outer("rules").alias("rule")
    )
    marked = F.regexp_replace("spaced", F.get(patterns, F.col("rule")), F.lit("|$0|"))
    counts = F.transform(
        F.split(marked, r"\|"),
        lambda part: F.regexp_count(part, F.lit(" ")).cast("bigint"),
    )
    return candidates.select(*_DOC_COLUMNS, "rule", counts.alias("counts"))


def _locate_matches(segments: DataFrame, signatures: Sequence[Signature]) -> DataFrame:
    """One row per segment. Those that are matches have a `start`, an `end` and a `priority`."""
    parts = segments.repartition(*_DOC_COLUMNS).distinct()
    parts = parts.select(
        *_DOC_COLUMNS, "rule", F.posexplode_outer("counts").alias("place", "count")
    )
    so_far = Window.partitionBy(*_DOC_COLUMNS, "rule").orderBy("place")
    is_match = F.col("place") % 2 == 1
    priorities = _large_literal([rule.priority for rule in signatures], "array<int>")
    return (
        parts.withColumn("end", F.when(is_match, F.sum("count").over(so_far)))
        .withColumn("start", F.col("end") - F.col("count"))
        .withColumn("priority", F.get(priorities, F.col("rule")))
    )


def _is_suppressed(signatures: Sequence[Signature]) -> Column:
    """Whether a match lies within another of at least its priority.

    Sorted by start, longest first, a match comes after all that contain it. So it is enough to
    know how far the earlier matches of each priority reach.
    """
    order = Window.partitionBy(*_DOC_COLUMNS).orderBy(
        "start", F.desc("end"), F.desc("priority"), "rule"
    )
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    priority = F.col("priority")
    suppressed = F.lit(False)
    for level in sorted({rule.priority for rule in signatures}):
        reach = F.max(F.when(priority >= level, F.col("end"))).over(earlier)
        suppressed |= (priority == level) & (reach >= F.col("end"))
    return F.coalesce(suppressed, F.lit(False))


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Per `(doc_id, text)`: `n_words`, all `detections`, and the `labels` and `score` that stand.

    A detection has the words from `start` to before `end`, counted from 0, its `rule` (the
    place in `signatures`), its `label` and `priority`, and whether it is `suppressed`. That
    happens within another detection of at least its priority; where words and priority tie,
    the earlier rule stands. `labels` is distinct and sorted. `score` is the highest priority
    that stands, divided by 100, or 0.

    A null text is empty. Rows equal in id and text are reported once, and a null id is reported
    as such. Other columns are ignored, and no rows give none.
    """
    matches = _locate_matches(_split_segments(docs, signatures), signatures)
    labels = _large_literal([rule.label for rule in signatures], "array<string>")
    judged = matches.withColumns(
        {
            "label": F.get(labels, F.col("rule")),
            "suppressed": _is_suppressed(signatures),
        }
    )
    detection = F.struct("start", "end", "rule", "label", "priority", "suppressed")
    found = F.sort_array(F.collect_list(F.when(F.isnotnull("start"), detection)))
    standing = F.filter("detections", lambda one: ~one["suppressed"])
    return (
        judged.groupBy(*_DOC_COLUMNS)
        .agg(found.alias("detections"))
        .withColumn("labels", F.array_sort(F.array_distinct(standing["label"])))
        .withColumn(
            "score", F.coalesce(F.array_max(standing["priority"]), F.lit(0)) / 100
        )
        .drop("version")
    )
