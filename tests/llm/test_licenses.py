import re

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from inktrail.llm.licenses import WORD_PATTERN, scan_licenses
from inktrail.llm.queries import license_findings
from inktrail.llm.signatures import BASE_PHRASES, SIGNATURES, Signature
from tests.builders import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    lower_ascii,
    with_conflicting_columns,
)

# Synthetic license notices mapped to their expected labels.
NOTICES = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "Under the GNU Lesser General Public License, version 3.": ["lgpl-3.0"],
    "See https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "This photo is NOT in the\npublic domain.": ["not-open"],
    "Dual: MIT license or Apache License 2.0. © 2021": [
        "apache-2.0",
        "copyright",
        "mit",
    ],
    "Komm mit! Alle Rechte vorbehalten.": ["reserved"],
    "CC BY-NC 4.0; otherwise all rights reserved.": ["cc-by-nc", "reserved"],
    "They permit licenses in general.": [],
}


def expected_matches(text, signatures):
    """Return all matches as (start, end, rule) tuples, without the keyword prefilter."""
    normalized = " ".join(["", *re.findall(WORD_PATTERN, lower_ascii(text)), ""])
    return sorted(
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule,
        )
        for rule, signature in enumerate(signatures)
        for match in re.finditer(f" (?:{signature.pattern})(?= )", normalized)
    )


def expected_detections(text, signatures):
    def suppresses(outer, inner):
        priority_diff = signatures[outer[2]].priority - signatures[inner[2]].priority
        if outer[:2] == inner[:2] and priority_diff == 0:
            return outer[2] < inner[2]
        return outer[0] <= inner[0] and outer[1] >= inner[1] and priority_diff >= 0

    matches = expected_matches(text, signatures)
    return [
        (*match, any(suppresses(other, match) for other in matches))
        for match in matches
    ]


@pytest.fixture(scope="module")
def examples():
    """Generate example texts that match each signature's pattern."""

    def generate_examples(signature):
        samples = []
        fast_settings = settings(
            max_examples=4, derandomize=True, suppress_health_check=list(HealthCheck)
        )

        @fast_settings
        @given(st.from_regex(signature.pattern, fullmatch=True))
        def collect(text):
            samples.append(text)

        collect()
        return samples

    return [generate_examples(signature) for signature in SIGNATURES]


def test_signature_matches_always_contain_keyword(examples):
    for signature, texts in zip(SIGNATURES, examples):
        assert all(signature.keyword in text.split() for text in texts), signature


def test_prefilter_and_suppression_match_brute_force_for_all_signatures(
    spark, examples
):
    texts = [
        *(", ".join(texts).title() for texts in examples),
        *NOTICES,
        *EDGE_CASE_TEXTS,
    ]
    scans = scan_licenses(
        with_conflicting_columns(make_documents(spark, texts))
    ).orderBy("doc_id")
    for text, scan in zip(texts, scans.collect(), strict=True):
        actual = [
            (match.start, match.end, match.rule, match.suppressed)
            for match in scan.detections
        ]
        assert actual == expected_detections(text, SIGNATURES)
        assert scan.labels == NOTICES.get(text, scan.labels)
        assert bool(scan.labels) == (0 < scan.score <= 1)


def test_suppression_requires_enclosing_match_of_equal_or_higher_priority(spark):
    signatures = [
        Signature("wide", "a", "a b c d", 10),
        Signature("left", "a", "a b", 50),
        Signature("tied", "b", "a b", 50),
        Signature("overlapping", "c", "b c", 20),
        Signature("inner", "b", "b", 50),
    ]
    scan = scan_licenses(make_documents(spark, ["a b c d"]), signatures).first()
    assert (scan.labels, scan.score) == (["left", "overlapping", "wide"], 0.5)


def test_handles_long_texts_duplicate_rows_and_empty_input(spark):
    rows = [
        (1, "x GPL " * 30_000),
        (2, "a GPL"),
        (2, "a GPL"),
        (2, "GPL"),
        (None, "GPL"),
    ]
    scans = scan_licenses(make_documents(spark, rows))
    summary = scans.selectExpr(
        "doc_id", "size(detections)", "array_max(detections.start)"
    )
    assert collect_sorted(summary) == [
        (None, 1, 0),
        (1, 30_000, 59_999),
        (2, 1, 0),
        (2, 1, 1),
    ]
    assert scan_licenses(make_documents(spark, [])).isEmpty()


def test_sample_corpus_base_phrases_match_brute_force(spark, data_dir):
    docs = pd.read_parquet(f"{data_dir}/documents.parquet").sort_values("doc_id")
    findings = license_findings(spark, data_dir).orderBy("doc_id").collect()
    for text, row in zip(docs.text, findings, strict=True):
        matches = expected_matches(text, BASE_PHRASES)
        starts = [match[0] for match in matches]
        labels = {BASE_PHRASES[match[2]].label for match in matches}
        assert (row.n_words, row.n_base) == (
            len(re.findall(WORD_PATTERN, lower_ascii(text))),
            len(matches),
        )
        assert row[3:5] == (min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted(labels)) and labels <= set(
            row.labels.split(",")
        )
