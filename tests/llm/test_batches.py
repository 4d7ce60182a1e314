"""Results must not depend on how a task splits its texts into slices."""

import random

import pytest

from inktrail.llm import batches
from inktrail.llm.jaccard import jaccard_join
from inktrail.llm.language import fit_language_model, identify_language
from inktrail.llm.quality import judge_quality
from inktrail.llm.queries import training_pieces
from tests.builders import collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_prose


def languages(docs):
    return identify_language(docs, fit_language_model(docs)).drop("score")


@pytest.mark.parametrize(
    "operator", [jaccard_join, judge_quality, training_pieces, languages]
)
def test_results_are_independent_of_slice_size(spark, monkeypatch, operator):
    rng = random.Random(13)
    texts = [*EDGE_CASE_TEXTS, *(generate_prose(rng, n) for n in range(1, 90, 3))] * 2
    docs = make_documents(
        spark, [(n, text, str(n % 3)) for n, text in enumerate(texts)]
    )
    expected = collect_sorted(operator(docs))
    monkeypatch.setattr(batches, "SLICE_BYTES", 700)
    assert collect_sorted(operator(docs)) == expected
