import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from inktrail.llm import language
from inktrail.llm.language import (
    LanguageModel,
    NgramHasher,
    fit_language_model,
    identify_language,
)
from inktrail.llm.queries import document_languages
from tests.builders import collect_sorted
from tests.llm.corpus import make_documents, generate_prose, with_conflicting_columns

SYLLABLES = {
    "aa": ("ka", "lo", "mi"),
    "bb": ("ak", "ol", "zü"),
    "cc": ("語", "本", "の"),
}


def ngram_counts(texts):
    counts = [Counter() for _ in texts]
    for rows, starts, buckets in NgramHasher().windows(
        pa.array(texts, pa.large_string())
    ):
        for counter, text_buckets in zip(
            counts[rows], np.split(buckets, starts[1:]), strict=True
        ):
            counter.update(text_buckets[text_buckets > 0].tolist())
    return counts


def test_ngram_counts_are_independent_of_batching_and_window_size(monkeypatch):
    texts = ["Ab", "", "long text " * 30, "ab!"]
    unbatched = [ngram_counts([text])[0] for text in texts]
    assert unbatched[0] == unbatched[3] and unbatched[0].total() == 2 + 3 + 4 + 5
    monkeypatch.setattr(language, "_WINDOW_CHARS", 7)
    assert ngram_counts(texts) == unbatched


def test_classifies_full_text_and_marks_text_without_letters_undetermined(spark):
    rng = random.Random(2)
    labelled = [
        (0, generate_prose(rng, 50, SYLLABLES[lang]), lang)
        for lang in [*SYLLABLES, *["aa"] * 9]
    ]
    labelled += [(1, None, "aa"), (2, "unlabelled", None)]
    model = fit_language_model(
        with_conflicting_columns(make_documents(spark, labelled))
    )
    mixed_text = generate_prose(rng, 20_000, SYLLABLES["aa"]) + generate_prose(
        rng, 60_000, SYLLABLES["bb"]
    )
    texts = [
        None,
        "",
        "12 … \u0301",
        "KALOMI",
        "本の語",
        mixed_text,
        (None, "olzü"),
        (3, "KALOMI"),
    ]
    predictions = identify_language(
        with_conflicting_columns(make_documents(spark, texts)), model
    )
    assert [row.lang_pred for row in predictions.collect()] == [
        *["und"] * 3,
        *"aa cc bb bb aa".split(),
    ]
    assert all(
        (row.lang_pred == "und") == (row.score == 0) for row in predictions.collect()
    )
    assert collect_sorted(predictions.select("row").distinct()) == [("row",)]


def test_breaks_ties_alphabetically_by_language(spark):
    docs = make_documents(spark, [(1, "same", "y"), (2, "same", "x")])
    predictions = identify_language(docs, fit_language_model(docs))
    assert collect_sorted(predictions, "lang_pred", "score") == [("x", 0.5)] * 2


def test_save_and_load_preserve_predictions(spark, tmp_path):
    docs = make_documents(spark, [(1, "ab", "y"), (2, "ba", "x"), (3, "b", "x")])
    model = fit_language_model(docs, NgramHasher(longest=2, bits=10))
    model.save(spark, path := str(tmp_path / "model"))
    loaded = LanguageModel.load(spark, path)
    assert collect_sorted(identify_language(docs, loaded)) == collect_sorted(
        identify_language(docs, model)
    )


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(make_documents(spark, []))
    assert (
        identify_language(make_documents(spark, ["text"]), model).first().lang_pred
        == "und"
    )
    assert identify_language(make_documents(spark, []), model).isEmpty()


def test_rejects_model_too_large_to_broadcast(spark):
    docs = make_documents(spark, [(n, "text", str(n)) for n in range(3)])
    with pytest.raises(ValueError, match="at most 2 languages"):
        fit_language_model(docs, NgramHasher(bits=24))


def test_sample_corpus_held_out_accuracy(spark, data_dir):
    docs = pd.read_parquet(f"{data_dir}/documents.parquet")
    predictions = document_languages(spark, data_dir).toPandas().merge(docs)
    held_out = predictions[predictions.held_out]
    assert len(predictions) == len(docs) and predictions.score.between(0, 1).all()
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.95
