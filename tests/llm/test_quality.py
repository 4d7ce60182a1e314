import random
from collections import Counter

import pandas as pd

from inktrail.llm.quality import (
    LINE_RULES,
    QualityRules,
    clean_documents,
    judge_quality,
)
from inktrail.llm.queries import quality_verdicts
from tests.builders import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    with_conflicting_columns,
    words_of,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

# Synthetic lines mapped to the rules they are expected to fail.
LINE_CASES = {
    "It rained all day. We stayed in": [],
    "«Oui», dit-elle, «c'est 5 % de plus !»": [],
    "今日は雨です。": [],
    "  ": [],
    "a heading without an end": ["punctuation"],
    "BUY!! NOW!! CHEAP!!": ["punctuation"],
    "great### deals$$$ here.": ["punctuation"],
    "Shop | About us | Contact.": ["navigation"],
    "Read more...": ["navigation"],
    "This site uses cookies.": ["boilerplate"],
}


def measures_of(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_line_rules_flag_expected_lines(spark):
    results = (
        judge_quality(make_documents(spark, LINE_CASES)).orderBy("doc_id").collect()
    )
    for (line, failed_rules), row in zip(LINE_CASES.items(), results):
        assert [
            rule for rule in LINE_RULES if row[f"n_{rule}_lines"]
        ] == failed_rules, line
        assert row.clean_text == ("" if failed_rules else line)


def test_drops_failing_lines_and_documents_exceeding_max_lost_share(spark):
    body = generate_prose(random.Random(5), 80)
    bad_line = "x" * sum(map(len, words_of(body)))
    docs = make_documents(
        spark, [f"Home\n{body}", f"{body}\n{bad_line}", f"{body}\n{bad_line}x", None]
    )
    cleaned = clean_documents(
        with_conflicting_columns(docs), QualityRules(max_lost_share=0.5)
    )
    assert collect_sorted(cleaned, "doc_id", "text", "kept") == [
        (0, body, "kept"),
        (1, body, "kept"),
    ]


def test_edge_case_metrics_match_brute_force(spark):
    rng = random.Random(6)
    unique_words = [f"w{n}" for n in range(50)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "c a b",
        "c",
        "a a a a",
        "a\n\n\na\n a\na",
        generate_prose(rng, 700_000),
    ]
    texts += [
        " ".join(words)
        for words in (unique_words, unique_words[1:], unique_words + ["a"] * 50)
    ]
    texts += [" ".join(unique_words + ["a"] * 51)] * 2
    results = judge_quality(with_conflicting_columns(make_documents(spark, texts)))
    expected = [(n, *measures_of(text)) for n, text in enumerate(texts)]
    assert collect_sorted(results, "doc_id", *METRIC_COLUMNS) == expected
    assert judge_quality(make_documents(spark, [None])).first().n_words == 0
    assert judge_quality(make_documents(spark, [])).isEmpty()


def test_sample_corpus_verdicts_agree_with_labels(spark, data_dir):
    results = quality_verdicts(spark, data_dir).toPandas()
    results = results.merge(pd.read_parquet(f"{data_dir}/documents.parquet"))
    metrics = results[list(METRIC_COLUMNS)].itertuples(index=False)
    assert list(metrics) == list(map(measures_of, results.text))
    labelled = results[results.n_words >= 50].merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )
    pass_rates = labelled.groupby("quality").kept.mean()
    assert pass_rates[1] >= 0.97 and pass_rates[0] <= 0.1
