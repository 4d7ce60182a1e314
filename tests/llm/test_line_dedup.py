from inktrail.llm.expected import DEDUPLICATED_LINES_SQL
from inktrail.llm.line_dedup import drop_boilerplate_lines
from inktrail.llm.queries import deduplicated_lines
from tests.builders import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_equals_sql,
    make_documents,
    with_conflicting_columns,
)


def run_line_dedup(spark, rows):
    docs = with_conflicting_columns(make_documents(spark, rows))
    result = drop_boilerplate_lines(docs, min_chars=4, min_docs=3)
    assert result.columns == [*docs.columns, "n_lines", "n_dropped"]
    return collect_sorted(result, "doc_id", "text", "n_lines", "n_dropped")


def test_keeps_boilerplate_line_only_in_document_with_highest_id(spark):
    texts = [
        "a\n Menu\t\nb\nmenu\n",
        "MENU\r",
        "menu\nown\nMenu",
        "🖊🖊🖊\nÉtat\ntwice",
        "🖊🖊🖊\nétat\ntwice\ntwice",
        "🖊🖊🖊\nétat\n\u00a0menu",
    ]
    unchanged = [(n, text, text.count("\n") + 1, 0) for n, text in enumerate(texts)]
    assert run_line_dedup(spark, texts) == [
        (0, "a\nb\n", 5, 2),
        (1, "", 1, 1),
        *unchanged[2:],
    ]


def test_duplicate_ids_count_as_one_document_and_null_id_sorts_first(spark):
    rows = [
        (1, "rare\nmenu"),
        (1, "rare\nmenu"),
        (1, "menu\nrare"),
        (None, "menu"),
        (2, "menu"),
    ]
    expected = [(None, "", 1, 1), *[(1, "rare", 2, 1)] * 3, (2, "menu", 1, 0)]
    assert run_line_dedup(spark, rows) == expected


def test_handles_edge_cases_long_texts_and_empty_input(spark):
    long_text = "\n".join(f"menu\n{n}" for n in range(50_000))
    *edge_cases, cleaned, _, _ = run_line_dedup(
        spark, [*EDGE_CASE_TEXTS, long_text, "menu", "menu"]
    )
    assert [text for _, text, _, _ in edge_cases] == EDGE_CASE_TEXTS and edge_cases[0][
        2:
    ] == edge_cases[1][2:] == (1, 0)
    assert cleaned[1:] == ("\n".join(map(str, range(50_000))), 100_000, 50_000)
    assert run_line_dedup(spark, []) == []


def test_sample_corpus_matches_reference_sql(spark, data_dir):
    result = deduplicated_lines(spark, data_dir)
    assert_equals_sql(result, data_dir, "documents", DEDUPLICATED_LINES_SQL)
