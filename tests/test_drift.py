import json
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from inktrail.quality.drift import profile_payloads
from tests.builders import make_feed, collect_sorted

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}

texts = st.text(alphabet='a":\\{,é\n', max_size=4)
values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.just(1.5) | texts,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(texts, children, max_size=3),
    max_leaves=8,
)


def walk_json(value, path):
    if isinstance(value, dict):
        children = [(f"{path}.{key}", child) for key, child in value.items()]
    else:
        children = (
            [(f"{path}[]", child) for child in value] if isinstance(value, list) else []
        )
    for child_path, child in children:
        yield child_path, JSON_TYPES.get(type(child), "number")
        yield from walk_json(child, child_path)


def assert_profile_matches(spark, payloads, documents):
    fields_per_doc = [list(walk_json(document, "$")) for document in documents]
    occurrences = Counter(field for fields in fields_per_doc for field in fields)
    document_counts = Counter(
        field for fields in fields_per_doc for field in set(fields)
    )
    profile_df = profile_payloads(make_feed(spark, *payloads))
    assert collect_sorted(
        profile_df, "path", "json_type", "occurrences", "documents"
    ) == sorted(
        (*field, occurrences[field], document_counts[field])
        for field in document_counts
    )


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.dictionaries(texts, values, min_size=1, max_size=3), min_size=15, max_size=20
    )
)
def test_profile_matches_reference_traversal(spark, documents):
    padded_json = [
        json.dumps(doc, separators=(" ,", "\n: "), ensure_ascii=False)
        for doc in documents
    ]
    assert_profile_matches(spark, documents + padded_json, documents * 2)


def test_profile_handles_large_nested_documents_and_skips_malformed_json(spark):
    nested_doc = {"text": '\\"' * 100_000}
    for _ in range(6):
        nested_doc = {"inner": [nested_doc]}
    # Deliberately malformed synthetic payloads; most errors are inside a string literal.
    malformed = [
        '{"a": "\\x"}',
        '{"a": "line\nbreak"}',
        '{"a": "open}',
        '{"a": ""} x',
        "[1]",
        None,
    ]
    assert_profile_matches(
        spark, [nested_doc, nested_doc, {}, *malformed], [nested_doc, nested_doc]
    )
