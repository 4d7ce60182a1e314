import random
from collections import Counter
from functools import partial

import pytest

import corpus_pipeline
from inktrail.llm.staging import stage
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    with_conflicting_columns,
)

FOOTER = "This made-up footer stands under a number of documents."


@pytest.fixture(scope="module")
def stages(spark):
    """Return output rows keyed by stage name, for a corpus that exercises every stage."""
    rng = random.Random(12)
    texts = [generate_prose(rng, 200) for _ in range(20)]
    rows = [(n, f"{text}\n{FOOTER}", "xx", "large") for n, text in enumerate(texts)]
    rows += [
        (20, f"Home\n{generate_prose(rng, 60)}", None, None),
        (21, generate_prose(rng, 2500), "xx", "small"),
    ]
    rows += [
        (22, texts[3].replace(" ", " changed ", 1), "xx", "small"),
        (23, "a | b | c " * 40),
    ]
    rows += [rows[0], (None, generate_prose(rng, 60)), *enumerate(EDGE_CASE_TEXTS, 30)]
    docs, results = make_documents(spark, rows), {}
    for name, transform in corpus_pipeline.STAGES:
        docs = stage(transform(spark, with_conflicting_columns(docs), ""), name)
        results[name] = docs.collect()
    return results


def count_ids_after_stage(stages, name):
    return Counter(row.doc_id for row in stages[name])


def test_intermediate_stages_return_document_schema(stages):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert tuple(stages[name][0].asDict()) == corpus_pipeline.DOCUMENT_COLUMNS
        assert all(row.n_chars == len(row.text) for row in stages[name])


def test_quality_rules_drop_only_low_quality_content(stages):
    assert count_ids_after_stage(stages, "quality_rules") == Counter(
        [*range(23), 0, None]
    )
    assert not any("Home" in row.text for row in stages["quality_rules"])


def test_line_dedup_keeps_one_copy_of_footer(stages):
    assert count_ids_after_stage(stages, "line_dedup") == count_ids_after_stage(
        stages, "quality_rules"
    )
    assert [row.doc_id for row in stages["line_dedup"] if FOOTER in row.text] == [19]


def test_near_dedup_drops_only_near_duplicate(stages):
    assert count_ids_after_stage(stages, "line_dedup") - count_ids_after_stage(
        stages, "near_dedup"
    ) == {22: 1}


def test_mixing_upsamples_small_source_and_downsamples_large_source(stages):
    assert count_ids_after_stage(stages, "mix_sources")[20] == 3
    assert 0 < sum(row.source == "large" for row in stages["mix_sources"]) < 20


def test_packs_every_sampled_document(stages):
    pieces = stages["pack_sequences"]
    packed_counts = Counter(row.doc_id for row in pieces if row.piece == 0)
    assert packed_counts == count_ids_after_stage(stages, "mix_sources")
    assert len({(row.sequence_id, row.offset) for row in pieces}) == len(pieces)
    assert max(row.offset + row.length for row in pieces) == 4096


def test_sequence_ids_follow_input_file_order(spark, monkeypatch):
    pack_small_partitions = partial(corpus_pipeline.pack_best_fit, partition_pieces=20)
    monkeypatch.setattr(corpus_pipeline, "pack_best_fit", pack_small_partitions)
    docs = make_documents(spark, ["word " * (100 - n) for n in range(100)])
    staged = stage(
        docs.repartitionByRange(4, -docs.doc_id).sortWithinPartitions("text"), "mix"
    )
    packed = corpus_pipeline.pack_sequences(spark, staged, "")
    sequence_ids = [row.sequence_id for row in packed.orderBy(-packed.doc_id).collect()]
    assert sequence_ids == sorted(sequence_ids) and len(set(sequence_ids)) == 5


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
