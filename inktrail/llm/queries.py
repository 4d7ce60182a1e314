"""Queries that run each corpus operator with production settings on the tables in a directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inktrail.llm.columns import named, text_or_empty
from inktrail.llm.embeddings import CollisionSearch, find_near_vectors
from inktrail.llm.jaccard import jaccard_join
from inktrail.llm.language import fit_language_model, identify_language
from inktrail.llm.licenses import scan_licenses
from inktrail.llm.line_dedup import drop_boilerplate_lines
from inktrail.llm.mixing import (
    Curriculum,
    assign_positions,
    drifting_schedules,
    measure_documents,
)
from inktrail.llm.packing import tokenize_and_split, pack_best_fit
from inktrail.llm.quality import judge_quality
from inktrail.llm.signatures import BASE_PHRASES
from inktrail.llm.staging import stage, with_exclusive_prefix_sums
from inktrail.llm.token_shards import write_token_shards
from inktrail.llm.tokens import tokenizer_file
from inktrail.llm.urls import ALLOW, BLOCK, evaluate_url_rules
from inktrail.session import new_scratch_path

SEQUENCE_TOKENS = 4096

URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents and split them into pieces that fit in a training sequence."""
    return tokenize_and_split(
        docs, tokenizer_file("word_bpe_49k.json"), 1, SEQUENCE_TOKENS
    )


def training_plan(docs: DataFrame) -> DataFrame:
    """Plan a corpus-sized data mix that weights the sorted sources 1, 2, 3, 1 and so on.

    Source proportions start out uniform and drift so that they match these weights on average.
    """
    sizes = measure_documents(docs)
    sources = sizes.select(F.isnull("source").alias("unnamed"), "source").distinct()
    ranked = with_exclusive_prefix_sums(
        sources, [], ["unnamed", "source"], rank=F.lit(1)
    )
    weights = stage(
        ranked.select("source", (F.col("rank") % 3 + 1).alias("weight")), "weights"
    )
    return assign_positions(
        sizes, Curriculum(drifting_schedules(weights), volume=1, max_epochs=3)
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    pieces = training_pieces(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    checksummed = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_best_fit(
        checksummed, SEQUENCE_TOKENS, order=F.xxhash64("doc_id", "piece")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% `held_out` split."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", is_held_out)
    model = fit_language_model(docs.where(~F.col("held_out")))
    return identify_language(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, ordered by first training position."""
    sampling_columns = named(
        taken=F.col("size") * F.col("copies") * F.size("positions"),
        first_position=F.array_min("positions"),
        last_position=F.array_max("positions"),
    )
    plan = training_plan(read_corpus_table(spark, data_dir))
    mix = plan.select(
        "doc_id", "size", "source_size", "target", *sampling_columns, "source"
    )
    return mix.orderBy(F.asc_nulls_last("first_position"), "doc_id")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents and return line counts and a hash of each remaining text."""
    docs = drop_boilerplate_lines(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), 40, 5
    )
    text_hash = F.sha2(text_or_empty(), 256).alias("kept_sha256")
    return docs.select("doc_id", "n_lines", "n_dropped", text_hash)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and base phrase positions, including suppressed matches."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    scans = scan_licenses(read_corpus_table(spark, data_dir))
    base_detections = F.filter(
        "detections", lambda detection: detection["rule"] < len(BASE_PHRASES)
    )
    findings = named(
        n_base=F.size(base_detections).cast("bigint"),
        first_word=F.array_min(base_detections["start"]),
        last_word=F.array_max(base_detections["start"]),
        base_labels=format_labels(base_detections["label"]),
        labels=format_labels(F.concat(base_detections["label"], "labels")),
    )
    return scans.select("doc_id", "n_words", *findings, "score")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards and read back each document's location and checksum."""
    docs = read_corpus_table(spark, data_dir)
    path = new_scratch_path(spark, "token-shards")
    stored = write_token_shards(
        docs, path, tokenizer_file("byte_bpe_50k.json"), 0
    ).documents()
    return stored.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return judge_quality(docs).drop("text", "clean_text")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return jaccard_join(read_corpus_table(spark, data_dir), width=3, threshold=0.9)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors that have the same label and a cosine similarity of at least 0.93."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_near_vectors(embeddings, CollisionSearch(threshold=0.93))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed and which rule applied."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rows))
        .toDF("host", "path", "verdict")
    )
    return evaluate_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)
