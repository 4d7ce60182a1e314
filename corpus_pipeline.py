"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`. Its output is written as Parquet to the shared directory
and read back as the next stage's `docs`. Columns other than `DOCUMENT_COLUMNS` are dropped. Each
stage's operator defines how nulls, empty texts and duplicate rows are handled. Run it with

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data> <output>
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inktrail.llm.jaccard import drop_near_duplicates
from inktrail.llm.line_dedup import drop_boilerplate_lines
from inktrail.llm.mixing import training_order
from inktrail.llm.packing import pack_best_fit
from inktrail.llm.quality import clean_documents
from inktrail.llm.queries import (
    SEQUENCE_TOKENS,
    read_corpus_table,
    training_pieces,
    training_plan,
)
from inktrail.llm.staging import stage
from inktrail.session import build_session

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
PIECE_COLUMNS = (
    "doc_id",
    "piece",
    "start",
    "length",
    "ids_crc32",
    "sequence_id",
    "offset",
    "ids",
)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out non-prose lines and null, short, repetitive or low-quality documents."""
    return _recompute_n_chars(clean_documents(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by at least five documents. No rows are dropped."""
    return _recompute_n_chars(drop_boilerplate_lines(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (five-word shingle Jaccard >= 0.8), keeping each group's lowest id."""
    return drop_near_duplicates(docs, width=5, threshold=0.8).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, each sampled 0 to 3 times."""
    return training_order(docs, training_plan(docs)).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's token ids into sequences that follow the input file order."""
    input_order = F.struct(
        F.substring_index(F.input_file_name(), "/", -1).alias("file"),
        F.input_file_block_start().alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    pieces_df = training_pieces(
        docs.select("doc_id", "text", input_order.alias("arrival"))
    )
    packed_df = pack_best_fit(pieces_df, SEQUENCE_TOKENS, order=F.col("arrival"))
    return packed_df.withColumn("ids_crc32", F.crc32("ids")).select(*PIECE_COLUMNS)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input returns no rows."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the placed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
