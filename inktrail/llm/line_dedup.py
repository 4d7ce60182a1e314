"""Removing lines that many documents share, with built-in functions only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.llm.columns import (
    ASCII_WHITESPACE,
    digest,
    lower_ascii,
    nest,
    text_or_empty,
    unnest,
)
from inktrail.llm.staging import stage


def _lines_to_drop(split: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """The positions `dropped` of each `doc` that loses lines. Only hashes are shuffled."""
    lines = split.select("doc", F.posexplode_outer("lines").alias("position", "line"))
    stripped = F.btrim("line", F.lit(ASCII_WHITESPACE))
    keyed = lines.where(F.length(stripped) >= min_chars).select(
        "doc", "position", digest(lower_ascii(stripped)).alias("key")
    )
    keyed = stage(keyed, "lines")
    holders = keyed.select("key", "doc.id").distinct().groupBy("key")
    shared = holders.agg(F.count("*").alias("docs"), F.max("id").alias("keeper"))
    # Between two plain scans, adaptive execution can split the join on a very common line.
    shared = stage(shared.where(F.col("docs") >= min_docs).drop("docs"), "shared-lines")
    lost = keyed.join(shared, "key").where(~F.col("doc.id").eqNullSafe(F.col("keeper")))
    return lost.groupBy("doc").agg(F.collect_set("position").alias("dropped"))


def drop_boilerplate_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Rewrite `text` without its boilerplate lines, and add `n_lines` (before) and `n_dropped`.

    Lines are compared without outer ASCII white space and with A to Z in lower case. One of at
    least `min_chars` code points that `min_docs` different `doc_id` hold stays only in the
    largest of them, there as often as it occurs. All other lines stay as they are, in order.

    A null or empty text is one empty line and stays as it is. Rows with the same id count as
    one document and each get a result; null counts as the smallest id. Columns of the added
    names are replaced and all others kept. No rows give none.
    """
    text = text_or_empty()
    doc = F.struct(
        F.col("doc_id").cast("bigint").alias("id"), F.xxhash64(text).alias("version")
    )
    keyed = nest(docs, doc=doc)
    lines = F.split(text_or_empty("row.text"), "\n")
    drops = _lines_to_drop(keyed.withColumn("lines", lines), min_chars, min_docs)
    marked = keyed.join(drops, "doc", "left").withColumn("lines", lines)
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    reassembled = F.array_join(
        F.transform(kept, lambda position: F.get("lines", position)), "\n"
    )
    return unnest(
        marked,
        text=F.when(F.isnull("dropped"), F.col("row.text")).otherwise(reassembled),
        n_lines=F.size("lines").cast("bigint"),
        n_dropped=F.coalesce(F.array_size("dropped"), F.lit(0)).cast("bigint"),
    )
