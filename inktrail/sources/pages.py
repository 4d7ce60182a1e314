"""Read landed responses of paginated listings and validate their pagination.

A listing is read at offsets 0, 100, 200 and so on, up to the first page whose offset plus 100
reaches the total that this page declares. If any of those offsets has no valid response, the
listing fails and yields no documents: a corrupt page is never treated as an empty one.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from inktrail.operators.joins import join_salted
from inktrail.operators.parsing import parse_json, parsed_column_name
from inktrail.session import materialize

PAGE_SIZE = 100

_PAGES_PER_LISTING = 100_000_000
# Matches the end of a fractional number in JSON serialized by Spark.
_FRACTION_PATTERN = r"\.\d++(?:E-?\d++)?[,\]}]"


def page_number(listing_id: Column, offset: Column) -> Column:
    """Derive a `page_no` that increases across listings, for pages that land only once."""
    return listing_id.cast("bigint") * _PAGES_PER_LISTING + F.floor(offset / PAGE_SIZE)


def read_page_files(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read raw responses from files named `<listing_id>_<start_position>.json`.

    `reader` is `spark.read` or `spark.readStream`. A later listing must have a higher id, such
    as its start time in Unix seconds.
    """
    filename = F.col("_metadata.file_name")
    parts = F.when(
        filename.rlike(r"^\d+_\d+\.json$"), F.split(filename, "[_.]")
    ).otherwise(F.raise_error(F.concat(F.lit("not the name of a page: "), filename)))
    listing_id = parts[0].cast("bigint")
    offset = parts[1].cast("int")
    modified_at = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return reader.text(path, wholetext=True, pathGlobFilter="*.json").select(
        page_number(listing_id, offset).alias("page_no"),
        listing_id.alias("listing_id"),
        offset.alias("start_position"),
        F.convert_timezone(None, F.lit("UTC"), modified_at).alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("body"),
    )


def with_page_headers(responses: DataFrame) -> DataFrame:
    """Add `is_good`, the declared `total` and the number of `documents` to each response."""
    parsed, body = parse_json(responses, "body")
    declared_total = body["totalSetSize"]
    documents = body["envelopes"]
    raw_total = F.when(declared_total.is_present(), declared_total.number()).otherwise(
        0
    )
    total = F.when(raw_total == F.rint(raw_total), raw_total).try_cast("bigint")
    document_count = F.coalesce(documents.length(), F.when(~documents.is_present(), 0))
    is_success = F.col("http_status").eqNullSafe(200) & body.is_object()
    return parsed.select(
        *responses.columns,
        (is_success & F.isnotnull(total) & F.isnotnull(document_count)).alias(
            "is_good"
        ),
        total.alias("total"),
        document_count.alias("documents"),
    )


def trace_pagination(headers: DataFrame) -> DataFrame:
    """Trace each listing's pagination from its page headers, without shuffling page bodies.

    Returns one row per listing and requested or expected `offset`. `page` is its earliest valid
    response, if any, and `stop` is the listing's first missing or final offset. That offset is
    found by aggregation, which avoids sorting a large listing in a single task.
    """
    start = F.col("start_position").cast("bigint")
    is_valid = F.col("is_good") & (start >= 0) & (start % PAGE_SIZE == 0)
    offsets = F.array(start, F.lit(0), F.when(is_valid, start + PAGE_SIZE).otherwise(0))
    offset, page = F.col("offset"), F.col("page")
    is_requested = offset == start
    offset_stats = materialize(
        headers.withColumn("offset", F.explode(F.array_distinct(offsets)))
        .groupBy("listing_id", "offset")
        .agg(
            F.min(
                F.when(
                    is_requested & is_valid, F.struct("page_no", "total", "documents")
                )
            ).alias("page"),
            F.count_if(is_requested).alias("responses"),
            F.count_if(is_requested & ~F.col("is_good")).alias("bad_responses"),
        )
    )
    is_aligned = (offset >= 0) & (offset % PAGE_SIZE == 0)
    stop_offsets = (
        offset_stats.where(
            is_aligned & (F.isnull(page) | (offset + PAGE_SIZE >= page["total"]))
        )
        .groupBy("listing_id")
        .agg(F.min(F.struct(offset, F.isnull(page).alias("failed"))).alias("stop"))
    )
    return materialize(
        join_salted(offset_stats, stop_offsets, ["listing_id"], "offset")
    )


def audit_listings(pagination: DataFrame) -> DataFrame:
    """Summarize each listing's counts and outcome: complete, failed or mismatch with its total."""
    offset, stop = F.col("offset"), F.col("stop")
    is_read = F.isnotnull("page") & (offset <= stop["offset"])
    outcome = (
        F.when(F.isnotnull("failed_offset"), "failed")
        .when(F.col("documents") == F.col("declared_total"), "complete")
        .otherwise("mismatch")
    )
    return (
        pagination.groupBy("listing_id")
        .agg(
            F.sum("responses").alias("responses"),
            F.sum("bad_responses").alias("bad_responses"),
            F.count_if(is_read).alias("pages_read"),
            F.sum(F.when(is_read, F.col("page.documents")).otherwise(0)).alias(
                "documents"
            ),
            F.max(F.when(offset == 0, F.col("page.total"))).alias("declared_total"),
            F.max(F.when(stop["failed"], stop["offset"]))
            .cast("int")
            .alias("failed_offset"),
        )
        .withColumn("outcome", outcome)
    )


def explode_pages(responses: DataFrame) -> DataFrame:
    """Explode each page's array into one row per element, with index `pos` and JSON `payload`.

    `from_json` preserves object key order, but unquotes strings and rounds fractional numbers to
    doubles. Affected elements are serialized from the parsed variant instead, which keeps 38
    digits. The parsed element is also returned, so downstream steps need not parse it again.
    """
    parsed, body = parse_json(responses, "body")
    json_strings = F.from_json("body", "envelopes array<string>")["envelopes"]
    elements = F.arrays_zip(
        json_strings.alias("text"),
        body["envelopes"].cast("array<variant>").alias("value"),
    )
    text = F.col("element.text")
    value = F.col("element.value")
    is_lossless = F.isnotnull(value.try_cast("struct<>")) & ~text.rlike(
        _FRACTION_PATTERN
    )
    payload = F.when(is_lossless, text).otherwise(F.to_json(value)).alias("payload")
    items = parsed.select(
        "listing_id", "page_no", F.posexplode(elements).alias("pos", "element")
    )
    return items.select("*", payload, value.alias(parsed_column_name("payload"))).drop(
        "element"
    )


def extract_listed_documents(responses: DataFrame, pagination: DataFrame) -> DataFrame:
    """Return the documents of every listing that did not fail, up to its final page."""
    pages = pagination.where(
        ~F.col("stop.failed") & (F.col("offset") <= F.col("stop.offset"))
    )
    return explode_pages(
        responses.join(pages.select("page.page_no"), "page_no", "semi")
    )
