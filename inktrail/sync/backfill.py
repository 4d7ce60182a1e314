"""Backfill typed columns from the raw JSON stored on each envelope row, without refetching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.functions.json_values import custom_field
from inktrail.functions.timestamps import parse_time
from inktrail.operators.parsing import parse_json

# Maps each column that can be backfilled to the function that extracts it from a document.
RAW_JSON_FIELDS = {
    "template_id": lambda document: document["templateId"].text(),
    "declined_at": lambda document: parse_time(document["declinedDateTime"].string()),
    "blurb_chars": lambda document: F.length(document["emailBlurb"].text()),
    "expire_after_days": lambda document: document["expireAfter"]
    .number()
    .try_cast("smallint"),
    "department": lambda document: custom_field(document, "department"),
    "cost_center": lambda document: custom_field(document, "cost_center"),
    "replaces": lambda document: custom_field(document, "replaces"),
}


def with_raw_json_fields(envelopes: DataFrame, *names: str) -> DataFrame:
    """Add the named `RAW_JSON_FIELDS`. They are null where `raw_json` is not a JSON object."""
    parsed, document = parse_json(envelopes, "raw_json")
    fields = (RAW_JSON_FIELDS[name](document).alias(name) for name in names)
    return parsed.select(*envelopes.columns, *fields)
