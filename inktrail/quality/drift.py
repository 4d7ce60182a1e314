"""Profile the key paths and JSON types in delivered documents to detect schema drift.

Most documents differ only in their string values. These are blanked first and documents are
counted by the resulting structure, so only distinct structures are parsed and traversed.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.operators.parsing import parse_json, with_column_evaluated_once
from inktrail.session import materialize

# Nesting levels expanded in each pass over the documents. Typical documents have four.
LEVELS_PER_PASS = 5

_CONTAINER_TYPES = ("object", "array")

# Matches a well-formed JSON string. Blanking only these keeps malformed documents malformed.
_JSON_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
# Captures all text up to the next string that is not a key, then matches that string.
_NEXT_STRING_VALUE_PATTERN = (
    rf'\G((?:[^"]++|{_JSON_STRING_PATTERN}\s*+:)*+){_JSON_STRING_PATTERN}'
)


def _first_last_seen_aggs() -> list[Column]:
    return [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]


def _group_by_structure(feed: DataFrame) -> DataFrame:
    structure = F.regexp_replace("payload", _NEXT_STRING_VALUE_PATTERN, '$1""')
    return feed.groupBy(structure.alias("outline")).agg(
        F.count("*").alias("copies"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def _json_type(value: Column) -> Column:
    scalar_types = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
    type_map = F.map_from_arrays(
        F.lit(list(scalar_types)), F.lit(list(scalar_types.values()))
    )
    return (
        F.when(F.isnotnull(value.try_cast("struct<>")), "object")
        .when(F.isnotnull(value.try_cast("array<struct<>>")), "array")
        .otherwise(F.coalesce(type_map[F.schema_of_variant(value)], F.lit("number")))
    )


def _make_node(path: Column, value: Column) -> Column:
    path_and_type = F.struct(path.alias("path"), _json_type(value).alias("json_type"))
    return F.struct(path_and_type.alias("shape"), value.alias("value"))


def _child_nodes(node: Column) -> Column:
    path, value = node["shape"]["path"], node["value"]
    members = F.transform(
        F.map_entries(value.try_cast("map<string,variant>")),
        lambda member: _make_node(
            F.concat_ws(".", path, member["key"]), member["value"]
        ),
    )
    elements = F.transform(
        value.try_cast("array<variant>"),
        lambda element: _make_node(F.concat(path, F.lit("[]")), element),
    )
    return F.coalesce(members, elements)


def _expand_containers(documents: DataFrame) -> DataFrame:
    """Expand the containers in `unopened` and append their nested paths and types to `shapes`."""
    next_level = F.flatten(F.transform("unopened", _child_nodes))
    column_updates = {
        "shapes": F.concat("shapes", "level.shape"),
        "unopened": F.filter(
            "level", lambda node: node["shape"]["json_type"].isin(*_CONTAINER_TYPES)
        ),
    }
    for _ in range(LEVELS_PER_PASS):
        documents = (
            with_column_evaluated_once(documents, "level", next_level)
            .withColumns(column_updates)
            .drop("level")
        )
    return documents


def _count_shapes(documents: DataFrame) -> DataFrame:
    """Count occurrences and documents per shape (path and type) in fully expanded documents.

    Partially expanded documents produce a null shape. Each document's distinct shapes are
    prepended to its full list, so both counts come from a single aggregation that can be fully
    combined map-side.
    """
    shapes = F.when(F.size("unopened") == 0, F.col("shapes"))
    in_distinct_prefix = F.col("place") < F.col("distinct_shapes")
    return (
        documents.withColumn("once", F.array_distinct(shapes))
        .withColumn("distinct_shapes", F.size("once"))
        .select(
            "*", F.posexplode_outer(F.concat("once", "shapes")).alias("place", "shape")
        )
        .groupBy("shape.path", "shape.json_type")
        .agg(
            F.sum(F.when(~in_distinct_prefix, F.col("copies"))).alias("occurrences"),
            F.sum(F.when(in_distinct_prefix, F.col("copies"))).alias("documents"),
            *_first_last_seen_aggs(),
        )
    )


def profile_payloads(feed: DataFrame) -> DataFrame:
    """Return occurrence counts, document counts and first/last seen times per path and JSON type.

    Keys are discovered at any depth. Only documents nested too deeply for one pass are carried
    into the next.
    """
    parsed, document = parse_json(_group_by_structure(feed), "outline")
    remaining = parsed.where(document.is_object()).select(
        "copies",
        "first_seen",
        "last_seen",
        F.array().cast("array<struct<path:string,json_type:string>>").alias("shapes"),
        F.array(_make_node(F.lit("$"), document.cast("variant"))).alias("unopened"),
    )
    counts_per_pass = []
    while True:
        expanded = _expand_containers(remaining)
        counts_per_pass.append(materialize(_count_shapes(expanded)))
        if counts_per_pass[-1].where(F.isnull("path")).isEmpty():
            break
        remaining = materialize(expanded.where(F.size("unopened") > 0))
    return (
        reduce(DataFrame.unionByName, counts_per_pass)
        .where(F.isnotnull("path"))
        .groupBy("path", "json_type")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("documents").alias("documents"),
            *_first_last_seen_aggs(),
        )
    )
