"""Export the five views as Parquet files for a BI tool to import.

    <output>/<view name>/        current files for each view, at a stable path
    <output>/_refreshes/<name>/  staging area for one refresh and backup of the previous extract

A refresh stages all five views before swapping them in, so a failed write leaves the existing
extract unchanged. Nothing is deleted; set a retention policy on `_refreshes`.
"""

import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.functions.timestamps import month_label
from inktrail.reports.views import build_views
from inktrail.session import materialize, run_concurrently
from inktrail.sources.files import Folder

# Views partitioned by month, mapped to their envelope creation timestamp column.
DETAIL_VIEWS = {"vw_envelopes": "created_at", "vw_recipients": "envelope_created_at"}

_REFRESHES_DIR = "_refreshes"


def _export_view(name: str, view: DataFrame, folder: str) -> None:
    if name in DETAIL_VIEWS:
        # Rebalance by month to avoid small files while still splitting skewed months across tasks.
        view.hint("rebalance", "year_month").write.partitionBy("year_month").parquet(
            folder
        )
    else:
        view.write.parquet(folder)


def _manifest_rows(name: str, df: DataFrame) -> DataFrame:
    partition_cols = []
    aggs = [F.count("*").alias("row_count")]
    if name in DETAIL_VIEWS:
        partition_cols = ["year_month"]
        aggs += [
            F.count_if(F.isnull("subject")).alias("null_subjects"),
            F.coalesce(F.sum(F.length("subject")), F.lit(0)).alias("subject_chars"),
        ]
    return (
        df.groupBy(*partition_cols)
        .agg(*aggs)
        .select(F.lit(name).alias("view_name"), "*")
    )


def refresh_extract(
    output: str, envelopes: DataFrame, recipients: DataFrame
) -> DataFrame:
    """Replace the extract at `output` with views over the given tables and return its manifest.

    Raises FileExistsError to avoid replacing view folders that were not written by a refresh.
    """
    spark = envelopes.sparkSession
    views = build_views(envelopes, recipients)
    extract_dir = Folder(spark, output)
    refresh_dir = f"{_REFRESHES_DIR}/{uuid.uuid4().hex}"
    if not extract_dir.contains(_REFRESHES_DIR) and any(
        map(extract_dir.contains, views)
    ):
        raise FileExistsError(f"{output} holds view folders, but is not an extract")
    for name, created_at_col in DETAIL_VIEWS.items():
        views[name] = views[name].withColumn(
            "year_month", month_label(F.col(created_at_col))
        )
    staging_dir = f"{output}/{refresh_dir}/new"
    run_concurrently(
        spark,
        *(
            partial(_export_view, name, views[name], f"{staging_dir}/{name}")
            for name in views
        ),
    )
    for name in views:
        if extract_dir.contains(name):
            extract_dir.move(name, f"{refresh_dir}/previous/{name}")
        extract_dir.move(f"{refresh_dir}/new/{name}", name)
    manifests = (
        _manifest_rows(name, spark.read.schema(view.schema).parquet(f"{output}/{name}"))
        for name, view in views.items()
    )
    return materialize(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), manifests)
    )
