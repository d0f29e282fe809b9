"""Saving report documents.

Documents are stored as JSON-lines text in a table partitioned by report
name (and by month for the month-end pack). Saving uses dynamic partition
overwrite: a rerun replaces exactly the documents it writes and leaves every
other report and month in place, so a failed or repeated run is safe to
restart. The saved table is read back, so the caller's DataFrame is the
stored document rather than a second evaluation of the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.sources.store import write_partitioned


def save_documents(docs: DataFrame, path: str, partition_by: list[str], written: dict[str, str]) -> DataFrame:
    """Write ``docs`` (``partition_by..., document``) as text under ``path``; return the stored rows.

    ``written`` names the partition values this call writes (for example
    ``{"month": "2024-05"}``); the stored rows are read back from exactly
    those partitions, without evaluating the reports again.
    """
    write_partitioned(docs.select(*partition_by, "document"), path, partition_by, fmt="text", rebalance=False)
    schema = T.StructType(
        [T.StructField("value", T.StringType())] + [T.StructField(c, T.StringType()) for c in partition_by]
    )
    stored = docs.sparkSession.read.schema(schema).text(path)
    for column, value in written.items():
        stored = stored.where(F.col(column) == F.lit(value))
    return stored.select(*partition_by, F.col("value").alias("document"))


def save_document(doc: DataFrame, path: str, report: str, **parameters: object) -> DataFrame:
    """Save a one-row ``document`` frame under ``path``; return ``document``.

    Documents of one report with other parameters are kept beside it.
    """
    keys = {"report": report, "parameters": ", ".join(f"{name} {value}" for name, value in parameters.items()) or "none"}
    named = doc.select(*(F.lit(value).alias(name) for name, value in keys.items()), "document")
    return save_documents(named, path, list(keys), keys).select("document")
