"""JSON Lines exports for map clients, with null fields included.

Clients read the files in ``PATH/current`` and need no library to find them. A new export is written
to a staging folder and then swapped in; the previous export is retained under ``PATH/_replaced``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json

from tramlake.schemas import Schema, to_ddl
from tramlake.sources.files import Folder

CURRENT_EXPORT = "current"

# JSON has no NaN or infinity, and clients expect ISO 8601 with fractional seconds only if needed.
_JSON_EXPRESSIONS_BY_TYPE = {
    "double": "if(abs({0}) < double('inf'), {0}, NULL)",
    "float": "if(abs({0}) < double('inf'), {0}, NULL)",
    "timestamp_ntz": "replace(string({0}), ' ', 'T')",
}


def export_json(df: DataFrame, path: str) -> str:
    """Publish ``df``, replacing any previous export, and return the folder that clients read."""
    folder = Folder(df.sparkSession, path)
    export_id = uuid.uuid4().hex
    json_exprs = (
        f"{_JSON_EXPRESSIONS_BY_TYPE.get(dtype, '{0}').format(f'`{column}`')} AS `{column}`"
        for column, dtype in df.dtypes
    )
    df.selectExpr(*json_exprs).write.json(
        folder.path_of(f"_drafts/{export_id}"), ignoreNullFields=False
    )
    if folder.exists(CURRENT_EXPORT):
        folder.rename(CURRENT_EXPORT, f"_replaced/{export_id}")
    if not folder.rename(f"_drafts/{export_id}", CURRENT_EXPORT):
        raise OSError(f"could not publish {folder.path_of(CURRENT_EXPORT)}")
    return folder.path_of(CURRENT_EXPORT)


def audit_json_export(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Parse an export, adding each line's ``key_count`` and the ``null_count`` of its values."""
    lines = spark.read.text(Folder(spark, path).path_of(CURRENT_EXPORT))
    parsed_df = lines.select(
        from_json("value", to_ddl(schema)).alias("row"),
        expr("size(json_object_keys(value)) AS key_count"),
    )
    non_null_count_sql = " + ".join(f"int(row.`{name}` IS NOT NULL)" for name in schema)
    return parsed_df.selectExpr(
        "row.*", "key_count", f"key_count - ({non_null_count_sql}) AS null_count"
    )
