"""Read the shop's document collections from dumps or stored tables, and maintain writable copies."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    map_contains_key,
    raise_error,
    trim,
)
from pyspark.sql.types import StructType

from ordertide.functions.expressions import all_true_names, let
from ordertide.functions.json import document_texts
from ordertide.functions.wrappers import unwrap_extended_json
from ordertide.schemas import document_fields
from ordertide.sources.tables import KeyedTable

# JSON Lines in the message payload format: `_id` plus the document's fields, as plain or Extended JSON.
RAW_DOCUMENTS_FORMAT = "documents"


def read_dump(
    spark: SparkSession,
    location: str,
    schema: StructType,
    dump_format: str = "parquet",
    **options: str
) -> DataFrame:
    """Read a full collection dump with `schema`, in RAW_DOCUMENTS_FORMAT or any format Spark supports."""
    if dump_format == RAW_DOCUMENTS_FORMAT:
        return documents_from_json(spark.read.options(**options).text(location), schema)
    return (
        spark.read.schema(schema).format(dump_format).options(**options).load(location)
    )


def documents_from_json(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the JSON in the `value` column into typed documents, recording missing fields in `absent_fields`.

    To prevent partial loads, any non-blank line that is not a document with an `_id` fails the job.
    """
    fields = col("fields")
    field_map = let(unwrap_extended_json(col("value")), document_texts)
    parsed_df = lines_df.filter(trim("value") != "").withColumn(
        "fields", explode(array(field_map))
    )
    invalid_document_error = raise_error(
        concat(lit("Not a JSON document with an _id: "), "value")
    )
    absent_flags = {
        field.name: ~map_contains_key(fields, field.name)
        for field in document_fields(schema)
    }
    return parsed_df.select(
        coalesce(fields["_id"], invalid_document_error).alias("document_id"),
        *(
            fields[field.name].try_cast(field.dataType).alias(field.name)
            for field in document_fields(schema)
        ),
        all_true_names(**absent_flags).alias("absent_fields"),
    )


def open_collection(
    spark: SparkSession,
    location: str,
    schema: StructType,
    start_from: str | None = None,
) -> KeyedTable:
    """Open a stored collection, creating it if needed. Appends are upserts keyed on `document_id`."""
    return KeyedTable(spark, location, ["document_id"]).create(schema, start_from)


def read_collection(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    """Read the current documents of a stored collection, or read `location` as a Parquet dump if it has no table."""
    table = KeyedTable(spark, location, ["document_id"])
    return table.read() if table.exists() else read_dump(spark, location, schema)


def set_fields(documents_df: DataFrame, **values: Column) -> DataFrame:
    """Set the given document fields and remove them from `absent_fields`."""
    still_absent = F.filter("absent_fields", lambda name: ~name.isin(*values))
    return documents_df.withColumns({**values, "absent_fields": still_absent})
