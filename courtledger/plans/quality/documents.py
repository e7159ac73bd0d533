"""Audit and profile raw pages and files before a schema is applied."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.functions import json_text
from courtledger.functions.clock import utc_date
from courtledger.sources.archive import FILE_TABLES, PAGE_TABLES, read_unioned
from courtledger.sources.parquet_tables import replace_table
from courtledger.sources.schemas import PAGE_ITEMS_FIELD
from courtledger.workspace import checkpoint, new_folder_path


def document_status(body: Column, item_count: Column) -> Column:
    """Return ``ok`` or ``empty`` if the document has an item array, else the failure reason."""
    return (
        F.when(item_count > 0, "ok")
        .when(item_count == 0, "empty")
        .when(json_text.is_blank(body), "missing")
        .when(json_text.is_valid(body), "wrong_shape")
        .otherwise("invalid_json")
    )


def audit_documents(
    pages: DataFrame, files: DataFrame, quarantine_folder: str
) -> DataFrame:
    """Assign a status to each page and file per ``source``, and quarantine the unreadable ones.

    The quarantine table is overwritten and stores the raw bodies unchanged.
    """
    classified = checkpoint(
        _classify_documents(pages, "page_id", PAGE_ITEMS_FIELD).unionByName(
            _classify_documents(files, "run_id", None)
        )
    )
    replace_table(classified.filter("items IS NULL").drop("items"), quarantine_folder)
    return classified.selectExpr(
        "source", "document_id", "status", "bigint(nvl(items, 0)) AS items"
    )


def field_inventory(pages: DataFrame) -> DataFrame:
    """Count items by ``source``, field (up to two levels deep) and JSON type.

    Items are grouped by shape first. A feed has few distinct shapes, so few need to be parsed.
    """
    shape = F.explode(
        json_text.extract_item_shapes(F.col("body"), PAGE_ITEMS_FIELD)
    ).alias("outline")
    items = pages.select("source", "fetched_at", shape)
    shape_counts = items.groupBy("source", "outline").agg(
        F.count("*").alias("items"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
    entries = json_text.object_entries(json_text.mask_string_values(F.col("outline")))
    fields = F.flatten(F.transform(entries, _expand_nested_fields))
    field_types = shape_counts.select("*", F.inline(F.array_distinct(fields)))
    return field_types.groupBy("source", "field", "json_type").agg(
        F.sum("items").alias("items"),
        utc_date(F.min("first_seen")).alias("first_seen"),
        utc_date(F.max("last_seen")).alias("last_seen"),
    )


def raw_document_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Classify every raw page and landed file, and quarantine the unreadable ones."""
    pages = read_unioned(spark, archive, PAGE_TABLES)
    files = read_unioned(spark, archive, FILE_TABLES)
    return audit_documents(pages, files, new_folder_path(spark, "unreadable-documents"))


def page_field_inventory(spark: SparkSession, archive: str) -> DataFrame:
    """List the feed's fields and JSON types, with the dates they were first and last seen."""
    return field_inventory(read_unioned(spark, archive, PAGE_TABLES))


def _classify_documents(
    documents: DataFrame, id_column: str, items_field: str | None
) -> DataFrame:
    body, item_count = F.col("body"), F.col("items")
    return documents.withColumn(
        "items", json_text.item_count(body, items_field)
    ).select(
        "source",
        F.col(id_column).alias("document_id"),
        document_status(body, item_count).alias("status"),
        item_count,
        F.when(item_count.isNull(), body).alias("body"),
    )


def _expand_nested_fields(entry: Column) -> Column:
    def describe_field(name: Column, value: Column) -> Column:
        return F.struct(
            name.alias("field"), json_text.type_name(value).alias("json_type")
        )

    parent_field = F.array(describe_field(entry["key"], entry["value"]))
    nested_fields = F.transform(
        json_text.object_entries(entry["value"]),
        lambda child: describe_field(
            F.concat(entry["key"], F.lit("."), child["key"]), child["value"]
        ),
    )
    is_object = json_text.type_name(entry["value"]) == "object"
    return F.when(is_object, F.concat(parent_field, nested_fields)).otherwise(
        parent_field
    )
