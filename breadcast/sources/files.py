"""Readers of the order system's text exports.

* Event files: headerless, pipe-delimited, five fields (customer, point, date,
  product, quantity), sometimes with a trailing ``|``.  Every field is read as
  text so IDs keep their leading zeros and spaces; the usual null tokens
  become null; quantity is then converted, and a quantity that is not a number
  fails the job instead of silently turning into null.
* Catalog file: comma-delimited with a header, quoted fields (quotes doubled)
  that may hold commas and line breaks.  The declared columns get their types,
  any extra column is kept as text, and the misspelt code column is renamed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from breadcast.sources.tables import CATALOG_SCHEMA, EVENT_COLUMNS

# Field texts that mean "no value" in the exports.
NULL_TOKENS = ("", "NA", "NaN", "null", "NULL")

_EVENT_TEXT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in EVENT_COLUMNS] + [T.StructField("_trailing", T.StringType())]
)


def _nulled(c: str):
    return F.when(F.col(c).isin(*NULL_TOKENS), F.lit(None)).otherwise(F.col(c))


def read_event_files(spark: SparkSession, path: str) -> DataFrame:
    """Event rows of pipe-delimited files; a trailing delimiter is ignored."""
    raw = spark.read.csv(
        path,
        schema=_EVENT_TEXT_SCHEMA,
        sep="|",
        header=False,
        quote="",
        mode="PERMISSIVE",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    cleaned = raw.select(*[_nulled(c).alias(c) for c in EVENT_COLUMNS])
    quantity = F.col("quantity").try_cast("double")
    checked = F.when(
        F.col("quantity").isNotNull() & quantity.isNull(),
        F.raise_error(F.concat(F.lit("quantity is not a number: "), F.col("quantity"))),
    ).otherwise(quantity)
    return cleaned.withColumn("quantity", checked.cast("double"))


def read_catalog_file(spark: SparkSession, path: str) -> DataFrame:
    """The catalog export with ``procut_code`` renamed to ``product_id``; extra columns kept as text."""
    raw = spark.read.csv(
        path,
        header=True,
        multiLine=True,
        escape='"',
        quote='"',
        inferSchema=False,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    declared = {f.name: f.dataType for f in CATALOG_SCHEMA.fields}
    cols = []
    for c in raw.columns:
        col = F.col(f"`{c}`")
        if c in declared and declared[c] != T.StringType():
            col = col.cast(declared[c])
        cols.append(col.alias("product_id" if c == "procut_code" else c))
    return raw.select(*cols)


def write_catalog_file(catalog: DataFrame, path: str) -> None:
    """Writes a catalog as one comma-delimited file with a header (null as an empty field)."""
    (
        catalog.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("quote", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
