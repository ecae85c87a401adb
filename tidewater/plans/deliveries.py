"""Files that others deliver: hand-kept lists, exports with changed columns, and nested
documents. Each job keeps every good record, and sets the others aside with their text."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.operators.joins import materialize
from tidewater.session import fresh_dir
from tidewater.sources.files import append_csv
from tidewater.sources.tables import read_csv_lenient
from tidewater.sources.warehouse import replace_table_as

log = logging.getLogger(__name__)

COMPANY_COLUMNS = ("Company string, Valuation string, Date_Joined string, Industry string, Year_Founded bigint, "
                   "Select_Investors string")

SESSION = """struct<fullVisitorId: string, visitId: bigint, visitNumber: bigint, visitStartTime: bigint, date: string,
totals: struct<visits: bigint, hits: bigint, pageviews: bigint, timeOnSite: bigint, transactions: bigint, transactionRevenue: bigint>,
device: struct<browser: string, operatingSystem: string, isMobile: boolean, deviceCategory: string>,
geoNetwork: struct<continent: string, country: string, city: string>, trafficSource: struct<source: string, medium: string>,
channelGrouping: string, hits: array<struct<hitNumber: bigint, time: bigint, type: string,
page: struct<pagePath: string, pageTitle: string>,
product: array<struct<v2ProductName: string, productPrice: bigint, productQuantity: bigint>>>>>"""


def import_companies(spark: SparkSession, path: str) -> DataFrame:
    """The records of a hand-kept CSV list of companies. Short ones are filled up, those with
    surplus fields are skipped, and their number is logged."""
    rows, skipped = read_csv_lenient(spark, path, StructType.fromDDL(COMPANY_COLUMNS))
    log.warning("%s: %d records with surplus fields skipped", path, skipped.count())
    return rows


def append_trips(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Append a delivery of trips whose columns changed, and return the whole table. Rows
    that don't fit are stored beside it as text."""
    misfits = fresh_dir(spark, "trip-misfits")
    append_csv(spark, table, path).write.parquet(misfits)
    log.warning("%s: %d rows don't fit; kept in %s", path, spark.read.parquet(misfits).count(), misfits)
    return spark.table(table)


def load_session_documents(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Load JSON documents of store visits, one per line, into the typed nested ``table``.

    Their fields differ: ``campaign`` is an object with a name, a plain name, or missing, so
    each document is parsed as a variant first. A value of another type than its column's is
    NULL. Documents that can't be read are stored beside the table with their text.
    """
    read = spark.read.text(path).withColumn("document", F.try_parse_json("value"))
    session = F.when(F.schema_of_variant("document").startswith("OBJECT"),
                     F.try_variant_get("document", "$", SESSION))
    plain = F.schema_of_variant(F.try_variant_get("document", "$.campaign", "variant")) == "STRING"
    name = F.coalesce(F.try_variant_get("document", "$.campaign.name", "string"),
                      F.when(plain, F.try_variant_get("document", "$.campaign", "string")))
    loaded = materialize(read.select("value", session.alias("session"), name.alias("campaign_name")))
    unreadable, root = loaded.where("session is null").select("value"), fresh_dir(spark, "session-documents")
    unreadable.write.parquet(f"{root}/unreadable")
    return replace_table_as(spark, table, loaded.where("session is not null").select("session.*", "campaign_name"), f"{root}/sessions",
                            comment="Store visits from JSON documents")
