"""The shop's source tables and their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources import files

EVENTS_SCHEMA = "timestamp bigint, visitorid bigint, event string, itemid bigint, transactionid bigint"
PROPERTIES_SCHEMA = "timestamp bigint, itemid bigint, property string, value string"
CATEGORY_TREE_SCHEMA = "categoryid bigint, parentid bigint"
REQUESTS_SCHEMA = "request_id string, requested_at timestamp_ntz, user_id bigint, k int"

EVENTS_TABLE = "shop_events"
DELIVERIES_TABLE = "event_lines"
REQUESTS_TABLE = "rec_requests"
# The history of item properties is exported in two parts.
PROPERTY_TABLES = ("item_properties_a", "item_properties_b")
EXPORT_SCHEMAS = {
    EVENTS_TABLE: EVENTS_SCHEMA,
    **dict.fromkeys(PROPERTY_TABLES, PROPERTIES_SCHEMA),
    "category_tree": CATEGORY_TREE_SCHEMA,
}


@dataclass(frozen=True)
class ShopSource:
    """Reader for source tables stored in `folder` as ``<name>.parquet`` files or directories."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the expected path of a source table."""
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def existing_path(self, name: str) -> str:
        """Return the path of a source table, raising `FileNotFoundError` if it is missing."""
        if not files.exists(self.spark, self.path(name)):
            raise FileNotFoundError(
                f"The source '{name}' is missing: {self.path(name)}"
            )
        return self.path(name)

    def table(self, name: str) -> DataFrame:
        """Read a source table with the schema inferred from its files."""
        return self.spark.read.parquet(self.existing_path(name))

    def events(self) -> DataFrame:
        """Read the raw clickstream events."""
        return self.table(EVENTS_TABLE)

    def properties(self) -> DataFrame:
        """Read the union of both parts of the item property history."""
        first_df, second_df = (self.table(name) for name in PROPERTY_TABLES)
        return first_df.unionByName(second_df)

    def category_tree(self) -> DataFrame:
        """Read the categories and their parent IDs."""
        return self.table("category_tree")

    def sources(self) -> dict[str, DataFrame]:
        """Return the three source tables, keyed by the names used in reports."""
        return {
            "events": self.events(),
            "item_properties": self.properties(),
            "category_tree": self.category_tree(),
        }

    def fingerprints(self) -> dict[str, str]:
        """Return fingerprints of the event and property tables for change detection."""
        table_names = (EVENTS_TABLE, *PROPERTY_TABLES)
        return files.fingerprints(
            self.spark, {name: self.path(name) for name in table_names}
        )
