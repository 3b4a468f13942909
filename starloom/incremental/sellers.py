"""SCD Type 2 history of seller addresses, and as-of joins from sales to that history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, greatest, lag, lead, lit, row_number, struct

from starloom import schemas
from starloom.functions import codes, dates
from starloom.functions.orders import APPROVED_AT
from starloom.incremental.changes import VERSION_COLUMNS, add_initial_cdc_metadata
from starloom.operators.dedup import latest_per_key
from starloom.operators.joins import lookup_join, lookup_as_of
from starloom.schemas import DATE, BOOLEAN, INT, LONG, TEXT, TIMESTAMP, conform
from starloom.sources.keyed import KeyedTable
from starloom.sources.tables import TableFolder
from starloom.warehouse.dimensions import with_address

ADDRESS_SCHEMA = schemas.columns(zip_code_prefix=TEXT, city=TEXT, state=TEXT)
DATED_ADDRESS_SCHEMA = schemas.concat_schemas(
    schemas.columns(
        seller_id=TEXT, start_date=DATE, changed_at=TIMESTAMP, change_id=LONG
    ),
    ADDRESS_SCHEMA,
)
SELLER_VERSION_SCHEMA = schemas.concat_schemas(
    schemas.columns(seller_id=TEXT, version_no=INT),
    ADDRESS_SCHEMA,
    schemas.columns(region=TEXT, start_date=DATE, end_date=DATE, is_current=BOOLEAN),
)
SELLER_DAY_KEY = ("seller_id", "start_date")


class SellerHistory:
    """SCD Type 2 seller dimension maintained by merging CDC batches.

    The latest address per seller and day is also stored, even if it created no new version: a late-arriving
    change can precede it and turn it into a change back to the earlier address.
    """

    def __init__(self, folder: TableFolder):
        self.addresses = KeyedTable.at(
            folder, "seller_addresses", DATED_ADDRESS_SCHEMA, *SELLER_DAY_KEY
        )
        self.versions = KeyedTable.at(
            folder, "dim_seller_history", SELLER_VERSION_SCHEMA, "seller_id"
        )

    def load(self, sellers: DataFrame) -> None:
        """Overwrite the history with each seller's address at registration."""
        self.addresses.replace(_to_dated_addresses(add_initial_cdc_metadata(sellers)))
        self.versions.replace(_build_scd2_versions(self.addresses.read()))

    def merge(self, changes: DataFrame) -> None:
        """Merge a CDC batch, rebuilding versions only for the affected sellers."""
        incoming_addresses = _to_dated_addresses(changes)
        self.addresses.upsert(
            _merge_daily_addresses(
                incoming_addresses,
                self.addresses.rows_for(incoming_addresses.select(*SELLER_DAY_KEY)),
            )
        )
        self.versions.upsert(
            _build_scd2_versions(self.addresses.rows_for(changes.select("seller_id")))
        )

    def read(self) -> DataFrame:
        """Return all versions of all sellers."""
        return self.versions.read()


def build_seller_history(sellers: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the full history from scratch, equivalent to merging all changes into ``SellerHistory``."""
    return _build_scd2_versions(
        _merge_daily_addresses(
            _to_dated_addresses(changes),
            _to_dated_addresses(add_initial_cdc_metadata(sellers)),
        )
    )


def join_seller_address_as_of(
    items: DataFrame, orders: DataFrame, history: DataFrame
) -> DataFrame:
    """Join each item to its seller's address as of the order approval date."""
    sale_dates = orders.select(
        "order_id", dates.to_calendar_date(APPROVED_AT).alias("sale_date")
    )
    sales = lookup_join(
        items.select("order_id", "order_item_id", "seller_id", "price"),
        sale_dates,
        "order_id",
    )
    return lookup_as_of(sales, history, "seller_id", "sale_date").select(
        *sales.columns,
        col("start_date").alias("version_start"),
        "zip_code_prefix",
        "state",
        "is_current"
    )


def _to_dated_addresses(seller_records: DataFrame) -> DataFrame:
    start_date = greatest(
        dates.to_calendar_date("changed_at"), lit(dates.CALENDAR_START)
    )
    return conform(
        with_address(seller_records, "seller").withColumn("start_date", start_date),
        DATED_ADDRESS_SCHEMA,
    )


def _merge_daily_addresses(
    incoming_addresses: DataFrame, existing_addresses: DataFrame
) -> DataFrame:
    return latest_per_key(
        incoming_addresses.unionByName(existing_addresses),
        SELLER_DAY_KEY,
        VERSION_COLUMNS,
    )


def _build_scd2_versions(addresses: DataFrame) -> DataFrame:
    """Build versions from one address per seller and day, which bounds window partitions by the calendar length."""
    seller_window = Window.partitionBy("seller_id").orderBy("start_date")
    address = struct(*ADDRESS_SCHEMA.names)
    address_changes = addresses.withColumn(
        "is_move", ~address.eqNullSafe(lag(address).over(seller_window))
    ).filter("is_move")
    end_date = lead("start_date").over(seller_window)
    versions = address_changes.withColumns(
        {
            "version_no": row_number().over(seller_window),
            "region": codes.state_region("state"),
            "end_date": end_date,
            "is_current": end_date.isNull(),
        }
    )
    return conform(versions, SELLER_VERSION_SCHEMA)
