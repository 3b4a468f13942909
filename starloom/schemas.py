"""Explicit schemas for the source, change feed and warehouse tables. Table schemas are never inferred."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
AMOUNT = DecimalType(10, 2)
TOTAL = DecimalType(20, 2)


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of several schemas, preserving their order."""
    return StructType([field for schema in schemas for field in schema])


def to_string_schema(schema: StructType) -> StructType:
    """Return a schema with the same column names, all typed as strings."""
    return columns(**dict.fromkeys(schema.names, TEXT))


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, in schema order, and cast them to the declared types."""
    return df.select(*(col(field.name).cast(field.dataType) for field in schema))


CUSTOMERS = columns(
    customer_id=TEXT,
    customer_unique_id=TEXT,
    customer_zip_code_prefix=TEXT,
    customer_city=TEXT,
    customer_state=TEXT,
)
SELLERS = columns(
    seller_id=TEXT, seller_zip_code_prefix=TEXT, seller_city=TEXT, seller_state=TEXT
)
# "lenght" is how the source system spells these two columns.
PRODUCTS = columns(
    product_id=TEXT,
    product_category_name=TEXT,
    product_name_lenght=INT,
    product_description_lenght=INT,
    product_photos_qty=INT,
    product_weight_g=DOUBLE,
    product_length_cm=DOUBLE,
    product_height_cm=DOUBLE,
    product_width_cm=DOUBLE,
)
CATEGORIES = columns(product_category_name=TEXT, product_category_name_english=TEXT)
ORDERS = columns(
    order_id=TEXT,
    customer_id=TEXT,
    order_status=TEXT,
    order_purchase_timestamp=TIMESTAMP,
    order_approved_at=TIMESTAMP,
    order_delivered_carrier_date=TIMESTAMP,
    order_delivered_customer_date=TIMESTAMP,
    order_estimated_delivery_date=TIMESTAMP,
)
ITEMS = columns(
    order_id=TEXT,
    order_item_id=INT,
    product_id=TEXT,
    seller_id=TEXT,
    shipping_limit_date=TIMESTAMP,
    price=AMOUNT,
    freight_value=AMOUNT,
)
PAYMENTS = columns(
    order_id=TEXT,
    payment_sequential=INT,
    payment_type=TEXT,
    payment_installments=INT,
    payment_value=AMOUNT,
)
GEO = columns(
    geolocation_zip_code_prefix=TEXT,
    geolocation_lat=DOUBLE,
    geolocation_lng=DOUBLE,
    geolocation_city=TEXT,
    geolocation_state=TEXT,
)
REVIEWS = columns(
    review_id=TEXT,
    order_id=TEXT,
    review_score=INT,
    review_comment_title=TEXT,
    review_comment_message=TEXT,
    review_creation_date=TIMESTAMP,
    review_answer_timestamp=TIMESTAMP,
)
RAW_REVIEWS = to_string_schema(REVIEWS)

CSV_RECORDS = columns(layout=TEXT, file_name=TEXT, record_no=LONG, record_text=TEXT)
CHANGE_HEADER = columns(change_id=LONG, changed_at=TIMESTAMP, received_at=TIMESTAMP)
ORDER_CHANGES = concat_schemas(CHANGE_HEADER, columns(is_deleted=BOOLEAN), ORDERS)
ITEM_CHANGES = concat_schemas(CHANGE_HEADER, columns(is_deleted=BOOLEAN), ITEMS)
SELLER_CHANGES = concat_schemas(CHANGE_HEADER, SELLERS)


@dataclass(frozen=True)
class Source:
    """File layout, target table and validation rules for one of the nine input sources."""

    layout: str
    table: str
    schema: StructType
    key: tuple[str, ...]
    mandatory: tuple[str, ...] = ()
    error_budget: int = 100
    expects_line_breaks: bool = False

    @property
    def staging_table(self) -> str:
        return f"stg_{self.layout}"


SOURCES = {
    source.layout: source
    for source in (
        Source(
            "customers",
            "src_customers",
            CUSTOMERS,
            ("customer_id",),
            ("customer_unique_id",),
        ),
        Source("sellers", "src_sellers", SELLERS, ("seller_id",)),
        Source("products", "src_products", PRODUCTS, ("product_id",)),
        Source("categories", "src_categories", CATEGORIES, ("product_category_name",)),
        Source("orders", "src_orders", ORDERS, ("order_id",), ("customer_id",)),
        Source("items", "src_items", ITEMS, ("order_id", "order_item_id")),
        Source(
            "payments", "src_payments", PAYMENTS, ("order_id", "payment_sequential")
        ),
        Source("geo", "raw_geo", GEO, ("geolocation_zip_code_prefix",)),
        Source(
            "reviews",
            "raw_reviews",
            RAW_REVIEWS,
            ("review_id",),
            error_budget=1000,
            expects_line_breaks=True,
        ),
    )
}

DIM_DATE = columns(
    full_date=DATE,
    date_key=INT,
    day_of_month=INT,
    day_of_week=INT,
    month=INT,
    quarter=INT,
    year=INT,
    is_weekend=BOOLEAN,
    is_holiday_brazil=BOOLEAN,
)
DIM_CUSTOMER = columns(
    customer_key=LONG,
    customer_id=TEXT,
    customer_unique_id=TEXT,
    zip_code_prefix=TEXT,
    city=TEXT,
    state=TEXT,
)
DIM_SELLER = columns(
    seller_key=LONG,
    seller_id=TEXT,
    zip_code_prefix=TEXT,
    city=TEXT,
    state=TEXT,
    region=TEXT,
    first_order_date=DATE,
    start_date=DATE,
    end_date=DATE,
    is_current=BOOLEAN,
)
DIM_PRODUCT = columns(
    product_key=LONG,
    product_id=TEXT,
    category_name_pt=TEXT,
    name_length=INT,
    description_length=INT,
    photos_qty=INT,
    weight_g=DOUBLE,
    length_cm=DOUBLE,
    height_cm=DOUBLE,
    width_cm=DOUBLE,
    category_name_en=TEXT,
    product_volume_cm3=DOUBLE,
    size_bucket=TEXT,
)
DIM_GEOLOCATION = columns(
    geo_key=LONG,
    zip_code_prefix=TEXT,
    avg_lat=DOUBLE,
    avg_lng=DOUBLE,
    city=TEXT,
    state=TEXT,
    region=TEXT,
)
DIM_PAYMENTTYPE = columns(payment_type_key=LONG, payment_type=TEXT, description_vn=TEXT)
DIM_ORDERSTATUS = columns(
    status_key=LONG,
    order_status=TEXT,
    is_terminal=BOOLEAN,
    is_success=BOOLEAN,
    description_vn=TEXT,
)
DIM_ORDER = columns(
    order_key=LONG,
    order_id=TEXT,
    customer_key=LONG,
    order_status_key=LONG,
    purchase_date_key=INT,
    approved_date_key=INT,
    estimated_delivery_key=INT,
    item_count=LONG,
)
FACT_SALE = columns(
    sale_sk=LONG,
    sale_date_key=INT,
    customer_key=LONG,
    seller_key=LONG,
    product_key=LONG,
    order_key=LONG,
    order_id=TEXT,
    order_item_id=INT,
    price=AMOUNT,
    freight_value=AMOUNT,
    purchase_hour=INT,
)
FACT_PAYMENT = columns(
    payment_sk=LONG,
    payment_date_key=INT,
    payment_type_key=LONG,
    order_key=LONG,
    order_id=TEXT,
    payment_sequential=INT,
    payment_installments=INT,
    payment_value=AMOUNT,
)
FACT_DELIVERY = columns(
    delivery_sk=LONG,
    delivered_date_key=INT,
    approved_date_key=INT,
    seller_key=LONG,
    customer_key=LONG,
    order_key=LONG,
    geo_customer_key=LONG,
    geo_seller_key=LONG,
    order_id=TEXT,
    delivery_days=INT,
    processing_days=INT,
    transit_days=INT,
    estimated_delivery_days=INT,
    is_late=BOOLEAN,
    delay_days=INT,
    freight_value=TOTAL,
    avg_weight_g=DOUBLE,
)
FACT_REVIEWS = columns(
    review_sk=LONG,
    review_date_key=INT,
    creation_date_key=INT,
    customer_key=LONG,
    order_key=LONG,
    order_id=TEXT,
    review_id=TEXT,
    review_score=INT,
    review_score_label=TEXT,
    is_negative=BOOLEAN,
    has_comment=BOOLEAN,
    answer_time_hours=DOUBLE,
)

WAREHOUSE = {
    "dim_date": DIM_DATE,
    "dim_customer": DIM_CUSTOMER,
    "dim_seller": DIM_SELLER,
    "dim_product": DIM_PRODUCT,
    "dim_geolocation": DIM_GEOLOCATION,
    "dim_paymenttype": DIM_PAYMENTTYPE,
    "dim_orderstatus": DIM_ORDERSTATUS,
    "dim_order": DIM_ORDER,
    "fact_sale": FACT_SALE,
    "fact_payment": FACT_PAYMENT,
    "fact_delivery": FACT_DELIVERY,
    "fact_reviews": FACT_REVIEWS,
}
STAGING = {source.staging_table: source.schema for source in SOURCES.values()} | {
    "stg_reviews": REVIEWS
}
FEED_SCHEMAS = {
    "csv_records": CSV_RECORDS,
    "order_changes": ORDER_CHANGES,
    "item_changes": ITEM_CHANGES,
    "seller_changes": SELLER_CHANGES,
}
TABLE_SCHEMAS = (
    {source.table: source.schema for source in SOURCES.values()}
    | FEED_SCHEMAS
    | STAGING
    | WAREHOUSE
)
