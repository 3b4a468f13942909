"""A small marketplace dataset of edge cases. All names, messages and malformed records are synthetic."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom import schemas

INPUT_TABLES = {
    source.table: source.schema for source in schemas.SOURCES.values()
} | schemas.FEED_SCHEMAS

LONG_ID = "f" * 32


def coerce_rows(schema: StructType, rows: Iterable[tuple]) -> list[tuple]:
    """Coerce rows to the schema by parsing timestamp and amount strings and padding short rows with nulls."""
    parsers = {schemas.TIMESTAMP: datetime.fromisoformat, schemas.AMOUNT: Decimal}
    padded_rows = (row + (None,) * (len(schema) - len(row)) for row in rows)
    return [
        tuple(
            (
                parsers[field.dataType](value)
                if isinstance(value, str) and field.dataType in parsers
                else value
            )
            for field, value in zip(schema, row, strict=True)
        )
        for row in padded_rows
    ]


def write_parquet(path: Path, schema: StructType, rows: Sequence[tuple]) -> None:
    """Write one Parquet file without Spark."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in coerce_rows(schema, rows)]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_tables(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every input table to a folder. Tables missing from ``tables`` are written empty."""
    for name, schema in INPUT_TABLES.items():
        write_parquet(folder / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def make_csv_records(layout: str, file_name: str, *records: str) -> list[tuple]:
    """Build the ``csv_records`` rows for one file. The first record is the header."""
    return [
        (layout, file_name, record_number, text)
        for record_number, text in enumerate(records, start=1)
    ]


CUSTOMERS = [
    ("c1", "ana", "01001", "São Paulo", "SP"),
    ("c2", "ana", "01001", "SA\u0303O  PAULO ", "sp"),
    ("c3", "bia", "1001", "sao paulo", " SP"),
    ("Cz", "caio", None, None, None),
    ("ç5", "davi", "20002", "Rio", "RJ"),
    ("\U0001f600", "", "", "", "XX"),
    ("Ａ", "eva", "20002", "rio", "RJ"),
]
SELLERS = [
    ("s1", "01001", "São Paulo", "SP"),
    ("s2", "20002", "RIO ", "rj"),
    ("s3", None, None, None),
    ("s0", "01001", "São Paulo", "SP "),
]
PRODUCTS = [
    ("p1", "livros", 10, 100, 1, 200.0, 10.0, 10.0, 10.0),
    ("p2", "revistas", 11, 110, 2, 0.0, 9.99, 10.0, 10.0),
    ("p3", "sem_nome", 12, 120, None, None, None, 10.0, 10.0),
    ("p4", None, None, None, None, 900.0, 50.0, 100.0, 10.0),
    ("p5", "LIVROS", 14, 140, 1, -5.0, 100.0, 10.0, 10.0),
]
CATEGORIES = [
    ("livros", "print"),
    ("revistas", "print"),
    ("sem_nome", None),
    ("vazia", "unused"),
]
ORDERS = [
    (
        "o1",
        "c1",
        "delivered",
        "2017-01-01T10",
        "2017-01-01T11",
        "2017-01-01T09",
        "2017-01-11T02",
        "2017-01-11",
    ),
    (
        "o2",
        "c2",
        "delivered",
        "2015-12-31 23:59",
        "2016-01-01",
        "2016-01-02",
        "2016-01-09 01:00",
        "2016-01-07",
    ),
    ("o3", "c3", "delivered", "2018-06-02 08:00", None, None, None, "2018-06-20"),
    (
        "o4",
        "nobody",
        "delivered",
        "2018-06-04 08:00:00.5",
        "2018-12-31 23:59:59.9",
        None,
        "2018-06-04 08:00",
        None,
    ),
    (
        "o5",
        "Cz",
        "Delivered",
        "2018-09-05 12:00",
        "1970-01-01",
        "2018-09-06",
        "2018-09-08",
        "2018-09-01",
    ),
    ("o6", "ç5", None, None, "2019-01-01"),
    ("o7", "c1", "canceled", "2018-08-30 00:30", "2018-09-01"),
    (
        "o8",
        "Ａ",
        "shipped",
        "2017-10-15 00:30",
        "2017-10-15 00:40",
        "2017-10-17",
        None,
        "2017-10-01",
    ),
    (
        LONG_ID,
        "ç5",
        "delivered",
        "2018-05-01",
        "2018-05-01 01:00",
        "2018-05-03",
        "2018-05-10",
        "2018-05-10",
    ),
]
ITEMS = [
    ("o1", 1, "p1", "s2", "2017-01-01 08:00", "100.00", "10.00"),
    ("o1", 2, "p1", "s1", "2017-01-05", "100.00", None),
    ("o1", 3, "p2", "s1", None, "20.00", "1.50"),
    ("o2", 1, "p1", "s1", "2016-01-01", "500.00", "0.00"),
    ("o2", 2, "p2", None, None, None, "5.00"),
    ("o4", 1, "gone", "gone", None, "99999999.99", "99999999.99"),
    ("o5", 2, "p1", "s3", None, "20.00", "2.00"),
    ("o5", 3, "p2", "s3", None, "0.00", "2.00"),
    ("o5", 4, "p3", "s3", None, "-7.00", "2.00"),
    ("o7", 1, "p4", "s2", None, "30.00", "3.00"),
    ("o8", 1, None, "s9", None, None, None),
    ("lost", 1, "p1", "s1", None, "100.00", "1.00"),
    ("lost ", 1, "p5", "s0", None, "1.00", "-1.00"),
    (LONG_ID, 1, "p5", "s2", "2018-05-04", "9990.00", "10.00"),
]
PAYMENTS = [
    ("o1", 1, "credit_card", 3, "100.00"),
    ("o1", 2, "voucher", 0, "31.50"),
    ("o2", 2, "Voucher", 99, "-100.01"),
    ("o3", 1, None, None, "5.00"),
    ("o5", 1, "credit_card", None, None),
    ("o7", 1, "boleto", -1, "33.01"),
    ("o6", 1, "debit_card", 2, "0.01"),
    ("new", 1, "not_defined", 1, "7.00"),
    (LONG_ID, 1, "credit_card", 24, "10001.00"),
]
GEO = [
    ("01001", -23.5, -46.6, "São Paulo", "SP"),
    ("01001", -23.5, -46.6, "São Paulo", "SP"),
    ("01001", -23.6, None, "sao paulo", "sp"),
    ("01001", None, -46.7, None, None),
    ("20002", -23.4, -46.3, "rio", "RJ"),
    ("20002", -23.4, -46.3, "Rio", "MG"),
    ("30003", None, None, None, None),
    ("", 0.0, 0.0, " ", "XX"),
    (None, -1.0, -1.0, "Nenhuma", "AM"),
]
REVIEWS = [
    ("r1", "o1", "5", None, "ótimo", "2017-01-12", "2017-01-12 10:30:00"),
    ("r1", "o1", "5", None, "ótimo", "2017-01-12", "2017-01-12 10:30:00"),
    ("r1", "o3", "1", None, None, "2017-01-12", None),
    ("r2", "o2", "4", "Bom", None, "2016-01-10 00:00:00", "2016-01-11 00:00:00"),
    ("r2", "o2", "x", None, None, "2016-01-10 00:00:00", "2016-01-12 00:00:00"),
    (
        "r3",
        "o3",
        "\t+02 ",
        None,
        "",
        " 2018-06-21T00:00:00.1234567\n",
        "2018-06-20 23:00:00",
    ),
    ("r3", "o5", "3", None, "", "2018-06-21", "2018-06-20 23:00:00"),
    (
        "r4",
        "o2",
        "1",
        "Ruim",
        "chegou quebrado, quebrado mesmo",
        "2016-01-10",
        "2016-01-11 08:00:00",
    ),
    ("r4", "o2", "1", "Ruim", "chegou quebrado 😠", "2016-01-10", "sem data"),
    ("r5", "nowhere", "0", None, None, "2018-02-30", "27/03/2018 09:15"),
    ("r6", None, "6", None, None, "2018-01-01 24:00:00", "2018-01-01 10:00:60"),
    ("r7", "o4", "99999999999"),
    ("r8", "o4", "4.0"),
    ("r9", "o4", "2", None, "QUEBRADO", "2018-06-05"),
    (LONG_ID + "a", LONG_ID + ",", "3", None, "!!!", "2018-05-11"),
    (LONG_ID + "b", LONG_ID, "3", None, "!!!", "2018-05-11"),
    (None, "o1", "5"),
    (None,),
    tuple(schemas.REVIEWS.names),
]
CSV_RECORDS = [
    *make_csv_records(
        "items",
        "windows, 100% +1=é.csv",
        '\ufeff"order_id","any","names"\r',
        'o1,1,p1,"s,""1""",2017-01-05 10:00:00,1.50,"2"\r',
        'o1,1,p1,"s,""1""",2017-01-05 10:00:00,1.50,"2"\r',
        "\r",
        ',,"",,,,\r',
        "#o2,+2, p1 ,back\\,,-0.5,99999999.99",
        "o3, 3,p,s,,1,1\r",
        "o3,3,p,s,2017-02-30 10:00:00,1,1\r",
        "o3,3,p,s,2017-02-03,1,1\r",
        "o3,3,p,s,,100000000,1\r",
        'o3,3,p,s,,"1,5",1\r',
        "o3,3,p,s,,1\r",
        "o3,3,p,s,,1,1,\r",
    ),
    *make_csv_records(
        "items",
        "007",
        "",
        "o4,2147483647,p,s,,1,1",
        "o4,2147483648,p,s,,1,1",
        " ",
        '""',
        "o5,1,p,s,,1,1\r",
    ),
    *make_csv_records("items", "_header/only.csv", "order_id"),
    *make_csv_records("sellers", "", "h", "s1,01001,a,SP"),
    *make_csv_records(
        "payments", "at-budget.csv", "h", "o1,1,boleto,1,1.00", *["torn"] * 100
    ),
    *make_csv_records(
        "payments",
        "over-budget.csv",
        "h",
        "o1,1,boleto,1,2.00",
        *["o1,dois,boleto,1,1.00"] * 101,
    ),
    *make_csv_records(
        "geo",
        "geo.csv",
        "h",
        "01001,-1.5,2,a,SP",
        "01001,1,2,b,SP",
        ",1,2,c,SP",
        "1,NaN,2,c,SP",
        "1,1d,2,c,SP",
    ),
    *make_csv_records("customers", "customers.csv", "h", "c1,,01001,a,SP", "c2,u,,,"),
    *make_csv_records(
        "reviews",
        "reviews.csv",
        "h",
        'r1,o1,5,,"duas\r\n\nlinhas, ""aspas"" e \\",2018-01-01,sem data',
        "r1,o1,x,,,,",
        "r2,o1,4,😀, ,,",
        "r3,o1",
    ),
    *make_csv_records("unheard_of", "other.csv", "h", "1,2"),
]
ORDER_CHANGES = [
    (
        5,
        "2018-10-02",
        "2018-10-02",
        False,
        "o8",
        "Ａ",
        "delivered",
        "2017-10-15",
        "2017-10-16",
        None,
        "2018-10-02",
    ),
    (
        5,
        "2018-10-02",
        "2018-10-02",
        False,
        "o8",
        "Ａ",
        "delivered",
        "2017-10-15",
        "2017-10-16",
        None,
        "2018-10-02",
    ),
    (9, "2018-10-01", "2018-11-20", False, "o8", "Ａ", "shipped"),
    (1, "2018-10-05", "2018-10-06", True, "o1", "c1", "delivered"),
    (2, "2018-10-04", "2018-11-01", False, "o1", "c1", "delivered"),
    (3, "2018-10-05", "2018-10-06 00:00:00.000001", True, "o2", "c2"),
    (4, "2018-11-05", "2018-11-05", False, "o2", "c2", "canceled", None, "2016-01-20"),
    (
        7,
        "2018-11-05",
        "2018-11-05",
        False,
        "new",
        "c3",
        "approved",
        "2018-11-04",
        "2018-11-05",
    ),
    (6, "2018-11-05", "2018-11-05", False, "new", "c3", "created", "2018-11-04"),
    (8, "2018-10-09", "2018-10-09", True, "never", "c3"),
    (
        10,
        "2018-10-09",
        "2018-10-09",
        False,
        "o7",
        "c1",
        "canceled",
        "2018-08-30 00:30",
        "2018-09-01",
    ),
    (11, "2018-10-09", "2018-10-09", False, "o6", "ç5", None, None, "2019-01-01 09:00"),
]
ITEM_CHANGES = [
    (1, "2018-10-03", "2018-10-03", False, "new", 1, "p1", "s1", None, "7.00", "1.00"),
    (1, "2018-10-03", "2018-10-03", False, "new", 1, "p1", "s1", None, "7.00", "1.00"),
    (3, "2018-10-03", "2018-10-03", False, "o5", 2, None, "s2", None, None, "2.00"),
    (2, "2018-10-03", "2018-12-01", False, "o5", 2, "p1", "s1", None, "9.00", "9.00"),
    (4, "2018-10-04", "2018-10-04", True, "o5", 3),
    (5, "2018-11-04", "2018-11-04", False, "o5", 3, "p2", "gone", None, "4.00", "0.00"),
    (6, "2018-10-05", "2018-10-05", True, "o7", 1),
    (7, "2018-10-05", "2018-10-05", True, "o7", 9),
    (
        8,
        "2018-12-02",
        "2018-12-02",
        False,
        "unheard of",
        1,
        "p4",
        None,
        None,
        "1.00",
        "1.00",
    ),
]
SELLER_CHANGES = [
    (1, "2015-12-20", "2015-12-20", "s2", "20003", "Rio", "RJ"),
    (2, "2017-01-01 09:00", "2017-01-01 09:00", "s1", "99999", "Manaus", "AM"),
    (3, "2017-01-01 09:00", "2017-01-01 09:00", "s1", "01002", "Santos", "SP"),
    (3, "2017-01-01 09:00", "2017-01-01 09:00", "s1", "01002", "Santos", "SP"),
    (4, "2017-03-01", "2017-03-01", "s1", "01002", "SANTOS", "SP"),
    (5, "2017-02-01", "2018-09-01", "s1", None, None, None),
    (6, "2018-01-01", "2018-01-01", "s3", None, None, None),
    (7, "2018-01-01", "2018-01-01", "s9", "70000", "Brasília", "DF"),
]

EDGE_CASE_TABLES = {
    "src_customers": CUSTOMERS,
    "src_sellers": SELLERS,
    "src_products": PRODUCTS,
    "src_categories": CATEGORIES,
    "src_orders": ORDERS,
    "src_items": ITEMS,
    "src_payments": PAYMENTS,
    "raw_geo": GEO,
    "raw_reviews": REVIEWS,
    "csv_records": CSV_RECORDS,
    "order_changes": ORDER_CHANGES,
    "item_changes": ITEM_CHANGES,
    "seller_changes": SELLER_CHANGES,
}

# Minimal dataset that passes every validation check.
VALID_TABLES = {
    "src_customers": CUSTOMERS[:2],
    "src_sellers": SELLERS[:2],
    "src_products": PRODUCTS[:2],
    "src_categories": CATEGORIES,
    "src_orders": ORDERS[:2],
    "src_items": ITEMS[:4],
    "src_payments": PAYMENTS[:2],
    "raw_geo": GEO[:6],
    "raw_reviews": REVIEWS[:4],
}
