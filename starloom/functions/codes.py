"""Reference data and expressions that map codes and measures to labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    isnan,
    lit,
    try_element_at,
    upper,
    when,
)

from starloom.functions import ColumnOrName, column

UNKNOWN = "Unknown"

# Brazil's five regions and their state codes.
REGIONS = {
    "North": ("AC", "AM", "AP", "PA", "RO", "RR", "TO"),
    "Northeast": ("AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"),
    "Center-West": ("DF", "GO", "MS", "MT"),
    "Southeast": ("ES", "MG", "RJ", "SP"),
    "South": ("PR", "RS", "SC"),
}

# Payment types and their Vietnamese descriptions.
PAYMENT_TYPES = {
    "credit_card": "Thẻ tín dụng – hỗ trợ trả góp lên đến 24 kỳ",
    "boleto": "Boleto bancário – phiếu thanh toán qua ngân hàng",
    "voucher": "Phiếu giảm giá / mã khuyến mãi",
    "debit_card": "Thẻ ghi nợ – thanh toán 1 lần",
    "not_defined": "Phương thức chưa xác định",
}

# Order statuses and their Vietnamese descriptions.
ORDER_STATUSES = {
    "created": "Đơn vừa tạo, chờ thanh toán",
    "approved": "Thanh toán đã xác nhận",
    "invoiced": "Hóa đơn điện tử đã phát hành (yêu cầu pháp lý Brazil)",
    "processing": "Seller đang chuẩn bị hàng",
    "shipped": "Đã giao cho đơn vị vận chuyển",
    "delivered": "Khách đã nhận hàng thành công",
    "unavailable": "Hết hàng – đơn bị hủy tự động",
    "canceled": "Đơn bị hủy bởi khách hàng hoặc seller",
}

# Review score labels.
SCORE_LABELS = {1: "Poor", 2: "Poor", 3: "Average", 4: "Good", 5: "Excellent"}

# Parcel size buckets and their exclusive upper bounds in cubic centimetres.
SIZE_LIMITS = {"Small": 1_000, "Medium": 10_000, "Large": 50_000}
LARGEST_SIZE = "XLarge"


def label(
    code: ColumnOrName, labels: Mapping[object, str], default: str | None = None
) -> Column:
    """Look up a code's label by exact match; return ``default`` for null or unmapped codes."""
    label_map = create_map(*(lit(item) for pair in labels.items() for item in pair))
    return coalesce(try_element_at(label_map, column(code)), lit(default))


def band(
    measure: ColumnOrName, upper_bounds: Mapping[str, float], overflow_label: str
) -> Column:
    """Return the first bucket whose upper bound exceeds the measure; ``Unknown`` for null and NaN."""
    measure = column(measure)
    bucket = when(measure.isNull() | isnan(measure), UNKNOWN)
    for name, upper_bound in upper_bounds.items():
        bucket = bucket.when(measure < upper_bound, name)
    return bucket.otherwise(overflow_label)


def describe_code(code: ColumnOrName, descriptions: Mapping[str, str]) -> Column:
    """Look up a code's description, defaulting to an empty string."""
    return label(code, descriptions, "")


def coalesce_unknown(text: ColumnOrName) -> Column:
    """Replace nulls with ``Unknown`` so they form their own group in reports."""
    return coalesce(text, lit(UNKNOWN))


def state_label(state: ColumnOrName) -> Column:
    """Uppercase a state code for reports without trimming it; return ``Unknown`` if null."""
    return coalesce_unknown(upper(state))


def state_region(state: ColumnOrName) -> Column:
    """Map a state code to its region, ignoring case; return ``Unknown`` if there is no match."""
    region_by_state = {
        code: region for region, codes in REGIONS.items() for code in codes
    }
    return label(upper(state), region_by_state, UNKNOWN)


def score_label(score: ColumnOrName) -> Column:
    """Return the label for a review score; null outside 1 to 5."""
    return label(score, SCORE_LABELS)


def size_bucket(
    volume: ColumnOrName, upper_bounds: Mapping[str, float] = SIZE_LIMITS
) -> Column:
    """Return the parcel size bucket for a volume in cubic centimetres."""
    return band(volume, upper_bounds, LARGEST_SIZE)
