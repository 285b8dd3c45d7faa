"""Sales feed format: column layout, file naming and field constraints for store exports."""

from datetime import date

# Feed columns, in order. Other feeds may append additional columns.
FEED_COLUMNS = (
    "transaction_id",
    "timestamp",
    "store_id",
    "sku",
    "sku_name",
    "quantity",
    "price",
)
FIELD_COUNT = len(FEED_COLUMNS)
HEADER = ",".join(FEED_COLUMNS)

# File name pattern for the chain-wide daily export, and the date of day 1.
DAILY_FILE_PATTERN = r"^sales_day_\d+\.csv$"
FIRST_DAY = date(2026, 1, 1)

MAX_SKU_LENGTH = 50
