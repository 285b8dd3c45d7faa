"""Inject known faults into real sales to verify at full scale that the load detects them.

Sampling is based on hashes of the transaction id, so the same facts produce the same faults
across runs, partitionings and task retries.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    get,
    lit,
    pmod,
    row_number,
    struct,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    when,
)

from tallyhouse.execution import materialize
from tallyhouse.functions.dates import (
    SECONDS_PER_DAY,
    date_to_day_number,
    day_number_to_date,
)
from tallyhouse.functions.hashing import hash_to_range, salted_hash
from tallyhouse.operators.lookup import join_lookup
from tallyhouse.operators.merge import MERGE_KEY
from tallyhouse.operators.running import (
    running_row_number,
    running_sum,
    with_window_columns,
)

# Each fault kind affects 1 in 80 sales. The four kinds are mutually exclusive and total 5%.
FAULT_ODDS = 80
FAULT_KINDS = (
    "data_type_mismatch",
    "schema_violation",
    "null_required_field",
    "duplicate",
)

# The corrupt values: a price with a letter O, and a SKU five characters too long.
UNREADABLE_PRICE = "12.O0"
OVERLONG_SKU = "A" * 55

# File days that get late-arriving rows, each mapped to the inclusive range of days to backdate to,
# and the minimum and maximum number of late rows per file.
LATE_DAYS = {3: (1, 2), 6: (4, 5)}
LATE_ROWS = (50, 100)

_DONOR_ODDS = 16


def planned_fault(id_col: str = MERGE_KEY) -> Column:
    """Return the fault kind assigned to a row based on its original id, or `none`."""
    bucket = hash_to_range("fault", id_col, 0, FAULT_ODDS - 1).cast("int")
    return coalesce(get(lit(list(FAULT_KINDS)), bucket), lit("none"))


def corrupt_fields(facts: DataFrame) -> DataFrame:
    """Corrupt the price, SKU, id or SKU name of sampled rows and record the kind in `fault`.

    The original id is preserved as `source_id`, and the output price is in `price_text`.
    """
    if "source_id" not in facts.columns:
        facts = facts.withColumn("source_id", col(MERGE_KEY))
    planned = facts.withColumn("fault", planned_fault("source_id"))
    fault = col("fault")
    should_blank = fault == "null_required_field"
    targets_id = hash_to_range("emptied field", "source_id", 0, 1) == 0
    return planned.withColumns(
        {
            MERGE_KEY: when(should_blank & targets_id, "").otherwise(col(MERGE_KEY)),
            "sku": when(fault == "schema_violation", OVERLONG_SKU).otherwise(
                col("sku")
            ),
            "sku_name": when(should_blank & ~targets_id, "").otherwise(col("sku_name")),
            "price_text": when(
                fault == "data_type_mismatch", UNREADABLE_PRICE
            ).otherwise(col("price").cast("string")),
            "fault": when(fault == "duplicate", "none").otherwise(fault),
        }
    )


def plant_duplicates(facts: DataFrame) -> DataFrame:
    """Replace sampled rows with later near-duplicates of other rows, in a different store.

    The original id is preserved as `source_id`. A row is left unchanged if no donor (the row to
    duplicate) exists on or before its date, or if there is only one store.
    """
    duplicates = _assign_different_store(
        _assign_duplicate_sources(facts), facts
    ).select(
        "source_id",
        col(f"donor.{MERGE_KEY}").alias(f"new_{MERGE_KEY}"),
        timestamp_micros(
            unix_micros("donor.sold_at")
            + hash_to_range("minutes", "source_id", 1, 720) * 60_000_000
        ).alias("new_sold_at"),
        col("store_id").alias("new_store_id"),
        (col("donor.quantity") + hash_to_range("quantity", "source_id", 1, 3)).alias(
            "new_quantity"
        ),
        (
            col("donor.price")
            + hash_to_range("cents", "source_id", 100, 1000) * expr("0.01")
        )
        .cast("decimal(11,2)")
        .alias("new_price"),
    )
    updated_cols = (MERGE_KEY, "sold_at", "store_id", "quantity", "price")
    return (
        facts.withColumn("source_id", col(MERGE_KEY))
        .join(materialize(duplicates), "source_id", "left")
        .withColumn("is_duplicate", col(f"new_{MERGE_KEY}").isNotNull())
        .withColumns({name: coalesce(f"new_{name}", name) for name in updated_cols})
        .drop(*(f"new_{name}" for name in updated_cols))
    )


def backdate_rows(
    facts: DataFrame,
    late_days: Mapping[int, tuple[int, int]] = LATE_DAYS,
    late_rows: tuple[int, int] = LATE_ROWS,
) -> DataFrame:
    """Simulate late arrivals by backdating `sold_at` on sampled rows, keeping their `file_day`."""
    file_day = col("file_day")
    with_file_day = facts.withColumn("file_day", date_to_day_number("business_date"))
    sample_window = Window.partitionBy("file_day").orderBy(
        salted_hash("late row", MERGE_KEY), MERGE_KEY
    )
    new_day = coalesce(
        *(
            when(file_day == day, hash_to_range("late day", MERGE_KEY, *bounds))
            for day, bounds in late_days.items()
        )
    )
    midnight = (
        unix_date(day_number_to_date(new_day.cast("int"))).cast("bigint")
        * SECONDS_PER_DAY
    )
    late_time = timestamp_seconds(
        midnight + hash_to_range("late second", MERGE_KEY, 0, SECONDS_PER_DAY - 1)
    )
    sampled = (
        with_file_day.filter(
            col("business_date").isin([day_number_to_date(lit(d)) for d in late_days])
        )
        .withColumn("rank", row_number().over(sample_window))
        # The constant limit is applied per task before the shuffle and caps the broadcast size.
        .filter(col("rank") <= late_rows[1])
        .filter(col("rank") <= hash_to_range("late rows", file_day, *late_rows))
        .select(MERGE_KEY, late_time.alias("late_time"))
    )
    return (
        with_file_day.join(broadcast(sampled), MERGE_KEY, "left")
        .withColumn("is_late", col("late_time").isNotNull())
        .withColumn("sold_at", coalesce("late_time", "sold_at"))
        .drop("late_time")
    )


def _assign_duplicate_sources(facts: DataFrame) -> DataFrame:
    """Sample a `donor` row with the same or an earlier date for each planned duplicate.

    The donor pool is a sample of fault-free rows, plus the oldest eligible row so that no target
    is skipped unnecessarily. A single running count in date order both indexes the donors and
    gives each target its number of eligible donors, which reduces sampling to an equi-join.
    """
    planned = facts.select(
        MERGE_KEY,
        "business_date",
        planned_fault().alias("fault"),
        struct(MERGE_KEY, "sold_at", "store_id", "quantity", "price").alias("donor"),
    ).withColumn("is_picked", col("fault") == "duplicate")
    oldest_first = planned.filter("NOT is_picked").orderBy(
        "business_date", expr("fault != 'none'"), MERGE_KEY
    )
    in_pool = (col("fault") == "none") & (
        hash_to_range("donor pool", MERGE_KEY, 1, _DONOR_ODDS) == 1
    )
    targets_and_donors = (
        planned.filter(col("is_picked") | in_pool)
        .unionByName(oldest_first.limit(1))
        .withColumn("donates", expr("int(NOT is_picked)"))
    )
    with_donor_count = with_window_columns(
        targets_and_donors,
        [],
        ["business_date", "is_picked", MERGE_KEY],
        donors=running_sum("donates"),
    )
    targets = with_donor_count.filter("is_picked AND donors > 0").select(
        col(MERGE_KEY).alias("source_id"),
        hash_to_range("donor", MERGE_KEY, 1, col("donors")).alias("donor_no"),
    )
    donors = with_donor_count.filter("NOT is_picked").selectExpr(
        "donors AS donor_no", "donor"
    )
    return targets.join(donors, "donor_no").drop("donor_no")


def _assign_different_store(duplicates: DataFrame, facts: DataFrame) -> DataFrame:
    """Add a sampled `store_id`, falling back to the next store if it matches the donor's."""
    stores = with_window_columns(
        facts.select("store_id").distinct(),
        [],
        ["store_id"],
        store_no=running_row_number(),
    )
    store_count = max(stores.count(), 1)
    previous_store_no = pmod(col("store_no") - 2, store_count) + 1
    store_pairs = stores.join(
        stores.select(
            previous_store_no.alias("store_no"), col("store_id").alias("next_store_id")
        ),
        "store_no",
    )
    assigned = duplicates.withColumn(
        "store_no", hash_to_range("store", "source_id", 1, store_count)
    )
    return (
        join_lookup(assigned, store_pairs, ["store_no"])
        .withColumn(
            "store_id", expr("IF(store_id = donor.store_id, next_store_id, store_id)")
        )
        .filter("store_id != donor.store_id")
    )
