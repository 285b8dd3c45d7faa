"""Revenue per store and day, computed in full or updated incrementally from changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.measures import sales_totals, sum_sales_totals

STORE_DAY_KEYS = ("store_id", "business_date")

_MEASURES = ("revenue", "transactions", "units")


def aggregate_store_days(facts: DataFrame) -> DataFrame:
    """Aggregate the facts by store and business date.

    Facts are unique per transaction, so counting rows counts transactions without the second
    shuffle that a distinct count would need.
    """
    return facts.groupBy(*STORE_DAY_KEYS).agg(*sales_totals())


def compute_store_day_deltas(change_images: DataFrame) -> DataFrame:
    """Aggregate change images into net deltas per store-day, omitting those with no net change."""
    signed = change_images.withColumn(
        "sign", expr("IF(change_type = 'UPDATE_BEFORE', -1L, 1L)")
    )
    return (
        signed.selectExpr(
            *STORE_DAY_KEYS,
            "price * (sign * quantity) AS total_revenue",
            "sign AS total_transactions",
            "sign * quantity AS total_units",
        )
        .groupBy(*STORE_DAY_KEYS)
        .agg(*sum_sales_totals())
        .filter(" OR ".join(f"total_{measure} != 0" for measure in _MEASURES))
    )


def apply_deltas(summary: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add deltas to a summary, dropping store-days with no remaining transactions."""
    totals = (
        summary.unionByName(deltas).groupBy(*STORE_DAY_KEYS).agg(*sum_sales_totals())
    )
    return totals.filter("total_transactions != 0")


def build_restatements(
    old_summary: DataFrame, new_summary: DataFrame, deltas: DataFrame
) -> DataFrame:
    """Return the old and new measures for each changed store-day, defaulting to 0 where missing."""

    def prefix_measures(summary: DataFrame, prefix: str) -> DataFrame:
        return summary.withColumnsRenamed(
            {f"total_{m}": f"{prefix}_{m}" for m in _MEASURES}
        )

    measure_cols = [
        f"{prefix}_{measure}" for measure in _MEASURES for prefix in ("old", "new")
    ]
    return (
        deltas.select(*STORE_DAY_KEYS)
        .join(prefix_measures(old_summary, "old"), list(STORE_DAY_KEYS), "left")
        .join(prefix_measures(new_summary, "new"), list(STORE_DAY_KEYS), "left")
        .selectExpr(
            *STORE_DAY_KEYS,
            *(f"coalesce({name}, 0) AS {name}" for name in measure_cols),
        )
    )
