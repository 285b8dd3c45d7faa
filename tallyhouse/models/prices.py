"""Expected price per SKU and store: the SKU's median price times the store's median markup."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.medians import compute_lower_medians
from tallyhouse.operators.merge import MERGE_KEY, get_latest_sales
from tallyhouse.operators.validation import cast_fields, split_well_formed_lines


@dataclass(frozen=True)
class PriceModel:
    """Median SKU prices and store markups, robust to promotions and misplaced decimal points."""

    products: Lookup
    stores: Lookup

    @classmethod
    def fit(cls, facts: DataFrame) -> "PriceModel":
        sales = get_priced_sales(facts)
        products = Lookup(compute_lower_medians(sales, "sku", "price", "usual_price"))
        # Round markups to 0.1% buckets to keep each store's histogram small.
        markups = products.join(sales, ["sku"]).selectExpr(
            "store_id", "rint(1000 * (ln(price) - ln(usual_price))) / 1000 AS markup"
        )
        return cls(
            products,
            Lookup(
                compute_lower_medians(markups, "store_id", "markup", "usual_markup")
            ),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `expected_price`, which is null for unknown SKUs. Unknown stores get no markup."""
        factors = self.stores.join(
            self.products.join(df, ["sku"], "left"), ["store_id"], "left"
        )
        return factors.selectExpr(
            *df.columns,
            "double(usual_price) * exp(nvl(usual_markup, 0)) AS expected_price"
        )


def get_priced_sales(facts: DataFrame) -> DataFrame:
    priced = facts.filter("sku != '' AND price > 0")
    return priced.select(MERGE_KEY, "store_id", "sku", "price")


def predict_holdout_prices(facts: DataFrame, cutoff: date) -> DataFrame:
    """Fit on sales before `cutoff` and predict prices for the remaining sales of known SKUs."""
    is_train = col("business_date") < cutoff
    predictions = PriceModel.fit(facts.filter(is_train)).predict(
        get_priced_sales(facts.filter(~is_train))
    )
    return predictions.filter("expected_price IS NOT NULL")


def estimate_unpriced_revenue(quarantine: DataFrame, facts: DataFrame) -> DataFrame:
    """Estimate revenue for sales that were rejected only because of an invalid price.

    Rejected lines are deduplicated to the latest per transaction, and transactions that are
    already loaded are excluded. `estimated_revenue` is null for SKUs with no sales history.
    """
    rejected = quarantine.filter("error_reason = 'INVALID_PRICE'")
    parsed = cast_fields(split_well_formed_lines(rejected, "raw_data")).filter(
        "quantity > 0"
    )
    # Line numbers may be missing or repeat across attempts, so the quarantine id breaks ties.
    lines = parsed.selectExpr(
        MERGE_KEY,
        "sold_at",
        "source_file",
        "id AS line_no",
        "store_id",
        "sku",
        "quantity",
    )
    missing = get_latest_sales(lines).join(facts, MERGE_KEY, "left_anti")
    predictions = PriceModel.fit(facts).predict(
        missing.select(MERGE_KEY, "store_id", "sku", "quantity")
    )
    return predictions.withColumn(
        "estimated_revenue", expr("expected_price * quantity")
    )
