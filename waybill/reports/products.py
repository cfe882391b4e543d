"""Product reports: ABC/XYZ classification and daily price levels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions import money
from waybill.functions.periods import Period
from waybill.model.dimensions import product_categories
from waybill.model.kpis import purchase_month
from waybill.operators.ordering import with_running_totals
from waybill.operators.stacking import explode_records
from waybill.operators.timeseries import compute_daily_running_totals
from waybill.settings import ANALYSIS_PERIOD, UNKNOWN


def classify_abc_xyz(
    item_facts: DataFrame, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Assign each product an ABC class by revenue share and an XYZ class by monthly demand variability.

    Months without sales contribute zero to the sum and the sum of squares, so no rows need to be generated for them.
    """
    units = F.col("units").cast("decimal(18,0)")
    product_totals = (
        item_facts.filter(
            F.isnotnull("product_id")
            & (F.col("price_eur") > 0)
            & period.contains("purchase_date")
        )
        .groupBy("product_id", purchase_month())
        .agg(F.count("*").alias("units"), F.sum("price_eur").alias("revenue"))
        .groupBy("product_id")
        .agg(
            F.sum("units").alias("units"),
            money.total("revenue").alias("revenue_eur"),
            F.sum(units * units).alias("squares"),
        )
    )
    scaled_prior = F.col("total_before") * 100
    grand_total = F.col("grand_total")
    abc = (
        F.when(scaled_prior < grand_total * 80, "A")
        .when(scaled_prior < grand_total * 95, "B")
        .otherwise("C")
    )
    # The coefficient of variation is sqrt(scaled_var) / units. Compare its square to keep the class thresholds exact.
    scaled_var = F.col("squares") * period.months - units * units
    xyz = (
        F.when(scaled_var * 4 <= units * units, "X")
        .when(scaled_var <= units * units, "Y")
        .otherwise("Z")
    )
    return with_running_totals(
        product_totals, [F.desc("revenue_eur"), F.asc("product_id")], "revenue_eur"
    ).select(
        "product_id",
        "units",
        "revenue_eur",
        abc.alias("abc_class"),
        (F.sqrt(scaled_var) / F.col("units")).alias("demand_cv"),
        xyz.alias("xyz_class"),
    )


def price_levels(item_facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the daily mean price per category, forward-filling each product's price between its first and last sale.

    Forward-filling per product would generate a row for every product and day. Instead, each sale day emits deltas to
    its category's running totals, and missing dates are filled only at the category level.
    """
    product_window = Window.partitionBy("product_id").orderBy("purchase_date")
    daily_prices = (
        item_facts.dropna(subset=["product_id", "purchase_date"])
        .filter("price_brl > 0")
        .groupBy("product_id", "purchase_date")
        .agg(F.min("price_brl").alias("price"))
        .withColumns(
            {
                "previous": F.lag("price").over(product_window),
                "is_last": F.lead("price").over(product_window).isNull(),
            }
        )
        .join(product_categories(products), "product_id", "left")
        .fillna({"category": UNKNOWN})
    )
    sale_day_deltas = {
        "day": F.col("purchase_date"),
        "listed": F.isnull("previous").cast("int"),
        "sold": 1,
        "prices": F.col("price") - F.zeroifnull("previous"),
    }
    next_day_deltas = {
        "day": F.date_add("purchase_date", 1),
        "listed": -F.col("is_last").cast("int"),
        "sold": -1,
        "prices": F.when(F.col("is_last"), -F.col("price")),
    }
    daily_totals = compute_daily_running_totals(
        daily_prices.select(
            "category", explode_records([sale_day_deltas, next_day_deltas])
        ),
        ["category"],
        "day",
    )
    return daily_totals.filter("listed > 0").select(
        "category",
        "day",
        F.col("listed").alias("listed_products"),
        (F.col("listed") - F.col("sold")).alias("filled_products"),
        (F.col("prices").cast("double") / F.col("listed")).alias("avg_price_brl"),
    )
