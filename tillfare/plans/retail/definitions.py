"""Retail business definitions, as SQL expressions shared by reports, views and streaming jobs."""

from tillfare.functions.dates import month_name, year_month
from tillfare.functions.labels import (
    label_by_threshold,
    first_matching_label,
    label_by_group,
)
from tillfare.functions.numbers import MONEY_TOTAL_TYPE, percent, ratio

OTHER = "Other"

# Region-to-states mapping for the dashboards.
REGIONS = {
    "North": (
        "Uttar Pradesh",
        "Delhi",
        "Punjab",
        "Rajasthan",
        "Haryana",
        "Himachal Pradesh",
        "Uttarakhand",
        "Jammu & Kashmir",
    ),
    "West": ("Maharashtra", "Gujarat", "Goa"),
    "Central": ("Madhya Pradesh", "Chhattisgarh"),
    "South": ("Karnataka", "Tamil Nadu", "Andhra Pradesh", "Telangana", "Kerala"),
    "East": ("West Bengal", "Odisha", "Jharkhand", "Bihar"),
    "Northeast": ("Assam",),
}
# Region-to-states mapping for the regional sales report, where five of the states above fall under Other.
SALES_REGIONS = {
    "North": ("Uttar Pradesh", "Delhi", "Punjab", "Rajasthan", "Haryana"),
    "West": ("Maharashtra", "Gujarat", "Goa"),
    "Central": ("Madhya Pradesh", "Chhattisgarh"),
    "South": ("Karnataka", "Tamil Nadu", "Andhra Pradesh", "Telangana", "Kerala"),
    "East": ("West Bengal", "Odisha", "Bihar"),
}
# Dashboard labels for categories and payment modes.
CATEGORY_BUCKETS = {
    "Tech & Gadgets": ("Electronics",),
    "Home & Office": ("Furniture",),
    "Fashion & Apparel": ("Clothing",),
}
PAYMENT_GROUPS = {
    "Cash": ("COD",),
    "Deferred": ("EMI",),
    "Digital": ("UPI",),
    "Card": ("Credit Card", "Debit Card"),
}
# Minimum amounts (inclusive) for line value segments, customer tiers and high-sales products.
VALUE_SEGMENTS = {"High Value": 5000, "Mid Value": 2000}
CUSTOMER_TIERS = {"Platinum": 10000, "Gold": 5000, "Silver": 2000}
HIGH_SALES_THRESHOLD = 5000

STATE_REGION = label_by_group("state", REGIONS, OTHER)
CATEGORY_BUCKET = label_by_group("category", CATEGORY_BUCKETS, OTHER)
PAYMENT_GROUP = label_by_group("payment_mode", PAYMENT_GROUPS, OTHER)
VALUE_SEGMENT = label_by_threshold("amount", VALUE_SEGMENTS, "Low Value")
CUSTOMER_TIER = label_by_threshold("total_spend", CUSTOMER_TIERS, "Bronze")

# Aggregates over order lines, or over pre-aggregated rows with amount, profit and quantity columns.
SALES = f"CAST(sum(amount) AS {MONEY_TOTAL_TYPE})"
PROFIT = f"CAST(sum(profit) AS {MONEY_TOTAL_TYPE})"
TOTALS = {
    "total_sales": SALES,
    "total_profit": PROFIT,
    "total_quantity": "sum(quantity)",
}
SUBTOTALS = {"amount": SALES, "profit": PROFIT, "quantity": "sum(quantity)"}
MARGIN = percent(PROFIT, SALES)
# Average order value. Requires one input row per order.
ORDER_VALUE = ratio(SALES, "count(*)")

# Calendar attributes derived from the ``month`` date column.
MONTH_LABELS = {
    "order_year": "year(month)",
    "order_month": "month(month)",
    "month_name": month_name("month"),
    "year_month": year_month("month"),
}


def profitability_quadrant(sales_threshold: int = HIGH_SALES_THRESHOLD) -> str:
    """Return a SQL expression for a product's profitability quadrant, based on ``total_sales`` and ``total_profit``."""
    has_high_sales = f"total_sales >= {sales_threshold}"
    is_profitable = "total_profit > 0"
    return first_matching_label(
        {
            "Star": f"{is_profitable} AND {has_high_sales}",
            "Question": is_profitable,
            "Dog": has_high_sales,
        },
        "Problem",
    )
