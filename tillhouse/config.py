"""Declarative business rules and configuration presets.

The ETL and ELT warehouses share the same operators but use different conventions, so their results
intentionally differ. Use `dataclasses.replace` to customize a preset.
"""

from dataclasses import dataclass
from typing import Literal

# The search terms whose daily interest is tracked. Each is also a product label.
KEYWORDS = ("coffee", "bakery", "tea", "chocolate")
DEFAULT_REGION = "US-NY"

# Placeholder for missing text, and the default label for sales without product text.
UNKNOWN_TEXT = "unknown"
OTHER_LABEL = "other"

# Values more than this many interquartile ranges below Q1 or above Q3 are outliers.
IQR_MULTIPLIER = 1.5

# Candidate columns, in priority order.
KEY_COLUMNS = ("transaction_key", "transaction_id", "transaction_sk")
MEASURE_COLUMNS = (
    "unit_price",
    "transaction_qty",
    "total_bill",
    "sales_amount",
    "total_amount",
)
PRODUCT_TEXT_COLUMNS = ("product_type", "product_detail")
ONE_HOT_COLUMNS = ("product_category", "product_type", "store_location")
SIGNAL_DATE_COLUMNS = ("date", "unnamed_0")

# Composite key for sales without a valid ID.
CONTENT_COLUMNS = (
    "transaction_date",
    "transaction_time",
    "store_location",
    "product_id",
    "product_type",
    "product_category",
)

# CSV values treated as null.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "null", "NULL")

# Spark datetime patterns for point-of-sale (POS) timestamps.
SALE_TIME_FORMATS = ("M/d/yyyy[ H:mm[:ss]]", "yyyy-MM-dd[ H:mm[:ss]]['T'HH:mm[:ss]]")

# International POS date formats, for use in `Conventions.date_formats`.
FALLBACK_DATE_FORMATS = ("yyyy/MM/dd", "dd.MM.yyyy", "d/M/yyyy")

WeekStart = Literal["monday", "sunday"]


@dataclass(frozen=True)
class LabelRule:
    """A rule that assigns `label` to product text matching any of its lowercase patterns.

    Attributes:
        words: match only as a whole word.
        terms: match anywhere, even inside a word. A space matches any run of whitespace.
        endings: match only as a word suffix.
        substrings: match anywhere, as a literal substring.
    """

    label: str
    words: tuple[str, ...] = ()
    terms: tuple[str, ...] = ()
    endings: tuple[str, ...] = ()
    substrings: tuple[str, ...] = ()


# ETL product classification rules. The first matching rule wins.
WORD_RULES = (
    LabelRule(
        "coffee",
        words=("coffee", "drip", "brewed"),
        terms=(
            "espresso",
            "latte",
            "cappuccino",
            "americano",
            "macchiato",
            "cold brew",
            "mocha",
            "gourmet",
        ),
    ),
    LabelRule(
        "tea",
        words=("tea",),
        terms=("herbal tea", "green tea", "black tea", "chai", "matcha", "earl grey"),
    ),
    LabelRule(
        "chocolate",
        words=("chocolate",),
        terms=("hot chocolate", "cocoa"),
        endings=("choc",),
    ),
    LabelRule(
        "bakery",
        words=("bakery",),
        terms=(
            "croissant",
            "muffin",
            "cookie",
            "cake",
            "pastry",
            "bread",
            "donut",
            "brownie",
            "scone",
            "biscotti",
        ),
    ),
)

# ELT product classification rules. The first matching rule wins.
SUBSTRING_RULES = (
    LabelRule(
        "coffee",
        substrings=(
            "coffee",
            "espresso",
            "latte",
            "cappuccino",
            "americano",
            "macchiato",
            "cold brew",
            "mocha",
            "drip",
            "beans",
        ),
    ),
    LabelRule("tea", substrings=("tea", "chai", "matcha", "earl", "herbal")),
    LabelRule("chocolate", substrings=("chocolate", "cocoa")),
    LabelRule(
        "bakery",
        substrings=(
            "bakery",
            "croissant",
            "muffin",
            "cookie",
            "cake",
            "pastry",
            "bread",
            "donut",
            "brownie",
            "scone",
            "biscotti",
        ),
    ),
)


@dataclass(frozen=True)
class Conventions:
    """Business rule settings for a warehouse.

    Attributes:
        label_rules: rules for classifying product text.
        denied_categories: lowercase product categories excluded as merchandise.
        denied_types: lowercase product types excluded as merchandise.
        week_start: the day for which `day_of_week` is 0.
        missing_signal_is_zero: whether a missing keyword reading counts as 0. Otherwise it is skipped,
            and the product falls back to the mean of the other keywords.
        refunds_have_unit_revenue: whether to compute revenue per unit for negative quantities instead of using 0.
        keywords: the columns of the search-interest series.
        date_formats: fallback Spark datetime patterns, tried in order, for sale dates that are neither
            month/day/year nor ISO.
    """

    label_rules: tuple[LabelRule, ...]
    denied_categories: tuple[str, ...]
    denied_types: tuple[str, ...]
    week_start: WeekStart
    missing_signal_is_zero: bool
    refunds_have_unit_revenue: bool
    keywords: tuple[str, ...] = KEYWORDS
    date_formats: tuple[str, ...] = ()

    @property
    def labels(self) -> tuple[str, ...]:
        """The distinct labels, in rule order."""
        return tuple(dict.fromkeys(rule.label for rule in self.label_rules))

    @property
    def signal_columns(self) -> tuple[str, ...]:
        """The keyword columns, followed by their daily mean and maximum columns."""
        return (*self.keywords, "trend_avg", "trend_max")


ETL = Conventions(
    label_rules=WORD_RULES,
    denied_categories=("branded", "flavours", "flavors"),
    denied_types=(),
    week_start="monday",
    missing_signal_is_zero=False,
    refunds_have_unit_revenue=False,
)

ELT = Conventions(
    label_rules=SUBSTRING_RULES,
    denied_categories=("branded", "flavours", "flavors", "housewares"),
    denied_types=("housewares", "clothing"),
    week_start="sunday",
    missing_signal_is_zero=True,
    refunds_have_unit_revenue=True,
)
