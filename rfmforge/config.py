"""Fixed vocabularies and the two scoring profiles.

A profile bundles every choice that differs between the script-style
(``quantile``) and the SQL-style (``ntile``) ways of scoring customers.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

# Segment rules of the script-style scoring, tested top to bottom; the first
# match wins.  Each rule is (label, {score: (op, threshold)}); an empty
# condition set is the "otherwise" rule.
QUANTILE_SEGMENT_RULES: tuple[tuple[str, dict[str, tuple[str, int]]], ...] = (
    ("Champions (Top Tier)", {"r": (">=", 4), "f": (">=", 4), "m": (">=", 4)}),
    ("Loyal Customers", {"r": (">=", 3), "f": (">=", 3)}),
    ("New / Promising", {"r": (">=", 4), "f": ("<=", 2)}),
    ("At Risk (High Frequency)", {"r": ("<=", 2), "f": (">=", 4)}),
    ("Cant Lose Them (High Spend)", {"r": ("<=", 2), "f": ("<=", 2), "m": (">=", 4)}),
    ("Hibernating / Churned", {"r": ("<=", 2), "f": ("<=", 2), "m": ("<=", 2)}),
    ("Need Attention", {}),
)

# Segment rules of the SQL-style scoring, tested top to bottom.
NTILE_SEGMENT_RULES: tuple[tuple[str, dict[str, tuple[str, int]]], ...] = (
    ("Champions (Top Tier)", {"r": (">=", 4), "f": (">=", 4), "m": (">=", 4)}),
    ("Loyal Customers", {"r": (">=", 3), "f": (">=", 3), "m": (">=", 3)}),
    ("Promising / New Customers", {"r": (">=", 4), "f": ("<=", 2)}),
    ("At-Risk (High Value Churn)", {"r": ("<=", 2), "f": (">=", 4), "m": (">=", 4)}),
    ("Cant Lose Them (Big Spenders)", {"r": ("<=", 2), "f": ("<=", 2), "m": (">=", 4)}),
    ("Hibernating / Churned", {"r": ("<=", 2), "f": ("<=", 2), "m": ("<=", 2)}),
    ("Need Attention / Moderate", {}),
)

# Header spellings found in store exports, mapped to one snake-case name.
HEADER_ALIASES: dict[str, str] = {
    "Invoice": "invoice",
    "InvoiceNo": "invoice",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "Price": "price",
    "UnitPrice": "price",
    "Customer ID": "customer_id",
    "CustomerID": "customer_id",
    "Country": "country",
}

# Columns of a raw export row after alias mapping, in output order.
EXPORT_COLUMNS: tuple[str, ...] = (
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
)

# Columns every data file must provide (through any alias), in report order.
REQUIRED_EXPORT_COLUMNS: tuple[str, ...] = ("invoice", "customer_id", "invoice_date", "quantity", "price")

# Invoice date layouts accepted in export files, tried in this order
# ('YYYY-MM-DD HH:MM:SS', then month-first 'M/D/YYYY H:MM').
INVOICE_DATE_FORMATS: tuple[str, ...] = ("yyyy-MM-dd HH:mm:ss", "M/d/yyyy H:mm")

# Text the script profile writes for a missing invoice number.
MISSING_INVOICE_TEXT = "nan"

# Default number of score bins.
SCORE_BINS = 5


@dataclass(frozen=True)
class Profile:
    """How one scoring style cleans lines and scores customers."""

    name: str
    normalize_ids: bool
    keep_null_invoice: bool
    half_even: bool
    rules: tuple[tuple[str, dict[str, tuple[str, int]]], ...]


QUANTILE = Profile("quantile", normalize_ids=True, keep_null_invoice=True, half_even=True, rules=QUANTILE_SEGMENT_RULES)
NTILE = Profile("ntile", normalize_ids=False, keep_null_invoice=False, half_even=False, rules=NTILE_SEGMENT_RULES)

PROFILES = {"quantile": QUANTILE, "ntile": NTILE}

# Fixed scoring date of the SQL-style profile for the retail tables.
DEFAULT_AS_OF = _dt.date(2024, 1, 1)


def profile(name: str | Profile) -> Profile:
    """Look up a profile by name (or pass one through)."""
    if isinstance(name, Profile):
        return name
    try:
        return PROFILES[name]
    except KeyError:
        raise ValueError(f"unknown profile {name!r}; expected one of {sorted(PROFILES)}") from None
