"""Column expressions shared by the jobs.

Everything here builds native Spark expressions, so the work stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

QUANTITY_TYPE = "decimal(12,3)"
PRICE_TYPE = "decimal(19,4)"
LINE_TOTAL_TYPE = "decimal(32,7)"
MONEY_TYPE = "decimal(38,2)"
INT_DECIMAL = "decimal(38,0)"


def price_decimal(price: Column) -> Column:
    """A stored double price as decimal(19,4): rounded to 4 places, NaN as null."""
    return F.when(F.isnan(price.cast("double")), F.lit(None)).otherwise(price.cast(PRICE_TYPE))


def quantity_decimal(quantity: Column) -> Column:
    """Units as decimal(12,3)."""
    return quantity.cast(QUANTITY_TYPE)


def line_total(quantity: Column, unit_price: Column) -> Column:
    """Exact, unrounded quantity * price; null when either side is null."""
    return (quantity.cast(QUANTITY_TYPE) * unit_price.cast(PRICE_TYPE)).cast(LINE_TOTAL_TYPE)


def has_customer(customer_id: Column) -> Column:
    """True when a customer number is present (not null and not empty text)."""
    return customer_id.isNotNull() & (customer_id != F.lit(""))


def integer_customer_id(customer_id: Column) -> Column:
    """Customer number as integer text: '12345.0', '12345' and ' 12345' all give '12345'.

    The value is read as a number after trimming blanks and truncated toward
    zero.  Text that is not a number stops the job with an error showing it.
    """
    number = F.trim(customer_id).try_cast("decimal(38,10)")
    truncated = F.when(number >= 0, F.floor(number)).otherwise(F.ceil(number))
    return (
        F.when(customer_id.isNull(), F.lit(None).cast("string"))
        .when(number.isNull(), F.raise_error(F.concat(F.lit("customer number is not a number: '"), customer_id, F.lit("'"))))
        .otherwise(truncated.cast("string"))
    )


def is_cancellation(invoice_no: Column, prefix: str = "C") -> Column:
    """True for invoice numbers starting with the (case-sensitive) cancellation prefix."""
    return invoice_no.startswith(prefix)


def positive(col: Column) -> Column:
    """True only for values above zero; null counts as not positive."""
    return F.coalesce(col > 0, F.lit(False))


def to_cents(money: Column) -> Column:
    """A decimal amount with at most 2 places as a whole number of cents."""
    return (money * 100).cast(INT_DECIMAL)


def round_ratio(numerator: Column, denominator: Column, places: int, half_even: bool) -> Column:
    """Exact ``numerator / denominator`` rounded to ``places`` decimals.

    Both inputs must be whole numbers (integers or integral decimals) and the
    denominator positive.  The quotient is formed in integer arithmetic, so no
    intermediate rounding can move a result across a half.  Halves go away
    from zero, or to the even neighbour when ``half_even`` is set.
    Returns decimal(38, places); null when the denominator is 0 or null.
    """
    num = numerator.cast(INT_DECIMAL)
    den = F.nullif(denominator.cast(INT_DECIMAL), F.lit(0).cast(INT_DECIMAL))
    mag = (F.abs(num) * F.lit(10**places).cast(INT_DECIMAL)).cast(INT_DECIMAL)
    rest = F.pmod(mag, den)
    quotient = ((mag - rest) / den).cast(INT_DECIMAL)
    if half_even:
        bump = (rest * 2 > den) | ((rest * 2 == den) & (F.pmod(quotient, F.lit(2)) == 1))
    else:
        bump = rest * 2 >= den
    rounded = quotient + bump.cast("int")
    signed = F.when(num < 0, -rounded).otherwise(rounded)
    return (signed.cast(INT_DECIMAL) * F.lit(Decimal(1).scaleb(-places))).cast(f"decimal(38,{places})")


def round_money(money: Column, half_even: bool) -> Column:
    """Round an exact decimal sum once to cents, half-even or half-up."""
    rounded = F.bround(money, 2) if half_even else F.round(money, 2)
    return rounded.cast("decimal(38,2)")


def tile_from_rank(rank: Column, n: Column | int, tiles: int = 5) -> Column:
    """Equal-count tile (1..tiles) of a 1-based position, as SQL ``NTILE`` assigns it.

    With b = n div tiles and e = n mod tiles the first e tiles hold b + 1 rows
    and the rest b; fewer tiles are used when n < tiles.
    """
    n_col = F.lit(n) if isinstance(n, int) else n
    base = F.floor(n_col / tiles).cast("long")
    extra = F.pmod(n_col, F.lit(tiles)).cast("long")
    big = extra * (base + 1)
    return (
        F.when(rank <= big, F.floor((rank - 1) / (base + 1)) + 1)
        .otherwise(extra + F.floor((rank - 1 - big) / F.greatest(base, F.lit(1))) + 1)
        .cast("int")
    )


def tile_starts(n: int, tiles: int = 5) -> list[int]:
    """0-based positions where tiles 2, 3, … of ``n`` rows begin."""
    base, extra = divmod(n, tiles)
    return [t * base + min(t, extra) for t in range(1, tiles)]


def rank_bin_starts(n: int, bins: int = 5) -> list[int]:
    """0-based positions where quantile bins 2, 3, … over the ranks 1..n begin."""
    return [b * (n - 1) // bins + 1 for b in range(1, bins)]


def qcut_rank_score(rank: Column, n: int, bins: int = 5) -> Column:
    """Quantile bin (1..bins) of a rank among 1..n: max(1, ceil(bins (p - 1) / (n - 1))).

    Equals interpolated quantile bins over the ranks themselves, right-closed.
    """
    if n < 2:
        raise ValueError("quantile bins over ranks need at least two customers")
    return F.greatest(F.lit(1), F.floor((rank * bins - bins + n - 2) / (n - 1))).cast("int")


def count_exceeding(value: Column, edges: list) -> Column:
    """How many of the given edge values ``value`` strictly exceeds."""
    total = F.lit(0)
    for edge in edges:
        total = total + F.when(value > F.lit(edge), 1).otherwise(0)
    return total.cast("int")


def score_cell(r: Column, f: Column, m: Column) -> Column:
    """Three-digit score code in R, F, M order, such as '545'."""
    return F.concat(r.cast("string"), f.cast("string"), m.cast("string"))


def segment_label(rules, r: Column, f: Column, m: Column) -> Column:
    """Label from an ordered rule list; the first rule whose conditions all hold wins."""
    scores = {"r": r, "f": f, "m": m}
    expr = None
    fallback = None
    for label, conditions in rules:
        if not conditions:
            fallback = label
            break
        test = None
        for key, (op, threshold) in conditions.items():
            cmp = scores[key] >= threshold if op == ">=" else scores[key] <= threshold
            test = cmp if test is None else (test & cmp)
        expr = F.when(test, label) if expr is None else expr.when(test, label)
    if expr is None:
        return F.lit(fallback)
    return expr.otherwise(F.lit(fallback))
