"""Column expressions: missing-value rules, ticker forms and factor formulas.

All of these are built-in Spark SQL expressions, so they run inside whole-stage
code generation next to the scan that feeds them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelrank import schema as S


def finite_or_null(col: str | Column) -> Column:
    """The value when it is a finite double, NULL when it is NaN, +inf or -inf."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), c)


def vendor_ticker(member: str | Column) -> Column:
    """Rewrite an exchange-coded index member into the vendor's ticker form.

    Every ' UW', then every ' UN', is replaced by ' US Equity', literally and
    anywhere in the text; other exchange codes (' UQ', ' UA') pass through.
    """
    c = F.col(member) if isinstance(member, str) else member
    for code in S.REWRITTEN_EXCHANGE_CODES:
        c = F.replace(c, F.lit(code), F.lit(S.US_EQUITY_SUFFIX))
    return c


# Unicode whitespace as Python's str.strip() understands it: ASCII blanks and
# controls 0x1C-0x1F, next line, no-break space and the Unicode space separators.
UNICODE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def strip_unicode(col: str | Column) -> Column:
    """Strip leading and trailing Unicode whitespace (tabs, CR, no-break spaces...)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, f"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$", "")


def qualified_symbol(line: str | Column) -> Column:
    """A bare watchlist symbol as a vendor ticker; NULL for a blank line."""
    stripped = strip_unicode(line)
    return F.when(F.length(stripped) > 0, F.concat(stripped, F.lit(S.US_EQUITY_SUFFIX)))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when den is zero or either side is missing."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n, d)


def log_return(forward_return: str | Column) -> Column:
    """ln(1 + r); NULL when 1 + r <= 0 (a loss of 100% or more has no log return)."""
    r = F.col(forward_return) if isinstance(forward_return, str) else forward_return
    gross = F.lit(1.0) + r
    return F.when(gross > 0, F.log(gross))


def factor_columns() -> dict[str, Column]:
    """Size, value, profitability and cash-flow factors from the panel fields.

    Size is market capitalisation as it is (no logarithm).
    """
    return {
        "Size": F.col("CUR_MKT_CAP"),
        "Value": safe_ratio("BOOK_VAL_PER_SH", "PX_LAST"),
        "ROE": F.col("RETURN_COM_EQY"),
        "FCF": safe_ratio("CF_FREE_CASH_FLOW", "CUR_MKT_CAP"),
    }


def snapshot_momentum(price: str = "PX_LAST", trailing_return: str = "HIST_TRR_PREV_1YR") -> Column:
    """Scoring-time momentum: (price - trailing return) / price - 1.

    This is the definition the scoring job has always used; it reduces to
    -trailing_return / price and is not the training-time trailing return.
    """
    p = F.col(price)
    return F.try_divide(p - F.col(trailing_return), p) - F.lit(1.0)
