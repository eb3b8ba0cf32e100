"""Column names, field lists and table schemas shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

DATE = "Date"
TICKER = "Ticker"
INGEST_SEQ = "ingest_seq"
PANEL_KEYS = [DATE, TICKER]

# The eleven yearly panel fields, in the order of the saved panel extract.
PANEL_FIELDS = [
    "PX_LAST",
    "CUR_MKT_CAP",
    "BOOK_VAL_PER_SH",
    "RETURN_COM_EQY",
    "CF_FREE_CASH_FLOW",
    "OPER_MARGIN",
    "PROF_MARGIN",
    "IS_EPS",
    "PE_RATIO",
    "EPS_GROWTH",
    "SALES_GROWTH",
]

# The twelve snapshot fields, in snapshot column order (trailing return second).
SNAPSHOT_FIELDS = [
    "PX_LAST",
    "HIST_TRR_PREV_1YR",
    "CUR_MKT_CAP",
    "BOOK_VAL_PER_SH",
    "RETURN_COM_EQY",
    "CF_FREE_CASH_FLOW",
    "OPER_MARGIN",
    "PROF_MARGIN",
    "IS_EPS",
    "PE_RATIO",
    "EPS_GROWTH",
    "SALES_GROWTH",
]

# Model features, in the order both models use them.
FACTORS = ["Momentum", "Size", "Value", "ROE", "FCF"]
FEATURES = FACTORS + [
    "IS_EPS",
    "PE_RATIO",
    "EPS_GROWTH",
    "SALES_GROWTH",
    "OPER_MARGIN",
    "PROF_MARGIN",
]
NORM_SUFFIX = "Norm"
NORM_FEATURES = [f + NORM_SUFFIX for f in FEATURES]

RETURN_LABEL = "LogReturnNorm"
EPS_LABEL = "ForwardEPS"

# Vendor ticker suffix for US equities and the exchange codes rewritten to it.
US_EQUITY_SUFFIX = " US Equity"
REWRITTEN_EXCHANGE_CODES = [" UW", " UN"]

# The index whose members make up the historical universe.
DEFAULT_INDEX = "LCX Index"


def _doubles(names: list[str]) -> list[T.StructField]:
    return [T.StructField(n, T.DoubleType(), True) for n in names]


RAW_PANEL_SCHEMA = T.StructType(
    [T.StructField(DATE, T.DateType(), False), T.StructField(TICKER, T.StringType(), False)]
    + _doubles(PANEL_FIELDS)
    + [T.StructField(INGEST_SEQ, T.LongType(), False)]
)

PANEL_SCHEMA = T.StructType(
    [T.StructField(DATE, T.DateType(), False), T.StructField(TICKER, T.StringType(), False)]
    + _doubles(PANEL_FIELDS)
)

OBSERVATIONS_SCHEMA = T.StructType(
    [
        T.StructField(TICKER, T.StringType(), False),
        T.StructField(DATE, T.DateType(), False),
        T.StructField("field", T.StringType(), False),
        T.StructField("value", T.DoubleType(), True),
        T.StructField(INGEST_SEQ, T.LongType(), False),
    ]
)

MEMBERSHIP_SCHEMA = T.StructType(
    [
        T.StructField("index_name", T.StringType(), False),
        T.StructField("member", T.StringType(), False),
        T.StructField("valid_from", T.DateType(), False),
        T.StructField("valid_to", T.DateType(), True),
    ]
)

FETCH_ERRORS_SCHEMA = T.StructType(
    [
        T.StructField(TICKER, T.StringType(), False),
        T.StructField("field", T.StringType(), True),
        T.StructField("message", T.StringType(), False),
    ]
)

SNAPSHOT_SCHEMA = T.StructType([T.StructField(TICKER, T.StringType(), False)] + _doubles(SNAPSHOT_FIELDS))
