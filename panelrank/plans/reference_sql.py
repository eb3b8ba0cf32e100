"""Reference SQL (DuckDB dialect) stating what the table jobs return.

Each constant is a complete query over the project's tables registered as
views under their own names (raw_panel, observations, membership,
fetch_errors, watchlist).  The tests run them in DuckDB and compare with the
Spark jobs; they are written for clarity (windows over whole tables, global
row numbers), not for scale.
"""

from __future__ import annotations

from panelrank import schema as S

PANEL = S.PANEL_FIELDS
SNAP = S.SNAPSHOT_FIELDS


def _cols(names, fmt="{0}"):
    return ", ".join(fmt.format(n) for n in names)


def _z(col: str, part: str = "PARTITION BY Date") -> str:
    """Mean-filled z-score of ``col`` within a window (NULL for one row or no values)."""
    w = f"OVER ({part})"
    n, k, m, v = f"count(*) {w}", f"count({col}) {w}", f"avg({col}) {w}", f"var_pop({col}) {w}"
    sd = f"sqrt({v} * {k} / ({n} - 1))"
    return (
        f"CASE WHEN {n} <= 1 OR {k} = 0 THEN NULL "
        f"WHEN {sd} = 0 THEN 0.0 "
        f"ELSE coalesce(({col} - {m}) / {sd}, 0.0) END"
    )


SERIES = "PARTITION BY Ticker ORDER BY Date"
RUNNING = f"{SERIES} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
AHEAD = f"{SERIES} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING"

RAW_CTE = f"""raw AS (
  SELECT Date, Ticker, {_cols(PANEL, "CASE WHEN isfinite({0}) THEN {0} END AS {0}")}, ingest_seq
  FROM raw_panel)"""

DEDUP_CTE = (
    RAW_CTE
    + """,
dedup AS (
  SELECT * FROM raw
  QUALIFY row_number() OVER (PARTITION BY Date, Ticker ORDER BY ingest_seq DESC) = 1)"""
)

_NEIGHBOURS = ",\n    ".join(
    f"last_value({f} IGNORE NULLS) OVER ({RUNNING}) AS a_{f}, "
    f"last_value(CASE WHEN {f} IS NOT NULL THEN pos END IGNORE NULLS) OVER ({RUNNING}) AS i_{f}, "
    f"first_value({f} IGNORE NULLS) OVER ({AHEAD}) AS b_{f}, "
    f"first_value(CASE WHEN {f} IS NOT NULL THEN pos END IGNORE NULLS) OVER ({AHEAD}) AS j_{f}"
    for f in PANEL
)
_FILLED = ", ".join(
    f"CASE WHEN {f} IS NOT NULL THEN {f} WHEN a_{f} IS NULL THEN NULL WHEN b_{f} IS NULL THEN a_{f} "
    f"ELSE a_{f} + (b_{f} - a_{f}) * (pos - i_{f}) / (j_{f} - i_{f}) END AS {f}"
    for f in PANEL
)

INTERP_CTE = (
    DEDUP_CTE
    + f""",
pos AS (SELECT *, row_number() OVER ({SERIES}) AS pos FROM dedup),
nb AS (SELECT *,
    {_NEIGHBOURS}
  FROM pos),
interp AS (SELECT Date, Ticker, {_FILLED}, ingest_seq FROM nb)"""
)

CLEAN_CTE = (
    INTERP_CTE
    + f""",
imputed AS (
  SELECT Date, Ticker, {_cols(PANEL, "coalesce({0}, avg({0}) OVER (PARTITION BY Date)) AS {0}")}
  FROM interp),
clean AS (
  SELECT * FROM imputed WHERE {" AND ".join(f"{f} IS NOT NULL" for f in PANEL)})"""
)

FORWARD_CTE = (
    CLEAN_CTE
    + f""",
fr AS (SELECT *, lead(PX_LAST) OVER ({SERIES}) / nullif(PX_LAST, 0) - 1 AS ForwardReturn,
              lead(IS_EPS) OVER ({SERIES}) AS ForwardEPS
       FROM clean)"""
)

_FACTORS = """CUR_MKT_CAP AS Size, BOOK_VAL_PER_SH / nullif(PX_LAST, 0) AS Value,
    RETURN_COM_EQY AS ROE, CF_FREE_CASH_FLOW / nullif(CUR_MKT_CAP, 0) AS FCF"""

_LOG = "CASE WHEN 1 + ForwardReturn > 0 THEN ln(1 + ForwardReturn) END"

# ----------------------------------------------------------------- raw panel steps

DEDUPLICATED_RAW_PANEL_SQL = f"WITH {DEDUP_CTE}\nSELECT * FROM dedup"

INTERPOLATED_RAW_PANEL_SQL = f"WITH {INTERP_CTE}\nSELECT * FROM interp"

DATE_MEAN_IMPUTED_RAW_PANEL_SQL = f"""WITH {DEDUP_CTE}
SELECT Date, Ticker, {_cols(PANEL, "coalesce({0}, avg({0}) OVER (PARTITION BY Date)) AS {0}")}, ingest_seq
FROM dedup"""

COMPLETE_RAW_ROWS_SQL = f"""WITH {DEDUP_CTE}
SELECT * FROM dedup WHERE {" AND ".join(f"{f} IS NOT NULL" for f in PANEL)}"""

RAW_PANEL_NULL_AUDIT_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS column_name, CAST(count(*) - count(CASE WHEN isfinite({f}) THEN 1 END) AS BIGINT) AS missing FROM raw_panel"
    for f in PANEL
) + "\n) WHERE missing > 0"

RAW_PANEL_COVERAGE_SQL = f"""WITH {DEDUP_CTE}
""" + "\nUNION ALL\n".join(
    f"SELECT Date, '{c}' AS field, count(*) AS securities, count({c}) AS delivered, "
    f"count({c}) / count(*) AS coverage FROM dedup GROUP BY Date"
    for c in PANEL
)

RAW_PANEL_DATE_ZSCORES_SQL = f"""WITH {DEDUP_CTE}
SELECT Date, Ticker, {", ".join(f"{_z(f)} AS {f}Norm" for f in PANEL)}
FROM dedup"""

WINSORIZED_PE_RATIO_SQL = f"""WITH {DEDUP_CTE},
b AS (SELECT quantile_cont(PE_RATIO, 0.01) AS lo, quantile_cont(PE_RATIO, 0.99) AS hi FROM dedup)
SELECT Date, Ticker,
  CASE WHEN PE_RATIO < lo THEN lo WHEN PE_RATIO > hi THEN hi ELSE PE_RATIO END AS PE_RATIO
FROM dedup, b"""

RAW_PERIOD_RETURNS_SQL = f"""WITH {DEDUP_CTE},
p AS (SELECT Date, Ticker, last_value(PX_LAST IGNORE NULLS) OVER ({RUNNING}) AS p FROM dedup)
SELECT Date, Ticker, p / nullif(lag(p) OVER ({SERIES}), 0) - 1 AS PeriodReturn FROM p"""

# ----------------------------------------------------------------- clean panel steps

CLEAN_PANEL_SQL = f"WITH {CLEAN_CTE}\nSELECT * FROM clean"

_BOUNDS = ", ".join(
    f"quantile_cont({f}, 0.01) AS lo_{f}, quantile_cont({f}, 0.99) AS hi_{f}" for f in PANEL
)
WINSORIZED_CLEAN_PANEL_SQL = f"""WITH {CLEAN_CTE},
b AS (SELECT {_BOUNDS} FROM clean)
SELECT Date, Ticker, {", ".join(
    f"CASE WHEN {f} < lo_{f} THEN lo_{f} WHEN {f} > hi_{f} THEN hi_{f} ELSE {f} END AS {f}" for f in PANEL)}
FROM clean, b"""

SORTED_CLEAN_PANEL_SQL = f"""WITH {CLEAN_CTE}
SELECT CAST(row_number() OVER (ORDER BY Date ASC, Ticker DESC) AS BIGINT) AS position, *
FROM clean"""

CLEAN_FORWARD_RETURNS_SQL = f"""WITH {FORWARD_CTE}
SELECT Date, Ticker, {_cols(PANEL)}, ForwardReturn FROM fr"""

LABELLED_CLEAN_PANEL_SQL = f"""WITH {FORWARD_CTE}
SELECT Date, Ticker, {_cols(PANEL)}, ForwardReturn FROM fr WHERE ForwardReturn IS NOT NULL"""

CLEAN_MOMENTUM_SQL = f"""WITH {FORWARD_CTE},
lab AS (SELECT * FROM fr WHERE ForwardReturn IS NOT NULL)
SELECT Date, Ticker, ForwardReturn, lag(ForwardReturn) OVER ({SERIES}) AS Momentum FROM lab"""

CLEAN_FORWARD_EPS_SQL = f"""WITH {FORWARD_CTE}
SELECT Date, Ticker, IS_EPS, ForwardEPS FROM fr"""

CLEAN_LOG_RETURNS_SQL = f"""WITH {FORWARD_CTE}
SELECT Date, Ticker, ForwardReturn, {_LOG} AS LogReturn FROM fr WHERE ForwardReturn IS NOT NULL"""

CLEAN_FACTOR_COLUMNS_SQL = f"""WITH {CLEAN_CTE}
SELECT Date, Ticker, {_FACTORS} FROM clean"""

RAW_PANEL_CSV_ROUND_TRIP_SQL = f"WITH {RAW_CTE}\nSELECT * FROM raw"

# ----------------------------------------------------------------- training tables

_TRAIN_BASE = f""",
lab AS (SELECT * FROM fr WHERE ForwardReturn IS NOT NULL),
fac AS (SELECT *, {_LOG} AS LogReturn, lag(ForwardReturn) OVER ({SERIES}) AS Momentum,
    {_FACTORS}
  FROM lab)"""

RETURN_TRAINING_TABLE_SQL = f"""WITH {FORWARD_CTE}{_TRAIN_BASE},
z AS (SELECT *, {_z("LogReturn")} AS LogReturnNorm,
    {", ".join(f"{_z(f)} AS {f}Norm" for f in S.FEATURES)}
  FROM fac)
SELECT Date, Ticker, {_cols(PANEL)}, ForwardReturn, LogReturn, LogReturnNorm,
  {_cols(S.FACTORS)}, {_cols(S.NORM_FEATURES)}
FROM z
WHERE {" AND ".join(f"{c} IS NOT NULL" for c in ["LogReturn", "LogReturnNorm"] + S.FACTORS + S.NORM_FEATURES)}"""

EPS_TRAINING_TABLE_SQL = f"""WITH {FORWARD_CTE},
lab AS (SELECT * FROM fr WHERE ForwardReturn IS NOT NULL AND ForwardEPS IS NOT NULL),
fac AS (SELECT *, {_LOG} AS LogReturn, lag(ForwardReturn) OVER ({SERIES}) AS Momentum,
    {_FACTORS}
  FROM lab),
z AS (SELECT *, {_z("LogReturn")} AS LogReturnNorm, {_z("ForwardEPS")} AS ForwardEPSNorm FROM fac)
SELECT Date, Ticker, {_cols(PANEL)}, ForwardReturn, ForwardEPS, LogReturn, LogReturnNorm, ForwardEPSNorm,
  {_cols(S.FACTORS)}
FROM z
WHERE {" AND ".join(f"{c} IS NOT NULL" for c in ["LogReturn", "LogReturnNorm", "ForwardEPSNorm"] + S.FACTORS)}"""

MEAN_PREDICTIONS_SQL = f"""WITH {FORWARD_CTE}{_TRAIN_BASE},
z AS (SELECT *, {_z("LogReturn")} AS LogReturnNorm,
    {", ".join(f"{_z(f)} AS {f}Norm" for f in S.FEATURES)}
  FROM fac),
t AS (SELECT * FROM z
  WHERE {" AND ".join(f"{c} IS NOT NULL" for c in ["LogReturn", "LogReturnNorm"] + S.FACTORS + S.NORM_FEATURES)})
SELECT Date, Ticker, LogReturnNorm AS actual, avg(LogReturnNorm) OVER () AS prediction FROM t"""

# ----------------------------------------------------------------- membership

_TICKER = "replace(replace(member, ' UW', ' US Equity'), ' UN', ' US Equity')"

NORMALIZED_MEMBERSHIP_SQL = f"SELECT index_name, member, valid_from, valid_to, {_TICKER} AS Ticker FROM membership"


def members_on_sql(index_name: str, date_literal: str) -> str:
    return (
        f"SELECT DISTINCT {_TICKER} AS Ticker FROM membership WHERE index_name = '{index_name}' "
        f"AND valid_from <= DATE '{date_literal}' AND (valid_to IS NULL OR DATE '{date_literal}' < valid_to)"
    )


INDEX_MEMBERS_SQL = members_on_sql("LCX Index", "2020-01-05")

INDEX_MEMBERS_BY_YEAR_SQL = f"""SELECT DISTINCT CAST(y.year AS INTEGER) AS year, {_TICKER} AS Ticker
FROM membership, (SELECT range AS year FROM range(2010, 2021)) y
WHERE index_name = 'LCX Index'
  AND valid_from <= make_date(y.year, 1, 5)
  AND (valid_to IS NULL OR make_date(y.year, 1, 5) < valid_to)"""

INDEX_TURNOVER_SQL = f"""WITH m AS ({INDEX_MEMBERS_BY_YEAR_SQL}),
y AS (SELECT CAST(range AS INTEGER) AS year FROM range(2011, 2021))
SELECT y.year,
  (SELECT count(*) FROM m WHERE m.year = y.year) AS members,
  (SELECT count(*) FROM m a WHERE a.year = y.year
     AND NOT EXISTS (SELECT 1 FROM m b WHERE b.year = y.year - 1 AND b.Ticker = a.Ticker)) AS added,
  (SELECT count(*) FROM m b WHERE b.year = y.year - 1
     AND NOT EXISTS (SELECT 1 FROM m a WHERE a.year = y.year AND a.Ticker = b.Ticker)) AS removed
FROM y"""

# ----------------------------------------------------------------- vendor feed

OBS_CTE = """obs AS (
  SELECT Ticker, Date, field, CASE WHEN isfinite(value) THEN value END AS value, ingest_seq
  FROM observations)"""


def _latest_cte(source: str) -> str:
    return f"""latest AS (
  SELECT * FROM {source}
  QUALIFY row_number() OVER (PARTITION BY Ticker, Date, field ORDER BY ingest_seq DESC) = 1)"""


def _pivot(fields, source: str = "latest") -> str:
    cells = ", ".join(f"max(CASE WHEN field = '{f}' THEN value END) AS {f}" for f in fields)
    return f"SELECT Ticker, Date, {cells} FROM {source} GROUP BY Ticker, Date"


WIDENED_FEED_SQL = f"""WITH {OBS_CTE}, {_latest_cte("obs")}
{_pivot(SNAP)}"""

YEARLY_FEED_SQL = f"""WITH {OBS_CTE}, {_latest_cte("obs")},
wide AS ({_pivot(SNAP)})
SELECT Ticker, make_date(year(Date), 12, 31) AS Date, {_cols(SNAP)}
FROM wide
QUALIFY row_number() OVER (PARTITION BY Ticker, year(Date) ORDER BY Date DESC) = 1"""

_HIST_FIELDS = ", ".join(f"'{f}'" for f in PANEL)

HISTORY_EXTRACT_SQL = f"""WITH {OBS_CTE},
universe AS ({INDEX_MEMBERS_SQL}),
sel AS (SELECT * FROM obs WHERE Date BETWEEN DATE '2010-01-01' AND DATE '2020-01-01'
        AND field IN ({_HIST_FIELDS}) AND Ticker IN (SELECT Ticker FROM universe)),
{_latest_cte("sel")}
SELECT Ticker, Date, field, value, ingest_seq FROM latest"""

RAW_EXTRACT_CTE = f"""{OBS_CTE},
universe AS ({INDEX_MEMBERS_SQL}),
sel AS (SELECT * FROM obs WHERE Date BETWEEN DATE '2010-01-01' AND DATE '2020-01-01'
        AND field IN ({_HIST_FIELDS}) AND Ticker IN (SELECT Ticker FROM universe)),
{_latest_cte("sel")},
wide AS ({_pivot(PANEL)}),
extract AS (
  SELECT make_date(year(Date), 12, 31) AS Date, Ticker, {_cols(PANEL)}
  FROM wide
  QUALIFY row_number() OVER (PARTITION BY Ticker, year(Date) ORDER BY Date DESC) = 1)"""

RAW_EXTRACT_SQL = f"WITH {RAW_EXTRACT_CTE}\nSELECT * FROM extract"

POINT_IN_TIME_EXTRACT_SQL = f"""WITH {OBS_CTE},
members AS (
  SELECT DISTINCT CAST(y.year AS INTEGER) AS year, {_TICKER} AS Ticker
  FROM membership, (SELECT range AS year FROM range(2010, 2020)) y
  WHERE index_name = 'LCX Index' AND valid_from <= make_date(y.year, 1, 5)
    AND (valid_to IS NULL OR make_date(y.year, 1, 5) < valid_to)),
sel AS (SELECT o.* FROM obs o JOIN members m ON m.Ticker = o.Ticker AND m.year = year(o.Date)
        WHERE o.Date BETWEEN DATE '2010-01-01' AND DATE '2020-01-01' AND o.field IN ({_HIST_FIELDS})),
{_latest_cte("sel")},
wide AS ({_pivot(PANEL)})
SELECT make_date(year(Date), 12, 31) AS Date, Ticker, {_cols(PANEL)}
FROM wide
QUALIFY row_number() OVER (PARTITION BY Ticker, year(Date) ORDER BY Date DESC) = 1"""

# The gathered panel is the clean-panel recipe applied to the raw extract.
GATHERED_CLEAN_PANEL_SQL = (
    f"WITH {RAW_EXTRACT_CTE},\n"
    + CLEAN_CTE.replace(RAW_CTE + ",", "raw AS (SELECT *, 0 AS ingest_seq FROM extract),", 1)
    + "\nSELECT * FROM clean"
)


def snapshot_values_cte(date_literal: str = "2021-06-30", universe: str | None = None) -> str:
    restrict = f" AND Ticker IN (SELECT Ticker FROM {universe})" if universe else ""
    best = ", ".join(f"max(CASE WHEN field = '{f}' THEN value END) AS {f}" for f in SNAP)
    return f"""{OBS_CTE},
dated AS (SELECT * FROM obs WHERE Date <= DATE '{date_literal}'{restrict}),
best AS (
  SELECT * FROM dated WHERE value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Ticker, field ORDER BY Date DESC, ingest_seq DESC) = 1),
cells AS (SELECT Ticker, {best} FROM best GROUP BY Ticker),
snapvals AS (
  SELECT t.Ticker, {_cols(SNAP, "c.{0}")}
  FROM (SELECT DISTINCT Ticker FROM dated) t LEFT JOIN cells c USING (Ticker))"""


SNAPSHOT_VALUES_SQL = f"WITH {snapshot_values_cte()}\nSELECT * FROM snapvals"

IMPUTED_SNAPSHOT_VALUES_SQL = f"""WITH {snapshot_values_cte()}
SELECT Ticker, {_cols(SNAP, "coalesce({0}, avg({0}) OVER ()) AS {0}")} FROM snapvals"""

SNAPSHOT_VALUE_ZSCORES_SQL = f"""WITH {snapshot_values_cte()}
SELECT Ticker, {", ".join(f"{_z(f, '')} AS {f}Norm" for f in SNAP)} FROM snapvals"""

# ----------------------------------------------------------------- watchlist and snapshot

_SPACE = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_STRIPPED = f"regexp_replace(line, '^{_SPACE}+|{_SPACE}+$', '', 'g')"

WATCHLIST_TICKERS_SQL = f"""SELECT DISTINCT {_STRIPPED} || ' US Equity' AS Ticker
FROM watchlist WHERE length({_STRIPPED}) > 0"""

UNIVERSE_SQL = f"""{WATCHLIST_TICKERS_SQL}
UNION
{members_on_sql("LCX Index", "2021-06-30")}"""

SURVIVING_UNIVERSE_SQL = f"""SELECT Ticker FROM ({UNIVERSE_SQL}) u
WHERE Ticker NOT IN (SELECT Ticker FROM fetch_errors)"""

SNAPSHOT_CTE = f"""surviving AS ({SURVIVING_UNIVERSE_SQL}),
{snapshot_values_cte(universe="surviving")},
rows AS (SELECT s.Ticker, {_cols(SNAP, "c.{0}")} FROM surviving s LEFT JOIN cells c USING (Ticker)),
snapshot AS (SELECT Ticker, {_cols(SNAP, "coalesce({0}, avg({0}) OVER ()) AS {0}")} FROM rows)"""

SNAPSHOT_SQL = f"WITH {SNAPSHOT_CTE}\nSELECT * FROM snapshot"

SNAPSHOT_MOMENTUM_SQL = f"""WITH {SNAPSHOT_CTE}
SELECT Ticker, (PX_LAST - HIST_TRR_PREV_1YR) / nullif(PX_LAST, 0) - 1 AS Momentum FROM snapshot"""

SNAPSHOT_FEATURES_SQL = f"""WITH {SNAPSHOT_CTE},
f AS (SELECT *, (PX_LAST - HIST_TRR_PREV_1YR) / nullif(PX_LAST, 0) - 1 AS Momentum, {_FACTORS} FROM snapshot),
z AS (SELECT *, {", ".join(f"{_z(c, '')} AS {c}Norm" for c in S.FEATURES)} FROM f)
SELECT Ticker, {_cols(SNAP)}, {_cols(S.FACTORS)}, {_cols(S.NORM_FEATURES)} FROM z
WHERE {" AND ".join(f"{c} IS NOT NULL" for c in SNAP + S.FACTORS + S.NORM_FEATURES)}"""

# ----------------------------------------------------------------- current values

CURRENT_VALUES_SQL = f"""WITH {OBS_CTE}, {_latest_cte("obs")}
SELECT Ticker, Date, field, value, ingest_seq FROM latest"""

LATEST_KNOWN_VALUES_SQL = f"""WITH {OBS_CTE}
SELECT Ticker, field, Date AS value_date, value FROM obs WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY Ticker, field ORDER BY Date DESC, ingest_seq DESC) = 1"""

# ----------------------------------------------------------------- seeded hold-out split

_SPLIT_HASH = "('0x' || substr(md5(concat_ws('|', 'split', '42', CAST(Date AS VARCHAR), Ticker)), 1, 15))::BIGINT"

RETURN_SPLIT_SQL = f"""WITH t AS ({RETURN_TRAINING_TABLE_SQL}),
h AS (SELECT Date, Ticker, {_SPLIT_HASH} AS u, count(*) OVER () AS n FROM t)
SELECT Date, Ticker,
  row_number() OVER (ORDER BY u, Date, Ticker) <= ceil(0.2 * n) AS is_test
FROM h"""

# ----------------------------------------------------------------- audits and studies

FEED_REVISIONS_SQL = f"""WITH {OBS_CTE},
once AS (SELECT DISTINCT * FROM obs),
pairs AS (SELECT field, year(Date) AS year, value, lead(value) OVER w AS later, lead(1) OVER w AS followed
  FROM once WINDOW w AS (PARTITION BY Ticker, Date, field ORDER BY ingest_seq))
SELECT field, CAST(year AS INTEGER) AS year, count(*) AS deliveries,
  count(*) FILTER (followed = 1 AND value IS DISTINCT FROM later) AS revised,
  count(*) FILTER (followed = 1 AND value IS NOT NULL AND later IS NULL) AS to_missing,
  count(*) FILTER (followed = 1 AND value IS NULL AND later IS NOT NULL) AS from_missing,
  avg(abs(later - value)) FILTER (later <> value) AS mean_abs_change,
  avg(abs(later - value) / abs(value)) FILTER (later <> value AND value <> 0) AS mean_rel_change
FROM pairs GROUP BY ALL"""

_SYMBOL = "translate(split_part(Ticker, ' ', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

UNIVERSE_GAPS_SQL = f"""WITH {OBS_CTE},
known AS (SELECT DISTINCT Ticker, {_SYMBOL} AS symbol FROM obs
  WHERE value IS NOT NULL AND Date <= DATE '2021-06-30' AND field IN ({", ".join(f"'{f}'" for f in SNAP)})),
u AS (SELECT Ticker, {_SYMBOL} AS symbol, Ticker IN (SELECT Ticker FROM fetch_errors) AS failed FROM ({UNIVERSE_SQL})),
gaps AS (SELECT *, CASE WHEN NOT failed THEN (SELECT min(Ticker) FROM known k WHERE k.symbol = u.symbol) END AS feed_ticker
  FROM u WHERE failed OR Ticker NOT IN (SELECT Ticker FROM known))
SELECT Ticker, CASE WHEN failed THEN 'vendor error' WHEN feed_ticker IS NOT NULL THEN 'name mismatch'
  ELSE 'no data' END AS reason, feed_ticker FROM gaps"""

_RANK = "rank() OVER (PARTITION BY Date, feature ORDER BY {0}) + (count(*) OVER (PARTITION BY Date, feature, {0}) - 1) / 2.0"

FACTOR_PERFORMANCE_SQL = f"""WITH t AS ({RETURN_TRAINING_TABLE_SQL}),
long AS (UNPIVOT (SELECT Date, Ticker, ForwardReturn, LogReturn, {_cols(S.FEATURES)} FROM t)
  ON {_cols(S.FEATURES)} INTO NAME feature VALUE value),
r AS (SELECT *, {_RANK.format("value")} AS rx, {_RANK.format("ForwardReturn")} AS ry,
    ceil(5.0 * row_number() OVER (PARTITION BY Date, feature ORDER BY value, Ticker)
      / count(*) OVER (PARTITION BY Date, feature)) AS fifth
  FROM long)
SELECT Date, feature, count(*) AS securities,
  CASE WHEN var_pop(rx) > 0 AND var_pop(ry) > 0 THEN corr(rx, ry) END AS rank_corr,
  avg(LogReturn) FILTER (fifth = 1) AS low_return, avg(LogReturn) FILTER (fifth = 5) AS high_return
FROM r GROUP BY Date, feature"""

FEATURE_DRIFT_SQL = f"""WITH t AS ({RETURN_TRAINING_TABLE_SQL}), s AS ({SNAPSHOT_FEATURES_SQL}),
long AS (
  SELECT feature, value, 1 AS old FROM (UNPIVOT (SELECT {_cols(S.FEATURES)} FROM t) ON * INTO NAME feature VALUE value)
  UNION ALL
  SELECT feature, value, 0 FROM (UNPIVOT (SELECT {_cols(S.FEATURES)} FROM s) ON * INTO NAME feature VALUE value)),
steps AS (SELECT feature, sum(old) OVER w / sum(old) OVER p AS f, sum(1 - old) OVER w / sum(1 - old) OVER p AS g
  FROM long WINDOW w AS (PARTITION BY feature ORDER BY value), p AS (PARTITION BY feature))
SELECT feature, median(value) FILTER (old = 1) AS training_median, median(value) FILTER (old = 0) AS snapshot_median,
  (SELECT max(abs(f - g)) FROM steps WHERE steps.feature = long.feature) AS distance
FROM long GROUP BY feature"""

SURVIVORSHIP_BIAS_SQL = f"""WITH feed AS ({YEARLY_FEED_SQL}),
p AS (SELECT Ticker, year(Date) AS year, PX_LAST AS price FROM feed),
r AS (SELECT a.year, a.Ticker, a.price / b.price - 1 AS ret FROM p a JOIN p b ON a.Ticker = b.Ticker AND a.year = b.year + 1
  WHERE a.price IS NOT NULL AND b.price <> 0),
own AS (SELECT r.* FROM r JOIN ({INDEX_MEMBERS_BY_YEAR_SQL}) m ON m.year = r.year AND m.Ticker = r.Ticker),
cur AS (SELECT * FROM r WHERE Ticker IN ({INDEX_MEMBERS_SQL}))
SELECT CAST(y AS INTEGER) AS year,
  (SELECT count(*) FROM own WHERE year = y) AS own_members, (SELECT median(ret) FROM own WHERE year = y) AS own_return,
  (SELECT count(*) FROM cur WHERE year = y) AS current_members, (SELECT median(ret) FROM cur WHERE year = y) AS current_return
FROM range(2010, 2020) t(y)"""
