"""Gather and clean the yearly panel.

``clean_panel`` turns the raw extract into one complete row per date and
security: keep the last delivery per key, interpolate each security's gaps by
row position, fill what is left with the same date's mean, and drop rows that
are still incomplete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelrank import schema as S
from panelrank.operators.cleaning import (
    dedupe_keep_last,
    drop_incomplete,
    impute_group_mean,
    interpolate_linear,
)


def clean_panel(raw: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Raw panel (with or without ``ingest_seq``) -> clean panel (Date, Ticker, fields)."""
    return complete_panel(dedupe_keep_last(raw, S.PANEL_KEYS), fields)


def complete_panel(deduped: DataFrame, fields: list[str] | None = None, view: list[str] | None = None) -> DataFrame:
    """Fill the gaps of a panel with unique keys and drop what stays incomplete.

    ``view`` names columns that tell apart several panels kept in one table;
    each is filled from its own rows only.
    """
    fields, view = fields or S.PANEL_FIELDS, view or []
    filled = interpolate_linear(deduped, fields, [*view, S.TICKER])
    imputed = impute_group_mean(filled, fields, [*view, S.DATE])
    return drop_incomplete(imputed.select(*view, *S.PANEL_KEYS, *fields))
