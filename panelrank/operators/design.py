"""Design matrices: which columns are features, and lining labels up with them.

Training tables keep features and labels in one row, so most jobs only pick
columns.  Labels that come from elsewhere are joined on the row key, never by
row order, which a distributed table does not have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelrank import schema as S


def feature_names(df: DataFrame, label: str, features: list[str] | None = None, suffix: str = S.NORM_SUFFIX) -> list[str]:
    """The given features, or every column ending in ``suffix`` except the label, in table order."""
    if features is not None:
        missing = [f for f in features if f not in df.columns]
        if missing:
            raise ValueError(f"features not in the table: {missing}")
        return list(features)
    return [c for c in df.columns if c.endswith(suffix) and c != label]


def select_features(
    df: DataFrame,
    label: str,
    features: list[str] | None = None,
    keys: list[str] | None = None,
    suffix: str = S.NORM_SUFFIX,
) -> DataFrame:
    """Keys, features (by list or by suffix) and the label, in that order."""
    keys = S.PANEL_KEYS if keys is None else keys
    return df.select(*keys, *feature_names(df, label, features, suffix), label)


def attach_labels(features: DataFrame, labels: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Rows of ``features`` that have a label, with the label columns added.

    An inner join on the key: a feature row without a label, or a label
    without features, is left out.  Each key must appear at most once in
    ``labels`` (a repeated key would repeat feature rows).
    """
    keys = S.PANEL_KEYS if keys is None else keys
    return features.join(labels, on=keys, how="inner")
