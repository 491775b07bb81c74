"""Tolerant category mapping, and the gauge API's French labels with their English names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curatio.functions.values import col_of

# French labels of the gauge API and their English names, per label column.
VALIDATION_STATUS_LABELS = {
    "Donnée validée": "validated",
    "Donnée brute": "raw",
    "Donnée pré-validée": "pre-validated",
}
PRODUCTION_METHOD_LABELS = {
    "Mesurée": "measured",
    "Calculée": "calculated",
    "Expertisée": "expert-reviewed",
}
QUALITY_LABELS = {
    "Bonne": "good",
    "Non qualifiée": "unqualified",
    "Douteuse": "dubious",
}
GAUGE_LABEL_MAPS = {
    "validation_status": VALIDATION_STATUS_LABELS,
    "production_method": PRODUCTION_METHOD_LABELS,
    "quality_assessment": QUALITY_LABELS,
}


def map_tolerant(c, mapping: dict[str, str]) -> Column:
    """Exact lookup, then a lookup on Unicode lower case, else the value unchanged.

    No trimming is applied, so padded values stay as they are; null stays null.
    """
    c = col_of(c)
    exact = None
    for key, value in mapping.items():
        exact = (F.when if exact is None else exact.when)(c == F.lit(key), F.lit(value))
    lowered = F.lower(c)
    for key, value in mapping.items():
        exact = exact.when(lowered == F.lit(key.lower()), F.lit(value))
    return exact.otherwise(c)


def map_gauge_labels(df):
    """Translate the three gauge label columns that are present; other columns are unchanged."""
    present = {name: m for name, m in GAUGE_LABEL_MAPS.items() if name in df.columns}
    return df.withColumns({name: map_tolerant(name, m) for name, m in present.items()})
