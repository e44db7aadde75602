"""Semicolon-delimited CSV exports that open directly in spreadsheets with a Brazilian locale."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from balancete.sources.tables import with_unique_column_names

log = logging.getLogger(__name__)

_EXPORT_OPTIONS = {
    "sep": ";",
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def timestamped_path(folder: str, name: str) -> str:
    """Return `<folder>/<name>_<yyyyMMdd_HHmmss>` using the current time."""
    return f"{folder}/{name}_{datetime.now():%Y%m%d_%H%M%S}"


def export_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV part files, each with a header. Fails if `path` already exists.

    All values are cast to strings. Duplicate column names are made unique with an underscore.
    """
    positional_df = df.toDF(*[f"c{index}" for index in range(len(df.columns))])
    string_df = positional_df.selectExpr(
        *[f"string({name})" for name in positional_df.columns]
    )
    export_df = with_unique_column_names(string_df.toDF(*df.columns))
    export_df.write.csv(path, "errorifexists", **_EXPORT_OPTIONS)
    log.info("exported %s", path)
