"""Text and JSON helpers for metadata fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GITHUB_PREFIX = "https://github.com/"


def github_url(handle: Column) -> Column:
    """Code-host URL of a handle; null when the handle is null or empty."""
    return F.concat(F.lit(GITHUB_PREFIX), F.nullif(handle, F.lit("")))


def empty_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def json_fields(json_text: Column, ddl: str) -> Column:
    """Parse only the named fields of a JSON document; invalid JSON gives null."""
    return F.from_json(json_text, ddl, {"mode": "PERMISSIVE"})
