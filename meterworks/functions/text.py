"""String rules: id format, UTF-16 lengths, URL paths and public routes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Ids may hold only ASCII letters, digits, '_' and '-'. ``\\z`` (not ``$``)
#: so that a trailing newline fails.
SAFE_ID_PATTERN = r"\A[a-zA-Z0-9_-]+\z"

#: Paths served without authentication: exact matches, then prefixes.
PUBLIC_PATHS = ("/health", "/v1/metrics")
PUBLIC_PREFIXES = ("/dashboard", "/v1/dashboard", "/v1/pricing", "/v1/admin")


def utf16_length(col: Column) -> Column:
    """Length in UTF-16 code units, as JavaScript counts ``string.length``."""
    return (F.octet_length(F.encode(col, "UTF-16BE")) / 2).cast("int")


def is_safe_id(col: Column) -> Column:
    return col.rlike(SAFE_ID_PATTERN)


def url_path(url: Column) -> Column:
    """The URL up to the first '?'."""
    return F.substring_index(url, "?", 1)


def is_public_path(path: Column,
                   exact: tuple[str, ...] = PUBLIC_PATHS,
                   prefixes: tuple[str, ...] = PUBLIC_PREFIXES) -> Column:
    """Case-sensitive public-route test on a path (query string already stripped)."""
    cond = path.isin(*exact)
    for prefix in prefixes:
        cond = cond | path.startswith(prefix)
    return cond


def non_empty(col: Column) -> Column:
    return col.isNotNull() & (col != "")
