"""Normalisation of page metadata values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import trim_ascii


def normalize_host(host: Column | str) -> Column:
    """Host names compare case-insensitively and without one trailing dot.

    Trims ASCII whitespace, lower-cases, drops a single trailing dot and turns
    the empty string into null.
    """
    c = F.col(host) if isinstance(host, str) else host
    h = F.lower(trim_ascii(c))
    h = F.regexp_replace(h, r"[.]\z", "")
    return F.nullif(h, F.lit(""))


def normalize_lang(lang: Column | str) -> Column:
    """Language codes are compared in lower case."""
    c = F.col(lang) if isinstance(lang, str) else lang
    return F.lower(c)
