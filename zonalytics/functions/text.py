"""Text normalisation used on both sides of every name join.

Folding a zone name means: upper-case, strip white space at both ends,
Unicode NFKD decomposition, drop every non-ASCII character, strip again.
Spark has no Unicode normalisation function, so the fold runs in Python,
but only on small inputs: distinct keys or rows that were aggregated
first (see ``zonalytics.operators.clean``).  Everything else here is a
JVM-side column expression.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.functions import pandas_udf


def _whitespace_class() -> str:
    """Regex class of every character Python's ``str.strip`` removes."""
    points = [c for c in range(sys.maxunicode + 1) if chr(c).isspace()]
    return "[" + "".join(f"\\x{{{c:x}}}" for c in points) + "]"


WS = _whitespace_class()
_EDGE_WS = f"^{WS}+|{WS}+$"

# A finite decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Byte-order mark as a character and as its UTF-8 bytes read as Latin-1.
BOM_CHAR = "﻿"
BOM_MISREAD = "ï»¿"


def fold_text(value: str | None) -> str | None:
    """Fold one name: upper, strip, NFKD, drop non-ASCII, strip."""
    if value is None:
        return None
    text = unicodedata.normalize("NFKD", value.upper().strip())
    return text.encode("ascii", "ignore").decode("ascii").strip()


def _fold_batch(values: pd.Series) -> pd.Series:
    """Arrow-batched fold; each distinct value in a batch is folded once."""
    missing = values.isna().tolist()
    raw = values.astype(object).tolist()
    cache: dict[str, str | None] = {}
    out = []
    for value, is_missing in zip(raw, missing):
        if is_missing:
            out.append(None)
        else:
            if value not in cache:
                cache[value] = fold_text(value)
            out.append(cache[value])
    return pd.Series(out, dtype=object, index=values.index)


# Marked nondeterministic only so that the optimizer never moves the fold
# (or a filter on its result) below an aggregate onto the raw fact rows:
# callers aggregate first and fold the few aggregated rows.
fold_udf = pandas_udf(_fold_batch, StringType()).asNondeterministic()


def strip_ws(col: Column | str) -> Column:
    """Strip leading and trailing white space (Unicode, as ``str.strip``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_WS, "")


def normalize_category(col: Column | str) -> Column:
    """Offence text: upper-case and strip only; accents are kept."""
    return F.upper(strip_ws(col))


def quantity_parsed(col: Column | str) -> Column:
    """True when the trimmed text is a finite decimal number."""
    text = strip_ws(col)
    value = text.try_cast("double")
    return (
        F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False))
        & value.isNotNull()
        & ~F.isnan(value)
        & (F.abs(value) < F.lit(float("inf")))
    )


def parse_quantity(col: Column | str, default: float = 1.0) -> Column:
    """Incident count of a row: the parsed number, else ``default``."""
    text = strip_ws(col)
    return F.when(quantity_parsed(col), text.try_cast("double")).otherwise(F.lit(default))


def normalize_header_name(col: Column | str) -> Column:
    """Header name: drop BOMs, strip, upper-case, spaces to underscores."""
    c = F.col(col) if isinstance(col, str) else col
    no_bom = F.regexp_replace(F.regexp_replace(c, "^" + BOM_CHAR, ""), re.escape(BOM_MISREAD), "")
    return F.replace(F.upper(strip_ws(no_bom)), F.lit(" "), F.lit("_"))


def title_case(col: Column | str) -> Column:
    """Each white-space separated word capitalised, joined by single spaces."""
    c = F.col(col) if isinstance(col, str) else col
    words = F.filter(F.split(strip_ws(c), WS + "+"), lambda w: F.length(w) > 0)
    titled = F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30))))
    return F.array_join(titled, " ")
