"""Normal form of place names, for grouping spelling variants.

Spark has no Unicode decomposition, so the normal form is a small vectorized (Arrow
batch) pandas function.  Callers apply it to distinct spellings only, after Spark has
collapsed repeated rows, so the Python work grows with the vocabulary, not with rows.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_SPACES = re.compile(r"\s+")


def repair_mojibake(text: str) -> str:
    """Undo UTF-8 text that was decoded as Latin-1 ('sÃ£o' -> 'são'); else unchanged."""
    try:
        return text.encode("latin-1").decode("utf-8")
    except (UnicodeEncodeError, UnicodeDecodeError):
        return text


def normalize_place(text: str | None) -> str | None:
    """Repaired, lower-cased, accent-free (NFKD without combining marks), single-spaced."""
    if text is None:
        return None
    s = repair_mojibake(text).lower()
    s = "".join(ch for ch in unicodedata.normalize("NFKD", s) if not unicodedata.combining(ch))
    return _SPACES.sub(" ", s).strip()


@F.pandas_udf(StringType())
def _normalize_place_batch(texts: pd.Series) -> pd.Series:
    return texts.map(normalize_place, na_action="ignore")


def normalized_place(c: Column | str) -> Column:
    """Column of ``normalize_place`` applied to each value."""
    return _normalize_place_batch(F.col(c) if isinstance(c, str) else c)
