"""Text normalisation used by the legacy feed and the folded city report."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# '<number> kW' with optional spaces, any case, surrounded only by white space.
SPEED_KW_PATTERN = r"^\s*([0-9]+(?:\.[0-9]+)?|\.[0-9]+)\s*[kK][wW]\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def speed_kw(speed: Column | str) -> Column:
    """Kilowatts from free-text speed such as '22kW', '22 kw'; NULL otherwise."""
    s = _col(speed)
    number = F.regexp_extract(s, SPEED_KW_PATTERN, 1)
    return F.when(s.rlike(SPEED_KW_PATTERN), number.cast("double"))


def upper_trimmed(c: Column | str) -> Column:
    """Trimmed (white space) and upper-cased; NULL stays NULL."""
    return F.upper(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def fold_name_py(name: str | None) -> str | None:
    """Compatibility-decompose, drop combining marks, lower-case, strip."""
    if name is None:
        return None
    decomposed = unicodedata.normalize("NFKD", name)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return stripped.lower().strip()


@pandas_udf(StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """Vectorised :func:`fold_name_py` (Unicode normalisation has no Spark built-in)."""
    return names.map(fold_name_py, na_action="ignore")
