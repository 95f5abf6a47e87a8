"""Text expressions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def normal_form(text: str | None) -> str | None:
    """NFC form, case-folded, outer blanks removed and inner white-space runs made one blank."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFC", text).casefold().split())


@pandas_udf(T.StringType())
def _normal_title(titles: pd.Series) -> pd.Series:
    return titles.map(normal_form, na_action="ignore")


def normal_title(c) -> Column:
    """Spelling-insensitive form of a title (Unicode form, case and blanks ignored).

    Spark has no Unicode normalisation function, so this is an Arrow-batched
    pandas UDF; callers apply it to distinct titles only.
    """
    return _normal_title(F.col(c) if isinstance(c, str) else c)
