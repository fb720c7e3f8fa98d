"""Text cleaning: missing-value tokens and name normalisation."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fieldsales.columns import MISSING_TOKENS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_text(c: Column | str) -> Column:
    """True when the text is null or exactly one of the missing-value tokens."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def clean_text(c: Column | str) -> Column:
    """Missing-value tokens become null; any other text is kept byte for byte."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


_SPACE_RUN = re.compile(r"\s+")


def normalise_name(name: str | None) -> str | None:
    """NFC form, outer white space removed, inner runs made one space, case folded."""
    if name is None:
        return None
    text = unicodedata.normalize("NFC", name)
    text = _SPACE_RUN.sub(" ", text.strip())
    return text.casefold()


@F.pandas_udf(StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Vectorised key under which spelling variants of one name meet.

    Spark has no Unicode normalisation or full case folding built in, so this
    is an Arrow-batched helper; apply it to distinct names, not to every line.
    """
    return names.map(normalise_name)
