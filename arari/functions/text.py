"""Texts that people write in different ways, brought to one form.

Unicode's compatibility forms and case folding have no Spark function, so these run in Python over Arrow batches. Use
them on dimensions and on grouped values, not on every line of a fact table.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _each(column: str, form: Callable[[str], str]) -> Column:
    @F.pandas_udf("string")
    def work(texts: pd.Series) -> pd.Series:
        return texts.map(form, na_action="ignore")

    return work(F.col(column))


def plain_size(column: str) -> Column:
    """A size label in capitals and normal width, without white space around it; nulls stay."""
    return _each(column, lambda x: unicodedata.normalize("NFKC", x).upper().strip())


def name_key(column: str) -> Column:
    """What names have in common that differ only in case, character width and white space; nulls stay."""
    return _each(column, lambda x: "".join(unicodedata.normalize("NFKC", x).casefold().split()))
