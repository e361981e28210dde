"""Row selection that keeps expensive derived columns evaluated once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(staged: DataFrame, keep: Column, columns: list[Column]) -> DataFrame:
    """``columns`` of the rows where ``keep`` is true, each input row read once.

    A plain filter on a derived value (a parsed JSON struct, a parsed event
    time) is pushed below the projection that derives it by Catalyst, which then
    computes the value a second time inside the filter. Generating zero or one
    row per input row (``inline`` of a NULL or one-element array) keeps the row
    selection in the same pass as the derivation.
    """
    return staged.select(F.inline(F.when(keep, F.array(F.struct(*columns)))))
