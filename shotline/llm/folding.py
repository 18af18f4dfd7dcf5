"""Column expressions for text comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and nothing else; null stays null."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _CAPITALS, _CAPITALS.lower()))
