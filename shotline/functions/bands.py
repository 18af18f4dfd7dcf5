"""Band and strength labels for the defect study."""

from pyspark.sql import Column, functions as F

# Temperature band edges in degrees C; each upper edge belongs to its band.
TEMPERATURE_EDGES = [5, 10, 15, 25]
# Humidity band edges in percent; each lower edge belongs to the band above it.
HUMIDITY_EDGES = [55, 65, 75, 85]
# Air-quality grades, best to worst.
AIR_QUALITY_GRADES = ["매우좋음", "좋음", "보통", "나쁨", "매우나쁨"]
# Correlation strength thresholds on |r|: weak, clear, strong.
STRENGTH_EDGES = [(0.7, "strong"), (0.3, "clear"), (0.1, "weak")]


def band_upper_inclusive(c: Column, edges) -> Column:
    """'<=e0', 'e0-e1', ..., '>eN' with each upper edge inclusive."""
    expr = F.when(c <= edges[0], F.lit(f"<={edges[0]}"))
    for lo, hi in zip(edges, edges[1:]):
        expr = expr.when(c <= hi, F.lit(f"{lo}-{hi}"))
    return expr.when(c.isNotNull(), F.lit(f">{edges[-1]}"))


def band_lower_inclusive(c: Column, edges) -> Column:
    """'<e0', 'e0-e1', ..., '>=eN' with each lower edge inclusive."""
    expr = F.when(c < edges[0], F.lit(f"<{edges[0]}"))
    for lo, hi in zip(edges, edges[1:]):
        expr = expr.when(c < hi, F.lit(f"{lo}-{hi}"))
    return expr.when(c.isNotNull(), F.lit(f">={edges[-1]}"))


def correlation_strength(r: Column) -> Column:
    a = F.abs(r)
    expr = None
    for edge, name in STRENGTH_EDGES:
        expr = F.when(a >= edge, F.lit(name)) if expr is None else expr.when(a >= edge, F.lit(name))
    return expr.when(r.isNotNull(), F.lit("none"))
