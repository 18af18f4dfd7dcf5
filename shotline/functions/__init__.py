"""Column expressions used by the jobs; all run inside Spark's generated code."""

from shotline.functions.text import (
    DECIMAL_PATTERN,
    expand_k,
    parse_decimal,
    parse_digits,
    parse_grouped,
    parse_ts,
    strip_text,
)
from shotline.functions.time import (
    epoch_seconds,
    months_before,
    next_midnight,
)
