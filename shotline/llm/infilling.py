"""Fill-in-the-middle training texts: the middle of a text moves behind its end.

A text is a row of units, words of Latin letters and single other characters.
Their number comes from one count over the text. A pattern made for each row
then takes exactly so many units into its first group and so many into its
second, so that a single match yields prefix, middle and suffix, and its
replacement is the training text. The groups are possessive: the matcher
never goes back into them, which keeps time and stack small on long texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIT = r"[A-Za-z]+|[^A-Za-z]"
MARKS = {"prefix": "<P>", "suffix": "<S>", "middle": "<M>"}

#: How a text is laid out: prefix, suffix, middle or suffix, prefix, middle.
LAYOUTS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
_GROUPS = {"prefix": 1, "middle": 2, "suffix": 3}


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1, percent: int = 90, percent_spm: int = 20) -> DataFrame:
    """Cut ``percent`` of the texts at two places and move their middle to the end.

    All draws come from the SHA-256 of ``seed:key``, so a text is cut alike in
    every run, on every cluster. Returns ``key``, ``n`` (units), ``form``
    (``plain``, ``psm`` or ``spm``), ``output`` and the lengths of prefix and
    middle in code points, null for plain texts.

    Empty texts, null among them, and texts that already hold one of the marks
    stay plain. Rows without a key draw alike. Repeated rows get equal results;
    other columns are not read.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
    held = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("__key"), held.alias("__text"), F.regexp_count(held, F.lit(UNIT)).cast("long").alias("__n"), F.array(*map(draw, range(4))).alias("__draws"))
    draws, cuts = F.col("__draws"), [F.col("__draws")[i] % (F.col("__n") + 1) for i in range(2)]
    marked = F.lit(False)
    for mark in MARKS.values():
        marked |= F.contains("__text", F.lit(mark))
    plain = (F.col("__n") == 0) | marked | (draws[2] % 100 >= percent)
    form = F.when(plain, "plain").when(draws[3] % 100 < percent_spm, "spm").otherwise("psm")
    rows = rows.select("__key", "__text", "__n", form.alias("__form"), F.least(*cuts).alias("__first"), F.greatest(*cuts).alias("__second"))
    taken = lambda count: F.concat(F.lit(f"((?:{UNIT}){{"), count.cast("string"), F.lit("}+)"))
    pattern = F.concat(F.lit(r"(?s)\A"), taken(F.col("__first")), taken(F.col("__second") - F.col("__first")), F.lit(r"(.*)\z"))
    moved = F.when(F.col("__form") == "plain", F.col("__text")).otherwise(F.regexp_replace("__text", pattern, _replacement(F.col("__form"))))
    made = rows.select("__key", "__n", "__form", moved.alias("__output"))
    prefix, suffix, middle = (F.locate(mark, F.col("__output")) for mark in MARKS.values())
    before_middle = F.when(F.col("__form") == "psm", suffix).when(F.col("__form") == "spm", middle)
    return made.select(
        F.col("__key").alias(key),
        F.col("__n").alias("n"),
        F.col("__form").alias("form"),
        F.col("__output").alias("output"),
        (before_middle - prefix - 3).cast("long").alias("prefix_chars"),
        F.when(F.col("__form") != "plain", F.length("__output") - middle - 2).cast("long").alias("middle_chars"),
    )


def _replacement(form: Column) -> Column:
    """What a match of prefix, middle and suffix is replaced by."""
    made = {name: "".join(f"{MARKS[part]}${_GROUPS[part]}" for part in parts) for name, parts in LAYOUTS.items()}
    return F.when(form == "spm", made["spm"]).otherwise(made["psm"])


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from; a marked text holds no marks of its own."""
    parts = F.split(output, "<[PSM]>")
    text = output
    for name, layout in LAYOUTS.items():
        text = F.when(form == name, F.concat(*(parts[1 + layout.index(part)] for part in _GROUPS))).otherwise(text)
    return text
