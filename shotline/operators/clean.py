"""Cleaning of landed shot pulls: header echoes, repeated landings, typing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from shotline import schema as S
from shotline.functions.text import DECIMAL_PATTERN, parse_decimal, parse_digits, parse_ts, strip_text

EXCLUDED_MACHINES = ("7", "6i")


def drop_header_echo(df: DataFrame, key: str = "idx") -> DataFrame:
    """Remove rows that repeat the CSV header (``idx == 'idx'``); a NULL key is kept."""
    return df.where(~F.col(key).eqNullSafe(S.HEADER_IDX))


def _pick(df: DataFrame, keys: list[str], order: list[str], cols: list[str], newest: bool) -> DataFrame:
    """One row per key chosen by ``order``, as a hash aggregate with map-side combine.

    ``max``/``min`` of a struct compares field by field, so the struct
    ``(order..., values...)`` selects a whole row without sorting a group; a hot
    key is reduced inside every map task before the shuffle.
    """
    agg = F.max if newest else F.min
    packed = F.struct(*[F.col(c).alias(f"__o{i}") for i, c in enumerate(order)], *[F.col(c) for c in cols])
    return df.groupBy(*keys).agg(agg(packed).alias("__r")).select(*keys, *[F.col(f"__r.{c}").alias(c) for c in cols])


def latest_landing(landed: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """For each shot key the landing with the greatest ``landed_at`` (then ``_id``), header echoes removed."""
    cols = cols or [c for c in landed.columns if c != "idx"]
    return _pick(drop_header_echo(landed), ["idx"], ["landed_at", "_id"], cols, newest=True)


def first_landing(landed: DataFrame) -> DataFrame:
    """For each shot key (text, exact) its first landing: smallest ``landed_at``, then smallest ``_id``."""
    return _pick(drop_header_echo(landed), ["idx"], ["landed_at", "_id"], ["_id", "landed_at"], newest=False)


def typed_shot_columns() -> list[Column]:
    """Typed shot columns from their landed text: digits, UTC times and plain decimals; names kept exactly."""
    return [
        parse_digits("idx").alias("idx"),
        F.col("machine"),
        F.col("product"),
        F.col("product_info"),
        parse_digits("shot_number").alias("shot_number"),
        parse_ts("ts").alias("ts"),
        *[parse_decimal(c).alias(c) for c in S.SENSORS],
    ]


def type_shots(df: DataFrame) -> DataFrame:
    """Landed text -> typed shot columns; unreadable values become NULL."""
    return df.select(*typed_shot_columns())


def clean_shots(landed: DataFrame) -> DataFrame:
    """The cleaned, typed shot table: one row per shot from its latest landing."""
    cols = ["machine", "product", "product_info", "shot_number", "ts"] + S.SENSORS
    return type_shots(latest_landing(landed, cols).select("idx", *cols))


VERSION_COLS = ["landed_at", "_id"]


def versioned_shots(landed: DataFrame) -> DataFrame:
    """The newest landing of each shot, typed, under its key as landed (``shot_key``) and with its version columns.

    Keys that are not digits, or spell the same number in two ways, stay apart
    by their text.
    """
    cols = VERSION_COLS + ["machine", "product", "product_info", "shot_number", "ts"] + S.SENSORS
    return latest_landing(landed, cols).select(F.col("idx").alias("shot_key"), *typed_shot_columns(), *VERSION_COLS)


def marked_shots(landed: DataFrame) -> DataFrame:
    """The cleaned shot table with the machine's reject mark (``ngmark``, as landed) of the same landing."""
    cols = ["machine", "product", "product_info", "shot_number", "ts", "ngmark"] + S.SENSORS
    return latest_landing(landed, cols).select(*typed_shot_columns(), "ngmark")


def labelled_shots(landed: DataFrame) -> DataFrame:
    """Cleaned shots that have a key, with ``label``: 1 when the machine marked the shot as a reject, else 0."""
    label = F.coalesce(F.col("ngmark") == "1", F.lit(False)).cast("int")
    return marked_shots(landed).where(F.col("idx").isNotNull()).withColumn("label", label).drop("ngmark")


def shot_labels(landed: DataFrame) -> DataFrame:
    """Stand-in labels from the reject mark: 1 when the latest landing's ngmark is '1', else 0."""
    latest = latest_landing(landed, ["ngmark"])
    return latest.select(
        parse_digits("idx").alias("idx"),
        F.coalesce(F.col("ngmark") == "1", F.lit(False)).cast("int").alias("label"),
    )


def machine_cohort(df: DataFrame, exclude=EXCLUDED_MACHINES, machine: str = "machine") -> DataFrame:
    """Drop excluded machines (exact names); '' is cohort 25, anything else (NULL too) cohort 6."""
    m = F.col(machine)
    keep = ~F.coalesce(m.isin(*exclude), F.lit(False))
    return df.where(keep).withColumn("cohort", F.when(m.eqNullSafe(""), F.lit(25)).otherwise(F.lit(6)).cast("int"))


def for_product(df: DataFrame, pattern: str = "9000a", product: str = "product") -> DataFrame:
    """Shots whose product text contains ``pattern`` (case-sensitive, anywhere)."""
    return df.where(F.col(product).contains(pattern))


def with_stripped_product(df: DataFrame, source: str = "product", target: str = "product") -> DataFrame:
    return df.withColumn(target, strip_text(source))


def drop_incomplete(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keep rows where every column in ``cols`` is non-NULL."""
    return df.na.drop(how="any", subset=cols)


def fill_missing(df: DataFrame, cols: list[str], value: float = 0.0) -> DataFrame:
    return df.na.fill(value, subset=cols)


def duplicate_count(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows, distinct rows over ``cols`` (NULLs equal) and their difference, in one shuffle."""
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
    ).select("rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("duplicates"))


def coerce_report(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per text column: how many values read as plain decimals, are empty, or fail."""
    aggs = []
    for c in cols:
        v = F.col(c)
        aggs += [
            F.count_if(F.trim(v).rlike(DECIMAL_PATTERN)).alias(f"{c}__numbers"),
            F.count_if(v.isNull() | (v == "")).alias(f"{c}__empties"),
        ]
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *aggs)
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column"),
                    F.col("__rows").alias("rows"),
                    F.col(f"{c}__numbers").alias("numbers"),
                    F.col(f"{c}__empties").alias("empties"),
                )
                for c in cols
            ]
        )
    )
    return wide.select(rows).select(
        "column", "rows", "numbers", "empties", (F.col("rows") - F.col("numbers") - F.col("empties")).alias("failures")
    )


def product_spellings(shots: DataFrame) -> DataFrame:
    """Every stored product text with its stripped name and shot count."""
    return shots.groupBy(F.col("product").alias("raw")).agg(F.count(F.lit(1)).alias("shots")).select(
        "raw", strip_text("raw").alias("product"), "shots"
    )


def slice_rows(df: DataFrame, order: list[Column], start: int, stop: int) -> DataFrame:
    """Rows at positions ``start`` .. ``stop`` (inclusive, from 0) in ``order``, with their position.

    The limit is applied first as a distributed top-k (each partition keeps
    ``stop + 1`` rows), so only that many rows ever meet in one task.
    """
    head = df.orderBy(*order).limit(stop + 1)
    pos = F.row_number().over(Window.orderBy(*order)) - 1
    return head.withColumn("position", pos.cast("long")).where(F.col("position") >= start)
