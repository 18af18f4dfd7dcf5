"""Lines that many sites repeat, such as menus and licence notes, taken out of the texts.

A small sketch per line hash (HyperLogLog) estimates how many sites have the
line. It settles nearly all lines; where the estimate is within a factor of
two of the threshold, the sites are counted exactly. A line that spreads wide
enough says nothing about any one text, so it goes from all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shotline.llm.storage import stored

SITES = 10
#: Relative error of the sketches; a factor of two is far beyond it.
SKETCH_ERROR = 0.05


def widespread(lines: DataFrame, sites: int) -> DataFrame:
    """The values of ``line`` that at least ``sites`` different values of ``site`` have."""
    sketched = lines.groupBy("line").agg(F.count("*").alias("times"), F.approx_count_distinct("site", SKETCH_ERROR).alias("spread"))
    spread = stored(sketched.where((F.col("times") >= sites) & (2 * F.col("spread") >= sites)), "line-spread")
    near = lines.join(spread.where(F.col("spread") < 2 * sites), "line", "left_semi").select("line", "site").distinct()
    exact = near.groupBy("line").agg(F.count("*").alias("spread")).where(F.col("spread") >= sites)
    return spread.where(F.col("spread") >= 2 * sites).select("line").unionByName(exact.select("line"))


def remove_boilerplate(docs: DataFrame, sites: int = SITES, site: str = "source", text: str = "text") -> DataFrame:
    """Take the lines that ``sites`` sites or more have out of every text.

    Lines are compared without the blanks around them; blank lines always
    stay. Returns all rows and columns, with ``n_lines`` (before) and
    ``n_removed`` added. Rows without a site count as one site. A null text
    stays null, and a text of such lines only becomes empty. ``docs`` must not
    have columns that begin with two underscores.
    """
    columns = [F.col(c) for c in docs.columns if c not in (text, "n_lines", "n_removed")]
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "line-texts")
    # a missing site becomes an empty name behind a mark, so that it counts
    place = F.coalesce(F.concat(F.lit("="), F.col(site).cast("string")), F.lit(""))
    cut = rows.select("__row", place.alias("site"), F.posexplode(F.split(text, "\n")).alias("at", "line")).withColumn("line", F.btrim("line", F.lit(" \t\r")))
    lines = stored(cut.where("line != ''").withColumn("line", F.xxhash64("line")), "lines")
    gone = lines.join(widespread(lines, sites), "line", "left_semi").groupBy("__row").agg(F.array_sort(F.collect_list("at")).alias("__gone"))
    found = rows.join(gone, "__row", "left").withColumn("__lines", F.split(text, "\n"))
    # what stays are the stretches before each removed line and after the last one
    stretch = lambda at, i: F.slice("__lines", F.when(i > 0, F.get("__gone", i - 1) + 2).otherwise(1), F.when(i > 0, at - F.get("__gone", i - 1) - 1).otherwise(at))
    last = F.element_at("__gone", -1)
    rest = F.slice("__lines", last + 2, F.size("__lines"))
    left = F.array_join(F.concat(F.flatten(F.transform("__gone", stretch)), rest), "\n")
    count = lambda name: F.when(F.col(name).isNull(), 0).otherwise(F.size(name)).cast("long")
    return found.select(*columns, F.when(F.col("__gone").isNull(), F.col(text)).otherwise(left).alias(text), count("__lines").alias("n_lines"), count("__gone").alias("n_removed"))
