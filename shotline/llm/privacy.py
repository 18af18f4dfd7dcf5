"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

Everything is a column expression. A pattern's matches come as strings, and the
same pattern splits the text into what lies between them; the lengths of both
add up to the positions. Work grows with the length of a text, also where one
holds very many matches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
SPAN = "array<struct<kind:string,start:int,end:int,score:double>>"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(text: Column) -> Column:
    """Whether the digits pass the Luhn check: from the right, every second one counts double."""
    digits = F.transform(F.split(F.reverse(_digits(text)), ""), lambda d: d.cast("int"))
    counted = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, d * 2 - 9).otherwise(d * 2))
    return F.aggregate(counted, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def mod97(text: Column) -> Column:
    """Whether an account number passes the ISO 7064 check: first four signs last, letters as 10 to 35, remainder 1."""
    plain = F.upper(F.regexp_replace(text, "[^0-9A-Za-z]", ""))
    turned = F.split(F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4)), "")
    value = lambda c: F.when(c.between("0", "9"), c.cast("int")).otherwise(F.ascii(c) - 55)
    step = lambda a, c: F.when(c == "", a).otherwise((a * F.when(c.between("0", "9"), 10).otherwise(100) + value(c)) % 97)
    return F.aggregate(turned, F.lit(0), step) == 1


def _digit_count(least: int, most: int):
    return lambda text: F.length(_digits(text)).between(least, most)


def _small_parts(text: Column) -> Column:
    """Whether all four numbers of an address are 255 at most, however many zeros lead them."""
    parts = F.transform(F.split(text, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
    return F.forall(parts, lambda p: (F.length(p) < 3) | (F.length(p) == 3) & (p <= "255"))


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``needs`` is a string without which no text can match; it spares most
    texts the pattern. A span's score starts at ``score`` and gains 0.3 if one
    of the ``near`` words stands within 40 characters before it.
    """

    name: str
    pattern: str
    check: object
    score: float
    near: tuple[str, ...] = field(default=())
    needs: str = ""


#: How many signs an account number has in each country.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _iban_pattern() -> str:
    """Account numbers in groups of four signs, as long as their country has them; other countries' may have any length."""
    known = "|".join(" ".join(IBAN_LENGTHS.values()).split())
    made = []
    for length, countries in IBAN_LENGTHS.items():
        groups, rest = divmod(length - 4, 4)
        last = f"(?: ?[A-Z0-9]{{{rest}}})" if rest else ""
        made.append(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{groups}}}{last}")
    made.append(f"(?!{known})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?")
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(made)})\b"


# (?:\G|(?<!x)) starts a match only where a run of x begins or the last match ended: elsewhere in
# the run it would fail as well. Possessive quantifiers (++) keep long runs linear.
BASE = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", None, 0.9, ("mail", "contact", "write"), "@"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", _small_parts, 0.6, ("ip", "host", "server", "address"), "."),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", lambda m: _digit_count(13, 19)(m) & luhn(m), 0.7, ("card", "visa", "credit", "payment")),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", _digit_count(9, 15), 0.7, ("phone", "call", "tel", "mobile"), "+"),
)
MORE = (
    Kind("iban", _iban_pattern(), mod97, 0.8, ("iban", "account", "bank")),
    Kind("ssn", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b", None, 0.3, ("ssn", "social", "security"), "-"),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _sums_before(sizes: Column, block: int = 256) -> Column:
    """For each of the sizes, the sum of those before it.

    Arrays are copied when they grow, so short blocks are summed on their own
    and then put behind each other.
    """
    none = F.struct(F.lit(0).alias("sum"), F.array().cast("array<int>").alias("before"))
    add = lambda done, size: F.struct((done["sum"] + size).alias("sum"), F.concat(done["before"], F.array(done["sum"])).alias("before"))
    put = lambda done, part: F.struct(
        (done["sum"] + part["sum"]).alias("sum"), F.concat(done["before"], F.transform(part["before"], lambda x: x + done["sum"])).alias("before")
    )
    blocks = F.transform(F.sequence(F.lit(1), F.size(sizes), F.lit(block)), lambda first: F.aggregate(F.slice(sizes, first, block), none, add))
    return F.aggregate(blocks, none, put, lambda done: done["before"])


def _spans(text: Column, kind: Kind) -> Column:
    """All matches of a kind that pass its check, as structs with positions from 0 in code points."""
    last = lambda part: F.substring(part, -CONTEXT_CHARS, CONTEXT_CHARS)

    def piece(before: Column, match: Column) -> Column:
        return F.struct(match.alias("match"), F.length(before).alias("lead"), F.length(match).alias("size"), last(before).alias("before"), last(F.concat(before, match)).alias("end"))

    def span(found: Column, piece: Column, i: Column) -> Column:
        start = found["at"][i] + piece["lead"]
        # no match is shorter than five signs, so eight pieces hold all of the context
        earlier = F.transform(F.slice(found["pieces"], F.greatest(F.lit(1), i - 7), F.least(F.lit(8), i)), lambda x: x["end"])
        context = F.lower(last(F.concat(F.array_join(earlier, ""), piece["before"])))
        near = reduce(lambda a, b: a | b, (context.contains(w) for w in kind.near), F.lit(False))
        return F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), (start + piece["size"]).alias("end"), (F.lit(kind.score) + F.when(near, 0.3).otherwise(0.0)).alias("score"))

    def located(matches: Column) -> Column:
        pieces = F.slice(F.zip_with(F.split(text, kind.pattern, -1), matches, piece), 1, F.size(matches))
        placed = _let(pieces, lambda p: F.struct(p.alias("pieces"), _let(F.transform(p, lambda x: x["lead"] + x["size"]), lambda sizes: _sums_before(sizes)).alias("at")))
        checked = lambda found: F.transform(found["pieces"], lambda x, i: F.when(kind.check(x["match"]) if kind.check else F.lit(True), span(found, x, i)))
        return F.array_compact(_let(placed, checked))

    none = F.array().cast(SPAN)
    found = _let(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), lambda matches: F.when(F.size(matches) > 0, located(matches)).otherwise(none))
    return F.when(text.contains(kind.needs), found).otherwise(none) if kind.needs else found


def personal_data(docs: DataFrame, text: str = "text", least: float = 0.5) -> DataFrame:
    """Add ``base_spans`` and ``more_spans`` to every row.

    Base spans are e-mail addresses, IP addresses, payment cards and phone
    numbers; they only have to pass their checks. The others (bank accounts,
    social security numbers) also need a score of ``least``. Spans come by
    kind, then by position. A null or empty text has none.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    base = F.concat(*(_spans(whole, kind) for kind in BASE))
    more = F.filter(F.concat(*(_spans(whole, kind) for kind in MORE)), lambda s: s["score"] >= least)
    return docs.withColumn("base_spans", base).withColumn("more_spans", more)


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
