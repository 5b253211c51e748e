"""Personal data in texts: patterns propose, checksums confirm, context scores.

Everything is built from SQL functions. A pattern's matches and the text
between them come from ``regexp_extract_all`` and ``split``, and their running
lengths give each match's position, so no text leaves the JVM.

The patterns are possessive and start only where a run of their first
character class starts. They find the same leftmost, non-overlapping matches
as the plain forms, in time linear in the text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestgrid.llm.stages import free_name

LABEL = "[A-Za-z0-9-]"
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@" + LABEL + r"++\." + LABEL
         + r"(?:" + LABEL + r"|\.(?=" + LABEL + r"))*+")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])"
SECRET = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}+"

#: Lower-case words that make a candidate likelier within CONTEXT code points before it.
CONTEXT_WORDS = {
    "iban": "iban|account|konto|compte|cuenta|bank",
    "secret": "key|token|secret|password|passwd|pwd|credential|bearer|auth",
}
CONTEXT = 40
#: Text between two matches of one chain, such as the parts of a token or the
#: items of a list: no letter or digit, or a short part of a token between dots.
JOINT = r"^(?:[^\p{L}\p{N}]*+|\.[A-Za-z0-9+/_-]{1,31}\.)$"


#: Code points in a block of text; a span is cut from its block, not from the whole text.
BLOCK = 1000


@dataclass(frozen=True)
class Kind:
    """``gate``: a pattern without which the text has no match (skips the
    search); ``base``: a confirmed match counts whatever its context."""
    name: str
    pattern: str
    gate: str
    base: bool


KINDS = (
    Kind("email", EMAIL, "@", True),
    Kind("ip", IP, ".", True),
    Kind("card", CARD, "", True),
    Kind("phone", PHONE, "+", True),
    Kind("iban", IBAN, "", False),
    Kind("secret", SECRET, "", False),
)
#: The least score at which a kind that needs context is reported.
LEAST_SCORE = 0.7


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a digit string passes the Luhn checksum."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(places, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def mod97(iban: Column) -> Column:
    """Whether an account number passes the ISO 7064 mod-97 check."""
    plain = F.regexp_replace(iban, " ", "")
    turned = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))
    # 0-9 stand for themselves, A-Z for 10 to 35
    code = lambda c: F.when(F.ascii(c) >= 65, F.ascii(c) - 55).otherwise(F.ascii(c) - 48)
    return F.aggregate(
        F.filter(F.split(turned, ""), lambda c: c != ""), F.lit(0),
        lambda r, c: (r * F.when(code(c) > 9, 100).otherwise(10) + code(c)) % 97) == 1


def confirmed(kind: str, value: Column) -> Column:
    """The checksum or range rule of a kind."""
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
        return value.rlike(rf"^{part}\.{part}\.{part}\.{part}$")
    if kind == "card":
        digits = digits_of(value)
        return F.when(F.length(digits).between(13, 19), luhn(digits)).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(digits_of(value)).between(9, 15)
    if kind == "iban":
        return mod97(value)
    if kind == "secret":  # a key mixes digits with letters
        return value.rlike("[0-9].*[0-9].*[0-9]") & value.rlike("[A-Za-z].*[A-Za-z].*[A-Za-z]")
    return F.lit(True)


def score(kind: Kind, before: Column) -> Column:
    """0.9 for a kind whose form or checksum is telling by itself; others
    start at 0.5 and gain 0.3 from a context word just before the match, or
    before the chain of matches that it continues."""
    if kind.base:
        return F.lit(0.9)
    near = F.lower(before).rlike(f"(?:{CONTEXT_WORDS[kind.name]})")
    start = 0.7 if kind.name == "iban" else 0.5
    return F.lit(start) + F.when(near, 0.3).otherwise(0.0)


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where a value used many times is computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(items: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Each item merged with all before it. Every pass doubles how far back
    the items reach, so n of them take log2(n) passes, and none is copied
    more often than that."""
    def reach(acc: Column, far: Column) -> Column:
        return F.when(far < F.size(acc), F.transform(acc, lambda x, i: F.when(
            i >= far, merge(F.get(acc, i - far), x)).otherwise(x))).otherwise(acc)

    return F.aggregate(F.array(*[F.lit(1 << k) for k in range(30)]), items, reach)


def spans_of(text: Column, kind: Kind) -> Column:
    """array<struct<kind, start, end, score>>: confirmed matches in text order,
    positions in code points, end exclusive."""
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    # between[i] is the text before match i
    placed = F.arrays_zip(found.alias("value"), F.split(text, kind.pattern, -1).alias("before"))
    span = "struct<kind:string,start:int,end:int,score:double>"

    def place(x: Column, i: Column) -> Column:
        """The end of match i if its part of the text came first, and i if a chain starts there."""
        chained = F.lit(True) if kind.base else (i > 0) & x["before"].rlike(JOINT)
        return F.struct((F.length(x["before"]) + F.coalesce(F.length(x["value"]), F.lit(0))).alias("end"),
                        F.when(chained, 0).otherwise(i).alias("chain"))

    def confirm(parts: Column, places: Column) -> Column:
        def one(x: Column, i: Column) -> Column:
            at = F.get(places, i)
            context = F.right(F.get(parts, at["chain"])["before"], F.lit(CONTEXT))
            found = F.struct(F.lit(kind.name), at["end"] - F.length(x["value"]), at["end"], score(kind, context)).cast(span)
            return F.when(x["value"].isNotNull() & confirmed(kind.name, x["value"]), found)

        return F.filter(F.transform(parts, one), lambda s: s["score"] >= LEAST_SCORE)

    likely = bind(placed, lambda parts: bind(
        running(F.transform(parts, place), lambda a, b: F.struct(
            (a["end"] + b["end"]).alias("end"), F.greatest(a["chain"], b["chain"]).alias("chain"))),
        lambda places: confirm(parts, places)))
    gate = F.contains(text, F.lit(kind.gate)) & text.rlike(kind.pattern) if kind.gate else text.rlike(kind.pattern)
    return F.when(gate, likely).otherwise(empty)


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``pii_<kind>`` for each kind, holding its spans.

    A null or empty text has none. Kinds are searched independently, so spans
    of different kinds may overlap.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.withColumns({f"pii_{k.name}": spans_of(text, k) for k in KINDS})


def spans_text(*columns: str) -> Column:
    """kind:start:end of every span of the columns, in their order, comma-joined."""
    return F.array_join(F.transform(F.concat(*columns), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span in ``text_col`` replaced by its kind in angle
    brackets, such as ``<EMAIL>``. Overlapping spans become one, named after
    the first. Texts without spans, nulls included, stay as they are."""
    text = F.col(text_col)
    spans = free_name(docs, "spans")
    found = docs.withColumn(spans, F.array_sort(F.concat(*[
        F.transform(spans_of(F.coalesce(text, F.lit("")), k), lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))) for k in KINDS])))

    def masked(spans: Column, ends: Column, blocks: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            first = F.floor(start / BLOCK).cast("int")
            near = F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1)
            return F.substr(F.array_join(near, ""), start % BLOCK + 1, end - start)

        def part(s: Column, i: Column) -> Column:
            done = F.when(i > 0, F.get(ends, i - 1)).otherwise(0)
            return F.when(s["start"] >= done, F.concat(between(done, s["start"]), F.lit("<"), F.upper(s["kind"]), F.lit(">")))

        return F.concat(F.array_join(F.transform(spans, part), ""), F.substr(text, F.element_at(ends, -1) + 1, F.length(text)))

    clean = bind(F.col(spans), lambda spans: bind(
        running(F.transform(spans, lambda s: s["end"]), F.greatest), lambda ends: bind(
            F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)), lambda blocks: masked(spans, ends, blocks))))
    return found.withColumn(text_col, F.when(F.size(spans) > 0, clean).otherwise(text)).select(docs.columns)
