"""Personal data in texts: patterns propose spans, checksums confirm them, words nearby adjust the score."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propwatch.llm.columns import between, let, matches, running

SPAN = "array<struct<start:bigint,rank:int,end:bigint,kind:string,value:string,score:double>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _chars(value: Column) -> Column:
    return F.array_remove(F.split(value, ""), "")


def luhn(digits: Column) -> Column:
    """True if the last digit of ``digits`` is the check digit of the others."""
    single = lambda c, i: let(c.cast("int") * (1 + i % 2), lambda v: v - F.when(v > 9, 9).otherwise(0))
    return F.aggregate(F.transform(F.reverse(_chars(digits)), single), F.lit(0), lambda a, v: a + v) % 10 == 0


def mod_97(code: Column) -> Column:
    """True if an account number's check digits hold: moved to the end, with letters as 10 to 35, it leaves 1."""
    moved = F.concat(F.substring(code, 5, 64), F.substring(code, 1, 4))
    return F.aggregate(_chars(moved), F.lit(0), lambda a, c: F.when(
        c.rlike("[0-9]"), (a * 10 + F.ascii(c) - 48) % 97).otherwise((a * 100 + F.ascii(c) - 55) % 97)) == 1


# Countries by the length of their account numbers.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """Account numbers in groups of four, as long as their country has them, so that a word or a second number
    after one is not taken in; those of other countries may have any length."""
    def fixed(length: int, countries: str) -> str:
        groups, rest = divmod(length - 4, 4)
        return f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{groups}}}" + (f" ?[A-Z0-9]{{{rest}}}" if rest else "")

    known = "|".join(IBAN_LENGTHS.values()).replace(" ", "|")
    other = f"(?!{known})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?"
    return "(?<![A-Za-z0-9])(?:" + "|".join([*(fixed(n, c) for n, c in IBAN_LENGTHS.items()), other]) + ")(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data. ``hint`` is a cheap pattern that every text with such data matches;
    a span counts if ``check`` holds and its score, raised by ``near`` words around it, reaches the limit.

    Patterns take runs of characters whole (possessively) and start them only where a run or the
    search starts, which finds the same spans as plain ones without trying every start in a long run."""

    name: str
    pattern: str
    hint: str
    check: Callable[[Column], Column]
    score: float
    near: str


KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         lambda v: F.lit(True), 0.9, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", lambda v: F.forall(
        F.split(v, r"\."), lambda p: p.rlike("^0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")), 0.6,
         "address|server|host|login"),
    Kind("card", "[0-9](?:[ -]?[0-9])++", "[0-9][ -]?[0-9]", lambda v: let(_digits(v), lambda d: F.when(
        F.length(d).between(14, 19), luhn(d)).otherwise(False)), 0.7, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", lambda v: F.length(_digits(v)).between(10, 15), 0.6,
         "phone|call|mobile|tel"),
    Kind("iban", _iban_pattern(), "[A-Z]{2}[0-9]{2}", lambda v: mod_97(F.replace(v, F.lit(" "), F.lit(""))), 0.8, "iban|account|bank|transfer"),
    Kind("ssn", "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "[0-9]-[0-9]{2}-[0-9]",
         lambda v: ~v.rlike("^(000|666|9)|-00-|-0000$"), 0.3, "social|security|ssn"),
)
MIN_SCORE = 0.5
NEAR_SCORE = 0.3
CONTEXT = 40               # characters on either side of a span, and at most between the entries of a list


def _named(found: Column, near: Callable[[Column], Column]) -> Column:
    """An odd number for each match that has a word nearby or continues a list of matches after one that has.

    Each match with a word gives an odd number, each that starts anew an even one, both rising by place;
    the largest so far tells which came last."""
    apart = lambda m, i: m["start"] - F.get(found, i - 1)["end"] > CONTEXT
    return running(F.transform(found, lambda m, i: F.when(near(m), 2 * i + 3).when(apart(m, i), 2 * i + 2).otherwise(0).cast(
        "bigint")), lambda a, b: F.greatest(a, b))


def _spans_of(text: Column, kind: Kind, rank: int) -> Column:
    """All confirmed spans of one kind."""
    near = lambda m: F.lower(F.concat_ws(" ", m["before"], m["after"])).rlike(kind.near)
    scored = lambda m, named: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind.name).alias("kind"),
        m["value"].alias("value"), F.least(F.lit(1.0), kind.score + F.when(named, NEAR_SCORE).otherwise(0.0)).alias("score"))

    def all_scored(found: Column) -> Column:
        if kind.score >= MIN_SCORE:
            return F.transform(found, lambda m: scored(m, near(m)))
        return let(_named(found, near), lambda named: F.transform(found, lambda m, i: scored(m, F.get(named, i) % 2 == 1)))

    return F.when(text.rlike(kind.hint), F.filter(let(matches(text, kind.pattern, CONTEXT), all_scored), lambda s: (
        s["score"] >= MIN_SCORE) & kind.check(s["value"]))).otherwise(F.array().cast(SPAN))


def find(text: Column) -> Column:
    """Personal data in ``text`` by start, then kind: [{start, rank, end, kind, value, score}], in characters, the
    end exclusive. Spans of different kinds may overlap. Null and empty texts have none."""
    whole = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*[_spans_of(whole, k, i) for i, k in enumerate(KINDS)]))


def spans_by_kind(text: Column, kinds: tuple[str, ...]) -> Column:
    """{all: every span, chosen: those of ``kinds``, counts: {kind: number of spans} of each of them}."""
    def count(spans: Column, kind: str) -> Column:
        return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("bigint").alias(kind)

    return let(find(text), lambda s: F.struct(
        s.alias("all"), F.filter(s, lambda x: x["kind"].isin(list(kinds))).alias("chosen"),
        F.struct(*[count(s, k) for k in kinds]).alias("counts")))


def mask(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one."""
    def rebuilt(ends: Column) -> Column:
        before = lambda i: F.coalesce(F.get(ends, i - 1), F.lit(0).cast("bigint"))
        last = F.element_at(ends, -1)
        kept = F.transform(spans, lambda s, i: F.when(s["start"] >= before(i), F.struct(
            before(i).alias("from"), s["start"].alias("to"), F.upper(s["kind"]).alias("kind"))))
        return F.concat(
            F.array_join(between(text, F.filter(kept, lambda k: k.isNotNull()), lambda piece, k: F.concat(
                piece, F.lit("["), k["kind"], F.lit("]"))), ""),
            F.array_join(between(text, F.array(F.struct(last.alias("from"), F.length(text).cast("bigint").alias("to"))),
                                 lambda piece, k: piece), ""))

    ends = running(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
    return F.when(F.size(spans) > 0, let(ends, rebuilt)).otherwise(text)


def redact(docs: DataFrame, text: str = "text", n_chars: str = "n_chars") -> DataFrame:
    """``docs`` with personal data masked, and ``n_chars`` set to the new length if there is such a column.

    Works row by row: null texts stay null, repeated rows are treated alike, other columns are kept."""
    clean = docs.withColumn(text, let(find(F.col(text)), lambda s: mask(F.col(text), s)))
    return clean.withColumn(n_chars, F.length(text).cast(docs.schema[n_chars].dataType)) if n_chars in docs.columns else clean
