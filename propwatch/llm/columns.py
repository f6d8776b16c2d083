"""Column helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space, as a regular-expression class body.
WHITE = r"\x20\x09-\x0D"


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def row_key(doc_id: Column, text: Column) -> Column:
    """What tells a document's row from others, also where ids repeat or are null: rows with one key are copies.
    Keys sort by id, those without one last."""
    return F.struct(doc_id.isNull().alias("no_id"), doc_id.alias("id"), F.xxhash64(text).alias("text"))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, f"[{WHITE}]+"), "")


def running(values: Column, combine, block: int = 256) -> Column:
    """All prefixes of an array of longs (none below 0), combined by an associative function.

    Each result is appended to a growing array, which copies it; the array is therefore cut into blocks
    that start from what the blocks before come to, so that a million values stay cheap."""
    zero, none = F.lit(0).cast("bigint"), F.array().cast("array<bigint>")

    def prefixes(array: Column, start: Column) -> Column:
        return F.aggregate(array, F.struct(start.alias("last"), none.alias("all")), lambda a, v: let(
            combine(a["last"], v), lambda n: F.struct(n.alias("last"), F.concat(a["all"], F.array(n)).alias("all"))),
            lambda a: a["all"])

    def from_blocks(blocks: Column) -> Column:
        whole = F.transform(blocks, lambda b: F.aggregate(b, zero, combine))
        return let(prefixes(whole, zero), lambda ends: F.flatten(F.transform(
            blocks, lambda b, i: prefixes(b, F.coalesce(F.get(ends, i - 1), zero)))))

    cut = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / block).cast("int")),
                      lambda i: F.slice(values, i * block + 1, block))
    return F.when(F.size(values) > 0, let(cut, from_blocks)).otherwise(none)


def between(text: Column, ranges: Column, use, block: int = 2048) -> Column:
    """``use(piece, range)`` for the piece of ``text`` in each range {from, to} of characters.

    Finding a place in a text means stepping through all before it; with the text cut into blocks
    once, a piece costs its own length and no more."""
    def piece(blocks: Column, r: Column) -> Column:
        first = F.floor(r["from"] / block)
        count = F.floor(r["to"] / block) - first + 1
        joined = F.array_join(F.slice(blocks, (first + 1).cast("int"), count.cast("int")), "")
        return F.substring(joined, (r["from"] - first * block + 1).cast("int"), (r["to"] - r["from"]).cast("int"))

    return let(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block}}}"), 0),
               lambda blocks: F.transform(ranges, lambda r: use(piece(blocks, r), r)))


def matches(text: Column, pattern: str, context: int = 40) -> Column:
    """All matches of ``pattern``: [{start, end, value, before, after}], in characters, the end exclusive, with
    the ``context`` characters of text on either side, other matches included."""
    def around(piece: Column, r: Column) -> Column:
        return let(piece, lambda p: F.struct(
            r["start"].alias("start"), r["end"].alias("end"), r["value"].alias("value"),
            F.substring(p, F.lit(1), (r["start"] - r["from"]).cast("int")).alias("before"),
            F.substring(p, (r["end"] - r["from"] + 1).cast("int"), F.lit(context)).alias("after")))

    def located(x: Column) -> Column:
        lengths = F.transform(x["found"], lambda m, i: (F.length(m) + F.length(F.get(x["gaps"], i))).cast("bigint"))
        ranges = lambda ends: F.transform(x["found"], lambda m, i: let(F.get(ends, i) - F.length(m), lambda start: F.struct(
            F.greatest(start - context, F.lit(0)).alias("from"), (F.get(ends, i) + context).alias("to"),
            start.alias("start"), F.get(ends, i).alias("end"), m.alias("value"))))
        searched = F.when(F.size(x["found"]) > 0, text).otherwise("")
        return between(searched, let(running(lengths, lambda a, b: a + b), ranges), around)

    return let(F.struct(F.regexp_extract_all(text, F.lit(pattern), 0).alias("found"),
                        F.split(text, pattern).alias("gaps")), located)
