"""Mixing sources to target weights by hash thresholds.

Every document has a fixed place, a hash of its id and text. A source fills its budget with the documents
whose places lie below a threshold, so that choosing them takes neither a sort nor a join. The threshold
comes from a histogram: sizes summed by source and range of places show in which range the budget ends,
and only that range is divided further. Where the next document no longer fits, those after it that still
do fill the gap by thresholds of their own.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propwatch.llm.columns import WHITE
from propwatch.session import shared_dir

PLACE_BITS = 62
BUCKET_BITS = 12       # a range is divided into so many buckets at a time, as a power of two
TOLERANCE = 0.001      # part of its target that a source may be short of


def size_of(text: Column) -> Column:
    """Number of words; 0 for null and empty texts."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{WHITE}]++")), F.lit(0)).cast("bigint")


def place_of(doc_id: Column, text: Column) -> Column:
    """A document's place among all, from 0 up to 2 to the power of ``PLACE_BITS``."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, text), 64 - PLACE_BITS)


def measured(docs: DataFrame, id_col: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """(doc_id, source, size, place) of every document, checkpointed, so that texts are read once."""
    shared_dir(docs.sparkSession)
    return docs.select(F.col(id_col).alias("doc_id"), F.col(source).cast("string").alias("source"), size_of(F.col(text)).alias("size"),
                       place_of(F.col(id_col), F.col(text)).alias("place")).checkpoint()


def source_sizes(rows: DataFrame) -> dict[str | None, int]:
    """Words of each source. Weights are set for each source, so there are few enough for the driver."""
    return {r["source"]: r["size"] for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}


def targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], share: float = 1.0,
            most: float = 2.0) -> dict[str | None, float]:
    """Words that each source gives to a mixture of ``share`` times all words.

    Shares follow the weights. No source gives more than ``most`` times its own words; what it can't give
    is shared out among the others, again by weight. Sources without a weight give nothing."""
    found = {s: Fraction(0) for s in sizes}
    still = [s for s in sizes if weights.get(s, 0) > 0]
    left = Fraction(share) * sum(sizes.values())
    while still:
        unit = left / sum(Fraction(weights[s]) for s in still)
        full = [s for s in still if unit * Fraction(weights[s]) > Fraction(most) * sizes[s]]
        for s in full or still:
            found[s] = Fraction(most) * sizes[s] if full else unit * Fraction(weights[s])
            left -= found[s]
        still = [s for s in still if s not in full] if full else []
    return {s: float(t) for s, t in found.items()}


@dataclass
class _Search:
    """Where a source's budget ends: ``left`` words of it are open behind the place ``after``, for documents of
    at most ``most`` words, in the range of places that begin with ``prefix`` when cut by ``above`` bits."""

    source: str | None
    left: int
    short: int
    most: int
    after: int = -1
    prefix: int = 0
    above: int = PLACE_BITS
    steps: list[tuple[int, int]] = field(default_factory=list)

    @property
    def shift(self) -> int:
        return max(0, self.above - BUCKET_BITS)

    def follow(self, bucket) -> bool:
        """Take in what the histogram shows; False when the search is over."""
        if bucket is None:                              # all that is left fits
            self.steps.append((self.most, 1 << PLACE_BITS))
            return False
        self.left -= bucket["before"]
        if self.left <= self.short:
            self.steps.append((self.most, (bucket["bucket"] << self.shift) - 1))
            return False
        if bucket["first"] < bucket["last"]:
            self.prefix, self.above = bucket["bucket"], self.shift
            return True
        # One document remains that doesn't fit; go on behind it with smaller ones.
        self.steps.append((self.most, bucket["first"] - 1))
        self.most, self.after = min(self.left, bucket["size"] - 1), bucket["first"]
        self.prefix, self.above = 0, PLACE_BITS
        return self.most > 0


def _budget_ends(rows: DataFrame, searches: list[_Search]) -> dict:
    """For each search the bucket in which its budget ends, if any: its number, the words before it, the first and
    last place in it and the size of a document there. One row per source reaches the driver."""
    state = rows.sparkSession.createDataFrame(
        [(s.source, s.left, s.most, s.after, s.prefix, s.above, s.shift) for s in searches],
        "of string, left bigint, most bigint, after bigint, prefix bigint, above int, shift int")
    inside = (F.col("size").between(1, F.col("most")) & (F.col("place") > F.col("after"))
              & (F.expr("shiftright(place, above)") == F.col("prefix")))
    buckets = (rows.join(F.broadcast(state), F.col("source").eqNullSafe(F.col("of"))).where(inside)
               .groupBy("source", "left", F.expr("shiftright(place, shift)").alias("bucket"))
               .agg(F.sum("size").alias("words"), F.min("place").alias("first"), F.max("place").alias("last"), F.min("size").alias("size")))
    so_far = F.sum("words").over(Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0))
    ends = buckets.withColumn("before", so_far - F.col("words")).where(F.col("before") + F.col("words") > F.col("left"))
    return {r["source"]: r["b"] for r in ends.groupBy("source").agg(
        F.min(F.struct("bucket", "before", "first", "last", "size")).alias("b")).collect()}


def plan(rows: DataFrame, weights: Mapping[str | None, float], share: float = 1.0, most: float = 2.0,
         tolerance: float = TOLERANCE) -> DataFrame:
    """One row per source: its size and target, how often all its documents are taken, and the steps
    {most, upto} by which some are taken once more: those of at most ``most`` words placed up to ``upto``.

    ``rows`` are those of :func:`measured`. Each round reads them once for all sources whose thresholds are
    still open; with buckets below the tolerance, as in large sources, the first round is the last."""
    sizes = source_sizes(rows)
    wanted = targets(sizes, weights, share, most)
    whole = {s: int(wanted[s] // n) if n else 0 for s, n in sizes.items()}
    searches = {s: _Search(s, int(wanted[s]) - whole[s] * n, int(tolerance * wanted[s]), n) for s, n in sizes.items()}
    still = [s for s in searches.values() if s.left > s.short]
    while still:
        ends = _budget_ends(rows, still)
        still = [s for s in still if s.follow(ends.get(s.source))]
    return rows.sparkSession.createDataFrame(
        [(s, n, wanted[s], whole[s], searches[s].steps) for s, n in sizes.items()],
        "of string, source_size bigint, target double, whole int, steps array<struct<most:bigint,upto:bigint>>")


def with_copies(rows: DataFrame, planned: DataFrame) -> DataFrame:
    """``rows`` with source_size, target and ``copies``, the number of times that the mixture takes the document."""
    more = F.exists("steps", lambda s: (F.col("size") <= s["most"]) & (F.col("place") <= s["upto"]))
    return (rows.join(F.broadcast(planned), F.col("source").eqNullSafe(F.col("of")))
            .withColumn("copies", F.col("whole") + more.cast("int")).drop("of", "whole", "steps"))


def mix(docs: DataFrame, weights: Mapping[str | None, float], share: float = 1.0, most: float = 2.0,
        id_col: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mixture itself: ``docs`` with each row as often as the mixture takes it, other columns kept.

    The same rows give the same mixture in any order and on any cluster. Null and empty texts have no words and
    come with the whole copies of their source; a null source is one of its own; rows that are equal in id and
    text are taken or left together; an empty table gives an empty mixture."""
    planned = plan(measured(docs, id_col, text, source), weights, share, most)
    rows = docs.select(F.struct("*").alias("doc"), F.col(source).cast("string").alias("source"), size_of(F.col(text)).alias("size"),
                       place_of(F.col(id_col), F.col(text)).alias("place"))
    return with_copies(rows, planned).select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")
