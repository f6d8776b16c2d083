"""URL filters by dated lists: every capture is judged by the entries in force when it was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_HOST = 253     # characters of the longest host name that DNS allows


def host(url: Column) -> Column:
    """The host of a URL in lower case, without user, port and final dot; null if it has none or one that is
    too long for a host."""
    name = F.regexp_extract(F.lower(url), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[0-9a-f:.]+\]|[^/?#:@\s]+)", 1)
    name = F.rtrim(name, F.lit("."))
    return F.when(F.length(name).between(1, MAX_HOST), name)


def intervals(entries: DataFrame) -> DataFrame:
    """List entries (list, domain, action, since) as validity intervals (list, domain, valid_from, valid_to).

    An ``add`` holds until the next entry of its list and domain, a ``remove`` ends it, and the last one is
    open. Of several on one date the removal counts. Entries without list, domain or date say nothing."""
    own = (entries.where("list is not null and domain is not null and since is not null").groupBy(
        "list", F.rtrim(F.lower("domain"), F.lit(".")).alias("domain"), F.col("since").cast("date").alias("valid_from"))
        .agg(F.bool_and(F.coalesce(F.col("action") == "add", F.lit(False))).alias("added")))
    later = F.lead("valid_from").over(Window.partitionBy("list", "domain").orderBy("valid_from"))
    return own.withColumn("valid_to", later).where("added").drop("added")


def judge(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url: str = "url", fetched: str = "fetched_at") -> DataFrame:
    """(id, host, fetched_on, lists, blocked) for every capture: the lists with an entry for its host, or for a domain above
    it, that was in force on the day it was fetched.

    Captures of one host and day get one answer. It is worked out once for each of these pairs and joined
    back, so that a host with a large share of all captures weighs no more than any other. Intervals are cut
    by month and meet only the days of their month, not a domain's whole history. URLs without a host and
    captures without a date match nothing; repeated rows stay."""
    own = captures.select(F.col(id_col), host(F.col(url)).alias("host"), F.col(fetched).cast("date").alias("fetched_on"))
    days = own.where("host is not null and fetched_on is not null").select("host", "fetched_on").distinct()
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))
    asked = days.select("host", "fetched_on", F.explode(above).alias("domain"), F.trunc("fetched_on", "month").alias("month"))
    first, last = (F.lit(d).cast("date") for d in captures.agg(*[f(F.col(fetched).cast("date")) for f in (F.min, F.max)]).first())
    end = F.least(F.coalesce(F.date_sub("valid_to", 1), last), last)     # an open interval lasts to the last capture
    by_month = intervals(entries).withColumn("end", end).where((F.col("valid_from") <= F.col("end")) & (F.col("end") >= first)).withColumn("month", F.explode(F.sequence(
        F.trunc(F.greatest("valid_from", first), "month"), F.trunc("end", "month"), F.expr("interval 1 month"))))
    # All captures of a month share few top-level domains; these are asked for only if a list names them.
    top = ~F.col("domain").contains(".")
    asked = asked.where(~top).unionByName(asked.where(top).join(by_month.where(top).select("domain").distinct(), "domain", "left_semi"))
    hits = (asked.join(by_month, ["domain", "month"]).where("fetched_on between valid_from and end")
            .groupBy("host", "fetched_on").agg(F.array_sort(F.collect_set("list")).alias("lists")))
    none = F.array().cast("array<string>")
    return own.join(hits, ["host", "fetched_on"], "left").select(
        id_col, "host", "fetched_on", F.coalesce("lists", none).alias("lists"), F.col("lists").isNotNull().alias("blocked"))
