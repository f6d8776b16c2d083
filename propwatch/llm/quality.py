"""Quality rules for documents: length, repetition and divergence from normal language.

A document is rejected when it is too short, repeats itself, or when its histogram of character
classes or of common words lies far, by Jensen-Shannon distance, from that of every language.
The language histograms are those of the corpus itself, taken over all its documents. Documents whose
language is unknown or has no histogram are judged by their character classes, not by their words.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propwatch.llm.columns import WHITE, let, row_key, words
from propwatch.session import shared_dir

# The most common words of languages that need not be learned from the corpus.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an",
    "en": "the of and to in a is that for it as was with be by on not he his but at are this have from or",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se",
}
# Letters of scripts without case count as lower-case ones, and so do the marks that letters carry.
LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
# Character classes besides those letters and white space; what is left over is the last class.
# Digits are not counted: one long number would outweigh a short text.
CLASSES = {"upper": r"\p{Lu}+", "mark": r"[.,;:!?'\"()-]+"}


@dataclass(frozen=True)
class Limits:
    """When a document fails. A histogram of fewer characters or words than the minimum says too
    little and is not judged."""

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    min_class_chars: int = 200
    max_class_distance: float = 0.18
    min_common_words: int = 100
    max_common_distance: float = 0.3
    learned_words: int = 25
    min_learned_docs: int = 20


@dataclass(frozen=True)
class Reference:
    """Shares of the character classes and of the common words in one language."""

    classes: list[float]
    common: dict[str, float] = field(default_factory=dict)


def class_counts(text: Column, n_space: Column) -> Column:
    """Characters of ``text`` by class, as doubles: lower-case letters, white space (``n_space``), each
    of ``CLASSES`` and all others."""
    def strip(rest: Column, patterns: list[str], counts: list[Column]) -> Column:
        if not patterns:
            return F.array(*[c.cast("double") for c in (*counts, F.length(rest))])
        return let(F.regexp_replace(rest, patterns[0], ""), lambda left: strip(
            left, patterns[1:], [*counts, F.length(rest) - F.length(left)]))

    plain = rf"[{LETTERS}{WHITE}]+"
    return let(F.regexp_replace(text, plain, ""), lambda rest: let(F.regexp_replace(rest, r"\p{Nd}+", ""), lambda left: strip(
        left, list(CLASSES.values()), [F.length(text) - F.length(rest) - n_space, n_space])))


def common_words(docs: DataFrame, limits: Limits = Limits(), text: str = "text", lang: str = "lang") -> dict[str, list[str]]:
    """The most common words of each language: those of ``COMMON_WORDS``, and for every other language with
    enough documents the words that make up the largest part of its documents.

    Only texts in other languages are read. Each document has the same weight, so that a long or
    repetitive one does not choose the words."""
    known = {name: line.split() for name, line in COMMON_WORDS.items()}
    other = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where(~F.col("lang").isin(list(known)))
    enough = [r["lang"] for r in other.groupBy("lang").count().where(F.col("count") >= limits.min_learned_docs).collect()]
    if enough:
        weighed = other.where(F.col("lang").isin(enough)).select("lang", words(F.col("text")).alias("w")).select(
            "lang", (F.lit(1e9) / F.size("w")).cast("bigint").alias("weight"), F.explode("w").alias("word"))
        ranked = weighed.where(F.col("word").rlike(f"^[{LETTERS}]+$")).groupBy("lang", "word").agg(F.sum("weight").alias("weight"))
        first = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("weight"), "word"))
        for r in ranked.withColumn("place", first).where(F.col("place") <= limits.learned_words).orderBy("lang", "place").collect():
            known.setdefault(r["lang"], []).append(r["word"])
    return known


def common_counts(tokens: Column, of_language: dict[str, list[str]]) -> Column:
    """How often each common word of any language occurs among ``tokens``: [{word, n}]."""
    known = sorted({w for own in of_language.values() for w in own})
    next_at = lambda c, d, i: F.when(i + 1 < F.size(d), F.array_position(c, F.get(d, i + 1))).otherwise(F.size(c) + 1)
    return let(F.sort_array(F.filter(tokens, lambda w: w.isin(known))), lambda c: let(
        F.array_distinct(c), lambda d: F.transform(d, lambda w, i: F.struct(
            w.alias("word"), (next_at(c, d, i) - F.array_position(c, w)).alias("n")))))


def language_references(counts: DataFrame, of_language: dict[str, list[str]]) -> dict[str, Reference]:
    """The histograms of each language with common words, from the counts of all its documents that
    pass the length and repetition rules: median shares of the character classes, so that documents
    full of symbols don't shift them, and mean shares of the common words.

    Only these shares reach the driver: a few dozen numbers per language at any corpus size."""
    own = counts.filter(F.col("lang").isin(list(of_language)) & ~F.col("base_failed"))
    total = F.aggregate("classes", F.lit(0.0), lambda a, c: a + c)
    shares = own.groupBy("lang").agg(F.sum("n_words").alias("n_words"), *[
        F.percentile_approx(F.col("classes")[i] / total, 0.5).alias(f"c{i}") for i in range(len(CLASSES) + 3)]).collect()
    found: dict[str, dict[str, int]] = {r["lang"]: {} for r in shares}
    own_words = F.concat_ws(" ", "lang", "c.word").isin([f"{name} {w}" for name, line in of_language.items() for w in line])
    for r in own.select("lang", F.explode("common").alias("c")).where(own_words).groupBy("lang", "c.word").agg(
            F.sum("c.n").alias("n")).collect():
        found[r["lang"]][r["word"]] = r["n"]
    result = {}
    for r in sorted(shares, key=lambda r: r["lang"]):
        classes = [r[f"c{i}"] for i in range(len(CLASSES) + 3)]
        result[r["lang"]] = Reference([c / math.fsum(classes) for c in classes], {
            w: found[r["lang"]].get(w, 0) / r["n_words"] for w in of_language[r["lang"]]})
    return result


def _gap(p: Column, q: Column) -> Column:
    """One bin's part of twice the Jensen-Shannon divergence in bits."""
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    return let((p + q) / 2, lambda m: part(p, m) + part(q, m))


def _literal(refs: list[Reference]) -> Column:
    """The references as an array of {classes, common}."""
    return F.array(*[F.struct(
        F.array(*[F.lit(float(c)) for c in r.classes]).alias("classes"),
        F.create_map(*[F.lit(x) for w, q in r.common.items() for x in (w, float(q))]).cast("map<string,double>").alias("common")) for r in refs])


def _add(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, v: a + v)


def _class_distance(classes: Column, ref: Column) -> Column:
    gaps = let(F.greatest(_add(classes), F.lit(1.0)), lambda total: _add(F.zip_with(
        classes, ref["classes"], lambda c, q: _gap(c / total, q))))
    return F.sqrt(F.greatest(gaps / 2, F.lit(0.0)))


def _common_distance(common: Column, n_words: Column, ref: Column) -> Column:
    """Distance over the language's common words and one bin for all other words."""
    pairs = let(F.filter(F.transform(common, lambda c: F.struct(
        (c["n"] / n_words).alias("p"), F.try_element_at(ref["common"], c["word"]).alias("q"))),
        lambda x: x["q"].isNotNull()), lambda mine: F.struct(
            _add(F.transform(mine, lambda x: _gap(x["p"], x["q"]))).alias("gap"),
            _add(F.transform(mine, lambda x: x["p"])).alias("p"), _add(F.transform(mine, lambda x: x["q"])).alias("q")))
    # A word that the document lacks adds its whole share to the gap.
    return let(_add(F.map_values(ref["common"])), lambda known: let(pairs, lambda s: F.sqrt(F.greatest(F.lit(0.0), (
        s["gap"] + known - s["q"] + _gap(1 - s["p"], 1 - known)) / 2))))


def _repeated_words(tokens: Column, window: int) -> Column:
    """Words inside windows of ``window`` words that occur twice or more in the document.

    Windows are compared by 64-bit hashes. To find equal ones, each hash gives its last digits to
    the window's place, so that sorting plain numbers brings equal windows together."""
    def covered(starts: Column) -> Column:
        zero = F.lit(0).cast("bigint")
        return F.aggregate(starts, F.struct(zero.alias("end"), zero.alias("n")), lambda a, s: F.struct(
            (s + window).alias("end"), (a["n"] + s + window - F.greatest(a["end"], s)).alias("n")), lambda a: a["n"])

    def starts(keys: Column, places: Column) -> Column:
        place = lambda x: F.pmod(x, places)
        # Neighbours with one hash differ by less than ``places``; few others do, and the whole hashes tell.
        close = lambda o: F.filter(o, lambda x, i: F.coalesce(F.get(o, i + 1) - x < places, F.lit(False)) | F.coalesce(
            x - F.get(o, i - 1) < places, F.lit(False)))
        key = lambda x: F.get(keys, place(x).cast("int"))
        same = lambda o, x, i: F.coalesce(key(F.get(o, i)) == key(x), F.lit(False))
        twice = lambda o: F.filter(o, lambda x, i: same(o, x, i - 1) | same(o, x, i + 1))
        # Quartered first, so that neither taking off the last digits nor a difference leaves a long's range.
        mixed = F.transform(keys, lambda k, i: let(F.shiftright(k, 2), lambda q: q - F.pmod(q, places) + i))
        return F.sort_array(F.transform(let(let(F.sort_array(mixed), close), twice), place))

    hashed = F.transform(tokens, lambda w: F.xxhash64(w))
    keys = let(hashed, lambda h: F.transform(F.sequence(F.lit(0), F.size(h) - window), lambda i: F.xxhash64(
        *[F.get(h, i + k) for k in range(window)])))
    return F.when(F.size(tokens) > window, let(keys, lambda k: F.when(
        F.size(F.array_distinct(k)) < F.size(k), covered(starts(k, F.size(k).cast("bigint")))).otherwise(0))).otherwise(0)


def document_counts(docs: DataFrame, of_language: dict[str, list[str]], limits: Limits = Limits(), id_col: str = "doc_id", text: str = "text",
                    lang: str = "lang") -> DataFrame:
    """One small row per document with all that its text is judged by, checkpointed."""
    shared_dir(docs.sparkSession)
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(f"[^{WHITE}]"))
    counted = docs.select(
        F.col(id_col).alias("doc_id"), row_key(F.col(id_col), F.col(text)).alias("key"), F.col(lang).alias("lang"),
        let(words(whole), lambda w: F.struct(
            F.size(w).cast("bigint").alias("n_words"), F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
            _repeated_words(w, limits.repeat_window).cast("bigint").alias("n_repeat_words"),
            common_counts(w, of_language).alias("common"), let(F.length(F.array_join(w, "")), lambda n: class_counts(
                whole, F.length(whole) - n)).alias("classes"))).alias("w"),
        F.regexp_count(whole, F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines")).checkpoint()
    failed = (F.col("w.n_words") < limits.min_words) | (
        100 * F.col("w.n_repeat_words") > limits.max_repeat_percent * F.col("w.n_words"))
    return counted.select("doc_id", "key", "lang", "w.*", "n_symbols", "n_dup_lines", failed.alias("base_failed"))


def judged_documents(docs: DataFrame, references: dict[str, Reference] | None = None, limits: Limits = Limits(),
                   id_col: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """The rows of :func:`quality_report` with the ``key`` of their document."""
    of_language = common_words(docs, limits, text, lang) if references is None else {
        name: list(r.common) for name, r in references.items()}
    counts = document_counts(docs, of_language, limits, id_col, text, lang)
    references = language_references(counts, of_language) if references is None else references
    refs = list(references.values())
    near = lambda one: F.array_min(F.transform(_literal(refs), one)) if refs else F.lit(0.0)
    judged = counts.withColumns({
        "class_distance": F.when(F.aggregate("classes", F.lit(0.0), lambda a, c: a + c) >= limits.min_class_chars,
                                 near(lambda r: _class_distance(F.col("classes"), r))),
        "common_distance": F.when(F.col("n_words") >= limits.min_common_words,
                                  near(lambda r: _common_distance(F.col("common"), F.col("n_words"), r)))})
    known = F.coalesce(F.col("lang").isin(list(references)), F.lit(False))
    normal = ((F.coalesce("class_distance", F.lit(0.0)) <= limits.max_class_distance)
              & (~known | (F.coalesce("common_distance", F.lit(0.0)) <= limits.max_common_distance)))
    return judged.select("key", "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", (~F.col("base_failed") & normal).alias("kept"),
                         "class_distance", "common_distance")


def quality_report(docs: DataFrame, references: dict[str, Reference] | None = None, limits: Limits = Limits(),
                   id_col: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """One row per document with its counts, distances and verdict.

    The texts are read once, but those in languages outside ``COMMON_WORDS`` twice: their counts are
    checkpointed, and both ``references`` (unless given) and the verdicts come from them. A null text
    counts as one without words; equal rows are judged alike; where the language is unknown or has no
    reference, its common words don't count. Other columns of ``docs`` are ignored, whatever their names."""
    return judged_documents(docs, references, limits, id_col, text, lang).drop("key")


def keep_good(docs: DataFrame) -> DataFrame:
    """``docs`` without those that fail. Rows equal in id and text stay if one of them passes."""
    good = judged_documents(docs).where("kept").select("key").distinct()
    return docs.join(good, row_key(docs["doc_id"], docs["text"]) == good["key"], "left_semi")
