"""Secrets in documents: long tokens, values with a secret-like name and passwords in URLs are candidates, and a
random forest removes the false ones."""

from __future__ import annotations

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propwatch.llm.columns import matches

# Words that code and prose are made of; a secret contains few of them.
DICTIONARY = ("the and for with that this from have not are was you one all can has but get set new key name type value "
              "data file path test user list text time page line code main http https www com org html json index table "
              "der die und ein ich nicht sch ung keit heit lich les des une que ment tion los las por para con ing ion est").split()
NAMES = "token|secret|pass|pwd|api|key|auth|credential|bearer|private"
HARMLESS = "example|sample|dummy|placeholder|test|hash|commit|checksum|digest|uuid"


def _candidate_pattern() -> str:
    """Long tokens, and values of any length and alphabet by what stands before them.

    Most places fail at the first, short look back; only after a quote, a sign or a space is a name looked for."""
    name = rf"(?i:{NAMES})[\w.-]{{0,40}}"
    # A quote opens a value after a space, a sign or a string prefix; one after a word closes it.
    quoted = [rf"(?<={q})(?<=[\s=:(,\[{{>][A-Za-z@$]{{0,2}}{q})(?<={name}[\"'`]?[^\r\n\"'`]{{0,40}}{q})(?:\\.|[^{q}\\\r\n])++(?={q})"
              for q in "\"'`"]
    # Without quotes a value ends at white space, at the next assignment or tag, and before closing signs.
    end = r"[;&,]\s?[\w.-]++=|</|[\"'`;,)\]}>.]{1,6}(?:\s|$)"
    plain = rf"(?![\"'`=>]|[A-Za-z@$]{{1,2}}[\"'`]|[A-Za-z][A-Za-z0-9+.-]*+://)(?:(?!{end})\S)++"
    assigned = rf"(?<=[\s=:>])(?<=[=:>][ \t]{{0,4}})(?<={name}[\"'`)\]]{{0,2}}[ \t]{{0,4}}[=:>]{{1,2}}[ \t]{{0,4}}){plain}"
    bearer = rf"(?<=[ \t])(?<=(?i:bearer)[ \t]{{1,4}}){plain}"
    in_url = r"(?<=:)(?<=://[^\s/:@\"'`<>]{0,255}:)[^\s/\"'`<>]+(?=@)"
    return "|".join([in_url, *quoted, assigned, bearer, "[A-Za-z0-9+/_-]{16,}+"])


CANDIDATE = _candidate_pattern()
MAX_FINDINGS = 20_000      # labelled findings to learn from
MIN_PROBABILITY = 0.5


def candidates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """One row per possible secret in a text: doc_id, path, start, end, value and the 40 characters before and after."""
    found = matches(F.coalesce(F.col(text), F.lit("")), CANDIDATE)
    return docs.select(F.col(id_col).alias("doc_id"), F.col(path).alias("path"), F.explode(found).alias("m")).select(
        "doc_id", "path", "m.*")


def _features() -> dict[str, Column]:
    value = F.col("value")
    share = lambda pattern: F.length(F.regexp_replace(value, pattern, "")) / F.length(value)
    changes = F.length(F.regexp_replace(value, "(?<=[a-z])(?![a-z])|(?<=[A-Z])(?![A-Z])|(?<=[0-9])(?![0-9])", " ")) - F.length(value)
    near = lambda side, words: F.coalesce(F.lower(side).rlike(words), F.lit(False)).cast("double")
    return {
        "length": F.least(F.length(value), F.lit(200)).cast("double"),
        "changes": changes / F.length(value),
        "digits": 1 - share("[0-9]"), "upper": 1 - share("[A-Z]"), "beyond_hex": share("[0-9a-fA-F]"),
        "distinct": F.size(F.array_distinct(F.split(value, ""))) / F.length(value),
        "dictionary": 1 - F.length(F.regexp_replace(F.lower(value), "|".join(sorted(DICTIONARY, key=len, reverse=True)), "")) / F.length(value),
        "test_path": near(F.col("path"), "test|example|sample|doc|fixture"),
        "named": near(F.col("before"), NAMES), "assigned": near(F.col("before"), "[=:]\\s*[\"']?$"),
        "in_url": near(F.col("before"), "://[^\\s/]*:$"), "spaces": share("\\S"), "signs": share("[A-Za-z0-9\\s]"),
        "harmless": near(F.concat_ws(" ", "before", "after"), HARMLESS),
    }


def fit(labelled: DataFrame, max_findings: int = MAX_FINDINGS, seed: int = 11) -> PipelineModel | None:
    """A forest from labelled findings: candidates with a ``label`` of 1 (secret) or 0.

    Of more than ``max_findings`` those with the smallest hashes are taken, the same in every run.
    None if there are not both kinds of labels."""
    own = labelled.where(F.col("label").isin(0, 1)).orderBy(F.xxhash64("value", "doc_id", "start")).limit(max_findings)
    rows = own.select(F.col("label").cast("double").alias("label"), *[c.alias(n) for n, c in _features().items()]).checkpoint()
    if rows.select("label").distinct().count() < 2:
        return None
    model = Pipeline(stages=[VectorAssembler(inputCols=list(_features()), outputCol="features"), RandomForestClassifier(
        numTrees=20, maxDepth=6, seed=seed)]).fit(rows)
    # A fitted stage keeps a summary of its training, and with it the session, which can't be sent to tasks; a copy doesn't.
    return PipelineModel([stage.copy() for stage in model.stages])


def scan(docs: DataFrame, model: PipelineModel | None, id_col: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """(doc_id, start, end, value, probability) of every candidate that the model takes for a secret.

    Null and empty texts have none; a null path counts as an ordinary one; repeated rows give repeated
    findings. Without a model all candidates stay, with a null probability."""
    found = candidates(docs, id_col, text, path)
    if model is None:
        return found.select("doc_id", "start", "end", "value", F.lit(None).cast("double").alias("probability"))
    judged = model.transform(found.withColumns(_features())).withColumn("probability", vector_to_array("probability")[1])
    return judged.where(F.col("probability") >= MIN_PROBABILITY).select("doc_id", "start", "end", "value", "probability")
