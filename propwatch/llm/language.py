"""Language of texts by error-correcting output codes over character n-grams.

Every language has a codeword. For each of its bits, a binary classifier weighs n-grams by how much
more likely they are in the languages with a 1 than in those with a 0. Decoding compares a text's
margins with every codeword, each bit by how well it tells that language apart, so that a few wrong
bits don't change the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAMS = (1, 2, 3)
BUCKETS = 1 << 14        # n-grams are hashed into so many
CHUNK = 1 << 20          # bytes of a text that are counted at once
SURE = 0.6               # a lower score marks the answer as ambiguous


def gram_counts(text: bytes) -> np.ndarray:
    """How often each bucket's n-grams occur in the letters of ``text``, all else counted as one space."""
    counts = np.zeros(BUCKETS, np.int64)
    raw = np.frombuffer(text, np.uint8)
    for at in range(0, len(raw), CHUNK):
        b = raw[at:at + CHUNK] | 0x20       # lower-cases ASCII letters
        letter = (b >= 97) & (b <= 122) | (b >= 128)
        b = np.where(letter, b, 32)
        b = np.concatenate(([32], b[letter | np.append(True, letter[:-1])], [32])).astype(np.uint32)
        for n in GRAMS:
            code = np.zeros(max(0, len(b) - n + 1), np.uint32)
            for k in range(n):
                code = (code + b[k:k + len(code)]) * np.uint32(0x9E3779B1)
            counts += np.bincount(code >> np.uint32(32 - BUCKETS.bit_length() + 1), minlength=BUCKETS)
    return counts


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """A codeword of -1 and 1 for each of ``n`` classes: one row each, no bit alike for all of them, and the
    closest two rows as far apart as a few hundred random draws allow."""
    if n < 2:
        return np.ones((n, 1), np.int64)
    if n <= 5:      # every way to part the classes in two
        return np.array([[1 if (c >> i) & 1 else -1 for c in range(1, 1 << (n - 1))] for i in range(n)])
    rng, best, code = np.random.default_rng(seed), -1, None
    for _ in range(300):
        drawn = rng.choice([-1, 1], (n, 15 + 5 * n.bit_length()))
        drawn = drawn[:, np.abs(drawn.sum(0)) < n]
        far = (drawn[:, None] != drawn[None]).sum(2) + np.eye(n, dtype=np.int64) * drawn.shape[1]
        if far.min() > best:
            best, code = far.min(), drawn
    return code


@dataclass(frozen=True)
class LanguageModel:
    """``weights``: of each bucket for each bit; ``trust``: how well each bit knows each language."""

    names: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """A share for each language, adding up to 1, from the loss of the text's margins."""
        total = max(1, counts.sum())
        margins = counts @ self.weights / np.sqrt(total)
        loss = (self.trust * np.logaddexp(0, -self.code * margins)).sum(1)
        share = np.exp(loss.min() - loss)
        return share / share.sum()


def fit(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from all rows of ``docs`` that have a text and a language.

    Tasks count n-grams per language; the sums, languages times ``BUCKETS`` at most, make the
    model, which therefore has the same size for any corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for b in batches:
            for name, t in zip(b.column(0).to_pylist(), b.column(1)):
                own = sums.setdefault(name, np.zeros(BUCKETS, np.int64))
                own += gram_counts(t.as_py())
        for name, own in sums.items():
            at = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(own[at])],
                                             ["lang", "bucket", "n"])

    known = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    sums = known.select(lang, F.col(text).cast("binary")).mapInArrow(count, "lang string, bucket bigint, n bigint").groupBy(
        "lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(sums.column("lang").to_pylist()))
    counts = np.zeros((len(names), BUCKETS))
    counts[np.searchsorted(names, sums.column("lang").to_pylist()) if names else [], sums.column("bucket").to_numpy()] = sums.column("n").to_numpy()
    shares = (counts + 0.5) / (counts + 0.5).sum(1, keepdims=True)
    code = codewords(len(names))
    side = lambda bit: np.stack([np.log(shares[code[:, b] == bit].mean(0)) if (code[:, b] == bit).any() else np.zeros(BUCKETS)
                                 for b in range(code.shape[1])], axis=1) if names else np.zeros((BUCKETS, 1))
    weights = side(1) - side(-1) if len(names) > 1 else np.zeros((BUCKETS, code.shape[1]))
    # What a bit's margin comes to, per n-gram, on a typical text of each language.
    right = np.maximum(code * (shares @ weights), 1e-6) if names else code.astype(float)
    return LanguageModel(names, code, weights, right / right.sum(1, keepdims=True) if names else right)


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score, runner_up, ambiguous) for every row.

    A text that is null or has no letters is ``und`` with score 0, as is every text if nothing was learned.
    Between equal scores the first language in alphabetical order is taken. Repeated rows stay, with equal answers."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = sent.value
        for b in batches:
            rows = []
            for t, letters in zip(b.column(1), b.column(2).to_pylist()):
                if not letters or not m.names:
                    rows.append(("und", 0.0, None, True))
                    continue
                share = m.scores(gram_counts(t.as_py()))
                order = np.argsort(-share, kind="stable")
                rows.append((m.names[order[0]], float(min(1.0, share[order[0]])), m.names[order[1]] if len(order) > 1 else None,
                             bool(share[order[0]] < SURE)))
            cols = list(zip(*rows)) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), *[pa.array(c, k) for c, k in zip(cols, (pa.string(), pa.float64(), pa.string(), pa.bool_()))]],
                ["doc_id", "lang_pred", "score", "runner_up", "ambiguous"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text).cast("binary"), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))).mapInArrow(
        name, f"doc_id {kind}, lang_pred string, score double, runner_up string, ambiguous boolean")
