"""Language identification: sparse multinomial logistic regression on TF-IDF weighted character n-grams.

The weights are trained with follow-the-regularised-leader steps under an
elastic-net penalty, so most stay zero; a temperature fitted on rows kept back
from training turns the scores into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lookback.llm.text import extended

BUCKETS = 1 << 15
LONGEST = 3
CHUNK = 1 << 18
UNDETERMINED = "und"


@cache
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the text's character n-grams and how often each occurs; empty without letters.

    Letters are lower-cased; everything between them counts as one gap.
    """
    total = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(text or ""), CHUNK):
        codes = np.frombuffer(text[at:at + CHUNK].lower().encode("utf-32-le", "replace"), np.uint32)
        codes = np.where(letters()[codes], codes, 0).astype(np.uint64)
        kept = codes != 0
        if not kept.any():
            continue
        kept[1:] |= codes[:-1] != 0
        codes = codes[kept]
        grams = np.zeros(len(codes), np.uint64)
        for size in range(1, min(LONGEST, len(codes)) + 1):
            grams = grams[:len(codes) - size + 1] * np.uint64(0x10FFFF) + codes[size - 1:] + np.uint64(1)
            total += np.bincount((grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(49)).astype(np.int64),
                                 minlength=BUCKETS)
    found = np.flatnonzero(total)
    return found, total[found]


def tf_idf(grams: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weights = (1 + np.log(counts)) * idf[grams]
    return weights / max(np.sqrt(weights @ weights), 1e-12)


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, passes: int, rate: float = 0.5,
                      l1: float = 0.02, l2: float = 0.01) -> np.ndarray:
    """Weights (buckets x classes) after per-coordinate proximal steps over the rows, in random order."""
    gradients, squares = np.zeros((2, BUCKETS, classes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = gradients[at]
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + np.sqrt(squares[at])) / rate + l2)

    random = np.random.default_rng(7)
    for _ in range(passes):
        for n in random.permutation(len(rows)):
            grams, values, label = rows[n]
            now = weights(grams)
            error = softmax(values @ now)
            error[label] -= 1
            step = values[:, None] * error
            before = squares[grams]
            squares[grams] = before + step**2
            gradients[grams] += step - (np.sqrt(squares[grams]) - np.sqrt(before)) / rate * now
    return weights(slice(None))


def temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores that makes the labels most likely."""
    if not len(labels):
        return 1.0
    choices = np.exp(np.linspace(-4, 3, 141))
    losses = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(losses))])


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages, gram weights, their inverse document frequencies and the temperature.

    ``typical`` is the middle one of the best weight sums that labelled texts reach,
    or 0 where they give no weights, as with a single language.
    """

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float
    typical: float = 0.0

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """Language, its probability, and the weight of the evidence for it against that in a typical text."""
        grams, counts = gram_counts(text)
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0, 0.0
        sums = tf_idf(grams, counts, self.idf) @ self.weights[grams]
        best = int(np.argmax(sums))
        return self.languages[best], float(softmax(sums / self.temperature)[best]), float(sums[best] / self.typical) if self.typical else 1.0


def train(docs: DataFrame, text: str = "text", label: str = "lang", key: Column | None = None,
          max_rows: int = 6000, passes: int = 3) -> LanguageModel:
    """Learns the languages named in ``label`` from the rows that have one.

    Document frequencies come from every labelled row.  The weights are fitted on a sample of about
    ``max_rows`` rows, shared evenly between the languages and drawn by the hash of ``key`` (by default
    the text).  A fifth of the sample, or all of it if it is small, sets the temperature.  Without labelled rows
    the model knows no language and calls every text undetermined.
    """
    rows = docs.where(F.col(label).isNotNull()).select(
        F.col(text).alias("text"), F.col(label).cast("string").alias("label"),
        (F.pmod(F.xxhash64(F.col(text) if key is None else key, F.lit(11)), F.lit(1_000_003)) / 1_000_003).alias("draw"))
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.ones(BUCKETS), np.zeros((BUCKETS, 0)), 1.0)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for value in batch.column(0):
                seen[gram_counts(value.as_py())[0]] += 1
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[found])], ["gram", "docs"])

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [gram_counts(value.as_py()) for value in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), batch.column("draw"), pa.array([g.astype(np.uint16).tobytes() for g, _ in found]),
                 pa.array([c.astype(np.uint32).tobytes() for _, c in found])], ["label", "draw", "grams", "counts"])

    counted = (rows.select("text").mapInArrow(frequencies, "gram long, docs long")
               .groupBy("gram").agg(F.sum("docs").alias("docs")).toPandas())
    idf = np.full(BUCKETS, np.log(1 + sum(sizes.values())) + 1)
    idf[counted["gram"]] -= np.log(1 + counted["docs"].to_numpy())
    share = F.create_map(*(F.lit(x) for name, n in sizes.items() for x in (name, max_rows / len(sizes) / n)))
    sample = (rows.where(F.col("draw") < share[F.col("label")])
              .mapInArrow(features, "label string, draw double, grams binary, counts binary")
              .orderBy("draw", "label", "grams").collect())
    numbers = {name: n for n, name in enumerate(languages)}
    ready = []
    for name, _, grams, counts in sample:
        grams = np.frombuffer(grams, np.uint16).astype(np.int64)
        if len(grams):
            ready.append((grams, tf_idf(grams, np.frombuffer(counts, np.uint32), idf), numbers[name]))
    small = len(ready) < 50
    held = ready if small else ready[::5]
    weights = follow_the_leader([r for n, r in enumerate(ready) if n % 5 or small], len(languages), passes)
    scores = np.array([values @ weights[grams] for grams, values, _ in held]).reshape(len(held), len(languages))
    typical = float(np.median(scores.max(axis=1))) if held else 0.0
    return LanguageModel(languages, idf, weights, temperature(scores, np.array([r[2] for r in held], np.int64)), typical)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, its probability ``score`` and the ``evidence`` for it, from the whole text alone.

    The evidence is about 1 for a text in a learned language, less for one in several, and about 0 for one that shares
    nothing with them, whatever its score.  A null, empty or letterless text gets ``und``, 0 and 0.  Columns of
    these names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "evidence")
    known = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [known.value.predict(value.as_py()) for value in batch.column(text)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()), *(pa.array([f[n] for f in found], pa.float64()) for n in (1, 2))],
                [*batch.schema.names, "lang_pred", "score", "evidence"])

    return docs.mapInArrow(scan, extended(docs.schema, "lang_pred string, score double, evidence double"))
