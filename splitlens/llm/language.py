"""Language of texts: the family first, then one-versus-one linear support vector machines within it."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Families of languages by ISO 639-1 code. A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl af sv da no nb nn is fy lb".split(),
    "romance": "fr es it pt ro ca gl oc".split(),
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk".split(),
    "uralic": "fi et hu".split(),
    "turkic": "tr az kk uz".split(),
}
UNKNOWN = "und"
BITS = 12
SAMPLE_PER_LANGUAGE = 1_000
#: Byte values in n-grams: letters and bytes beyond ASCII stay, all else is a word's end.
LETTERS = np.array([i if i >= 128 or chr(i).isalpha() else 32 for i in range(256)], np.uint32)


def family(language: str) -> str:
    return next((name for name, languages in FAMILIES.items() if language in languages), language)


def trigrams(text: str) -> np.ndarray:
    """Hashed runs of three bytes of the whole lower-case text."""
    data = LETTERS[np.frombuffer(f" {text.lower()} ".encode("utf-8", "surrogatepass"), np.uint8)]
    data = data[np.concatenate([[True], (data[1:] != 32) | (data[:-1] != 32)])]
    codes = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) if len(data) > 2 else np.zeros(1, np.uint32)
    return (codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)


def fit_machine(rows: np.ndarray, side: np.ndarray, epochs: int = 30, cost: float = 10.0, seed: int = 3) -> np.ndarray:
    """Weights of a linear support vector machine, by coordinate descent on its dual."""
    random = np.random.default_rng(seed)
    weights, alpha = np.zeros(rows.shape[1], np.float32), np.zeros(len(rows), np.float32)
    squares = np.einsum("ij,ij->i", rows, rows)
    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            slope = side[i] * (rows[i] @ weights) - 1
            new = min(max(alpha[i] - slope / squares[i], 0.0), cost)
            if new != alpha[i]:
                weights += np.float32((new - alpha[i]) * side[i]) * rows[i]
                alpha[i] = new
    return weights


class Model:
    """Machines between all pairs of families, and between all pairs of languages within a family."""

    def __init__(self, languages: list[str]):
        self.families: dict[str, list[str]] = {}
        for language in sorted(languages):
            self.families.setdefault(family(language), []).append(language)
        self.levels = [list(self.families), *self.families.values()]
        self.pairs = [(level, a, b) for level, names in enumerate(self.levels) for a, b in combinations(names, 2)]
        self.weights = np.zeros((1 << BITS, len(self.pairs)), np.float32)

    def sides(self, language: str) -> Iterator[tuple[int, int]]:
        """The machines that learn from a text of this language, and the side that it is on."""
        for i, (level, a, b) in enumerate(self.pairs):
            name = language if level else family(language)
            if name in (a, b) and (level == 0 or language in self.levels[level]):
                yield i, 1 if name == a else -1

    def choose(self, level: int, margins: np.ndarray) -> tuple[str, float]:
        """The name with most wins of its level, ties to the larger margins, and how sure that is."""
        wins: dict[str, list[float]] = {x: [] for x in self.levels[level]}
        for (own, a, b), margin in zip(self.pairs, margins.tolist(), strict=True):
            if own == level:
                wins[a].append(margin)
                wins[b].append(-margin)
        name = max(wins, key=lambda x: (sum(m > 0 for m in wins[x]), sum(wins[x])))
        return name, 1 / (1 + float(np.exp(-2 * min(wins[name], default=20.0))))

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.families or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        codes = trigrams(text)
        sums = [self.weights[codes[at : at + SLICE]].sum(axis=0, dtype=np.float64) for at in range(0, len(codes), SLICE)]
        margins = np.sum(sums, axis=0) / len(codes) * SCALE
        name, sure = self.choose(0, margins)
        language, also = self.choose(1 + list(self.families).index(name), margins)
        return language, min(sure, also)


#: Features are shares of the text's trigrams, times this.
SCALE = 30.0
#: Trigrams whose weights are looked up at once, so that a long text takes no more memory than a short one.
SLICE = 1 << 14


def fit_languages(docs: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> Model:
    """Learn from the texts and non-null `lang` of `docs`.

    Each language gives about `sample_per_language` different texts, chosen by their hash, so the fit
    takes the same time for any corpus, however often texts are repeated. Each machine is fitted by a task of its own.
    """
    labelled = docs.where("lang is not null and text is not null").select("lang", "text")
    different = labelled.select("lang", F.xxhash64("text").alias("hash")).distinct()
    counts = {x["lang"]: x["count"] for x in different.groupBy("lang").count().collect()}
    model = Model(list(counts))
    if not model.pairs:
        return model
    share = F.lit(0.0)
    for language, count in counts.items():
        share = F.when(F.col("lang") == language, sample_per_language / count).otherwise(share)
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30)).distinct()

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                codes, counts = np.unique(trigrams(text), return_counts=True)
                machines, sides = zip(*model.sides(language), strict=True)
                rows = {"machine": machines, "side": sides, "codes": [codes] * len(sides), "counts": [counts] * len(sides)}
                yield pa.RecordBatch.from_pydict(rows, schema)

    numbers = pa.list_(pa.int32())
    schema = pa.schema([("machine", pa.int32()), ("side", pa.int32()), ("codes", numbers), ("counts", numbers)])

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("side", kind="stable")
        rows = np.zeros((len(group), 1 << BITS), np.float32)
        for row, codes, counts in zip(rows, group["codes"], group["counts"], strict=True):
            row[codes] = counts * (SCALE / counts.sum())
        weights = fit_machine(rows, group["side"].to_numpy())
        return pd.DataFrame({"machine": [group["machine"].iat[0]], "weights": [weights]})

    rows = sample.mapInArrow(features, "machine int, side int, codes array<int>, counts array<int>")
    for x in rows.groupBy("machine").applyInPandas(fit, "machine int, weights array<double>").collect():
        model.weights[:, x["machine"]] = x["weights"]
    return model


def identify_languages(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Adds `lang_pred` and `score` (0 to 1) to documents, from their whole texts alone.

    Texts that are null or without a letter get `und` and 0, as all do if the model learned no
    language. Columns of these names are replaced.
    """

    # A plain function: its texts go to Python a hundred at a time, which bounds what a worker holds.
    @F.udf("lang_pred string, score double", useArrow=False)
    def predict(text: str | None) -> tuple[str, float]:
        return model.predict(text)

    # Marked so, it is not copied into filters on its result, which would run it twice.
    found = docs.withColumn("lang_pred", predict.asNondeterministic()(F.col(text)))
    return found.withColumn("score", F.col("lang_pred.score")).withColumn("lang_pred", F.col("lang_pred.lang_pred"))


def third_of(doc_id: str) -> Column:
    """A fixed third of the documents, 0 to 2, by the CRC-32 of the id as text."""
    return F.crc32(F.col(doc_id).cast("string")) % 3
