"""Score toxicity with a weighted lexicon found by an Aho-Corasick automaton.

Texts are folded first: lower case, look-alike letters and digits read as the letters they
imitate, signs as spaces. Lexicon terms are word beginnings that labelled toxic texts
hold far more often than clean ones; exception phrases are word pairs around a term that
clean texts hold, where the term doesn't count. A text's score comes from the weights
found, over the square root of its words, through a logistic curve fitted to the labels.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm.words import stored

# Signs and digits written for letters, and Cyrillic and Greek letters that look like Latin ones.
LETTER_SIGNS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
LOOK_ALIKES = {"а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ј": "j",
               "α": "a", "ο": "o", "ρ": "p", "υ": "u", "ν": "v", "ι": "i", "κ": "k", "τ": "t"}
_SIGNS = {c: " " for c in map(chr, range(128)) if not c.isalnum()}
_WIDE = {chr(c + 0xFEE0): chr(c) for c in range(ord("a"), ord("z") + 1)}
FOLD = str.maketrans(_SIGNS | _WIDE | LETTER_SIGNS | LOOK_ALIKES)

STEM_LENGTHS = range(4, 11)


def fold(text: str | None) -> str:
    """The text as the lexicon reads it: each word between single spaces."""
    return f" {' '.join((text or '').lower().translate(FOLD).split())} "


@dataclass
class Lexicon:
    """Term weights, exception phrases, and the curve from found weights to a probability."""

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    curve: tuple[float, float, float] = (-2.0, 2.0, 1.0)

    def finder(self) -> Callable[[str], list[tuple[int, str]]]:
        """A function that lists (start, term) in a folded text, longest term at each start."""
        if not self.weights:
            return lambda text: []
        import ahocorasick
        automaton = ahocorasick.Automaton()
        for term in [*self.weights, *self.exceptions]:
            automaton.add_word(term, term)
        automaton.make_automaton()
        exceptions = set(self.exceptions)

        def find(text: str) -> list[tuple[int, str]]:
            found, excused = {}, set()
            for end, term in automaton.iter(text):
                start = end - len(term) + 1
                if term in exceptions:
                    excused |= {start, text.index(" ", start + 1)}
                elif len(term) > len(found.get(start, "")):
                    found[start] = term
            return [x for x in found.items() if x[0] not in excused]

        return find

    def features(self, texts: Iterable[str | None]) -> np.ndarray:
        """For each text: whether a term was found, and the weights over the root of the length in words."""
        find = self.finder()
        rows = []
        for text in texts:
            folded = fold(text)
            total = sum(self.weights[term] for _, term in find(folded))
            rows.append((float(total > 0), total / math.sqrt(folded.count(" "))))
        return np.array(rows, float).reshape(-1, 2)

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.curve[0] + features @ np.array(self.curve[1:]), -30, 30)))


def _stems(text: str | None) -> set[str]:
    """Beginnings of all words, each with the space before it."""
    return {" " + word[:n] for word in set(fold(text).split()) for n in STEM_LENGTHS if len(word) >= n}


def _document_counts(texts: DataFrame, terms: Callable[[str | None], set[str]]) -> DataFrame:
    """(term, toxic, clean): labelled texts of each kind that hold each term."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), 500):
                part = frame.iloc[start:start + 500]
                kinds = Counter(), Counter()
                for text, toxic in zip(part["text"], part["toxic"]):
                    kinds[int(toxic)].update(terms(text))
                names = list(kinds[0].keys() | kinds[1].keys())
                yield pd.DataFrame({"term": names, "toxic": [kinds[1][t] for t in names], "clean": [kinds[0][t] for t in names]})

    return (texts.select("text", "toxic").mapInPandas(count, "term string, toxic long, clean long")
            .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def _fit_curve(features: np.ndarray, labels: np.ndarray, ridge: float = 0.01) -> tuple[float, float, float]:
    """Logistic regression by Newton steps, with a small pull to zero."""
    x, w = np.column_stack([np.ones(len(features)), features]), np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (labels - p) - ridge * w
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(3), slope)
    return tuple(w)


def learn_lexicon(labelled: DataFrame, max_texts: int = 30_000) -> Lexicon:
    """Learn from rows of (doc_id, text, toxic), a pseudorandom max_texts of them at most.

    Terms need clear evidence (log-likelihood ratio), a hundredth of the toxic texts, and
    eight times the rate of clean ones. A longer beginning is left out where a shorter one tells
    as much. As each needs a share of the texts, their number is bounded by the words of
    max_texts texts. Without rows of both labels the lexicon is empty and nothing is toxic.
    """
    labelled = labelled.where("toxic IN (0, 1)")
    n = labelled.count()
    if n > max_texts:
        labelled = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1_000_000)) < int(1e6 * max_texts / n))
    n_toxic, n_all = labelled.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    if not 0 < n_toxic < n_all:
        return Lexicon({})
    rate = n_toxic / n_all
    both = F.col("toxic") + F.col("clean")
    evidence = 2 * (F.col("toxic") * F.log(F.col("toxic") / (both * rate))
                    + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (both * (1 - rate)))).otherwise(0))
    weight = F.log((F.col("toxic") + 0.5) / n_toxic / ((F.col("clean") + 0.5) / (n_all - n_toxic)))
    terms = (_document_counts(labelled, _stems).where(F.col("toxic") >= max(2, n_toxic / 100))
             .withColumn("evidence", evidence).withColumn("weight", weight)
             .where(f"evidence > 20 AND weight > {math.log(8)}").collect())
    weights: dict[str, float] = {}
    for row in sorted(terms, key=lambda r: (len(r.term), r.term)):
        if not any(weights.get(row.term[:n], -math.inf) > row.weight - 1.5 for n in range(4, len(row.term))):
            weights[row.term] = row.weight
    lexicon = Lexicon(weights)

    find = lexicon.finder()

    def phrases(text: str | None) -> set[str]:
        """Each term found, as a pair with the word before it and with the one after it."""
        folded, pairs = fold(text), set()
        for start, _ in find(folded):
            end = folded.index(" ", start + 1)
            pairs.add(folded[folded.rfind(" ", 0, start):end + 1] if start else "")
            pairs.add(folded[start:folded.find(" ", end + 1) + 1])
        return pairs - {""}

    excused = _document_counts(labelled, phrases).where("clean >= 5 AND clean > 20 * toxic").collect() if weights else []
    lexicon.exceptions = sorted(row.term for row in excused)
    names = "hit double, share double, toxic double"

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = lexicon.features(frame["text"])
            yield pd.DataFrame({"hit": found[:, 0], "share": found[:, 1], "toxic": frame["toxic"].astype(float)})

    seen = labelled.select("text", "toxic").mapInPandas(measure, names).toPandas()  # max_texts rows of three numbers
    lexicon.curve = _fit_curve(seen[["hit", "share"]].to_numpy(), seen["toxic"].to_numpy())
    return lexicon


def toxicity(lexicon: Lexicon) -> Callable[[Column], Column]:
    """A column function: the score (0 to 1) of a whole text; NULL counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(lexicon.probability(lexicon.features(texts)))

    return score


def held_out(doc_id: Column) -> Column:
    """The quarter of documents whose labels are kept for testing."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2


def labelled_texts(docs: DataFrame, labels: DataFrame, max_texts: int = 30_000) -> DataFrame:
    """(doc_id, text, toxic) of documents to learn from: labelled and not held out.

    Of more than max_texts labels a pseudorandom part of about that size is taken; it is
    small enough to broadcast, so that other texts stay where they are.
    Repeated labels of a document count once, as toxic if any says so. Of equal texts one
    is kept: the words of a much copied toxic text are no evidence by themselves.
    """
    toxic = (labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    n = toxic.count()
    if n > max_texts:
        toxic = toxic.where(F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1_000_000)) < int(1e6 * max_texts / n))
    texts = (docs.select("doc_id", "text").join(F.broadcast(toxic), "doc_id").groupBy(F.xxhash64("text").alias("text_key"))
            .agg(F.min_by(F.struct("doc_id", "text", "toxic"), "doc_id").alias("row")).select("row.*"))
    return stored(texts, "labelled-texts")


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from the threshold on) for each row of docs (doc_id, text).

    NULL and empty texts hold no term and score as clean. Repeated rows each get a row.
    Other columns take no part in the score.
    """
    score = toxicity(learn_lexicon(labelled_texts(docs, labels)))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labels beside them."""
    return score_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
