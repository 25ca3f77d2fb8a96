"""Score text quality with a sparse ensemble of rules over text statistics.

Small trees are grown on samples of labelled texts, and each path from a root is a rule:
a conjunction of limits on statistics such as the share of repeated words. A lasso
logistic regression then gives most rules no weight. The others are compiled into one Spark
column expression, so that scoring runs without Python workers and can be read as SQL.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

STATISTICS = ["n_words", "distinct", "doubled", "word_length", "capitals", "digits", "marks", "signs", "lines"]
# Characters that each of these statistics counts, as shares of the text.
COUNTED = {"capitals": r"\p{Lu}", "digits": r"\p{Nd}", "marks": "!?", "signs": r"\p{S}#%&*@\\/_|"}

Rule = tuple[tuple[int, bool, float], ...]  # (statistic, whether above the limit, limit), all of which hold


def with_statistics(texts: DataFrame) -> DataFrame:
    """texts with the STATISTICS of each whole text; a text without words has zeros, NULL counts as empty."""
    text = F.coalesce("text", F.lit(""))
    cut = texts.withColumns({
        "words": F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), ""),
        "length": F.length(text), "breaks": F.length(F.regexp_replace(text, r"[^\n]+", "")),
        **{name: F.length(F.regexp_replace(text, f"[^{kept}]+", "")) for name, kept in COUNTED.items()}})
    n = F.size("words")
    again = F.zip_with(F.slice("words", 2, F.greatest(n - 1, F.lit(0))), F.slice("words", 1, F.greatest(n - 1, F.lit(0))), lambda a, b: a == b)
    counted = cut.withColumns({"n_words": n, "distinct": F.size(F.array_distinct("words")),
                               "doubled": F.size(F.filter(again, lambda same: same))})

    def share(count: str, of: str) -> Column:
        return F.when(F.col("n_words") > 0, F.col(count) / F.col(of)).otherwise(0.0)

    return counted.withColumns({
        "distinct": share("distinct", "n_words"), "doubled": share("doubled", "n_words"), "word_length": share("length", "n_words"),
        "lines": share("breaks", "n_words"), **{name: share(name, "length") for name in COUNTED},
        "n_words": F.col("n_words").cast("double")}).drop("words", "length", "breaks")


def grow_paths(x: np.ndarray, y: np.ndarray, depth: int, least: int, limits: list[np.ndarray],
               path: Rule = ()) -> list[tuple[Rule, bool]]:
    """The paths to all nodes below the root of a tree that splits y by the least squared error, and which are leaves."""
    if depth == 0 or len(y) < 2 * least or y.min() == y.max():
        return []
    best = None
    for feature, cuts in enumerate(limits):
        above = np.searchsorted(cuts, x[:, feature], "left")  # how many limits the value is above
        n = np.bincount(above, minlength=len(cuts) + 1)[:-1].cumsum()
        total = np.bincount(above, y, len(cuts) + 1)[:-1].cumsum()
        fits = (n >= least) & (len(y) - n >= least)
        if fits.any():
            gain = np.where(fits, total ** 2 / np.maximum(n, 1) + (y.sum() - total) ** 2 / np.maximum(len(y) - n, 1), -np.inf)
            if best is None or gain.max() > best[0]:
                best = gain.max(), feature, cuts[gain.argmax()]
    if best is None or best[0] <= y.sum() ** 2 / len(y) + 1e-9:
        return []
    _, feature, limit = best
    paths = []
    for above in (False, True):
        side = (x[:, feature] > limit) == above
        here = (*(part for part in path if part[:2] != (feature, above)), (feature, above, float(limit)))
        below = grow_paths(x[side], y[side], depth - 1, least, limits, here)
        paths += [(here, not below), *below]
    return paths


def holds(rule: Rule, x: np.ndarray) -> np.ndarray:
    return reduce(and_, ((x[:, feature] > limit) == above for feature, above, limit in rule))


def tree_rules(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, seed: int = 5) -> list[Rule]:
    """Rules from trees grown on random halves of the rows, each on what earlier trees left unexplained."""
    rng, left, rules = np.random.default_rng(seed), y - y.mean(), {}
    limits = [np.unique(np.quantile(column, np.linspace(0, 1, 129)[1:-1], method="lower")) for column in x.T]
    for _ in range(trees):
        half = rng.permutation(len(y))[:max(len(y) // 2, min(len(y), 20))]
        for rule, leaf in grow_paths(x[half], left[half], depth, max(3, len(half) // 500), limits):
            side = holds(rule, x)
            rules.setdefault(side.tobytes(), rule)  # of rules that hold for the same rows, the first
            if leaf:
                left = left - 0.3 * side * left[side].mean()
    return list(rules.values())


def lasso_logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 1500) -> tuple[float, np.ndarray]:
    """Intercept and weights of a logistic regression with an absolute penalty, by accelerated proximal steps."""
    x = np.column_stack([np.ones(len(x)), x])
    rate = 4 * len(y) / max(np.linalg.norm(x, 2) ** 2, 1e-12)
    w = ahead = np.zeros(x.shape[1])
    shrink = np.r_[0, np.full(x.shape[1] - 1, penalty)] * rate
    for step in range(steps):
        moved = ahead - rate * (x.T @ (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - y)) / len(y)
        new = np.sign(moved) * np.maximum(np.abs(moved) - shrink, 0)
        ahead, w = new + step / (step + 3) * (new - w), new
    return float(w[0]), w[1:]


@dataclass
class RuleEnsemble:
    """Weighted rules over STATISTICS and what a text scores where none of them holds."""

    intercept: float
    rules: list[tuple[float, Rule]]

    def score(self) -> Column:
        """The probability of good quality, as an expression over the columns of with_statistics."""
        def condition(rule: Rule) -> Column:
            return reduce(and_, (F.col(STATISTICS[f]) > limit if above else F.col(STATISTICS[f]) <= limit for f, above, limit in rule))

        total = sum((F.when(condition(rule), weight).otherwise(0.0) for weight, rule in self.rules), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def learn_rules(x: np.ndarray, y: np.ndarray, penalty: float = 0.0005) -> RuleEnsemble:
    """Fit rules to statistics x and labels y (0 or 1). Without rows of both labels every text scores their mean, or 1."""
    if not len(y) or y.min() == y.max():
        return RuleEnsemble(30.0 if not len(y) or y.min() else -30.0, [])
    rules = tree_rules(x, y)
    held = np.column_stack([holds(rule, x) for rule in rules]).astype(float) if rules else np.zeros((len(y), 0))
    intercept, weights = lasso_logistic(held, y, penalty)
    return RuleEnsemble(intercept, [(float(w), rule) for w, rule in zip(weights, rules) if w])


def held_out(doc_id: Column) -> Column:
    """The fifth of documents whose labels are kept for testing; never rows without doc_id, which have no label."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def labelled_statistics(docs: DataFrame, labels: DataFrame, max_texts: int = 20_000) -> tuple[np.ndarray, np.ndarray]:
    """Statistics and labels of documents to learn from, a pseudorandom max_texts of them or about so.

    Repeated labels of a document count once, as good only if all say so. Texts whose statistics
    and label are equal count once, so that a much copied text has no more say than others.
    """
    known = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    n = known.count()
    if n > max_texts:
        known = known.where(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1_000_000)) < int(1e6 * max_texts / n))
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")  # max_texts pairs of numbers
    rows = with_statistics(texts.select("text", "quality")).select(*STATISTICS, "quality").distinct().toPandas()
    rows = rows.sort_values(rows.columns.tolist()).to_numpy(float)
    return rows[:, :-1], rows[:, -1]


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from the threshold on) for each row of docs (doc_id, text).

    NULL and empty texts are scored by their statistics, which are zeros. Repeated rows each
    get a row. Other columns take no part in the score.
    """
    model = learn_rules(*labelled_statistics(docs, labels))
    return (with_statistics(docs.select("doc_id", "text")).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score().alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, learnt from the labels beside them."""
    return score_quality(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
