"""Text quality learnt without labels.

Simple heuristics vote good, bad or nothing on every text. Expectation-maximisation over the counts of vote patterns
estimates how far each heuristic can be trusted and gives every pattern a probability of being good. Those probabilities
label a bounded sample, on which a linear scorer over hashed features is trained; it scores all texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm.shingles import WHITE_SPACE, chunks, mix, text_bytes, word_hashes
from meterwise.llm.tables import read_corpus

#: Per heuristic: bad at or beyond the first value, good at or within the second, no vote between.
VOTES = {
    "symbols": (0.10, 0.05),       # signs other than letters, digits and white space, of all characters
    "capitals": (0.50, 0.20),      # A-Z, of all letters
    "repetition": (0.60, 0.45),    # words that occurred before within the same 100 words
    "lone_symbols": (0.15, 0.03),  # signs that stand alone, for each word
    "echoes": (0.20, 0.05),        # words equal to the one before, of all words
    "doubled_signs": (0.20, 0.02),  # signs that repeat the one before, for each word
}
BLOCK_WORDS = 100
BINS = 1 << 15
LEVELS = 20
#: The scorer is trained on about this many texts; the bound is on training alone.
TRAIN_TEXTS = 4000
RIDGE = 1e-3


def measures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Values of all heuristics, one row for each text of a batch of UTF-8 bytes."""
    small, large, digit = (data >= 97) & (data <= 122), (data >= 65) & (data <= 90), (data >= 48) & (data <= 57)
    white = np.isin(data, WHITE_SPACE)
    letter, sign = small | large | (data >= 128), ~(small | large | digit | white | (data >= 128))
    doubled = np.zeros(len(data), dtype=bool)
    doubled[1:] = data[1:] == data[:-1]
    edge = np.ones(len(data) + 2, dtype=bool)
    edge[1:-1] = white
    count = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])
    hashes, words = word_hashes(data, offsets)
    row = np.repeat(np.arange(len(words)), words)
    block = (np.arange(len(hashes)) - np.repeat(np.cumsum(words) - words, words)) // BLOCK_WORDS
    _, first = np.unique(mix(hashes + mix((row.astype(np.uint64) << np.uint64(32)) + block.astype(np.uint64))), return_index=True)
    different = np.bincount(row[first], minlength=len(words))
    echoes = np.bincount(row[1:][(hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])], minlength=len(words))
    some = lambda n: np.maximum(n, 1)
    return np.stack([count(sign) / some(np.diff(offsets)), count(large) / some(count(letter)), 1 - different / some(words), echoes / some(words),
                     count(sign & edge[:-2] & edge[2:]) / some(words), count(sign & doubled) / some(words)], axis=1)


def _votes(values: np.ndarray) -> np.ndarray:
    """-1 for bad, 1 for good, 0 for no vote."""
    bad, good = np.array(list(VOTES.values())).T
    return (values <= good).astype(np.int8) - (values >= bad).astype(np.int8)


def features(data: np.ndarray, offsets: np.ndarray, values: np.ndarray) -> Iterator[np.ndarray]:
    """For each text the hashed bins of its byte pairs and triples and of its measured levels."""
    pairs = data[:-1].astype(np.uint32) << np.uint32(8) | data[1:] if len(data) else np.zeros(0, np.uint32)
    bins = lambda x: (x * np.uint32(0x9E3779B1)) >> np.uint32(17)
    two = bins(pairs)
    three = bins(pairs[:-1] << np.uint32(8) | data[2:] | np.uint32(1 << 31)) if len(data) > 1 else two
    levels = bins((np.minimum(values * LEVELS, LEVELS).astype(np.uint32) + np.arange(1, values.shape[1] + 1, dtype=np.uint32) * np.uint32(1 << 25)))
    for k, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        held = np.zeros(BINS, dtype=bool)
        held[two[start : max(start, end - 1)]] = True
        held[three[start : max(start, end - 2)]] = True
        yield np.concatenate([levels[k], np.flatnonzero(held)])


def _voter() -> Callable[[Column], Column]:
    @F.arrow_udf("string")
    def vote(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        out: list[str] = []
        for first, last in chunks(offsets):
            part = offsets[first : last + 1]
            rows = _votes(measures(data[part[0] : part[-1]], part - part[0]))
            out += ["".join("-0+"[v + 1] for v in row) for row in rows.tolist()]
        return pa.array(out, pa.string())
    return vote


def estimate_labels(patterns: dict[str, int], passes: int = 100) -> dict[str, float]:
    """Probability of being good for every vote pattern, by expectation-maximisation over the patterns' counts."""
    votes = np.array([["-0+".index(v) for v in p] for p in patterns])
    n = np.array(list(patterns.values()), dtype=float)
    good = np.where((votes == 0).any(axis=1), 0.05, 0.95)  # at first, one bad vote outweighs the rest
    for _ in range(passes):
        odds = np.log((n @ good + 1) / (n @ (1 - good) + 1))
        odds = np.full(len(n), odds)
        for j in range(votes.shape[1]):
            said = np.array([[n @ (side * (votes[:, j] == v)) + 1 for v in range(3)] for side in (1 - good, good)])
            said /= said.sum(axis=1, keepdims=True)
            odds += np.log(said[1] / said[0])[votes[:, j]]
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return dict(zip(patterns, good.tolist(), strict=True))


def train_scorer(texts: list[str], goals: list[float]) -> np.ndarray:
    """Weights of all bins and, at the end, the constant; logistic regression on probable labels."""
    data, offsets = text_bytes(pa.array(texts, pa.string()))
    rows = [row for first, last in chunks(offsets) for row in features(
        data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first],
        measures(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]))]
    at, sizes = np.concatenate(rows), np.array([len(r) for r in rows])
    starts, owner, scale = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(rows)), sizes), 1 / np.sqrt(sizes)
    goal, weights, speed, constant = np.array(goals), np.zeros(BINS), np.full(BINS, 1e-8), 0.0
    for _ in range(150):
        p = 1 / (1 + np.exp(-np.clip(np.add.reduceat(weights[at], starts) * scale + constant, -30, 30)))
        miss = (goal - p) / len(rows)
        slope = np.bincount(at, weights=(miss * scale)[owner], minlength=BINS) - RIDGE / len(rows) * weights
        speed += slope**2
        weights += 0.5 * slope / np.sqrt(speed)
        constant += miss.sum()
    return np.append(weights, constant)


def _scorer(weights: np.ndarray) -> Callable[[Column], Column]:
    shared = SparkSession.active().sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        values, constant = shared.value[:-1], shared.value[-1]
        data, offsets = text_bytes(texts)
        out = []
        for first, last in chunks(offsets):
            part, at = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            out += [values[row].sum() / np.sqrt(len(row)) + constant for row in features(part, at, measures(part, at))]
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(out, dtype=float), -30, 30))), pa.float64())
    return score


def score_quality(docs: DataFrame, train_texts: int = TRAIN_TEXTS) -> DataFrame:
    """Add score (0 to 1, probability of good text) and keep (score of at least one half).

    Null texts and texts of white space alone score 0. All other columns stay; columns with the names of the new ones
    are replaced. Repeated rows get equal scores. An empty table gives an empty result.
    """
    docs = docs.drop("score", "keep")
    filled = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    votes = docs.where(filled).select("doc_id", "text", _voter()(F.col("text")).alias("votes"))
    patterns = {r["votes"]: r["count"] for r in votes.groupBy("votes").count().collect()}  # at most 3 ** 6 rows
    if not patterns:
        return docs.withColumns({"score": F.lit(0.0), "keep": F.lit(False)})
    good = estimate_labels(patterns)
    share = min(1.0, train_texts / sum(patterns.values()))
    drawn = F.pmod(F.xxhash64(F.lit("quality"), "doc_id", "text"), F.lit(1 << 30)) < int(share * (1 << 30)) + 1
    sample = sorted(map(tuple, votes.where(drawn).select("text", "votes").limit(4 * train_texts).collect()))
    if not sample:  # copies are drawn together, so of very few different rows none may be
        sample = [tuple(r) for r in votes.select("text", "votes").limit(train_texts).collect()]
    weights = train_scorer([t for t, _ in sample], [good[v] for _, v in sample])
    return (docs.withColumn("score", F.when(filled, _scorer(weights)(F.col("text"))).otherwise(0.0))
            .withColumn("keep", F.col("score") >= 0.5))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document and whether a training corpus should keep it."""
    return score_quality(read_corpus(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "score", "keep")
