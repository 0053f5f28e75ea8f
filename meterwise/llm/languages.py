"""Language identification with a string kernel.

The blended-spectrum presence kernel of two texts is the number of character n-grams (one to three characters)
that both contain, over the geometric mean of how many each contains. A few labelled texts serve as Nyström
landmarks; ridge regression, one language against the rest, is solved in the space they span. Because the kernel
is a dot product of presence vectors, the solution folds into one weight for each n-gram bin and language, and
texts are scored by multiplying batches of presence vectors with that matrix. With more languages than landmarks the
two factors of that matrix stay apart, since they are smaller than their product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm.shingles import chunks, frugal, text_bytes
from meterwise.llm.tables import read_corpus
from meterwise.operators.joins import broadcast_if_small
from meterwise.sources.storage import materialize

UNKNOWN = "und"
ORDERS = (1, 2, 3)
BIN_BITS = 16
#: The model is fitted on about this many labelled texts of each language, and on about so many of all languages together;
#: the bounds are on the fit alone.
FIT_TEXTS = 300
MAX_FIT_TEXTS = 12_000
LANDMARKS = 256
RIDGE = 1e-3
BATCH_ROWS = 64


@dataclass
class LanguageModel:
    languages: list[str]
    weights: list[np.ndarray]  # factors of the matrix n-gram bins x languages
    bias: np.ndarray

    def scores(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For rows of scaled presence: the place of the best language, and its share of all languages' outputs."""
        for factor in self.weights:
            rows = rows @ factor
        got = np.clip(rows + self.bias, 1e-6, 1)
        return got.argmax(axis=1), got.max(axis=1) / got.sum(axis=1)


def present(texts: list[str]) -> np.ndarray:
    """One row for each text, true in the bins of its n-grams."""
    rows = np.zeros((len(texts), 1 << BIN_BITS), dtype=bool)
    for row, text in zip(rows, texts, strict=True):
        codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
        grams = np.zeros(len(codes), dtype=np.uint32)
        for order in ORDERS:
            if len(codes) >= order:
                grams = (grams[: len(codes) - order + 1] + codes[order - 1 :]) * np.uint32(0x9E3779B1)
                row[(grams ^ np.uint32(order)) >> np.uint32(32 - BIN_BITS)] = True
    return rows


def scaled(rows: np.ndarray) -> np.ndarray:
    """Presence rows scaled to length 1."""
    return rows / np.sqrt(np.maximum(1, rows.sum(axis=1, keepdims=True))).astype(np.float32)


def fit(packed: list[bytes], languages: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel:
    """Kernel ridge regression over Nyström landmarks, from texts' presence rows packed to bits.

    The first texts of the shuffled sample are the landmarks.
    """
    names = sorted(set(languages))
    order = np.random.default_rng(0).permutation(len(packed))
    bits = np.frombuffer(b"".join(packed[i] for i in order), dtype=np.uint8).reshape(len(packed), -1)
    rows = lambda first, last: scaled(np.unpackbits(bits[first:last], axis=1))
    starts = range(0, len(packed), BATCH_ROWS)
    marks = rows(0, landmarks)
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    used = values > 1e-6 * values[-1]
    half = vectors[:, used] / np.sqrt(values[used])
    features = np.concatenate([rows(i, i + BATCH_ROWS) @ marks.T for i in starts]) @ half
    goal = (np.array(languages)[order][:, None] == np.array(names)).astype(np.float32)
    centre, bias = features.mean(axis=0), goal.mean(axis=0)
    moved = features - centre
    solved = np.linalg.solve(moved.T @ moved + ridge * len(packed) * np.eye(moved.shape[1]), moved.T @ (goal - bias))
    factors = [marks.T, (half @ solved).astype(np.float32)]
    return LanguageModel(names, [factors[0] @ factors[1]] if len(names) <= len(marks) else factors, bias - centre @ solved)


def _packer() -> Callable[[Column], Column]:
    @F.arrow_udf("binary")
    @frugal
    def pack(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([np.packbits(present([t.as_py() or ""])).tobytes() for t in texts], pa.binary())
    return pack


def train_language_model(labelled: DataFrame, fit_texts: int = FIT_TEXTS) -> LanguageModel | None:
    """Fit on a sample of about ``fit_texts`` rows of each language, chosen by a hash of ``doc_id`` and text.

    ``labelled`` has doc_id, text and lang; rows with a null or letterless text or a null lang take no part. None if no
    row is left. Languages may be any number; beyond ``MAX_FIT_TEXTS`` rows in all, each gets fewer. Texts are read whole
    where they are; only their presence rows, 8 kB each, are brought together.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    counts = materialize(usable.groupBy("lang").agg(F.count(F.lit(1)).alias("rows")))
    languages = counts.count()
    if not languages:
        return None
    each = max(1, min(fit_texts, MAX_FIT_TEXTS // languages))
    place = F.pmod(F.xxhash64(F.lit("language"), "doc_id", "text"), F.lit(1 << 30))
    sample = (usable.join(broadcast_if_small(counts), "lang").where(place < F.lit(each) / F.col("rows") * (1 << 30))
              .select("text", "lang").limit(4 * each * languages)
              .select(_packer()(F.col("text")).alias("bits"), "lang").toPandas().sort_values(["lang", "bits"]))
    return fit(sample["bits"].tolist(), sample["lang"].tolist()) if len(sample) else None


def _classifier(model: LanguageModel) -> Callable[[Column], Column]:
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    @frugal
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = pa.array(shared.value.languages)
        for texts in batches:
            best, score = [], []
            for first, last in chunks(text_bytes(texts)[1], 1 << 22):
                for start in range(first, last, BATCH_ROWS):
                    part = [t or "" for t in texts.slice(start, min(BATCH_ROWS, last - start)).to_pylist()]
                    places, shares = shared.value.scores(scaled(present(part)))
                    best.append(places)
                    score.append(shares)
            yield pa.StructArray.from_arrays(
                [names.take(pa.array(np.concatenate(best) if best else np.zeros(0, np.int64))),
                 pa.array(np.concatenate(score) if score else np.zeros(0), pa.float64())], ["lang_pred", "score"])
    return classify


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add lang_pred and score (0 to 1), from the whole text alone.

    Texts that are null or have no letter, and all texts if there is no model, are ``und`` with score 0. All other columns
    stay; columns with the names of the new ones are replaced. Repeated rows get equal answers.
    An empty table stays empty, and a text of any length counts as a whole.
    """
    docs = docs.drop("lang_pred", "score")
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (docs.withColumn("_said", _classifier(model)(F.col("text")))
            .withColumn("lang_pred", F.when(lettered, F.col("_said.lang_pred")).otherwise(UNKNOWN))
            .withColumn("score", F.when(lettered, F.col("_said.score")).otherwise(0.0)).drop("_said"))


def held_out() -> Column:
    """One document in five, by a checksum of its id, is kept from training. A null id counts as empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from the documents that are not held out."""
    docs = read_corpus(spark, data_dir, "documents")
    model = train_language_model(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
