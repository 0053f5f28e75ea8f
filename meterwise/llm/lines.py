"""Removal of lines that many documents share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm.tables import read_corpus
from meterwise.sources.storage import materialize

MIN_DOCUMENTS = 10
MIN_CHARS = 1
#: So many of the most frequent lines are looked up without a shuffle by line.
HOT_LINES = 1000
WHITE_SPACE = " \t\n\x0b\x0c\r"


def _keys(text: Column) -> Column:
    """One key for each line: A-Z in lower case, white space stripped at both ends."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.transform(F.split(lower, "\n", -1), lambda line: F.btrim(line, F.lit(WHITE_SPACE)))


def drop_common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Rewrite ``text`` without the lines found in at least ``min_documents`` documents; add n_lines, n_dropped.

    Lines compare by their keys (trimmed, A-Z in lower case); keys shorter than ``min_chars`` never go. A null or
    empty text is one empty line and becomes the empty text. Each row counts as a document of its own, also when
    rows or ids repeat or an id is null. All other columns stay; columns named n_lines or n_dropped are replaced. An
    empty table stays empty. A text of any length is one row; its cost grows with its number of lines.
    """
    docs = docs.drop("n_lines", "n_dropped")
    row_key = [F.xxhash64("doc_id"), F.xxhash64("text"), F.hash("text", "doc_id")]
    names = [f"_k{i}" for i in range(len(row_key))]
    # Lines travel as hashes, so long ones cost no more than short ones; a key that is too short has none.
    hashes = F.transform(_keys(F.col("text")), lambda k: F.when(F.length(k) >= min_chars, F.xxhash64(k, F.lit(min_chars))))
    written = docs.where(F.length("text") > 0)
    common = materialize(written.select(F.explode(F.array_distinct(F.array_compact(hashes))).alias("_line"))
                         .groupBy("_line").count().where(F.col("count") >= min_documents))
    # The row's key is taken before its lines are spread, or each line would hash the whole text again.
    places = (written.select(*[k.alias(n) for k, n in zip(row_key, names, strict=True)], hashes.alias("_lines"))
              .select(*names, F.posexplode("_lines").alias("_at", "_line")).where("_line is not null"))
    # The most frequent lines are told by a broadcast of a few; under a name of its own, each of their places then goes anywhere.
    hot = common.orderBy(F.desc("count"), "_line").limit(HOT_LINES).select("_line", F.lit(True).alias("_hot"))
    drops = (places.join(F.broadcast(hot), "_line", "left")
             .withColumn("_line", F.when(F.col("_hot"), F.xxhash64(*names, "_at")).otherwise(F.col("_line")))
             .join(common.select("_line", F.lit(True).alias("_common")), "_line", "left").where("_hot or _common")
             .groupBy(*names).agg(F.collect_set("_at").alias("_drops")))
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    # array_except looks numbers up in a hash set, so the work grows with the number of lines only.
    kept = F.transform(F.array(lines), lambda line: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(line) - 1), F.col("_drops")), lambda at: F.get(line, at)), "\n"))[0]
    return (docs.withColumns(dict(zip(names, row_key, strict=True))).join(drops, names, "left")
            .withColumn("n_lines", F.size(lines).cast("long"))
            .withColumn("n_dropped", F.coalesce(F.array_size("_drops"), F.lit(0)).cast("long"))
            .withColumn("text", F.when(F.col("_drops").isNull(), F.coalesce("text", F.lit(""))).otherwise(kept))
            .select(*docs.columns, "n_lines", "n_dropped"))


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: lines before dropping, lines dropped, and a digest of the text that stays."""
    cleaned = drop_common_lines(read_corpus(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
