"""Personal identifiers in texts: fixed formats, and others found by the words they stand behind.

Fixed formats give the seeds. The words before a seed are a lexical pattern; a pattern that stands almost only before one
kind of identifier is trusted, and what else stands behind several trusted patterns becomes an identifier of that kind and
supports further patterns. Patterns and identifiers form a graph that Spark scores until nothing new is found. Everything
runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm.tables import read_corpus
from meterwise.sources.storage import materialize

KINDS = ("email", "ip", "card", "phone")
# Each run of characters is tried once, from its first character or from the end of the match before, and is
# never given up again, so long runs cost linear time and no recursion.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_RANGE = r"\A(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|\z)){4}\z"
#: What may be an identifier of any form: a word with a digit or @, and groups of digits behind it.
CANDIDATE = r"(?<![^\s])[^\s0-9@]*+[0-9@][^\s]*+(?:\x20[0-9().-]++(?![^\s]))*+"
CONTEXT_CHARS = 64
#: A pattern is trusted if so many different identifiers of one kind, and this share of all it precedes, support it.
MIN_SUPPORT = 5
MIN_SHARE = 0.9
#: A candidate becomes an identifier if so many different trusted patterns precede it and their joint score is high enough.
MIN_PATTERNS = 2
MIN_SCORE = 0.98
#: Matches gathered at a time.
BLOCK = 128


def _tail(text: Column) -> Column:
    return F.substring(text, -CONTEXT_CHARS, CONTEXT_CHARS)


def _matches(text: Column, pattern: str, may_match: Column) -> Column:
    """Array of (start, end, value, before) in characters, from the matches and the gaps between them.

    ``before`` holds the last characters before the match.
    Adding to an array copies it, so matches are gathered in blocks and the blocks in one array: long texts with very
    many matches stay cheap.
    """
    span = "struct<start:int,end:int,value:string,before:string>"
    empty, no_blocks = (F.expr(f"cast(array() as {kind})") for kind in (f"array<{span}>", f"array<array<{span}>>"))
    parts = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"), F.split(text, pattern, -1).alias("gap"))
    blocks = F.transform(F.array(parts), lambda every: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(every) - 1) / BLOCK).cast("int")),
        lambda k: F.slice(every, k * BLOCK + 1, F.lit(BLOCK))))[0]

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["hit"])
        before = _tail(F.concat(done["tail"], _tail(part["gap"])))
        return F.when(part["hit"].isNull(), done).otherwise(F.struct(
            end.alias("at"), _tail(F.concat(before, _tail(part["hit"]))).alias("tail"), F.concat(done["out"], F.array(F.struct(
                start.alias("start"), end.alias("end"), part["hit"].alias("value"), before.alias("before")))).alias("out")))

    def add_block(done: Column, block: Column) -> Column:
        inner = F.aggregate(block, F.struct(done["at"].alias("at"), done["tail"].alias("tail"), empty.alias("out")), add)
        return F.transform(F.array(inner), lambda new: F.struct(
            new["at"].alias("at"), new["tail"].alias("tail"), F.concat(done["out"], F.array(new["out"])).alias("out")))[0]

    found = F.aggregate(blocks, F.struct(F.lit(0).alias("at"), F.lit("").alias("tail"), no_blocks.alias("out")), add_block,
                        lambda done: F.flatten(done["out"]))
    return F.when(may_match, found).otherwise(empty)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the checksum of a card number is right: every second digit from the right counts double."""
    digits = F.reverse(F.split(_digits(value), ""))
    worth = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        (d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(worth, F.lit(0), lambda total, d: total + d) % 10 == 0


def fixed_formats(text: Column) -> Column:
    """Array of (kind, start, end) of the identifiers with a fixed format, in the order of KINDS and of their start."""
    digit = text.rlike("[0-9]")
    count = lambda m: F.length(_digits(m["value"]))
    found = {
        "email": _matches(text, EMAIL, text.contains("@")),
        "ip": F.filter(_matches(text, IP, digit), lambda m: m["value"].rlike(IP_RANGE)),
        "card": F.filter(_matches(text, CARD, digit), lambda m: F.when(count(m).between(13, 19), _luhn(m["value"])).otherwise(False)),
        "phone": F.filter(_matches(text, PHONE, text.contains("+")), lambda m: count(m).between(9, 15)),
    }
    named = lambda kind: lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"))
    return F.concat(*[F.transform(found[kind], named(kind)) for kind in KINDS])


def _candidates(text: Column) -> Column:
    """Array of (start, end, value, context): the context is the two words before, in lower case."""
    return F.transform(_matches(text, CANDIDATE, text.rlike("[0-9@]")), lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value"),
        F.lower(F.regexp_extract(m["before"], r"([^\s]++\s++[^\s]++)\s*+\z", 1)).alias("context")))


def identifiers_by_context(seen: DataFrame) -> DataFrame:
    """From distinct (context, value, kind or null): (value, new_kind) of the values that trusted patterns tell.

    What is found supports further patterns, until a pass finds nothing new. Each pass takes values out of those still
    without a kind, so the passes end.
    """
    found, known = None, seen
    while True:
        support = known.groupBy("context").agg(F.count(F.lit(1)).alias("all"), *[F.count_if(F.col("kind") == k).alias(k) for k in KINDS])
        best = F.greatest(*[F.struct(F.col(k).alias("n"), F.lit(k).alias("kind")) for k in KINDS])
        patterns = (support.withColumn("best", best)
                    .where((F.col("best.n") >= MIN_SUPPORT) & (F.col("best.n") >= MIN_SHARE * F.col("all")))
                    .select("context", F.col("best.kind").alias("kind"), (F.col("best.n") / (F.col("all") + 1)).alias("weight")))
        # Patterns are independent witnesses: a candidate is wrong only if all of them are.
        scored = (known.where("kind is null").select("context", "value").join(patterns, "context").groupBy("value", "kind")
                  .agg(F.count(F.lit(1)).alias("patterns"), (1 - F.exp(F.sum(F.log(1 - F.col("weight"))))).alias("score"))
                  .where((F.col("patterns") >= MIN_PATTERNS) & (F.col("score") >= MIN_SCORE)))
        new = materialize(scored.groupBy("value").agg(F.max_by("kind", F.struct("score", "kind")).alias("new_kind")))
        if new.isEmpty():
            return new if found is None else found
        found = new if found is None else materialize(found.unionByName(new))
        known = seen.join(found, "value", "left").withColumn("kind", F.coalesce("kind", "new_kind")).drop("new_kind")


def find_identifiers(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, base and spans, arrays of (kind, start, end) in characters with exclusive ends.

    ``base`` holds the identifiers with a fixed format; ``spans`` also those found by their context. A null or empty text
    has none. Rows with equal doc_id and text get equal answers; a null doc_id is kept. Other columns are not read.
    An empty table gives no rows. Texts are read whole, whatever their length.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    read = materialize(docs.select("doc_id", F.xxhash64(text).alias("text_key"), fixed_formats(text).alias("base"),
                                   _candidates(text).alias("candidates")))
    each = (read.select("doc_id", "text_key", F.explode("candidates").alias("c")).select("doc_id", "text_key", "c.*")
            .where("context <> ''").withColumn("kind", F.get(fixed_formats(F.col("value")), F.lit(0))["kind"]))
    found = identifiers_by_context(materialize(each.groupBy("context", "value").agg(F.max("kind").alias("kind"))))
    more = (each.where("kind is null").join(found, "value").groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
            .agg(F.collect_set(F.struct(F.col("new_kind").alias("kind"), "start", "end")).alias("more")))
    place = F.create_map(*[F.lit(x) for pair in zip(KINDS, range(len(KINDS)), strict=True) for x in pair])
    apart = F.filter("more", lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (b["end"] > m["start"])))
    spans = F.transform(F.array_sort(F.transform(F.concat("base", apart), lambda s: F.struct(
        place[s["kind"]].alias("place"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return (read.join(more, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
            .select("doc_id", "base", F.when(F.col("more").isNull(), F.col("base")).otherwise(spans).alias("spans")))


def _written(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many e-mail addresses, IP addresses, card and phone numbers it has, and where."""
    found = find_identifiers(read_corpus(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in KINDS], F.sha2(_written("base"), 256).alias("base_sha256"),
                        _written("spans").alias("spans"))
