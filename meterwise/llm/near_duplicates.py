"""Groups of documents whose word shingles nearly agree, found by an exact set-similarity join.

Two sets whose similarity reaches the threshold differ in at most H elements, and H follows from their sizes. The
hash universe is cut into ranges; by the pigeonhole principle some range holds the same elements of both sets, or, in
ranges that also index their one-element deletions, all but one. Documents that share such a signature are candidates and
are compared on their whole sets. There are some ranges more than the principle needs, so that empty ranges, which
unrelated sets share, need no signature. How many ranges use deletions is chosen for each size band by expected cost.

Documents with equal sets are one node of the link graph. Near copies share most of their signatures, so a first turn over
a small part of all signatures joins most groups. The second turn takes all signatures, but needs only those that still
occur in two components. Within a signature, nodes are first compared with one common partner; only those that this
leaves in different components are compared with each other, so a large group of near copies costs few comparisons and yet
no link that could join two components is missed.

Most sets that share a signature are unrelated. Signatures therefore travel without the facts about their sets, and only
texts whose sketches allow a link are read again.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm.components import connected_components
from meterwise.llm.shingles import frugal, mix, shingle_sets
from meterwise.llm.tables import read_corpus
from meterwise.operators.joins import broadcast_if_small
from meterwise.sources.storage import materialize

#: A size band is as wide as so many steps from a set to the largest that can link with it. Wider bands need more
#: ranges for their smaller sets, narrower ones put more sets into two spaces.
BAND_STEPS = 1.5
#: Comparing the sketches of two sets costs about this much of handling a signature.
COMPARISON_COST = 0.2
#: Share of unrelated sets that have an element in common.
COMMON_ELEMENT = 0.01
#: The first turn takes one in so many signatures.
FIRST_TURN_PART = 16
#: Characters of a word with the space after it, for the estimate of set sizes.
WORD_CHARS = 6
#: 64-bit words of a set's parity sketch.
SKETCH_WORDS = 16
#: Bits of the signature filter for each signature, and the binary logarithm of the most bits it may have (16 MB).
FILTER_BITS = 16
FILTER_MOST = 27
#: The part of a signature that tells whether it may occur twice; it takes less room than a signature and its node.
FOLDED = (1 << 40) - 1
#: Pairs of texts that are compared at a time, so that a worker holds few of them twice.
COMPARED_PAIRS = 256


@dataclass(frozen=True)
class Space:
    """Sets within two sizes that are compared with each other: ranges indexed whole and ranges with deletions."""
    number: int
    least: int
    most: int
    whole: int
    deleted: int
    different: int


def most_different(total: int, percent: int) -> int:
    """Elements in only one of two sets with ``total`` elements together, if their similarity reaches ``percent``."""
    return total * (100 - percent) // (100 + percent)


def allocate(least: int, different: int, documents: float) -> tuple[int, int]:
    """Ranges indexed whole and with deletions that together allow ``different`` elements, at the least expected cost.

    Sets have ``least`` elements or more. Nearly all of them have enough ranges beside those that hold too little.
    """
    def whole_beside(deleted: int) -> int:
        need = different + 1 - 2 * deleted
        whole = need
        for _ in range(20):
            size = least / max(1, whole + deleted)
            lost = math.exp(-size) * (max(0, whole) + 4 * deleted * (1 + size))
            whole = max(need, min(2 * different + 2, math.ceil(need + lost + 2 * math.sqrt(lost))))
        return max(0, whole)

    def cost(deleted: int) -> float:
        whole = whole_beside(deleted)
        size = least / (whole + deleted)
        alone = math.exp(-2 * size) * (whole + deleted * (1 + size) ** 2) / (whole + deleted)  # a common element in its range
        return documents * (whole + deleted * (1 + size)) + COMPARISON_COST * COMMON_ELEMENT * documents**2 / 2 * alone
    options = {0, different // 2, (different + 1) // 2, *(1 << k for k in range(different.bit_length() - 1))}
    deleted = min(sorted(options), key=cost)
    return whole_beside(deleted), deleted


def plan_spaces(sizes: dict[int, int], percent: int) -> list[Space]:
    """One space for each size band, with all larger sets that can link with a set of the band.

    ``sizes`` has estimated numbers of documents by the logarithm (base 2) of their set size.
    """
    spaces, low, largest = [], 1, 1 << 40
    while low < largest:
        high = max(low + 1, math.ceil(low * (100 / percent) ** BAND_STEPS))
        most = (high - 1) * 100 // percent
        different = most_different(high - 1 + most, percent)
        documents = sizes.get(int(math.log2((low + most) / 2)), 0) + 1.0
        # Sets that may not differ at all are equal, and equal sets are one node already.
        whole, deleted = allocate(low, different, documents) if different else (0, 0)
        spaces.append(Space(len(spaces), low, most, whole, deleted, different))
        low = high
    return spaces


def signatures(elements: np.ndarray, spaces: list[Space]) -> np.ndarray:
    """Signatures of one sorted set in every space that its size falls into.

    If enough ranges remain without those that hold nothing (or, with deletions, one element), one of them agrees with any
    similar set, and signatures of nothing are left out. Both of two sets that lack such ranges have them.
    """
    sums = np.zeros(len(elements) + 1, dtype=np.uint64)
    mixed = mix(elements + np.uint64(1))
    np.cumsum(mixed, out=sums[1:])
    out = []
    for space in spaces:
        ranges = space.whole + space.deleted
        if not ranges:
            continue
        step = (1 << 64) // max(2, ranges)  # a single range has no cuts
        cuts = np.searchsorted(elements, np.arange(1, ranges, dtype=np.uint64) * np.uint64(step))
        cuts = np.concatenate([[0], cuts, [len(elements)]])
        names = mix(np.arange(ranges, dtype=np.uint64) + np.uint64(space.number << 32))
        held = sums[cuts[1:]] - sums[cuts[:-1]]
        counts = np.diff(cuts)
        useful = np.count_nonzero(counts[: space.whole]) + 2 * np.count_nonzero(counts[space.whole :] > 1)
        least = 1 if useful > space.different else 0
        out.append(mix(held + names)[counts >= least])
        if space.deleted:
            first = cuts[space.whole]
            owner = np.repeat(np.arange(space.whole, ranges), counts[space.whole :])
            out.append(mix(held[owner] - mixed[first:] + names[owner])[counts[owner] > least])
    return np.concatenate(out) if out else np.zeros(0, dtype=np.uint64)


def _longs(parts: list[np.ndarray]) -> pa.Array:
    flat = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    ends = np.cumsum([0, *map(len, parts)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.view(np.int64)))


def _node(elements: np.ndarray) -> int | None:
    """One 64-bit name for equal sets; none for the empty set."""
    return int(mix(mix(elements).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(elements))).view(np.int64)[0]) if len(elements) else None


def sketch(elements: np.ndarray) -> np.ndarray:
    """Parities of the numbers of elements in 64 * SKETCH_WORDS bins.

    An element in only one of two sets changes one parity, so the sketches differ in no more bits than the sets in elements.
    """
    bins = (mix(elements ^ np.uint64(0x5BD1E995)) >> np.uint64(32)) % np.uint64(64 * SKETCH_WORDS)
    return np.packbits(np.bincount(bins.astype(np.int64), minlength=64 * SKETCH_WORDS).astype(np.uint8) & 1).view(np.uint64)


def _may_link(percent: int) -> Column:
    """Whether sizes and sketches of two nodes allow the similarity; no pair that reaches it is refused."""
    total = F.col("n") + F.col("other_n")
    bits = sum((F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("other_sketch")[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    return bits * (100 + percent) <= total * (100 - percent)


def _indexer(words: int, spaces: list[Space]) -> Callable[[Column], Column]:
    """Size, name and sketch of each text's set, and the signatures of the first turn."""
    @F.arrow_udf("struct<n:bigint,node:bigint,signatures:array<bigint>,sketch:array<bigint>>")
    @frugal
    def index(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sizes, nodes, found, sketches = [], [], [], []
            for elements in shingle_sets(texts, words):
                sizes.append(len(elements))
                nodes.append(_node(elements))
                sketches.append(sketch(elements))
                signed = signatures(elements, [s for s in spaces if s.least <= len(elements) <= s.most])
                found.append(signed[signed % np.uint64(FIRST_TURN_PART) == 0])
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), _longs(found),
                                              _longs(sketches)], ["n", "node", "signatures", "sketch"])
    return index


def _signature_filter(shared: DataFrame) -> np.ndarray:
    """A bit for each of ``shared``'s signatures, folded to a bounded number of bits; some other signatures pass too."""
    size = 1 << min(FILTER_MOST, max(6, (FILTER_BITS * shared.count()).bit_length()))
    slot = F.pmod("signature", F.lit(size))
    words = shared.groupBy(F.floor(slot / 64).cast("int").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(signature, {size}) % 64 as int))")).alias("bits")).toArrow()
    bits = np.zeros(size // 64, dtype=np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bits.view(np.uint64)


def _passing(signed: np.ndarray, bits: np.ndarray) -> np.ndarray:
    slot = signed & np.uint64(64 * len(bits) - 1)
    return signed[(bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1]


def _signer(words: int, spaces: list[Space], bits: np.ndarray | None = None) -> Callable[[Column], Column]:
    """Name and signatures of each text's set: all, or those that pass a filter."""
    @F.arrow_udf("struct<node:bigint,signatures:array<bigint>>")
    @frugal
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            nodes, found = [], []
            for elements in shingle_sets(texts, words):
                nodes.append(_node(elements))
                signed = signatures(elements, [s for s in spaces if s.least <= len(elements) <= s.most])
                found.append(signed if bits is None else _passing(signed, bits))
            yield pa.StructArray.from_arrays([pa.array(nodes, pa.int64()), _longs(found)], ["node", "signatures"])
    return sign


def _comparer(words: int, percent: int) -> Callable[[Column, Column], Column]:
    """Whether the sets of two texts reach the similarity."""
    @F.arrow_udf("boolean")
    @frugal
    def similar(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in batches:
            out = []
            for k in range(0, len(left), COMPARED_PAIRS):
                some = (shingle_sets(texts.slice(k, COMPARED_PAIRS), words) for texts in (left, right))
                for a, b in zip(*some, strict=True):
                    both = len(np.intersect1d(a, b, assume_unique=True))
                    out.append(100 * both >= percent * (len(a) + len(b) - both))
            yield pa.array(out, pa.bool_())
    return similar


def _text_key() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _candidates(now: DataFrame, sets: DataFrame, percent: int, all_pairs: bool, seed: bool) -> DataFrame:
    """Pairs (a, b) of nodes with a common signature and different roots that may link, from (signature, node, root) rows."""
    facts = ["n", "sketch"]
    if all_pairs:
        # Two nodes alone with a signature have been compared as partners.
        mixed = (now.groupBy("signature").agg(F.min("root").alias("x"), F.max("root").alias("y"), F.count(F.lit(1)).alias("nodes"))
                 .where("x <> y and nodes > 2"))
        now = now.join(mixed.select("signature"), "signature").join(sets, "node")
        other = now.select(F.col("signature").alias("_signature"), *[F.col(c).alias(f"other_{c}") for c in ("node", "root", *facts)])
        # The condition is part of the join: of a large group only pairs that may link leave it.
        return now.join(other, (F.col("signature") == F.col("_signature")) & (F.col("node") < F.col("other_node"))
                        & (F.col("root") != F.col("other_root")) & _may_link(percent)).select(
                            F.col("node").alias("a"), F.col("other_node").alias("b")).distinct()
    partner = now.groupBy("signature").agg(F.min(F.struct(F.xxhash64("node", F.lit(seed)).alias("order"), "node", "root")).alias("p"))
    pairs = (now.join(partner, "signature").where("root <> p.root")
             .select("node", F.col("p.node").alias("other_node")).distinct())
    others = sets.select(F.col("node").alias("other_node"), *[F.col(c).alias(f"other_{c}") for c in facts])
    return pairs.join(sets, "node").join(others, "other_node").where(_may_link(percent)).select(
        F.col("node").alias("a"), F.col("other_node").alias("b"))


def _texts_of(nodes: DataFrame, chosen: DataFrame, docs: DataFrame) -> DataFrame:
    """(node, text) of ``nodes``; one document for each is read again."""
    wanted = broadcast_if_small(materialize(chosen.join(nodes, "node", "semi").select("node", "text_key", "doc_id")))
    again = docs.withColumn("text_key", _text_key()).alias("t").join(
        wanted.alias("c"), F.expr("t.text_key = c.text_key and t.doc_id <=> c.doc_id"))
    return materialize(again.select("c.node", "t.text").dropDuplicates(["node"]))


def _link_roots(members: DataFrame, chosen: DataFrame, docs: DataFrame, similar: Callable[[Column, Column], Column], percent: int,
                roots: DataFrame | None, every_pair: bool) -> DataFrame | None:
    """(node, root) for all nodes linked so far, from (signature, node) rows and earlier ``roots``.

    ``chosen`` has one document of ``docs`` for each node, with the size and sketch of its set.
    """
    tested = None
    for all_pairs in (False, True) if every_pair else (False,):
        now = members.withColumn("root", F.col("node")) if roots is None else (
            members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
        pairs = _candidates(now, chosen.select("node", "n", "sketch"), percent, all_pairs, every_pair)
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "anti").join(tested.select(F.col("a").alias("b"), F.col("b").alias("a")), ["a", "b"], "anti")
        pairs = materialize(pairs)
        if pairs.isEmpty():
            continue
        tested = pairs if tested is None else tested.union(pairs)
        texts = _texts_of(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), chosen, docs)
        # Few nodes are partners of many, so the second side is mostly small.
        partners = texts.join(broadcast_if_small(pairs.select(F.col("b").alias("node")).distinct()), "node", "semi")
        links = materialize(pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("_a")), "a")
                            .join(partners.select(F.col("node").alias("b"), F.col("text").alias("_b")), "b")
                            .where(similar(F.col("_a"), F.col("_b"))).select("a", "b"))
        if roots is None:
            roots = connected_components(links)
            continue
        a, b = (roots.select(F.col("node").alias(k), F.col("root").alias(f"{k}_root")) for k in "ab")
        joined = connected_components(links.join(a, "a", "left").join(b, "b", "left").select(
            F.coalesce("a_root", "a").alias("a"), F.coalesce("b_root", "b").alias("b")))
        top = joined.select(F.col("node").alias("root"), F.col("root").alias("top"))
        fresh = joined.join(roots, "node", "anti")
        roots = materialize(roots.join(top, "root", "left").select("node", F.coalesce("top", "root").alias("root"))
                            .union(fresh))
    return roots


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: doc_id, text_key, n_shingles, root, component_id (smallest doc_id reachable by links).

    A document is the set of its ``words``-word shingles; two documents link when their sets' intersection is at least
    ``percent`` hundredths of their union. Documents with fewer words count as one shingle; null and wordless texts have none
    and link with nothing. Repeated rows link with each other. A null doc_id is smaller than none: its group is named by the
    others' ids, and is null if no member has an id. ``root`` names the group itself. Other columns are not read.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    size = F.greatest(F.lit(1), F.length("text") / WORD_CHARS)
    sizes = docs.where("text is not null").groupBy(F.floor(F.log2(size)).cast("int").alias("k")).count().collect()
    spaces = plan_spaces({r["k"]: r["count"] for r in sizes}, percent)
    index, similar = _indexer(words, spaces), _comparer(words, percent)
    sets = materialize(docs.withColumn("_s", index(F.col("text"))).select("doc_id", _text_key().alias("text_key"), "_s.*"))
    roots = None
    for last in (False, True):
        def signed(sign: Callable[[Column], Column], last: bool = last, roots: DataFrame | None = roots) -> DataFrame:
            found = docs.select(sign(F.col("text")).alias("_s")).select("_s.*") if last else sets.select("node", "signatures")
            if roots is not None:
                found = found.join(broadcast_if_small(roots), "node", "left")
            root = F.col("node") if roots is None else F.coalesce("root", "node")
            return found.select("node", root.alias("root"), F.explode("signatures").alias("signature"))

        # Few signatures occur twice; only these are sent with their nodes.
        twice = materialize(docs.select(F.explode(_signer(words, spaces)(F.col("text"))["signatures"]).alias("signature")).select(
            F.col("signature").bitwiseAND(FOLDED).alias("signature")).groupBy("signature").count().where("count > 1").select("signature")) if last else None
        shared = materialize(signed(_signer(words, spaces, _signature_filter(twice) if last else None)).groupBy("signature").agg(F.min("root").alias("x"), F.max("root").alias("y"))
                             .where("x <> y").select("signature"))
        # Shared signatures can be too many to broadcast. With the filter, few others are sent to meet them.
        again = _signer(words, spaces, _signature_filter(shared) if last else None)
        members = materialize(signed(again).join(broadcast_if_small(shared), "signature").select("signature", "node").distinct())
        chosen = materialize(sets.join(members.select("node").distinct(), "node", "semi").groupBy("node")
                             .agg(F.min(F.struct("text_key", "doc_id", "n", "sketch")).alias("d")).select("node", "d.*"))
        roots = _link_roots(members, chosen, docs, similar, percent, roots, every_pair=last)
    if roots is None:
        roots = docs.sparkSession.createDataFrame([], "node long, root long")
    named = sets.select("doc_id", "text_key", "n", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = named.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return named.join(smallest, "root", "left").select(
        "doc_id", "text_key", F.col("n").alias("n_shingles"), "root",
        F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without all but one of each group of near duplicates (see `near_duplicate_groups`).

    The document with the smallest id stays, of rows that repeat it exactly only one. Null and wordless texts all stay.
    """
    key = ["doc_id", "text_key"]
    groups = materialize(near_duplicate_groups(docs, words, percent).where("root is not null").groupBy("root", *key).count())
    first = groups.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), *key)).alias("first"))
    judged = materialize(groups.join(first, "root").withColumn("stays", F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (
        F.col("text_key") == F.col("first.text_key"))).where("not stays or count > 1").select(*[F.col(c).alias(f"_{c}") for c in key], "stays"))
    same = lambda: F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (_text_key() == F.col("_text_key"))
    alone = docs.join(broadcast_if_small(judged), same(), "anti")
    repeated = judged.where("stays")
    if repeated.isEmpty():
        return alone
    once = (docs.join(broadcast_if_small(repeated), same(), "semi").withColumn("_text_key", _text_key())
            .dropDuplicates(["doc_id", "_text_key"]).drop("_text_key"))
    return alone.unionByName(once)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of documents that it nearly repeats: three-word shingles, similarity 0.9 or more."""
    return near_duplicate_groups(read_corpus(spark, data_dir, "documents"), words=3, percent=90).drop("text_key", "root")
