"""Best-fit packing of tokenized documents into fixed-length training sequences.

The plan is made over the histogram of piece lengths, not over documents: at most one row for
each possible length reaches the driver. Pieces then take the planned slots by joining on their
rank within their length, so no task ever holds all pieces of a common length.
"""

from __future__ import annotations

import base64
import bisect
import os
import zlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwise.llm.shingles import chunks, frugal, text_bytes
from meterwise.llm.tables import read_corpus
from meterwise.sources.storage import materialize

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Split pattern of the byte-level vocabulary: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The vocabulary's own token; where a text has its name, that is this token.
SPECIAL = {"<|endoftext|>": 50256}
#: Pieces of one length are ranked in groups of about this many.
RANK_GROUP = 50_000
#: Texts are encoded together up to about this many bytes.
CHUNK_BYTES = 2 << 20


class Encoder:
    """Token ids of whole texts, each different word of a batch encoded once.

    A blank before a visible character always begins a new token, so the words between blanks can be encoded
    apart from each other. Texts with two blanks in a row are encoded whole.
    """

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)
        self._encode = partial(encoding.encode, allowed_special="all")
        sizes = {rank: len(token) for token, rank in ranks.items()} | {rank: len(name) for name, rank in SPECIAL.items()}
        self._sizes = np.zeros(max(sizes) + 1, dtype=np.int64)
        self._sizes[list(sizes)] = list(sizes.values())

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of every word with a blank before it, and how many each word has."""
        alone = pc.or_(pc.equal(words, ""), pc.match_substring_regex(words, r"^[\s\p{Z}\x0b\x1c-\x1f\x85]"))
        alone = np.flatnonzero(alone.to_numpy(zero_copy_only=False))
        usual = np.setdiff1d(np.arange(len(words)), alone)
        together = words.take(pa.array(usual)) if len(alone) else words
        ids = np.array(self._encode("".join([" " + w for w in together.to_pylist()])), dtype=np.uint32)
        ends = np.cumsum(pc.binary_length(together).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
        token_ends = np.searchsorted(np.cumsum(self._sizes[ids]), ends) + 1
        counts = np.zeros(len(words), dtype=np.int64)
        counts[usual] = np.diff(token_ends, prepend=0)
        if len(alone):
            apart = [self._encode(" " + words[int(i)].as_py()) for i in alone]
            counts[alone] = [len(x) for x in apart]
            ids = np.insert(ids, np.repeat(np.cumsum(counts * ~np.isin(np.arange(len(words)), alone))[alone],
                                           counts[alone]), np.concatenate(apart))
        return ids, counts

    def __call__(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, ``end_id`` after each, and the n + 1 places where texts begin."""
        runs = pc.match_substring(texts, "  ")
        lists = pc.split_pattern(pc.if_else(runs, "", texts), " ")
        starts = lists.offsets.to_numpy().astype(np.int64)
        coded = lists.values.slice(starts[0], starts[-1] - starts[0]).dictionary_encode()
        word_ids, counts = self._words(coded.dictionary)
        whole = [self._encode(text if run else text.partition(" ")[0])
                 for text, run in zip(texts.to_pylist(), runs.to_pylist(), strict=True)]
        # What a text begins with, and the end id, stand in the same table as the words.
        table = np.concatenate([word_ids, *[np.array(x, dtype=np.uint32) for x in whole], [end_id]]).astype("<u4")
        counts = np.concatenate([counts, [len(x) for x in whole], [1]]).astype(np.int64)
        firsts, bounds = np.cumsum(counts) - counts, starts - starts[0]
        order = coded.indices.to_numpy().astype(np.int64)
        order[bounds[:-1]] = len(coded.dictionary) + np.arange(len(texts))
        order = np.insert(order, bounds[1:], len(counts) - 1)
        sizes = counts[order]
        ends = np.cumsum(sizes)
        ids = table[np.repeat(firsts[order] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]
        return ids, np.concatenate([[0], ends[bounds[1:] + np.arange(len(texts))]])


def _cut(total: int, size: int) -> list[tuple[int, int]]:
    """Starts and lengths of the pieces of a document: only the first may be shorter than ``size``."""
    head = total % size or size
    return [(0, min(head, total))] + [(start, size) for start in range(head, total, size)]


def _pieces(ranks_path: str, size: int, end_id: int, with_ids: bool) -> Callable:
    @frugal
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(ranks_path)
        for batch in batches:
            texts = batch.column(1).cast(pa.large_string()).fill_null("")
            _, offsets = text_bytes(texts)
            for first, last in chunks(offsets, CHUNK_BYTES):
                ids, bounds = encode(texts.slice(first, last - first), end_id)
                rows = []
                for k, doc_id in enumerate(batch.column(0).slice(first, last - first).to_pylist()):
                    for piece, (start, length) in enumerate(_cut(int(bounds[k + 1] - bounds[k]), size)):
                        part = ids[bounds[k] + start : bounds[k] + start + length]
                        rows.append((doc_id, piece, start, length, zlib.crc32(part), part.astype(np.int32) if with_ids else None))
                yield _batch(rows, batch.column(0).type, with_ids)
    return run


def _batch(rows: list[tuple], id_type: pa.DataType, with_ids: bool) -> pa.RecordBatch:
    types = {"doc_id": id_type, "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}
    types |= {"ids": pa.list_(pa.int32())} if with_ids else {}
    columns = list(zip(*rows, strict=True)) if rows else [()] * 6
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values(), strict=False)],
                                      names=list(types))


def tokenize_pieces(docs: DataFrame, ranks_path: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                    with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``size`` tokens: doc_id, piece, start, length, ids_crc32 and, if asked for, ids.

    Every document ends with ``end_id``. A null text counts as empty and gives one piece with the end id.
    Other columns of ``docs`` are not read; repeated rows give repeated pieces; a null doc_id is kept.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        _pieces(ranks_path, size, end_id, with_ids), schema + ", ids array<int>" * with_ids)


def plan_best_fit(lengths: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit over counts, longest pieces first.

    Returns runs ``(length, first_rank, pieces, first_sequence, offset, per_sequence)``: piece number t of the
    run goes to sequence ``first_sequence + t // per_sequence`` at ``offset + t % per_sequence * length``.
    """
    runs: list[tuple[int, int, int, int, int, int]] = []
    free: dict[int, list[tuple[int, int]]] = {}  # free tokens -> ranges of sequences with that much room
    rooms: list[int] = []
    opened = 0

    def give(room: int, first: int, count: int) -> None:
        if room and count:
            if room not in free:
                bisect.insort(rooms, room)
            free.setdefault(room, []).append((first, count))

    for length in sorted(lengths, reverse=True):
        left, rank = lengths[length], 0
        while left:
            at = bisect.bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, count = free[room].pop()
                if not free[room]:
                    del free[room]
                    rooms.pop(at)
            else:
                room, first, count = size, opened, -(-left // (size // length))
                opened += count
            each = room // length
            # Whole sequences take as many pieces as they hold; a last one takes what is left.
            used, each = (min(count, left // each), each) if left >= each else (1, left)
            runs.append((length, rank, used * each, first, size - room, each))
            give(room - each * length, first, used)
            give(room, first + used, count - used)
            rank, left = rank + used * each, left - used * each
    return runs


def pack_best_fit(pieces: DataFrame, size: int = SEQUENCE_TOKENS, rank_group: int = RANK_GROUP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, filling as few sequences of ``size`` tokens as best fit can.

    Lengths must lie between 1 and ``size``. Pieces of equal length are interchangeable, so ties and repeated
    rows only swap places. An empty input gives an empty result. Other columns of ``pieces`` are kept; columns
    named like the two new ones are replaced.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    lengths = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = spark.createDataFrame(plan_best_fit(lengths, size),
                                 "_len long, _first long, _n long, _seq long, _at long, _each long")
    groups = spark.createDataFrame([(k, -(-n // rank_group)) for k, n in lengths.items()], "_len long, _groups long")
    salted = (pieces.join(F.broadcast(groups), F.col("length") == F.col("_len")).drop("_len")
              .withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.col("_groups"))).drop("_groups"))
    before = (salted.groupBy("length", "_group").count()
              .select(F.col("length").alias("_len"), F.col("_group").alias("_g"),
                      (F.sum("count").over(Window.partitionBy("length").orderBy("_group")) - F.col("count")).alias("_before")))
    ranked = (salted.withColumn("_row", F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece")))
              .join(before, (F.col("length") == F.col("_len")) & (F.col("_group") == F.col("_g")))
              .withColumn("_rank", F.col("_before") + F.col("_row") - 1)
              .drop("_len", "_g", "_group", "_before", "_row"))
    place = F.col("_rank") - F.col("_first")
    # The plan has a few runs for each possible length, whatever the number of documents.
    return (ranked.join(F.broadcast(runs), (F.col("length") == F.col("_len")) & (place >= 0) & (place < F.col("_n")))
            .withColumn("sequence_id", F.col("_seq") + F.expr("(_rank - _first) div _each"))
            .withColumn("offset", F.col("_at") + place % F.col("_each") * F.col("length"))
            .drop("_len", "_first", "_n", "_seq", "_at", "_each", "_rank"))


def pack_documents(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Tokenize documents once and pack their pieces; see `tokenize_pieces` and `pack_best_fit`."""
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_best_fit(materialize(tokenize_pieces(docs, ranks_path)))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens, one row for each piece."""
    return pack_documents(read_corpus(spark, data_dir, "documents"))
