"""Byte-level BPE: token ids of whole texts, and the bytes that ids stand for.

The vocabulary is a rank file on local disk, encoded with tiktoken. Long texts are cut at places where the split pattern
always begins a new match, so the ids equal those of the whole text while each call stays small. Very long runs of white
space would exhaust the stack of the pattern's look-ahead; the pattern makes one match of such a run (without its last
character, if text follows), so it is encoded as one.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterwise.llm.tables import read_corpus

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Contractions, letters, digits, other signs and white space are matched, and encoded, apart from each other.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts are cut into parts of about this many characters.
PART_CHARS = 100_000
#: Bytes of text or ids that a task works on at a time.
CHUNK_BYTES = 2 << 20
#: White space from this length on is encoded apart from the text around it.
LONG_SPACE = 10_000

_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_SPACE)
# White space after a visible sign begins a match, and so does punctuation after a letter or digit.
_BOUNDARY = re.compile(r"(?<=\S)(?=[ \n])|(?<=[^\W_])(?=[.,;:!?、。，])")


def split_parts(text: str) -> Iterator[tuple[str, bool]]:
    """``text`` in parts that can be encoded one by one, each with whether it is a single match."""
    at = 0
    for run in _SPACE.finditer(text) if len(text) >= LONG_SPACE else ():
        yield from _cut(text, at, run.start())
        at = run.end() - (run.end() < len(text))
        yield text[run.start() : at], True
    yield from _cut(text, at, len(text))


def _cut(text: str, at: int, end: int) -> Iterator[tuple[str, bool]]:
    while at < end:
        boundary = _BOUNDARY.search(text, at + PART_CHARS, end) if end - at > PART_CHARS else None
        stop = boundary.start() if boundary else end
        yield text[at:stop], False
        at = stop


class Codec:
    """Encoder and decoder of one vocabulary, given by its rank file."""

    def __init__(self, ranks_path: str):
        self._ranks_path = ranks_path
        self._split = self._encoding(SPLIT_PATTERN)

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        with open(self._ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        return tiktoken.Encoding(os.path.basename(self._ranks_path), pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def _single(self) -> tiktoken.Encoding:
        """Takes a whole text as one match; few corpora need it."""
        return self._encoding(r"(?s:.+)")

    def encode(self, text: str) -> np.ndarray:
        parts = [(self._single if single else self._split).encode_to_numpy(part, disallowed_special=())
                 for part, single in split_parts(text)]
        return parts[0] if len(parts) == 1 else np.concatenate([np.zeros(0, np.uint32), *parts])

    def decode(self, ids: list[int]) -> bytes | None:
        try:
            return self._split.decode_bytes(ids)
        except (KeyError, OverflowError):
            return None


@lru_cache(maxsize=1)
def _codec(ranks_path: str) -> Codec:
    return Codec(ranks_path)


def _in_chunks(column: str, add: Callable[[pa.Array], pa.Array], name: str) -> Callable:
    """Add a column, made from another one, to a partition a few megabytes at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(batch.schema.get_field_index(column))
            size = max(1, len(batch) * CHUNK_BYTES // max(1, values.nbytes))
            for at in range(0, len(batch), size):
                part = batch.slice(at, size)
                yield pa.RecordBatch.from_arrays([*part.columns, add(values.slice(at, size))], names=[*batch.schema.names, name])
    return run


def _encoder(ranks_path: str) -> Callable[[pa.Array], pa.Array]:
    def encode(texts: pa.Array) -> pa.Array:
        ids = [_codec(ranks_path).encode(text.as_py() or "") for text in texts]
        flat = np.concatenate([np.zeros(0, np.uint32), *ids]).view(np.int32)
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()), pa.array(flat))
    return encode


def _decoder(ranks_path: str) -> Callable[[pa.Array], pa.Array]:
    def decode(lists: pa.Array) -> pa.Array:
        return pa.array([_codec(ranks_path).decode(ids.values.to_numpy().tolist() if ids.is_valid else []) for ids in lists], pa.binary())
    return decode


def default_ranks() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def encode_texts(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Add ``ids``, the token ids of each whole ``text``, without special tokens: their names are ordinary text.

    A null or empty text has no ids. Texts of any length are encoded as a whole would be. Rows are taken each on their own,
    so repeated rows and ids do no harm and an empty table stays empty. All other columns stay; one named ids is replaced.
    """
    docs = docs.drop("ids")
    return docs.mapInArrow(_in_chunks("text", _encoder(ranks_path or default_ranks()), "ids"),
                           T.StructType([*docs.schema, T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode_ids(tokens: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for; ids cut from a longer text may end within a character.

    No ids, or null, give no bytes; ids that the vocabulary lacks give null. All other columns stay.
    """
    tokens = tokens.drop("decoded")
    return tokens.mapInArrow(_in_chunks("ids", _decoder(ranks_path or default_ranks()), "decoded"),
                             T.StructType([*tokens.schema, T.StructField("decoded", T.BinaryType())]))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its number of tokens, and digests of the ids and of the bytes decoded from them."""
    coded = decode_ids(encode_texts(read_corpus(spark, data_dir, "documents").select("doc_id", "text")).drop("text"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
