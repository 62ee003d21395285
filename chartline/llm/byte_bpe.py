"""Encode texts with a byte-level BPE vocabulary, and decode them, at corpus scale.

Texts are split into pre-tokens (words with their leading space, numbers,
signs, white space).  Most occur many times, so each distinct pre-token of the
corpus is encoded once:

1. Documents are gathered into blocks of bounded size.  A block keeps its
   pre-tokens as positions in a list of its own distinct ones.
2. The distinct pre-tokens travel in packets, dealt out by their hash, so that
   every copy of one arrives at the same task, which encodes it once.
3. The ids travel back to the blocks, and each document is put together by
   position.

Both ways only distinct pre-tokens of a block move, so a word that is in every
document costs one entry a block.  Decoding looks every id up in the table of
token bytes, which has the size of the vocabulary.
"""

import base64
import os
import re
import zlib
from collections import defaultdict
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from chartline.session import read_table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same split for texts that hold only the characters of PLAIN_TEXT.
PLAIN_PATTERN = re.compile(
    r""" ?[A-Za-zÀ-ÖØ-öø-ɏ]+|'(?:s|t|re|ve|m|ll|d)| ?[0-9]+| ?[!-/:-@[-`{-~]+|[\t\n\r ]+(?![^\t\n\r ])|[\t\n\r ]+"""
)
PLAIN_TEXT = re.compile(r"[\t\n\r\x20-\x7eÀ-ÖØ-öø-ɏ]*")
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
BLOCK_CHARS = 10_000_000


def load_ranks(path: str) -> dict:
    """Token bytes to rank, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_ranks() -> dict:
    """The multilingual vocabulary in the folder that TOKENIZER_DIR names."""
    return load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


def _planes(numbers: np.ndarray) -> bytes:
    """The bytes of unsigned 32-bit numbers sorted by place, which compresses better."""
    return np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def pack(numbers) -> bytes:
    """Compressed unsigned 32-bit numbers: a byte for each, and what exceeds it apart from them."""
    numbers = np.asarray(numbers)
    large = numbers >= 255
    first = np.where(large, 255, numbers).astype(np.uint8)
    return len(first).to_bytes(8, "little") + zstandard.compress(first.tobytes() + _planes(numbers[large] - 255), 3)


def unpack(packed: bytes) -> np.ndarray:
    n = int.from_bytes(packed[:8], "little")
    raw = np.frombuffer(zstandard.decompress(packed[8:]), np.uint8)
    numbers = raw[:n].astype(np.uint32)
    numbers[numbers == 255] += np.ascontiguousarray(raw[n:].reshape(4, -1).T).view("<u4").reshape(-1)
    return numbers


def pack_words(words: list) -> tuple:
    return pack([len(w) for w in words]), zstandard.compress(b"".join(words), 3)


def unpack_words(lengths: bytes, joined: bytes) -> list:
    ends = np.cumsum(unpack(lengths), dtype=np.int64).tolist()
    text = zstandard.decompress(joined)
    return [text[a:b] for a, b in zip([0, *ends], ends)]


def _splitter():
    """A function that splits a text into its pre-tokens.

    Texts of plain western letters take the standard library's engine, which
    is several times faster and agrees on them.
    """
    import regex

    find, find_plain = regex.compile(PATTERN).findall, PLAIN_PATTERN.findall
    return lambda text: find_plain(text) if PLAIN_TEXT.fullmatch(text) else find(text)


def _blocks(batches, id_type, packets: int, block_chars: int):
    """Turn documents into one row per block and one row per packet of its distinct pre-tokens."""
    from pyspark import TaskContext

    find = _splitter()
    names = ["packet", "block", "doc_ids", "sizes", "codes", "lengths", "words"]
    kinds = [pa.int32(), pa.string(), pa.list_(id_type), pa.binary(), pa.binary(), pa.binary(), pa.binary()]
    task, made = TaskContext.get().partitionId(), count()

    def rows(ids, codes, known):
        # Named after its place, so that a repeated task makes the same blocks.
        block = f"{task}-{next(made)}"
        flat = np.concatenate(codes)
        order = np.argsort(-np.bincount(flat, minlength=len(known)), kind="stable")  # frequent ones get small numbers
        code_of = np.empty(len(known), np.uint32)
        code_of[order] = np.arange(len(known), dtype=np.uint32)
        out = [[zlib.crc32(block.encode()) % packets, block, ids, pack([len(c) for c in codes]), pack(code_of[flat]), None, None]]
        words = [w.encode("utf-8", "replace") for w in known]
        packet = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % packets
        by_packet = np.lexsort((code_of, packet))
        for part in np.split(by_packet, np.flatnonzero(np.diff(packet[by_packet])) + 1) if len(words) else []:
            out.append([int(packet[part[0]]), block, None, None, pack(np.diff(code_of[part], prepend=np.uint32(0))), *pack_words([words[i] for i in part])])
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    ids, codes, known, chars = [], [], defaultdict(count().__next__), 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            text = text.as_py() or ""
            if ids and chars + len(text) > block_chars:
                yield rows(ids, codes, known)
                ids, codes, known, chars = [], [], defaultdict(count().__next__), 0
            codes.append(np.array(list(map(known.__getitem__, find(text))), np.uint32))
            ids.append(doc_id)
            chars += len(text)
    if ids:
        yield rows(ids, codes, known)


def _encode_packets(batches, ranks: dict):
    """Encode each distinct pre-token once, and send its ids back for every block that asked."""
    import tiktoken

    encoding = tiktoken.Encoding("pieces", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    known = {}

    def encoded(words):
        for word in words:
            if word not in known:
                known[word] = encoding.encode_ordinary(word.decode("utf-8"))
            yield known[word]

    for batch in batches:
        counts, ids = [], []
        for lengths, words in zip(batch.column("lengths").to_pylist(), batch.column("words").to_pylist()):
            found = None if words is None else list(encoded(unpack_words(lengths, words)))
            counts.append(None if found is None else pack([len(i) for i in found]))
            ids.append(None if found is None else pack(list(chain.from_iterable(found))))
        kept = ["block", "doc_ids", "sizes", "codes"]
        columns = [*(batch.column(c) for c in kept), pa.array(counts, pa.binary()), pa.array(ids, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, [*kept, "counts", "ids"])


def _spread(starts, lengths):
    """Positions start, start + 1, ... of every run, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def _reassemble(rows: pa.Table) -> pa.Table:
    """Put the ids of one block's documents together by position."""
    is_block = rows.column("sizes").is_valid()
    block, packets = rows.filter(is_block), rows.filter(pc.invert(is_block))
    codes, counts, ids = ([unpack(x.as_py()) for x in packets.column(c)] for c in ("codes", "counts", "ids"))
    codes = [np.cumsum(steps) for steps in codes]
    none = [np.zeros(0, np.uint32)]
    codes, counts, ids = (np.concatenate([*none, *x]) for x in (codes, counts, ids))
    n_ids, first = np.zeros(len(codes), np.int32), np.zeros(len(codes), np.int32)
    n_ids[codes], first[codes] = counts, np.cumsum(counts) - counts
    flat, sizes = (unpack(block.column(c)[0].as_py()) for c in ("codes", "sizes"))
    lengths = n_ids[flat]
    tokens = ids[_spread(first[flat], lengths)].astype(np.int32)
    ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum(sizes)]
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    doc_ids = block.column("doc_ids").combine_chunks().flatten()
    return pa.table({"doc_id": doc_ids, "ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(tokens))})


def encode_documents(docs: DataFrame, ranks: dict, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Token ids of every document: ``doc_id`` and ``ids``.

    Needs ``doc_id`` and ``text``.  ``ranks`` maps token bytes to ids.  The ids
    equal those of encoding each text as a whole without special tokens.  Null
    and empty texts have no ids; repeated rows are encoded each; an empty
    table gives an empty result.  A task holds one block at a time: documents
    of ``block_chars`` characters together, or a single longer one.
    """
    spark = docs.sparkSession
    packets = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    id_field = docs.schema["doc_id"].dataType
    id_type = id_field.simpleString()

    def blocks(batches):
        from pyspark.sql.pandas.types import to_arrow_type

        yield from _blocks(batches, to_arrow_type(id_field), packets, block_chars)

    shared = f"block string, doc_ids array<{id_type}>, sizes binary, codes binary"
    encoded = (
        docs.select("doc_id", "text")
        .mapInArrow(blocks, f"packet int, {shared}, lengths binary, words binary")
        .repartition(packets, "packet")
        .mapInArrow(lambda b: _encode_packets(b, ranks), f"{shared}, counts binary, ids binary")
    )
    return encoded.groupBy("block").applyInArrow(_reassemble, f"doc_id {id_type}, ids array<int>")


def decode_documents(encoded: DataFrame, ranks: dict) -> DataFrame:
    """Adds ``decoded``, the bytes that the ``ids`` of each row stand for.

    Null ``ids`` stay null; an id outside the vocabulary fails the job.
    """
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token

    def joined(batches):
        token_bytes = pa.array(table, pa.binary())
        for batch in batches:
            ids = batch.column("ids")
            pieces = pa.ListArray.from_arrays(ids.offsets, token_bytes.take(ids.values), mask=ids.is_null())
            yield batch.append_column("decoded", pc.binary_join(pieces, pa.scalar(b"", pa.binary())))

    return encoded.mapInArrow(joined, StructType([*encoded.schema, StructField("decoded", BinaryType())]))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again: number of tokens, and digests of the ids and of the decoded bytes."""
    return token_digests(read_table(spark, data_dir, "documents"), default_ranks())


def token_digests(docs: DataFrame, ranks: dict) -> DataFrame:
    both = decode_documents(encode_documents(docs, ranks), ranks)
    return both.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
