"""Pack documents into fixed-length token sequences, neighbours in content side by side.

Each text becomes a vector of hashed character triples, projected to a few
dimensions.  Its place on a Hilbert curve through that space is a sort key
that keeps similar documents together.  After a range sort by that key, every
task tokenizes its stretch of the curve and cuts it into full sequences.  Only
the last sequence of a task can be short.
"""

from __future__ import annotations

import base64
from typing import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Dimensions of the projection and bits per dimension of the curve.
DIMENSIONS, CURVE_BITS = 4, 12
#: Buckets of hashed character triples.
TRIPLE_BUCKETS = 4096
#: Special token of the vocabulary, which texts may hold.
END_OF_TEXT = "<|endoftext|>"
#: Texts that a task holds as Python strings, with their ids, at once.
STEP_ROWS = 256
#: How byte-level BPE splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position of each point (one column per dimension, ``bits`` bits each) on the Hilbert curve.

    From the highest bit down, each dimension's bit decides whether the lower
    bits of the first dimension are flipped or swapped with its own.  A Gray
    decoding then turns the bits into a position.
    """
    x = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for d in range(len(x)):
            flip = (x[d] >> level) & 1 == 1
            swap = np.where(flip, 0, (x[0] ^ x[d]) & low)
            x[0] ^= np.where(flip, low, swap)
            x[d] ^= swap
    key, parity = np.zeros(x.shape[1], np.int64), np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for d in range(len(x)):
            parity ^= (x[d] >> level) & 1
            key = key << 1 | parity
    return key


def _place(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    directions = np.random.default_rng(11).standard_normal((TRIPLE_BUCKETS, DIMENSIONS))
    for part in texts:
        points = np.zeros((len(part), DIMENSIONS))
        for i, text in enumerate(part.cast(pa.large_binary())):
            data = np.frombuffer(text.as_py() or b"", np.uint8).astype(np.uint16)
            triples = (data[:-2] * np.uint16(31) + data[1:-1] * np.uint16(1013) + data[2:] * np.uint16(24593)) >> 4
            counts = np.sqrt(np.bincount(triples, minlength=TRIPLE_BUCKETS))
            points[i] = counts @ directions / max(np.linalg.norm(counts), 1)
        grid = np.clip((points / 6 + 0.5) * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1)
        yield pa.array(hilbert_keys(grid, CURVE_BITS))


def load_encoding(rank_file: str) -> tiktoken.Encoding:
    """Byte-level BPE from a file of token ranks; the end-of-text marker in a text is the id after the last rank."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def pieces(batches: Iterator[pa.RecordBatch], encoding: tiktoken.Encoding, length: int, end_id: int,
           sequence: int) -> Iterator[pa.RecordBatch]:
    """The pieces of one task's documents, from sequence number ``sequence`` on, a few documents at a time."""
    end, filled = np.array([end_id], "<u4").tobytes(), 0
    for batch in (whole.slice(at, STEP_ROWS) for whole in batches for at in range(0, whole.num_rows, STEP_ROWS)):
        rows = []
        for row, text in enumerate(batch["text"].to_pylist()):
            ids = encoding.encode_to_numpy(text or "", allowed_special="all").astype("<u4").tobytes() + end
            total, start = len(ids) // 4, 0
            while start < total:
                size = min(total - start, length - filled)
                rows.append((row, start, ids[4 * start:4 * (start + size)], total, sequence, filled))
                start, filled = start + size, filled + size
                if filled == length:
                    sequence, filled = sequence + 1, 0
        row, *parts = zip(*rows)
        kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
        # ids stay in Arrow, where a missing one does not touch the others
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].take(pa.array(row, pa.int64())), *map(pa.array, parts, kinds)],
            ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])


def pack_documents(documents: DataFrame, rank_file: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of documents laid out in sequences of at most ``length`` tokens.

    Reads ``doc_id`` and ``text``.  A document's ids are those of the
    byte-level BPE whose ranks ``rank_file`` holds (readable on every
    executor), followed by ``end_id``.  Returns one row per piece: ``doc_id``, ``start`` (the
    document's ids before it), ``ids`` (little-endian 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (the place in the sequence).

    Missing and empty texts are documents of the one end id.  Repeated rows
    are packed each.  Very long texts span several sequences.  Sequence ids are
    unique but not dense, and depend on how the curve was split over tasks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return pieces(batches, load_encoding(rank_file), length, end_id, TaskContext.get().partitionId() << 40)

    id_type = documents.schema["doc_id"].dataType.simpleString()
    place = F.arrow_udf(_place, "long")
    ordered = documents.select("doc_id", "text", place("text").alias("place")).repartitionByRange("place", "doc_id")
    return ordered.sortWithinPartitions("place", "doc_id").select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, start long, ids binary, doc_tokens long, sequence_id long, offset long")
