"""Exact deduplication using content-defined chunking.

Each text is split at content-defined boundaries and each chunk is hashed to a short identifier.
The sequence of identifiers is the text's signature (the `recipe` column). Chunk bytes are shuffled
once to rule out hash collisions. After that, equal signatures imply equal texts, so only the
signatures, about 1% of the corpus size, are grouped and joined.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from review_trust.functions.columns import named
from review_trust.llm.frames import select_one_row_per_key, make_row_udf, row_key, utf8
from review_trust.operators.skew import HotKeys
from review_trust.runtime.scratch import spill
from review_trust.runtime.shipping import ship_package

_WHITESPACE = b" \t\n\v\f\r"
# Odd multipliers that hash the two halves of the sliding window.
_FIRST_HALF = np.uint64(0x9E3779B97F4A7C15)
_SECOND_HALF = np.uint64(0xC2B2AE3D27D4EB4F)
_WINDOW_BYTES = 16
_WINDOWS_AT_ONCE = 1 << 20
_CHUNKS_PER_BATCH = 512
_DEDUP_ORDER = "-n_chars, doc_id IS NULL, doc_id"


@dataclass(frozen=True)
class ContentDefinedChunker:
    """Splits after 16-byte windows whose hash is in the lowest 1/`mean_gap` of the hash range."""

    min_bytes: int = 256
    mean_gap: int = 1024
    max_bytes: int = 8192

    def __post_init__(self):
        if not (0 < self.min_bytes <= self.max_bytes and self.mean_gap > 1):
            raise ValueError(
                "Chunk sizes need 0 < min_bytes <= max_bytes and mean_gap > 1"
            )

    def split(self, content: bytes) -> Iterator[bytes]:
        """Yield the chunks of `content` in order. Only the last can be shorter than `min_bytes`."""
        start = 0
        for boundary in chain(self._anchors(content), [len(content)]):
            while boundary - start > self.max_bytes:
                yield content[start : start + self.max_bytes]
                start += self.max_bytes
            if boundary - start >= self.min_bytes or start < boundary == len(content):
                yield content[start:boundary]
                start = boundary

    def _anchors(self, content: bytes) -> Iterator[int]:
        if len(content) <= max(self.min_bytes, _WINDOW_BYTES):
            return
        half_windows = np.ndarray(len(content) - 7, "<u8", content, strides=1)
        for offset in range(0, len(half_windows) - 8, _WINDOWS_AT_ONCE):
            block = half_windows[offset : offset + _WINDOWS_AT_ONCE + 8]
            hashes = block[:-8] * _FIRST_HALF + block[8:] * _SECOND_HALF
            starts = np.flatnonzero(hashes < 2**64 // self.mean_gap)
            yield from (starts + offset + _WINDOW_BYTES).tolist()


def find_exact_duplicates(
    documents: DataFrame,
    chunker: ContentDefinedChunker = ContentDefinedChunker(),
    identifier_bytes: int = 12,
) -> DataFrame:
    """Group documents whose texts are identical, ignoring ASCII whitespace.

    Returns one row per input row: `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` (of the
    text without whitespace) and `recipe` (its concatenated chunk identifiers). Each group keeps
    the document with the most code points, breaking ties by smallest id, nulls last.

    Null, empty and blank texts form one group, and texts are compared without truncation.
    Duplicate rows each count towards `group_size` and share their id's `kept` value. Other columns
    are ignored, and empty input produces an empty result.
    """
    signatures = _build_chunk_signatures(documents, chunker, identifier_bytes)
    groups = signatures.groupBy("recipe").agg(
        *named(best_id=f"min_by(doc_id, ({_DEDUP_ORDER}))", copies="count(*)")
    )
    groups = spill(groups.filter("copies > 1"))
    joined = HotKeys.from_counts(groups, ["recipe"], "copies").lookup(
        signatures.drop("key"), groups
    )
    dedup_columns = named(
        keep_id="IF(copies IS NULL, doc_id, best_id)",
        group_size="coalesce(copies, 1)",
        kept="copies IS NULL OR doc_id <=> best_id",
    )
    return joined.select("doc_id", *dedup_columns, "text_sha256", "recipe")


def drop_exact_duplicates(
    documents: DataFrame,
    chunker: ContentDefinedChunker = ContentDefinedChunker(),
    identifier_bytes: int = 12,
) -> DataFrame:
    """Return exactly one unchanged row per `find_exact_duplicates` group, even if rows repeat."""
    groups = _build_chunk_signatures(documents, chunker, identifier_bytes).groupBy(
        "recipe"
    )
    keys_to_keep = groups.agg(*named(key=f"min_by(key, ({_DEDUP_ORDER}, key))"))
    return select_one_row_per_key(documents, spill(keys_to_keep.select("key")))


def find_collision_free_width(
    documents: DataFrame, chunker: ContentDefinedChunker, width: int
) -> int:
    """Return the first digest size with no chunk hash collisions, doubling from `width`.

    Chunks are deduplicated by content, map-side first, so a chunk that appears in most documents
    does not cause skew.
    """
    ship_package(documents.sparkSession)
    texts = documents.select(utf8().alias("text"))
    while True:
        hash_chunks = partial(_iter_hashed_chunks, chunker, width)
        chunks = texts.mapInArrow(hash_chunks, "identifier binary, chunk binary")
        if (
            chunks.distinct()
            .groupBy("identifier")
            .count()
            .filter("count > 1")
            .isEmpty()
        ):
            return width
        width *= 2


def _build_chunk_signatures(
    documents: DataFrame, chunker: ContentDefinedChunker, identifier_bytes: int
) -> DataFrame:
    """Return each row's `doc_id`, `key`, `n_chars`, `text_sha256` and collision-free `recipe`."""
    width = find_collision_free_width(documents, chunker, identifier_bytes)
    signature_udf = make_row_udf(
        documents.sparkSession,
        partial(_compute_signature, chunker, width),
        "text_sha256 string, recipe binary",
    )
    signatures = documents.select(
        "doc_id",
        row_key().alias("key"),
        *named(n_chars="coalesce(length(text), 0)"),
        signature_udf(utf8()).alias("content"),
    )
    return spill(signatures.select("doc_id", "key", "n_chars", "content.*"))


def _hash_chunk(chunk: bytes, width: int) -> bytes:
    return hashlib.blake2b(chunk, digest_size=width).digest()


def _iter_hashed_chunks(
    chunker: ContentDefinedChunker, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield hashed chunks in small batches to avoid holding a second copy of an input batch."""
    texts = (text.as_py() for batch in batches for text in batch["text"])
    chunks = (
        chunk
        for text in texts
        for chunk in chunker.split(text.translate(None, _WHITESPACE))
    )
    for chunk_batch in batched(chunks, _CHUNKS_PER_BATCH):
        identifiers = [_hash_chunk(chunk, width) for chunk in chunk_batch]
        yield pa.record_batch({"identifier": identifiers, "chunk": list(chunk_batch)})


def _compute_signature(
    chunker: ContentDefinedChunker, width: int, text: bytes
) -> tuple[str, bytes]:
    content = text.translate(None, _WHITESPACE)
    signature = b"".join(_hash_chunk(chunk, width) for chunk in chunker.split(content))
    return hashlib.sha256(content).hexdigest(), signature
