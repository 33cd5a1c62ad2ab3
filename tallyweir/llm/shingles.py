"""Build each document's set of word shingles in a single global order, rarest first.

Most shingles occur once, and one row per shingle would be many times larger than the text. Documents are instead
hash-partitioned into blocks, and each block requests the frequencies of its distinct shingles in one packed row per
hash bucket. Responses include only shingles shared by multiple texts. Each shingle is requested at most once per
block, however frequent it is.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.llm.arrays import offsets, row_indices, places, run_starts, unique_counts
from tallyweir.llm.frames import materialize_and_release
from tallyweir.operators.sizing import join_large_lookup, get_shuffle_partitions
from tallyweir.workspace import materialize

BLOCK_BYTES = 2**22
# Per-document overhead added to the text size, so that blocks of tiny documents are bounded too.
DOCUMENT_OVERHEAD_BYTES = 64
# A token packs log2 of the shingle's frequency into the bits above its hash, so tokens sort rarest first.
HASH_BITS = 57
# Frequencies are counted per slot: a bucket id packed above the low bits of the hash. Slot collisions only
# overestimate frequencies, which may cost time but never changes the result.
KEY_BITS = 32
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Hash collisions are expected across billions of rows, so the key also includes the document id.
ROW_KEYS = ["doc_id", "row_key"]
MESSAGE_DDL = "block bigint, bucket bigint, keys binary, counts binary"
MESSAGE_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "bucket": pa.int64(),
        "keys": pa.binary(),
        "counts": pa.binary(),
    }
)
SET_DDL = "doc_id bigint, size bigint, tokens array<bigint>, commonness double"


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word count of each text and a flat array of all word hashes."""
    trimmed = pc.ascii_lower(pc.ascii_trim_whitespace(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = words.flatten().cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    return (
        pc.list_value_length(words).fill_null(0).to_numpy(),
        hashes[encoded.indices.to_numpy()],
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each text's distinct shingles. A text under ``width`` words is one shingle."""
    word_counts, word_hashes = _word_hashes(texts)
    # Zero-pad each text so that a short text still fills one window.
    starts = offsets(word_counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[np.repeat(starts[:-1], word_counts) + places(word_counts)] = word_hashes
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        rolling_hashes = (
            rolling_hashes + padded[shift : shift + len(rolling_hashes)]
        ) * HASH_MULTIPLIER
    windows = np.where(word_counts > 0, np.maximum(word_counts - width + 1, 1), 0)
    hashes = (
        rolling_hashes[np.repeat(starts[:-1], windows) + places(windows)]
        >> (64 - HASH_BITS)
    ).astype(np.int64)
    for doc_hashes in np.split(hashes, offsets(windows)[1:-1]):
        doc_hashes.sort()
    doc_indices = row_indices(windows)
    is_first = (np.diff(hashes, prepend=-1) != 0) | (
        np.diff(doc_indices, prepend=-1) != 0
    )
    return doc_indices[is_first], hashes[is_first]


def _hash_slots(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    return (hashes >> KEY_BITS) % num_buckets << KEY_BITS | hashes & (2**KEY_BITS - 1)


def _unpack_arrays(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column of packed uint32 arrays into row lengths and flattened values."""
    lengths = pc.binary_length(column).to_numpy() // np.uint32().itemsize
    return lengths, np.frombuffer(b"".join(column.to_pylist()), np.uint32)


def _pack_arrays(values: np.ndarray, starts: np.ndarray) -> Iterator[bytes]:
    return (row.tobytes() for row in np.split(values.astype(np.uint32), starts)[1:])


def _shingle_block(
    block: pa.Table, width: int
) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's documents, their set sizes, and the document index and hash of each non-duplicate's shingles."""
    docs = block.filter(pc.invert(block["marks_copy"]))
    markers = block.select(ROW_KEYS).filter(block["marks_copy"])
    is_duplicate = pc.and_(
        *(pc.is_in(docs[name], markers[name].combine_chunks()) for name in ROW_KEYS)
    ).to_numpy()
    doc_indices, hashes = shingle_sets(docs["text"].combine_chunks(), width)
    keep_mask = ~is_duplicate[doc_indices]
    return (
        docs,
        np.bincount(doc_indices, minlength=len(docs)),
        doc_indices[keep_mask],
        hashes[keep_mask],
    )


def _count_block_slots(block: pa.Table, width: int, num_buckets: int) -> pa.Table:
    """Return one request per bucket, with the block's slots in that bucket and their local document frequencies."""
    *_, hashes = _shingle_block(block, width)
    slots, counts = unique_counts(_hash_slots(hashes, num_buckets))
    starts = run_starts(slots >> KEY_BITS)
    block_ids = np.full(len(starts), block["block"][0].as_py())
    columns = [
        block_ids,
        slots[starts] >> KEY_BITS,
        list(_pack_arrays(slots, starts)),
        list(_pack_arrays(counts, starts)),
    ]
    return pa.table(columns, schema=MESSAGE_SCHEMA)


def _aggregate_shared_slots(requests: pa.Table) -> pa.Table:
    """Aggregate one bucket's requests and return each block's slots shared by multiple texts, with their totals."""
    (lengths, keys), (_, counts) = _unpack_arrays(requests["keys"]), _unpack_arrays(
        requests["counts"]
    )
    _, slot_indices = np.unique(keys, return_inverse=True)
    totals = np.bincount(slot_indices, counts)[slot_indices].clip(max=2**KEY_BITS - 1)
    is_shared = totals > 1
    request_indices = row_indices(lengths)[is_shared]
    starts = run_starts(request_indices)
    id_columns = (
        requests.select(["block", "bucket"]).take(request_indices[starts]).columns
    )
    columns = [
        *id_columns,
        list(_pack_arrays(keys[is_shared], starts)),
        list(_pack_arrays(totals[is_shared], starts)),
    ]
    return pa.table(columns, schema=MESSAGE_SCHEMA)


def _build_ordered_sets(
    block: pa.Table, responses: pa.Table, width: int, num_buckets: int, percent: int
) -> pa.Table:
    """Return one row per document in a block, with its shared tokens if they can reach the similarity threshold."""
    docs, sizes, doc_indices, hashes = _shingle_block(block, width)
    (lengths, keys), (_, totals) = _unpack_arrays(responses["keys"]), _unpack_arrays(
        responses["counts"]
    )
    shared_slots = np.repeat(responses["bucket"].to_numpy(), lengths) << KEY_BITS | keys
    slot_indices = (
        pc.index_in(_hash_slots(hashes, num_buckets), pa.array(shared_slots))
        .fill_null(-1)
        .to_numpy()
    )
    shared_counts = np.bincount(doc_indices[slot_indices >= 0], minlength=len(docs))
    shared_counts[100 * shared_counts < percent * sizes] = 0
    keep_mask = (slot_indices >= 0) & (shared_counts[doc_indices] > 0)
    doc_indices = doc_indices[keep_mask]
    log_frequencies = np.log2(totals[slot_indices[keep_mask]])
    tokens = log_frequencies.astype(np.int64) << HASH_BITS | hashes[keep_mask]
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "size": sizes,
            "tokens": pa.ListArray.from_arrays(
                offsets(shared_counts), tokens[np.lexsort((tokens, doc_indices))]
            ),
            "commonness": np.bincount(doc_indices, log_frequencies, len(docs))
            / sizes.clip(min=1),
        }
    )


def ordered_sets(
    docs: DataFrame, width: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Shingle the full ``text`` of each row with a non-null ``doc_id`` and return ``(sets, duplicates)``.

    ``duplicates`` maps each ``doc_id`` to its ``original``, the smallest id with identical text, where the two differ.
    ``sets`` has a unique ``set_id`` and the set ``size`` for every distinct row. Shingles unique to one text can't
    contribute to an overlap, so ``tokens`` holds only shared shingles, in ascending order. It is empty for duplicates
    and when fewer than ``percent`` of the shingles are shared. ``commonness`` is the shingles' mean log frequency.
    """
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint"), "text"
    )
    digest = F.when(F.col("text").rlike(r"\S"), F.unhex(F.sha2("text", 256))).alias(
        "digest"
    )
    row_key = F.xxhash64("doc_id", "text").alias("row_key")
    row_bytes = (
        F.coalesce(F.octet_length("text"), F.lit(0)) + DOCUMENT_OVERHEAD_BYTES
    ).alias("weight")
    digests = materialize(
        texts.groupBy("doc_id", digest, row_key, row_bytes).count(), "text-digests"
    )
    non_blank = digests.filter(F.col("digest").isNotNull())
    digest_groups = non_blank.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("rows")
    )
    duplicates = join_large_lookup(
        non_blank, digest_groups.filter("rows > 1"), ["digest"], spread_by=["doc_id"]
    )
    duplicates = materialize(
        duplicates.filter("doc_id != original").select("doc_id", "original", "row_key"),
        "text-copies",
    )

    total_bytes, num_repeated_rows = digests.agg(
        F.sum("weight"), F.count_if(F.col("count") > 1)
    ).first()
    num_blocks = max(get_shuffle_partitions(docs), (total_bytes or 0) // BLOCK_BYTES)
    if num_repeated_rows:
        # Deduplicate to avoid skew: rows with the same id and text would all hash to one block.
        texts = texts.distinct()
    duplicate_markers = duplicates.select(*ROW_KEYS, F.lit(True).alias("marks_copy"))
    # Both passes over the blocks reuse this shuffle.
    by_block = (
        texts.select("doc_id", "text", row_key, F.lit(False).alias("marks_copy"))
        .unionByName(duplicate_markers, allowMissingColumns=True)
        .withColumn("block", F.pmod("row_key", F.lit(num_blocks)))
        .repartition("block")
        .groupBy("block")
    )
    requests = by_block.applyInArrow(
        lambda block: _count_block_slots(block, width, num_blocks), MESSAGE_DDL
    )
    responses = requests.groupBy("bucket").applyInArrow(
        _aggregate_shared_slots, MESSAGE_DDL
    )
    sets = by_block.cogroup(responses.groupBy("block")).applyInArrow(
        lambda block, block_responses: _build_ordered_sets(
            block, block_responses, width, num_blocks, percent
        ),
        SET_DDL,
    )
    sets_with_ids = sets.withColumn("set_id", F.monotonically_increasing_id())
    return materialize_and_release(sets_with_ids, "shingle-sets"), duplicates.drop(
        "row_key"
    )
