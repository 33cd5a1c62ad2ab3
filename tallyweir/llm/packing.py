"""Harmonic packing of documents into training sequences (Lee and Lee, "A simple on-line bin-packing algorithm", 1985).

A piece longer than ``capacity / (k + 1)`` and at most ``capacity / k`` is in size class ``k``, and a sequence of that
class holds exactly ``k`` pieces. Placement depends only on counts, so hash buckets of pieces (lanes) can be packed
independently. Two optimizations keep padding far below that of the basic algorithm: documents are split so that each
piece nearly fills a slot of its class, and the partially filled sequences of each lane are merged.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tallyweir.llm.arrays import (
    bounded_slices,
    offsets,
    row_indices,
    places,
    run_starts,
)
from tallyweir.llm.frames import sanitize_utf8
from tallyweir.llm.token_ids import ID_TYPE, TextEncoder
from tallyweir.workspace import materialize

PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, repeat bigint"
SLICE_BYTES = 2**22
LANE_TOKENS = 2**19
# Per-piece overhead, in tokens, used when sizing lanes so that lanes of tiny pieces are also bounded.
PIECE_TOKENS = 16
SEQUENCES_PER_LANE = 2**32


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(directory) / name)


def _piece_lengths(
    sizes: np.ndarray, capacity: int, slack: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of each piece, ordered by document and position."""
    full_counts, remainders = np.divmod(sizes, capacity)
    doc_indices = [row_indices(full_counts)]
    lengths = [np.full(full_counts.sum(), capacity)]
    while len(pending := np.flatnonzero(remainders)):
        remaining = remainders[pending]
        size_class = capacity // remaining
        piece_length = np.where(
            capacity // size_class - remaining <= slack,
            remaining,
            capacity // (size_class + 1),
        )
        doc_indices.append(pending)
        lengths.append(piece_length)
        remainders[pending] -= piece_length
    order = np.argsort(np.concatenate(doc_indices), kind="stable")
    return np.concatenate(doc_indices)[order], np.concatenate(lengths)[order]


def _occurrence_indices(ids: pa.Array) -> np.ndarray:
    """Return the number of earlier occurrences of each id."""
    codes = ids.dictionary_encode(null_encoding="encode").indices.to_numpy()
    prior_counts = np.empty(len(codes), np.int64)
    prior_counts[np.argsort(codes, kind="stable")] = places(np.bincount(codes))
    return prior_counts


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 2048,
    slack: int = 16,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split the token ids into pieces sized for harmonic packing.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file on the driver. After full-length pieces are split off, the
    remainder is kept intact if it leaves at most ``slack`` tokens of its slot unused. Otherwise it is split again at
    the largest slot size it can fill. Each piece has ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``ids`` (little-endian uint32) and ``doc_tokens``. ``repeat`` is 0 for a unique id and numbers duplicate ids within
    a batch, so that heavily duplicated rows are distributed across lanes.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark runs one task per core, so tokenizer threads would only oversubscribe the CPU.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = TextEncoder(tokenizer_json)
        for batch in batches:
            repeats = _occurrence_indices(batch["doc_id"])
            for chunk in bounded_slices(batch["text"], SLICE_BYTES):
                counts, ids = encoder.encode(batch["text"][chunk])
                sizes = counts + 1
                ids = np.insert(ids, np.cumsum(counts), eos_id)
                doc_indices, lengths = _piece_lengths(sizes, capacity, slack)
                bounds = offsets(lengths)
                buffers = [
                    None,
                    pa.py_buffer(bounds * ID_TYPE.itemsize),
                    pa.py_buffer(ids),
                ]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk].take(doc_indices),
                        "start": bounds[:-1] - offsets(sizes)[doc_indices],
                        "length": lengths,
                        "ids": pa.Array.from_buffers(
                            pa.large_binary(), len(lengths), buffers
                        ).cast(pa.binary()),
                        "doc_tokens": sizes[doc_indices],
                        "repeat": repeats[chunk][doc_indices],
                    }
                )

    texts = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_utf8("text").alias("text")
    )
    return texts.mapInArrow(tokenize_batches, PIECE_SCHEMA)


def _fill_sequences(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign a sequence index to each piece in a lane. ``lengths`` must be sorted in descending order."""
    size_classes = capacity // lengths
    starts = run_starts(size_classes)
    piece_counts = np.diff(starts, append=len(size_classes))
    full_counts = piece_counts // size_classes[starts]
    sequence_ids = (
        np.repeat(offsets(full_counts)[:-1], piece_counts)
        + places(piece_counts) // size_classes
    )
    # Each class has less than one full sequence of pieces left over. Pack these using first-fit.
    leftovers = np.flatnonzero(
        places(piece_counts) >= np.repeat(full_counts, piece_counts) * size_classes
    )
    free_capacity = np.full(len(leftovers), capacity)
    for piece_idx in leftovers:
        first_fit = np.argmax(free_capacity >= lengths[piece_idx])
        free_capacity[first_fit] -= lengths[piece_idx]
        sequence_ids[piece_idx] = full_counts.sum() + first_fit
    return sequence_ids


def _pack_lane(lane: pa.Table, capacity: int) -> pa.Table:
    """Pack one lane and return each ``piece`` with its ``sequence_id`` and ``offset`` within that sequence."""
    lane = lane.sort_by([("length", "descending"), ("tie", "ascending")])
    lengths = lane["length"].fill_null(0).to_numpy()
    if lengths[0] > capacity or lengths[-1] < 1:
        raise ValueError(f"every piece must have from 1 to {capacity} tokens")
    sequence_ids = _fill_sequences(lengths, capacity)
    order = np.argsort(sequence_ids, kind="stable")
    sequence_ids = sequence_ids[order]
    lane_offsets = offsets(lengths[order])[:-1]
    return pa.table(
        {
            "piece": lane["piece"].take(order),
            "sequence_id": lane["lane"][0].as_py() * SEQUENCES_PER_LANE + sequence_ids,
            "offset": lane_offsets
            - lane_offsets[run_starts(sequence_ids)][sequence_ids],
        }
    )


def _count_lanes(pieces: DataFrame) -> int:
    """Return the number of lanes needed for about ``LANE_TOKENS`` tokens per lane."""
    total_size = pieces.agg(F.sum(F.col("length") + PIECE_TOKENS)).first()[0]
    return max(1, (total_size or 0) // LANE_TOKENS)


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, lanes: int | None = None
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each piece. Fails unless every ``length`` is from 1 to ``capacity``.

    A hash of the whole row assigns its lane and breaks ties. Pieces are first materialized to shared storage, so a
    retried task shuffles identical rows without tokenizing again. By default, ``lanes`` scales with the token count.
    Pieces in a sequence are contiguous from offset 0. Existing columns with the output names are replaced; all others
    are preserved.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    lanes = lanes or _count_lanes(pieces)
    hashed = pieces.select(
        F.struct("*").alias("piece"), "length", F.xxhash64("*").alias("tie")
    )
    schema = (
        StructType([hashed.schema["piece"]])
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    by_lane = hashed.withColumn("lane", F.pmod("tie", F.lit(lanes))).groupBy("lane")
    packed = by_lane.applyInArrow(lambda lane: _pack_lane(lane, capacity), schema)
    return packed.select("piece.*", "sequence_id", "offset")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 2048,
    slack: int = 16,
) -> DataFrame:
    """Split rows of ``doc_id, text`` into pieces and pack them; see ``tokenize_and_split`` and ``pack_pieces``.

    Every token belongs to exactly one piece, regardless of text length. Null or empty text yields only ``eos_id``.
    All rows are packed, including duplicates and rows with a null id. Other columns are ignored, and empty input
    returns no pieces.
    """
    return pack_pieces(
        tokenize_and_split(docs, tokenizer_path, eos_id, capacity, slack), capacity
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, number of non-padding ``tokens`` and piece ``offsets``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    pieces, tokens = F.col("pieces"), F.col("tokens")
    sequences = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("tokens"),
    )
    byte_length = (
        F.when(F.bit_count(tokens) == 1, tokens).otherwise(capacity) * ID_TYPE.itemsize
    )
    concatenated = F.aggregate(
        pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated,
        byte_length.cast("int"),
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id", padded.alias("ids"), tokens, pieces["offset"].alias("offsets")
    )
