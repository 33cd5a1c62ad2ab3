"""Test sequence packing: exact round trips of token ids, and harmonic bin-packing size classes."""

from collections import Counter, defaultdict
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyweir.llm.packing import (
    SEQUENCES_PER_LANE,
    assemble_sequences,
    tokenize_and_split,
    pack_documents,
    pack_pieces,
    tokenizer_file,
)
from tallyweir.llm.queries import TOKENIZER, packed_sequences
from tallyweir.llm.token_ids import TextEncoder
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    read_sample_rows,
    with_conflicting_columns,
)

END, PAD = 1, 0
FRAGMENTS = [
    *"aJİΣé汉😀1 \n \x1c\x00.!'≮̌",
    "The",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(tokenizer_file(TOKENIZER))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END,
    ]


@pytest.fixture(scope="module", params=[TOKENIZER, "byte_bpe_50k.json"])
def encoders(request):
    path = tokenizer_file(request.param)
    return TextEncoder(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(
        path
    )


@settings(deadline=None, derandomize=True, max_examples=200)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        max_size=5,
    )
)
@example(texts=["aİ. \u0958! \ufb2a?"])
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    counts, ids = encoders[0].encode(pa.array(texts, pa.string()))
    expected = [
        encoders[1].encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert (counts.tolist(), ids.tolist()) == (
        list(map(len, expected)),
        [token for tokens in expected for token in tokens],
    )


def test_documents_round_trip_through_padded_sequences(spark, encode):
    rows = [
        (1, None),
        (2, ""),
        (3, "Twice."),
        (3, "Twice."),
        (None, "no id"),
        (4, "A long story. " * 20_000),
    ]
    rows += [(10 + size, "word " * size) for size in range(130)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "length", "offset", "ids"
    )
    packed_df = pack_documents(
        docs_df, tokenizer_file(TOKENIZER), END, capacity=64, slack=1
    )
    sequences = collect_by_id(assemble_sequences(packed_df, PAD, capacity=64))
    actual = Counter()
    for piece in packed_df.collect():
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[
            piece.offset : piece.offset + piece.length
        ]
        actual.update(
            (piece.doc_id, piece.start + pos, token)
            for pos, token in enumerate(ids.tolist())
        )
    assert actual == Counter(
        (doc_id, pos, token)
        for doc_id, text in rows
        for pos, token in enumerate(encode(text))
    )
    for row in sequences.values():
        padding = 0 if row.tokens.bit_count() == 1 else 64 - row.tokens
        assert np.frombuffer(row.ids, "<u4")[row.tokens :].tolist() == [PAD] * padding


def test_class_k_sequence_holds_k_pieces_regardless_of_partitioning(spark):
    def pack_and_collect(num_partitions: int) -> set[tuple]:
        pieces_df = spark.range(6000, numPartitions=num_partitions).selectExpr(
            "id", "20 + id % 81 AS length"
        )
        return set(
            pack_pieces(
                with_conflicting_columns(pieces_df, "offset", "_lane"),
                lanes=3,
                capacity=100,
            ).collect()
        )

    packed_pieces = pack_and_collect(2)
    classes_by_sequence = defaultdict(list)
    for piece in packed_pieces:
        classes_by_sequence[piece.sequence_id].append(100 // piece.length)
    assert (
        sum(
            classes != [len(classes)] * len(classes)
            for classes in classes_by_sequence.values()
        )
        <= 3 * 4
    )
    assert packed_pieces == pack_and_collect(5)


def test_heavily_duplicated_row_is_distributed_across_lanes(spark):
    pieces_df = tokenize_and_split(
        make_documents_df(spark, [(1, "again")] * 4000).coalesce(1),
        tokenizer_file(TOKENIZER),
        END,
    )
    lane_sizes = Counter(
        piece.sequence_id // SEQUENCES_PER_LANE
        for piece in pack_pieces(pieces_df, lanes=8).collect()
    )
    assert max(lane_sizes.values()) < 600


def test_recomputation_gives_same_layout_without_rereading_documents(spark, tmp_path):
    rows = [(i % 3, "word " * i) for i in range(50)]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "docs"))
    packed_df = pack_documents(
        spark.read.parquet(str(tmp_path / "docs")),
        tokenizer_file(TOKENIZER),
        END,
        capacity=64,
    )
    layout = sorted(packed_df.collect())
    for path in tmp_path.glob("docs/*.parquet"):
        path.write_text("Made up for the test: reading this file would fail.")
    assert sorted(packed_df.filter("length > 0").collect()) == layout


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(
            make_documents_df(spark, []), tokenizer_file(TOKENIZER), END
        ).collect()
        == []
    )


def test_sample_is_packed_contiguously_with_little_padding(spark, sample_dir, encode):
    tokens_by_doc = {
        doc["doc_id"]: np.array(encode(doc["text"]), "<u4")
        for doc in read_sample_rows(sample_dir, "documents")
    }
    pieces = packed_sequences(spark, sample_dir).collect()
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces):
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == crc32(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert max(sequence_lengths.values()) == 2048
    assert sequence_lengths.total() >= 0.99 * 2048 * len(sequence_lengths)
