import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ratingloom.llm import queries
from ratingloom.llm.packing import LevelPacker, Piece, pack_documents
from ratingloom.llm.tokenizing import TOKEN_DTYPE, TextEncoder
from tests.llm.corpus import edge_case_documents


def reference_token_ids(tokenizer_file, texts):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def make_pieces(sizes):
    return [
        Piece(i, i, size, 0, np.arange(size, dtype=TOKEN_DTYPE).tobytes())
        for i, size in enumerate(sizes)
    ]


@example_settings(deadline=None)
@given(st.lists(st.integers(0, 3), min_size=11, max_size=11), st.integers(1, 12))
def test_best_level_minimizes_sum_of_squares(counts, size):
    packer = LevelPacker(12, 0)
    packer.levels[1:12] = counts

    def compute_placement_cost(level):
        levels = packer.levels.copy()
        levels[level] -= 1
        levels[level + size] += 1
        return (levels[1:12] ** 2).sum(), -level

    candidates = [
        level for level in range(13 - size) if not level or packer.levels[level]
    ]
    assert packer.best_level(size) == min(candidates, key=compute_placement_cost)


@example_settings(deadline=None)
@given(
    st.lists(st.integers(1, 50), max_size=60),
    st.sampled_from([0, 0.05, 100]),
    st.sampled_from([3, 1_000]),
)
def test_each_token_is_packed_exactly_once(sizes, max_padding, max_open):
    windows = list(LevelPacker(20, max_padding, max_open).pack(make_pieces(sizes)))
    assert all(0 < sum(piece.length for piece in window) <= 20 for window in windows)
    pieces = sorted(piece for window in windows for piece in window)
    assert all(
        np.frombuffer(piece.ids, TOKEN_DTYPE)[0] == piece.start for piece in pieces
    )
    assert b"".join(piece.ids for piece in pieces) == b"".join(
        document.ids for document in make_pieces(sizes)
    )
    if max_open > len(sizes):
        assert 20 * len(windows) - sum(sizes) < max_padding * sum(sizes) + 20


def test_packs_long_stream_tightly_without_splitting_documents():
    sizes = np.random.default_rng(0).integers(1, 160, 20_000).tolist()
    windows = list(LevelPacker(256, max_padding=1).pack(make_pieces(sizes)))
    assert sum(map(len, windows)) == len(sizes)
    assert 256 * len(windows) < 1.01 * sum(sizes)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_regardless_of_cache_state(tokenizer_file, name):
    path = tokenizer_file.with_name(name)
    rng = np.random.default_rng(0)
    alphabet = [*"  \n\t\x0b\x1c\x85  abeIİΣς1'.", "́", "'s", "😀", "<|endoftext|>"]
    encoder = TextEncoder(path.read_text(encoding="utf-8"), memory_ids=3_000)
    for _ in range(12):
        texts = [None, *("".join(rng.choice(alphabet, size)) for size in range(40))]
        assert [
            np.frombuffer(ids, TOKEN_DTYPE).tolist()
            for ids in encoder.encode(pa.array(texts))
        ] == reference_token_ids(path, texts)


def test_query_covers_all_tokens_with_low_padding(spark, small_dir, tokenizer_file):
    doc_ids, texts = zip(
        *queries.read(spark, small_dir).select("doc_id", "text").collect()
    )
    expected = {
        doc_id: np.array([*ids, 1], TOKEN_DTYPE)
        for doc_id, ids in zip(doc_ids, reference_token_ids(tokenizer_file, texts))
    }
    pieces = queries.packing_manifest(spark, small_dir).collect()
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces):
        ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (doc_lengths[piece.doc_id], len(ids))
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert max(sequence_lengths.values()) == 2_048
    assert 2_048 * len(sequence_lengths) < 1.005 * sequence_lengths.total()


def test_many_small_files_do_not_increase_padding(spark, tiny_dir, tmp_path):
    queries.read(spark, tiny_dir).repartition(20).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    sizes = [
        row.n_tokens
        for row in queries.training_sequences(
            queries.read(spark, str(tmp_path))
        ).collect()
    ]
    assert 2_048 * (len(sizes) - 1) < 1.002 * sum(sizes)


def test_edge_case_rows_round_trip_exactly(odd_docs, tokenizer_file):
    sequences = pack_documents(
        odd_docs.repartition(3), tokenizer_file, end_id=1, capacity=100, pad_id=7
    ).collect()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    pieces_by_doc = defaultdict(list)
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, TOKEN_DTYPE).tolist()
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 100 - sequence.n_tokens
        assert ids[sequence.n_tokens :] == [7] * padding
        for piece in sequence.pieces:
            pieces_by_doc[piece.row_id, piece.doc_id].append(
                (piece.start, ids[piece.offset : piece.offset + piece.length])
            )
    restored = [
        (doc_id, [token for _, ids in sorted(pieces) for token in ids])
        for (_, doc_id), pieces in pieces_by_doc.items()
    ]
    doc_ids, texts, *_ = zip(*edge_case_documents())
    expected = [
        (doc_id, [*ids, 1])
        for doc_id, ids in zip(doc_ids, reference_token_ids(tokenizer_file, texts))
    ]
    assert sorted(restored, key=str) == sorted(expected, key=str)


def test_empty_input(documents, tokenizer_file):
    assert pack_documents(documents([]), tokenizer_file, end_id=1).isEmpty()
