"""Token files and packing against the tokenizer itself."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orchard.llm import packing, queries, token_files, token_ids


def expected_ids(tokenizer_path, text, end_id):
    return [*Tokenizer.from_file(tokenizer_path).encode(text or "", add_special_tokens=False).ids, end_id]


def as_ids(data):
    return np.frombuffer(bytes(data), "<u4").tolist()


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(), st.text(alphabet="aB' .\n\t́İΣςÉ<|>é \x85\x1c1²")), max_size=5))
def test_ids_by_word_are_the_tokenizers(tokenizer_path, texts):
    encoder = token_ids.word_encoder(tokenizer_path)
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    whole = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert counts.tolist() == [len(w) for w in whole]
    assert ids.tolist() == [i for w in whole for i in w]


@given(st.integers(1, 32), st.data())
def test_packed_bits_round_trip(bits, data):
    ids = data.draw(st.lists(st.integers(0, 2**bits - 1), max_size=40))
    packed = token_files.pack_bits(np.array(ids, np.uint32), bits)
    assert len(packed) == -(-len(ids) // 8) * bits
    first = data.draw(st.integers(0, len(ids)))
    assert token_files.unpack_bits(packed, bits, first, len(ids) - first).tolist() == ids[first:]


def test_token_files_hold_every_document_in_id_order(spark, odd_documents, tokenizer_path, scratch_dir):
    token_files.write_token_files(odd_documents, f"{scratch_dir}/ids", tokenizer_path, end_id=2)
    read = token_files.read_token_files(spark, f"{scratch_dir}/ids")
    starts = {r.shard: r.shard_start for r in token_files.shard_starts(read).collect()}
    found = sorted((starts[r.shard] + r.place, r.doc_id, as_ids(r.ids)) for r in read.collect())
    texts = {r.doc_id: r.text for r in odd_documents.collect()}
    assert [f[1] for f in found] == sorted(texts)
    at = 0
    for start, doc_id, ids in found:
        assert start == at and ids == expected_ids(tokenizer_path, texts[doc_id], 2)
        at += len(ids)


def test_token_files_of_no_documents(spark, odd_documents, tokenizer_path, scratch_dir):
    token_files.write_token_files(odd_documents.limit(0), f"{scratch_dir}/ids", tokenizer_path, end_id=2)
    assert token_files.read_token_files(spark, f"{scratch_dir}/ids").count() == 0


@pytest.mark.parametrize("length", [8, 2048])
def test_every_id_is_packed_once(odd_documents, tokenizer_path, length):
    pieces = packing.pack_documents(odd_documents.coalesce(1), tokenizer_path, end_id=1, length=length).collect()
    for row in odd_documents.collect():
        own = sorted((p for p in pieces if p.doc_id == row.doc_id), key=lambda p: p.start)
        ids = expected_ids(tokenizer_path, row.text, 1)
        assert [i for p in own for i in as_ids(p.ids)] == ids
        assert all(p.doc_tokens == len(ids) and p.length == len(as_ids(p.ids)) for p in own)
    fills = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert fills.get(p.sequence_id, 0) == p.offset
        fills[p.sequence_id] = p.offset + p.length
    assert max(fills.values()) <= length
    assert sum(fill < length for fill in fills.values()) <= 1


def test_documents_that_never_fit_together_are_poured_in_time(spark, tokenizer_path, monkeypatch):
    monkeypatch.setattr(packing, "OPEN_IDS", 50_000)
    monkeypatch.setattr(packing, "SLICE_BYTES", 50_000)
    table = spark.createDataFrame([(i, "word " * 1099) for i in range(500)], "doc_id long, text string").coalesce(1)
    pieces = packing.pack_documents(table, tokenizer_path, end_id=1).toPandas()
    assert (pieces.groupby("doc_id").length.sum() == 1100).all()
    fills = pieces.groupby("sequence_id").length.sum()
    # Without pouring, each document would take a sequence of its own.
    assert len(fills) * 2048 < 1.05 * 500 * 1100
    assert (fills < 2048).sum() <= 500 * 1100 / 50_000


def test_pieces_go_to_the_level_with_the_least_sum_of_squares():
    packer = packing.LevelPacker(10)
    rng = np.random.default_rng(1)
    for size in rng.integers(1, 10, 300).tolist():
        before = packer.counts.copy()

        def cost(level, size=size, before=before):
            after = before.copy()
            after[level] -= level > 0
            after[level + size] += level + size < 10
            return int((after**2).sum())

        best = min(cost(h) for h in range(0, 11 - size) if h == 0 or before[h])
        packer.place(packing.Piece(1, size, 0, np.zeros(size, np.uint32)))
        assert int((packer.counts**2).sum()) == best


def test_queries_agree_on_document_lengths(spark, sf):
    files = {r.doc_id: r.n_tokens for r in queries.document_token_checksums(spark, sf).collect()}
    packed = queries.packed_pieces(spark, sf).groupBy("doc_id").sum("length").collect()
    assert files == {r.doc_id: r[1] for r in packed}
