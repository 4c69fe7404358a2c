"""Token ids against the tokenizer libraries, round trips, and keyed access to token files."""

import hashlib
import os
import zlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerlens.llm import byte_bpe, token_files
from ledgerlens.llm.perfect_hash import PerfectHash, mix
from ledgerlens.llm.words import PATTERN, PieceEncoder, piece_hashes
from ledgerlens.session import scratch_dir

ODD_TEXTS = [None, "", " ", "don't  stop\n\n 'tis 12³ ©", "x" * 5000, "É漢字😀́ \x1c\x85", "same", "same", "<|endoftext|>"]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.default_ranks()


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=byte_bpe.Vocabulary(ranks).ranks, special_tokens={})


@pytest.fixture(scope="module")
def encoder(ranks):
    return PieceEncoder(byte_bpe.Vocabulary(ranks).encode_pieces)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("'stmdrevl aÉ漢1² \n\t!?_ ́"), max_size=25), max_size=5))
def test_ids_equal_the_library(encoder, library, texts):
    ids, counts = encoder.encode(texts)
    ends = np.cumsum(counts)
    assert [ids[e - n: e].tolist() for e, n in zip(ends, counts)] == [library.encode_ordinary(t) for t in texts]


def test_memory_starts_afresh(ranks, library):
    small = PieceEncoder(byte_bpe.Vocabulary(ranks).encode_pieces, remember=3)
    for text in ("one two three", "four five six", "one seven"):
        assert small.encode([text])[0].tolist() == library.encode_ordinary(text)


def patterned_words(n=1024):
    """Two words of a and b whose difference cancels out in polynomial hashes modulo 2^64."""
    bits = [bin(i).count("1") % 2 for i in range(n)]
    return ["".join("ab"[b ^ flip] for b in bits) for flip in (0, 1)]


def test_pieces_with_equal_hashes_are_told_apart(encoder, library):
    words = patterned_words()
    codes = np.array([list(map(ord, w)) for w in words], dtype=np.uint32)
    one, two = (piece_hashes(c, np.array([0]))[0] for c in codes)
    assert one == two
    for texts in ([f"{words[0]} {words[1]}"], [words[1]], [words[0]], words):
        ids, counts = encoder.encode(texts)
        ends = np.cumsum(counts)
        assert [ids[e - n: e].tolist() for e, n in zip(ends, counts)] == [library.encode_ordinary(t) for t in texts]


def test_encoded_documents_decode_to_their_bytes(spark, ranks, library):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, ids int")
    rows = byte_bpe.encode_documents(docs, ranks)
    rows = rows.withColumn("back", byte_bpe.decoded_bytes(rows.ids, ranks)).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        assert row.ids == library.encode_ordinary(row.text or "")
        assert bytes(row.back) == (row.text or "").encode()
    assert byte_bpe.encode_documents(docs.where("false"), ranks).count() == 0


def test_digests_of_the_documents_table(spark, sf001, library):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = byte_bpe.token_digests(spark, sf001).collect()
    assert len(rows) == len(docs)
    for row in rows:
        ids = library.encode_ordinary(docs[row.doc_id])
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(docs[row.doc_id].encode()).hexdigest()


def test_perfect_hash_has_no_gaps():
    keys = mix(np.arange(20_000), 5)
    assert sorted(PerfectHash.build(keys).slots(keys)) == list(range(20_000))
    assert len(PerfectHash.build(keys[:0]).slots(keys)) == 20_000
    with pytest.raises(ValueError):
        PerfectHash.build(np.array([1, 1]))


def test_token_files_hold_what_the_library_gives(spark, sf001):
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    model.encode_special_tokens = True
    docs = sorted(spark.read.parquet(f"{sf001}/documents.parquet").collect(), key=lambda r: r.doc_id)
    got = {r.doc_id: r for r in token_files.token_file_rows(spark, sf001).collect()}
    start = 0
    for doc in docs:
        ids = model.encode(doc.text, add_special_tokens=False).ids + [0]
        crc = zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        assert tuple(got[doc.doc_id]) == (doc.doc_id, start, len(ids), crc)
        start += len(ids)


def test_documents_are_found_by_key(spark):
    rows = [(5, "five"), (None, "no key"), (2, None), (5, "five again"), (-3, "below"), (2, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = scratch_dir(spark, "test-token-files")
    manifest = token_files.write_token_files(docs, f"file://{out.removeprefix('file:')}", token_files.read_tokenizer(), shards=3)
    out = f"file://{out.removeprefix('file:')}"
    assert manifest.groupBy().sum("documents").first()[0] == len(rows)
    found = token_files.read_documents_by_key(spark, out, [5, 2, -3, 77])
    assert {k: len(v) for k, v in found.items()} == {5: 2, 2: 2, -3: 1, 77: 0}
    assert all(ids[-1] == 0 for some in found.values() for ids in some)
    assert token_files.read_token_files(spark, out).where("key is null").count() == 1


def test_no_documents_give_no_files(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    out = "file://" + scratch_dir(spark, "test-no-files").removeprefix("file:")
    assert token_files.write_token_files(docs, out, token_files.read_tokenizer()).count() == 0
    assert token_files.read_token_files(spark, out).count() == 0
