"""Token operators against the tokenizers' own libraries, on odd texts."""

import base64
import hashlib
import os
import zlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderloom.llm import byte_bpe, token_counts, token_files
from orderloom.session import scratch_path

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TEXTS = [
    None, "", " ", "Plain words, twice. Plain words, twice.", "a  b\n\n c\t", "it's they'll 'S", "x<|endoftext|>y <|endoftext|>", "a\x1cb \x1f c　d e",
    "Größe ñandú ΣΑΣ, ΣΑΣ.", "日本語 😀!!.. ...", "0123 45,6.7", "long" * 5000, "end ", "the " * 3000,
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k, text, "x") for k, text in enumerate(TEXTS)] + [(3, TEXTS[3], "x"), (5, "another text", "x"), (None, "no key", "x"), (None, "no key", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)


def library_ids(text):
    return Tokenizer.from_file(WORDS).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("broadcast_words", [0, 5, 1000])
def test_token_counts_equal_the_library(spark, documents, broadcast_words):
    got = token_counts.count_tokens(spark, documents, WORDS, broadcast_words).collect()
    want = [(r.doc_id, len((r.text or "").encode()), len(library_ids(r.text))) for r in documents.collect()]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_token_counts_of_no_documents(spark, documents):
    assert token_counts.count_tokens(spark, documents.limit(0), WORDS).count() == 0


def test_token_files_round_trip(spark, documents):
    folder = scratch_path(spark, "test")
    token_files.write_token_files(spark, documents, WORDS, folder)
    got = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    ids = [r.doc_id for r in got]
    assert ids == [None, None] + sorted(k for k in ids if k is not None) and len(ids) == documents.count()
    start, texts = 0, {(r.doc_id, zlib.crc32(np.array(library_ids(r.text) + [2], "<u4").tobytes())) for r in documents.collect()}
    for row in got:
        assert row.start == start and (row.doc_id, row.ids_crc32) in texts
        start += row.n_tokens


def test_token_files_keyed_access(spark, documents):
    folder = scratch_path(spark, "test")
    token_files.write_token_files(spark, documents.filter("doc_id > 5").coalesce(1), WORDS, folder)
    store, root = token_files.fs.FileSystem.from_uri(folder)
    names = sorted(info.path[:-4] for info in store.get_file_info(token_files.fs.FileSelector(root)) if info.path.endswith(".ids"))
    for key, text in enumerate(TEXTS):
        found = [ids for name in names if (ids := token_files.Shard(store, name).ids_of(key)) is not None]
        assert [ids.tolist() for ids in found] == ([library_ids(text) + [2]] if key > 5 else [])


def test_token_files_of_no_documents(spark, documents):
    folder = scratch_path(spark, "test")
    token_files.write_token_files(spark, documents.limit(0), WORDS, folder)
    assert token_files.read_token_files(spark, folder).count() == 0


@settings(max_examples=50, deadline=None)
@given(st.sets(st.integers(0, 2**64 - 1), max_size=3000))
def test_perfect_hash_gives_every_key_its_own_slot(keys):
    keys = np.array(sorted(keys), np.uint64)
    assert sorted(token_files.PerfectHash.build(keys).slots(keys)) == list(range(len(keys)))


@pytest.fixture(scope="module")
def coders():
    with open(RANKS, encoding="ascii") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(str.split, file)}
    return byte_bpe.ByteBpe(ranks), tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["the", "th", " ", "  ", "\n", "'s", "ing", "qx", "é", "日", "12", "!?", " ", "zzzz"]) | st.text(max_size=5)).map("".join))
def test_bpe_equals_merging_by_rank(coders, text):
    own, library = coders
    ids = own.encode(text)
    assert ids == library.encode_ordinary(text)
    assert own.decode(ids) == text.encode()


def test_bpe_digests(spark, documents, coders):
    for row in byte_bpe.with_bpe_round_trip(spark, documents, RANKS).collect():
        ids = np.array(coders[1].encode_ordinary(row.text or ""), "<u4")
        assert tuple(row.coded) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256((row.text or "").encode()).hexdigest())
