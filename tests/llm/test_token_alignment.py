"""Token alignment against the tokenizers' libraries and a plain count of all links."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orderloom.llm import token_alignment

DEFINITION = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def libraries():
    a, b = Tokenizer.from_file(DEFINITION), SentencePieceProcessor(model_file=MODEL)
    a.encode_special_tokens = True
    return a, b


def groups_of(libraries, text):
    """Groups of A's and B's ids between common ends, from the whole text at once."""
    a, b = libraries
    whole = (" " + (text or "")).encode()
    ids_a, ids_b = a.encode(whole.decode(), add_special_tokens=False).ids, b.encode(text or "")
    letters = token_alignment._byte_letters()
    parts_a = [bytes(letters[c] for c in a.id_to_token(k)) for k in ids_a]
    parts_b = [bytes.fromhex(p[3:5]) if b.is_byte(k) else p.replace("▁", " ").encode() for k in ids_b for p in [b.id_to_piece(k)]]
    if not text or b"".join(parts_a) != whole or b"".join(parts_b) != whole:
        return []
    ends_a, ends_b = list(accumulate(map(len, parts_a))), list(accumulate(map(len, parts_b)))
    cuts = [0, *sorted({*ends_a} & {*ends_b})]
    return [([k for k, e in zip(ids_a, ends_a) if low < e <= high], [k for k, e in zip(ids_b, ends_b) if low < e <= high]) for low, high in zip(cuts, cuts[1:])]


def expected(libraries, texts):
    rows, held = [], Counter()
    for text in texts:
        groups = groups_of(libraries, text)
        links = Counter((a, b) for own_a, own_b in groups for a in own_a for b in own_b)
        held.update(links.keys())
        rows.append((groups, links))
    best = {}
    for (a, _), n in held.items():
        best[a] = max(n, best.get(a, 0))
    out = []
    for groups, links in rows:
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        out.append((
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), links.total(),
            sum(n for pair, n in links.items() if held[pair] == best[pair[0]]), sum(n * held[pair] for pair, n in links.items()),
            hashlib.sha256(written.encode()).hexdigest() if groups else "",
        ))
    return out, held


TEXTS = [
    None, "", " ", "a", " lead", "end ", "two  spaces", "line\nbreak \n here\n\n", "it's they'll <s> </s> <|endoftext|> <unk>", "▁ odd", "Größe ñandú 日本語 😀 é ﬁ",
    "x\x1cy \x85z 　w", "\x00 nul", "a" * 3000, " " * 500, "0123456789" * 40, "the cat " * 2000,
]


@pytest.mark.parametrize("letters, at_once, most_broadcast", [(4_000_000, 64, 1 << 25), (300, 2, 0)])
def test_alignment_equals_brute_force(spark, monkeypatch, libraries, letters, at_once, most_broadcast):
    monkeypatch.setattr(token_alignment, "RUNS_AT_ONCE", at_once)
    monkeypatch.setattr(token_alignment, "BROADCAST_BYTES", most_broadcast)
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("etaoinshrdlu", k=rng.randrange(1, 10))) for _ in range(80)]
    texts = TEXTS + [" ".join(rng.choices(vocabulary, k=60)) for _ in range(60)] + TEXTS[-3:]
    documents = spark.createDataFrame([(k, text, "own") for k, text in enumerate(texts)], "doc_id long, text string, n_a string").repartition(5)
    got = {row.doc_id: tuple(row)[1:] for row in token_alignment.align_documents(spark, documents, DEFINITION, MODEL, letters).collect()}
    want, held = expected(libraries, texts)
    assert got == dict(enumerate(want))
    runs = token_alignment.aligned_chunks(spark, documents, DEFINITION, MODEL, letters).filter("part is not null")
    pairs = token_alignment.token_pairs(token_alignment.merged_totals(spark, runs)).collect()
    assert {(row.id_a, row.id_b): row.documents for row in pairs} == held


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["the", " ", "  ", "\n", "'s", "é", "日", "12", "!?", "\t", "▁", "fi", "́", "<s>"]) | st.text(max_size=5)).map("".join))
def test_word_by_word_equals_the_whole_text(aligner, libraries, text):
    (found,), _, _ = aligner.align(pa.array([text]))
    groups = groups_of(libraries, text)
    assert found[:3] == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups))
    assert found[3] == sum(len(a) * len(b) for a, b in groups)


@pytest.fixture(scope="module")
def aligner():
    with open(MODEL, "rb") as file:
        return token_alignment.Aligner(token_alignment.read_definition(DEFINITION), file.read())


def test_large_groups_are_counted_by_id(aligner, monkeypatch):
    texts = pa.array(["wonderful unbelievable", None, "unbelievable  things", "wonderful"])
    rows, links, large = aligner.align(texts)
    before = token_alignment.runs_of(links, large)
    monkeypatch.setattr(token_alignment, "LISTED", 0)
    aligner.known.clear()
    again, links, large = aligner.align(texts)
    assert again == rows and not any(map(len, links)) and token_alignment.runs_of(links, large) == before


def test_no_documents(spark):
    assert token_alignment.align_documents(spark, spark.createDataFrame([], "doc_id long, text string"), DEFINITION, MODEL).count() == 0
