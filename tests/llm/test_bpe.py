from __future__ import annotations

import base64
import subprocess
import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tablewright.llm import bpe
from tablewright.llm.tokenizing import SPLIT_PATTERN, vocabulary_file
from tests.llm.brute_force import to_bytes, merging_encoder
from tests.llm.conftest import EDGE_CASE_TEXTS, generate_text
from tests.support import assert_rows

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

tricky_text = st.text(" \n\t\xa0 \x85\x1c'stlea.,1é日🙂-", max_size=40)


@cache
def codec():
    return bpe.BytePairCodec(vocabulary_file(RANKS_FILE))


def apply_bpe_merges(data):
    """Encode bytes by repeatedly merging the lowest-ranked adjacent pair, leftmost on ties."""
    ranks = codec().ranks
    parts = [bytes([byte]) for byte in data]
    while pairs := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        i = min(pairs)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        tricky_text | st.text(st.characters(exclude_categories=["Cs"])), min_size=1
    )
)
def test_encode_matches_tiktoken_and_round_trips(texts):
    ids, offsets = codec().encode(pa.array(texts, pa.binary()))
    expected = list(map(merging_encoder(RANKS_FILE).encode_ordinary, texts))
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected
    assert codec().decode(ids)[0].tobytes() == "".join(texts).encode()


def test_recent_unicode_letters_and_digits_match_tiktoken():
    chars = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1))))
    recent_chars = [char for char in chars if unicodedata.category(char) == "Cn"]
    text = " ".join(f"é{char}'s 1{char}." for char in recent_chars)
    assert codec().encode_text(text) == merging_encoder(RANKS_FILE).encode_ordinary(
        text
    )


@settings(deadline=None)
@given(st.lists(st.binary(max_size=6) | tricky_text.map(str.encode), max_size=3))
def test_prefix_table_encodes_every_prefix_after_appends(chunks):
    table = bpe.PrefixTable(codec())
    data = b"".join(chunks)
    for chunk in chunks:
        table.append(chunk)
    assert all(
        table.ids(size) == apply_bpe_merges(data[:size])
        for size in range(len(data) + 1)
    )


def test_prefix_table_replace_recomputes_only_nearby_entries():
    data = bytearray(generate_text(1, 150).replace(" ", "").encode())
    rng = np.random.default_rng(2)
    table = bpe.PrefixTable(codec(), bytes(data))
    for start in [0, *rng.integers(len(data) - 20, size=8), len(data) - 3]:
        data[start : start + 3] = b"the"
        assert (
            table.replace(start, start + 3, b"the")
            < 4 * codec().longest
            < len(data) / 4
        )
        assert table.ids() == apply_bpe_merges(data)


@settings(deadline=None, max_examples=500)
@given(tricky_text, tricky_text, tricky_text, tricky_text)
def test_incremental_edit_matches_full_reencode(prefix, old, new, suffix):
    encode = merging_encoder(RANKS_FILE).encode_ordinary
    start = len(prefix.encode())
    stop = len((prefix + old).encode())
    edited_ids = codec().edit(
        np.int32(encode(prefix + old + suffix)), start, stop, new.encode()
    )
    assert edited_ids.tolist() == encode(prefix + new + suffix)


def test_handles_unreachable_tokens_and_unordered_ranks(tmp_path):
    tokens = [bytes([byte]) for byte in range(256)] + [
        b"abc",
        b"xyz",
        b"bc",
        b"aa",
        b"ab",
        b"aaa",
    ]
    lines = (
        base64.b64encode(token) + b" %d" % rank for rank, token in enumerate(tokens)
    )
    (tmp_path / "odd.tiktoken").write_bytes(b"\n".join(lines))
    custom_codec = bpe.BytePairCodec(tmp_path / "odd.tiktoken")
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    for text in ("xyz", "xyzxyz", "abcabc", "aaaaaaabc", "aabcaab"):
        assert custom_codec.encode_text(text) == reference.encode_ordinary(text)


def test_pickled_codec_works_without_tablewright_or_tiktoken():
    script = """import pickle, sys
sys.modules.update(tablewright=None, tiktoken=None)
print(pickle.load(sys.stdin.buffer).encode_text("déjà vu"))"""
    stdout = subprocess.check_output(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(bpe.BytePairCodec(vocabulary_file(RANKS_FILE))),
    )
    assert stdout.decode().strip() == str(
        merging_encoder(RANKS_FILE).encode_ordinary("déjà vu")
    )


def test_edge_case_and_long_documents_round_trip(corpus):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 999) * 330, "ab" * 5000, " " * 3000]
    docs = [*enumerate(texts), (None, "no id"), (3, "one")]
    encode = merging_encoder(RANKS_FILE).encode_ordinary
    expected = [
        (doc_id, len(ids := encode(text or "")), ids, to_bytes(text), True)
        for doc_id, text in docs
    ]
    assert_rows(bpe.encode_documents(corpus(docs), codec(), decoded=True), expected)


def test_invalid_utf8_is_flagged_as_lossy(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    result_df = bpe.encode_documents(docs_df, codec(), decoded=True).select(
        "decoded", "lossless"
    )
    assert_rows(result_df, [("a�b".encode(), False)])


def test_stored_ids_support_append_edit_and_decode(spark, table):
    encode = merging_encoder(RANKS_FILE).encode_ordinary
    rows = [
        (encode("the qui"), None, None, "ck fox", "the quick fox"),
        (encode("one two three"), 4, 7, "twenty", "one twenty three"),
        (encode("one two"), 3, 99, None, "one"),
        (None, None, None, None, ""),
    ]
    edits_df = table(
        rows, "ids ARRAY<INT>, start INT, stop INT, insert STRING, text STRING"
    )
    ids_col = bpe.edit_ids(spark, codec(), *map(F.col, edits_df.columns[:4]))
    result_df = edits_df.select(ids_col, bpe.decode_ids(spark, codec(), ids_col))
    assert_rows(result_df, [(encode(text), text.encode()) for *_, text in rows])
    with pytest.raises(IndexError):
        codec().decode(np.int32([codec().size]))
