from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import elias_fano
from tablewright.llm.token_files import ShardReader, read_token_files, write_token_files
from tablewright.llm.tokenizing import load_tokenizer, vocabulary_file
from tests.llm import brute_force
from tests.llm.conftest import EDGE_CASE_TEXTS, generate_text
from tests.support import assert_rows

VOCABULARY = "byte_bpe_50k.json"


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9), max_size=40))
def test_elias_fano_round_trips_sorted_integers(values):
    sequence = elias_fano.EliasFano(elias_fano.encode(sorted(values)))
    assert (
        sequence.select(0, len(sequence)).tolist() == list(sequence) == sorted(values)
    )


def test_elias_fano_has_near_optimal_size_and_supports_range_select():
    rng = np.random.default_rng(1)
    values = rng.geometric(1 / 900, 50_000).cumsum()
    encoded = elias_fano.encode(values)
    assert 8 * len(encoded) / len(values) < 2.2 + math.log2(values[-1] / len(values))
    sequence = elias_fano.EliasFano(encoded)
    for start, stop in [
        (0, 1),
        (255, 257),
        (256, 512),
        (49_999, 50_000),
        (777, 31_000),
    ]:
        assert (sequence.select(start, stop) == values[start:stop]).all()
    with pytest.raises(ValueError, match="ascending"):
        elias_fano.encode([2, 1])


@pytest.mark.parametrize(
    "name",
    [VOCABULARY, "word_bpe_49k.json", "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"],
)
def test_each_vocabulary_format_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr("tablewright.llm.tokenizing.CACHED_WORDS", 50)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [generate_text(1, 300)]
    path = vocabulary_file(name)
    if name.endswith(".json"):
        expected = brute_force.encode_with_library(name, texts)
    elif name.endswith(".tiktoken"):
        expected = list(map(brute_force.merging_encoder(name).encode_ordinary, texts))
    else:
        expected = sentencepiece.SentencePieceProcessor(model_file=str(path)).encode(
            texts
        )
    tokenizer = load_tokenizer(path)
    for _ in range(2):
        token_ids, offsets = tokenizer.encode(pa.array(texts, pa.binary()))
        assert [
            tokens.tolist() for tokens in np.split(token_ids, offsets[1:-1])
        ] == expected
    assert token_ids.max() < tokenizer.size


def test_per_word_encoding_matches_reference_on_mixed_whitespace():
    alphabet = np.array(list("   \n\t\xa0\u2003\u3000\u180e\x85\x1c'stlea.,1é日-"))
    rng = np.random.default_rng(0)
    texts = [
        "".join(rng.choice(alphabet, size)) for size in rng.integers(30, size=5000)
    ]
    token_ids, offsets = load_tokenizer(vocabulary_file(VOCABULARY)).encode(
        pa.array(texts, pa.binary())
    )
    actual = [tokens.tolist() for tokens in np.split(token_ids, offsets[1:-1])]
    assert actual == brute_force.encode_with_library(VOCABULARY, texts)


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_token_files_round_trip_documents_in_id_order(
    spark, corpus, scattered, tmp_path, end_id
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 999) * 330,
        *(generate_text(seed, 20) for seed in range(300)),
    ]
    docs = [
        *enumerate(texts, -4),
        (2**63 - 1, "last"),
        (-(2**63), "first"),
        (9, "a"),
        (9, "a"),
    ]
    path = tmp_path / "a folder"
    tokenizer = load_tokenizer(vocabulary_file(VOCABULARY))
    manifest_df = write_token_files(
        corpus([(None, "no id"), *docs]), tokenizer, str(path), end_id, 999
    )

    docs.sort(key=lambda doc: (doc[0], brute_force.to_bytes(doc[1])))
    token_ids = [
        [*tokens, end_id]
        for tokens in brute_force.encode_with_library(VOCABULARY, [t for _, t in docs])
    ]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = zip(
        [doc_id for doc_id, _ in docs],
        offsets,
        map(len, token_ids),
        map(brute_force.packed, token_ids),
    )
    # Orphaned files from failed task attempts are not listed in the manifest.
    (path / "shards" / "lost.tokens").write_bytes(b"half a file")
    assert_rows(read_token_files(spark, str(path)), expected)

    shards = manifest_df.orderBy("start").collect()
    dtype = "<u4" if end_id else "<u2"
    shard_tokens = [
        np.fromfile(path / "shards" / row.file, dtype, row.n_tokens) for row in shards
    ]
    assert len(shards) > 3 and np.concatenate(shard_tokens).tolist() == [
        x for tokens in token_ids for x in tokens
    ]
    with ShardReader(str(path / "shards" / shards[-1].file)) as shard:
        assert shard.find(2**63 - 1).tolist() == token_ids[-1]
        with pytest.raises(KeyError):
            shard.find(2**62)
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(str(path / "shards" / "lost.tokens"))
    with pytest.raises(FileExistsError):
        write_token_files(corpus(docs), tokenizer, str(path), end_id)
