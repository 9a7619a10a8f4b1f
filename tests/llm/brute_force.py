"""Brute-force reference implementations of the corpus operators, over lists of (id, text)."""

from __future__ import annotations

import math
import re
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from operator import mul

import numpy as np
import tiktoken
import tokenizers
from xxhash import xxh64_intdigest

from tablewright.llm.tokenizing import SPLIT_PATTERN, parse_ranks, vocabulary_file


def to_bytes(text):
    return (text or "").encode()


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def sha256_hex(data):
    return sha256(data).hexdigest()


@cache
def merging_encoder(name):
    ranks = parse_ranks(vocabulary_file(name).read_bytes())
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_with_library(name, texts):
    tokenizer = tokenizers.Tokenizer.from_file(str(vocabulary_file(name)))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def simhash(text, length=3):
    words = re.findall(rb"[^\x20\x09-\x0D]+", to_bytes(text).lower())
    starts = range(max(len(words) - length + 1, min(len(words), 1)))
    hashes = np.uint64(
        [xxh64_intdigest(b" ".join(words[i : i + length]), 42) for i in starts]
    )
    bit_counts = (hashes[:, None] >> np.arange(64, dtype="u8") & 1).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def find_connected_components(ids, fingerprints, distance=3):
    """Return the smallest id in each row's component, linking rows within Hamming `distance`."""
    fingerprints = np.array(fingerprints, np.uint64)
    component_ids = {}
    for root in np.argsort(ids):
        stack = [root]
        while stack:
            if (row := stack.pop()) not in component_ids:
                component_ids[row] = ids[root]
                stack += list(
                    np.flatnonzero(
                        np.bitwise_count(fingerprints ^ fingerprints[row]) <= distance
                    )
                )
    return [component_ids[row] for row in range(len(ids))]


def simhash_groups(docs):
    ids = [doc_id for doc_id, _ in docs]
    fingerprints = [simhash(text) for _, text in docs]
    return list(
        zip(
            ids,
            [f"{fp:016x}" for fp in fingerprints],
            find_connected_components(ids, fingerprints),
        )
    )


def stored_tokens(docs):
    docs, offset, rows = sorted(docs, key=lambda doc: (doc[0], to_bytes(doc[1]))), 0, []
    for (doc_id, _), ids in zip(
        docs, encode_with_library("byte_bpe_50k.json", [text for _, text in docs])
    ):
        rows.append((doc_id, offset, len(ids) + 1, zlib.crc32(packed([*ids, 0]))))
        offset += len(ids) + 1
    return rows


def bpe_round_trip(docs):
    encoder = merging_encoder("byte_bpe_multi_50k.tiktoken")
    rows = []
    for doc_id, text in docs:
        ids = encoder.encode_ordinary(text or "")
        rows.append(
            (doc_id, len(ids), sha256_hex(packed(ids)), sha256_hex(to_bytes(text)))
        )
    return rows


def without_repeats(docs, length):
    texts = [to_bytes(text) for _, text in docs]
    ngram_counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    rows = []
    for (doc_id, _), text in zip(docs, texts):
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if ngram_counts[text[i : i + length]] > 1:
                repeat_mask[i : i + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", repeat_mask)]
        cleaned = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        rows.append((doc_id, len(text), spans, cleaned))
    return rows


def repeated_passages(docs):
    rows = without_repeats(docs, 200)
    return [
        (doc_id, n, n - len(cleaned), len(spans), sha256_hex(cleaned))
        for doc_id, n, spans, cleaned in rows
    ]


def find_nearest_neighbours(vectors, k, is_query):
    quantised = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in vectors
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    rows = []
    for query_id, query in dict(sorted(quantised, reverse=True)).items():
        if is_query(query_id):
            scored = [
                (-sum(map(mul, query, v)), vec_id)
                for vec_id, v in quantised
                if vec_id != query_id
            ]
            top_k = enumerate(sorted(scored)[:k], 1)
            rows += [
                (query_id, rank, vec_id, -neg_score)
                for rank, (neg_score, vec_id) in top_k
            ]
    return rows


def find_contamination(docs, items, threshold=0.8):
    def get_shingles(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {
            tuple(words[i : i + 5])
            for i in range(max(len(words) - 4, min(len(words), 1)))
        }

    item_shingles = [(item_id, get_shingles(text)) for item_id, text in set(items)]
    rows = []
    for doc_id, text in docs:
        doc_shingles = get_shingles(text)
        scores = [
            (item_id, len(shingles & doc_shingles) / len(shingles))
            for item_id, shingles in item_shingles
            if shingles
        ]
        rows += [
            (doc_id, item_id, containment)
            for item_id, containment in scores
            if containment >= threshold
        ]
    return rows


def remove_common_lines(docs, min_chars=20, min_docs=3):
    def normalise(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line, rows = defaultdict(set), []
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalise(line)) >= min_chars:
                doc_ids_by_line[normalise(line)].add(doc_id)
    canonical_ids = {
        line: max(doc_ids)
        for line, doc_ids in doc_ids_by_line.items()
        if len(doc_ids) >= min_docs
    }
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        retained = [
            line
            for line in lines
            if doc_id is None or canonical_ids.get(normalise(line), doc_id) == doc_id
        ]
        rows.append(
            (
                doc_id,
                text and "\n".join(retained),
                len(lines),
                len(lines) - len(retained),
            )
        )
    return rows


def common_lines(docs):
    rows = remove_common_lines(docs)
    return [
        (doc_id, n_lines, n_dropped, sha256_hex(to_bytes(text)))
        for doc_id, text, n_lines, n_dropped in rows
    ]
