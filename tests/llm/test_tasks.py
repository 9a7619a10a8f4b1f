from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import tasks


@settings(deadline=None)
@given(st.text("ab é🙂\n", max_size=60), st.integers(4, 20))
def test_chunk_text_respects_byte_limit_and_character_boundaries(text, max_bytes):
    chunks = list(tasks.chunk_text(text.encode(), max_bytes))
    assert "".join(chunk.decode() for chunk in chunks) == text
    assert max(map(len, chunks)) <= max_bytes


def test_blocks_split_by_byte_size_and_preserve_all_rows():
    texts = [b"", b"a" * 50, b"bb", b"ccc", b"", b"d" * 4]
    batch = pa.record_batch({"text": [b"skipped", *texts]}).slice(1)
    actual = [
        block["text"].to_pylist() for block in tasks.blocks([batch, batch[:0]], size=5)
    ]
    assert actual == [texts[:1], texts[1:2], texts[2:5], texts[5:]]


def test_rebatch_by_key_keeps_each_key_in_one_batch():
    keys = np.repeat(np.arange(6), [1, 9, 2, 2, 1, 5])
    batches = pa.table({"key": keys}).to_batches(max_chunksize=7)
    actual = [
        table["key"].to_pylist() for table in tasks.rebatch_by_key(batches, "key", 3)
    ]
    assert sum(actual, []) == keys.tolist() and len(actual) > 2
    assert sum(len(set(batch_keys)) for batch_keys in actual) == 6
