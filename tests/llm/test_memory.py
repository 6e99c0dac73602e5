"""What a Python worker holds at once."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from wattgrid.llm import repeats


def test_hashing_a_batch_needs_little_memory():
    """Four megabytes of made-up text in one batch; hashing them at once would take over 80 MB."""
    texts = [" ".join(f"w{i * 31 + j}" for j in range(150)) for i in range(4000)]
    batch = pa.record_batch({"doc_id": pa.array(range(4000)), "text": pa.array(texts)})
    tracemalloc.start()
    for _ in repeats._keys(50)(iter([batch])):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50e6
