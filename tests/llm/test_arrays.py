from types import SimpleNamespace

import pyarrow as pa

from stargauge.llm.arrays import split_batches_by_bytes


def test_releases_unused_memory_after_each_batch(monkeypatch):
    events = []
    pool = SimpleNamespace(release_unused=lambda: events.append("freed"))
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    for chunk in split_batches_by_bytes(
        [pa.record_batch({"text": ["ab", "c", "d"]})] * 2, "text", 2
    ):
        events.append(chunk["text"].to_pylist())
    assert events == [["ab"], ["c", "d"], "freed"] * 2
