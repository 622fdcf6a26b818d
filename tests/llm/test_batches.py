"""Memory that Python workers hold between tasks."""

import os

from seqframe.llm import batches, near_dedup


def resident() -> int:
    with open("/proc/self/statm") as f:
        return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")


def test_memory_is_given_back_after_the_last_text():
    blocks = [b"x" * (100_000 + i) for i in range(1000)]
    last = b"y" * 100_000  # Lies behind the others, which keeps the heap from shrinking by itself.
    del blocks
    before = resident()
    assert list(batches.text_slices(iter([]), "text")) == []
    assert before - resident() > 50 << 20 and last


def test_signatures_need_no_model_of_an_earlier_step():
    assert batches.kept_model(len, "model") == 5
    assert list(near_dedup._fingerprints(iter([]))) == []
    assert not batches._kept
