"""What tasks leave behind in a Python process that outlives them."""

import resource
from pathlib import Path

import numpy as np
import pyarrow as pa

from orderlake.llm import exact_repeats


def test_a_finished_task_gives_its_memory_back():
    # Random letters made up for the test.
    text = np.random.default_rng(1).integers(97, 123, 2_500_000, dtype=np.uint8).tobytes()
    rows = pa.RecordBatch.from_arrays([pa.array([1, 1]), pa.array([1, 2]), pa.array([0, 0]), pa.array([text, text[:5000]])], ["least", "key", "start", "part"])
    resident_mb = lambda: int(Path("/proc/self/statm").read_text().split()[1]) * resource.getpagesize() / 2**20
    before = resident_mb()
    found = sum(batch.num_rows for batch in exact_repeats._sort(False)(iter([rows])))
    assert found == 2 and resident_mb() - before < 40
