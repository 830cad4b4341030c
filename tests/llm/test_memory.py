"""Worker processes give freed memory back between batches."""

import subprocess
import sys

import pyarrow as pa
import pytest
from tidewater.llm import pieces
from tidewater.llm.memory import lean

# The last block stays, so that the allocator cannot shrink its heap from the end by itself.
FREED_THEN_NEXT_BATCH = """
from tidewater.llm.memory import lean

def held():
    return int(open("/proc/self/statm").read().split()[1]) * 4096 >> 20

batches = lean([1, 2])
next(batches)
blocks = [bytes(2000) for _ in range(100_000)]
last = blocks.pop()
del blocks
before = held()
next(batches)
print(before - held())
"""


@pytest.mark.skipif(sys.platform != "linux", reason="reads /proc")
def test_freed_memory_goes_back_before_the_next_batch():
    run = subprocess.run([sys.executable, "-c", FREED_THEN_NEXT_BATCH], capture_output=True, text=True, check=True, env={"PYTHONPATH": ":".join(sys.path)})
    assert int(run.stdout) > 100


def test_lean_keeps_all_batches():
    assert list(lean(iter([3, 1, 2]))) == [3, 1, 2]
    assert list(lean([])) == []


def test_long_batches_are_encoded_in_blocks():
    texts = pa.array([str(k) for k in range(2 * pieces.TEXTS_AT_ONCE + 3)])
    blocks = list(pieces._blocks(iter([texts, texts[:0], texts[:5]])))
    assert max(map(len, blocks)) == pieces.TEXTS_AT_ONCE
    assert [t for block in blocks for t in block.to_pylist()] == texts.to_pylist() + texts[:5].to_pylist()
