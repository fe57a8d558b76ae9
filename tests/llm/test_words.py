from pathlib import Path

import pyarrow as pa
import pytest

from ledgerlake.llm.words import hash_words, releasing, split_words, text_column


def resident() -> float:
    """Megabytes of memory that this process takes."""
    return int(Path("/proc/self/statm").read_text().split()[1]) * 4096 / 1e6


@pytest.mark.skipif(not Path("/proc/self/statm").exists(), reason="tells memory by Linux's process files")
def test_a_task_gives_its_memory_back():
    most = []

    def run(batches):
        for batch in batches:
            words, _ = split_words(text_column(batch, "text"))
            hashes = hash_words(words)
            most.append(resident())
            yield len(hashes)

    texts = pa.RecordBatch.from_pydict({"text": [" ".join(f"w{i * 3000 + k}" for k in range(3000)) for i in range(400)]})
    before = resident()
    assert sum(releasing(run)(iter([texts]))) == 1_200_000
    assert most[0] - before > 50
    assert resident() - before < (most[0] - before) / 2
