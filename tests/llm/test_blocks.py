"""Memory that work on blocks of text takes."""

import tracemalloc

import pyarrow as pa

from retailbank.llm import decontaminate, jaccard, quality
from retailbank.llm.blocks import text_blocks


def _most_megabytes(work) -> float:
    work()  # what is kept for later calls is made here
    tracemalloc.start()
    work()
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return most / 1e6


def test_large_batches_take_little_memory():
    texts = [" ".join(f"w{i * j % 997}" for j in range(400)) for i in range(2000)]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    assert batch.nbytes > 3_000_000

    def each(work):
        for _, data, offsets in text_blocks([batch]):
            work(data, offsets)

    assert _most_megabytes(lambda: each(quality._ngrams)) < 30
    assert _most_megabytes(lambda: each(jaccard.shingle_sets)) < 15


def test_segment_is_hashed_in_small_blocks():
    texts = ["One two", None, "", "three " * 300_000, "two, one!"]
    hashes, n_words = decontaminate.segment_words(pa.RecordBatch.from_pydict({"text": texts}))
    assert n_words.tolist() == [2, 0, 0, 300_000, 2] and len(hashes) == 300_004
    assert hashes[0] == hashes[-1] and hashes[1] == hashes[-2] and len(set(hashes.tolist())) == 3

    many = pa.RecordBatch.from_pydict({"text": ["some words " * 200] * 900})
    assert _most_megabytes(lambda: decontaminate.segment_words(many)) < 25
