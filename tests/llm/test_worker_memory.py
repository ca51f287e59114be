"""Test the peak and retained memory of tasks on a reused worker. All texts are synthetic."""

import gc
import multiprocessing
import platform
import random
import re
import string
import tracemalloc
from collections import Counter, deque
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from fullyear.llm import postings, shingles, tokenizing
from fullyear.llm.ragged import Ragged
from fullyear.llm.tokenizing import TOKEN_ID, LibraryEncoder, WordCache

MB = 1 << 20

needs_glibc = pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="measures glibc's heap"
)


def run_in_subprocess(func, *args):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        return pool.submit(func, *args).result()


def resident_bytes() -> int:
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        << 10
    )


def measure_peak_memory(func, *args) -> tuple:
    # Warm up first so that Arrow's lazy imports are excluded from the measurement.
    func(*args)
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def bytes_as_ids(words: pa.Array) -> Ragged:
    raw_bytes = Ragged.of_bytes(words)
    return Ragged(raw_bytes.values.astype(TOKEN_ID), raw_bytes.offsets)


def resident_bytes_by_task(definition: str, n_tasks: int) -> list[int]:
    rng, rss_samples = random.Random(1), []
    words = ("".join(rng.choices(string.ascii_lowercase, k=30)) for _ in range(10_000))
    texts = pa.array([" ".join(words)])
    for _ in range(n_tasks):
        deque(LibraryEncoder(definition).encode(texts), 0)
        gc.collect()
        rss_samples.append(resident_bytes())
    return rss_samples


def bytes_handed_back() -> int:
    # Keep a few allocations alive so that the heap cannot shrink by itself.
    live_buffers = [b"x" * (32 << 10 | n % 2) for n in range(3200)][99::100]
    rss_before = resident_bytes()
    deque(WordCache(bytes_as_ids, []).encode(pa.array(["a few words"])), 0)
    rss_after = resident_bytes()
    live_buffers.clear()
    return rss_before - rss_after


def arrow_peak_bytes(n_batches: int, words_per_batch: int, word_bytes: int) -> int:
    cache = WordCache(bytes_as_ids, [])
    for batch in np.arange(n_batches * words_per_batch).reshape(n_batches, -1):
        text = " ".join(str(number).zfill(word_bytes) for number in batch.tolist())
        ((_, ids),) = cache.encode(pa.array([text]))
        assert ids[0].astype(np.uint8).tobytes() == text.encode()
    return pa.default_memory_pool().max_memory()


@needs_glibc
def test_worker_memory_does_not_grow_across_tasks(definition):
    rss_samples = run_in_subprocess(resident_bytes_by_task, definition, 14)
    assert rss_samples[-1] - rss_samples[3] < 30 * MB


@needs_glibc
def test_encoding_releases_freed_memory_to_os():
    assert run_in_subprocess(bytes_handed_back) > 40 * MB


def test_nearly_full_cache_lookups_use_bounded_memory():
    assert (
        run_in_subprocess(arrow_peak_bytes, 7, tokenizing._CACHED_WORDS // 7, 7)
        < 48 * MB
    )


def test_cache_memory_is_bounded_for_long_words():
    assert run_in_subprocess(arrow_peak_bytes, 40, 1000, 1000) < 48 * MB


@pytest.fixture(scope="module")
def occurrences() -> tuple[np.ndarray, ...]:
    keys = np.random.default_rng(1).integers(1 << 40, size=1_000_000)
    keys[::50] %= 5000
    return np.arange(1000) * 7, np.arange(1000).repeat(1000), keys


def test_packing_postings_uses_bounded_memory(occurrences):
    doc_ids, rows, keys = occurrences
    messages, peak_bytes = measure_peak_memory(postings.pack, *occurrences, keys % 13)
    unpacked = postings.unpack_postings(messages)
    pairs = unpacked.keys << 16 | unpacked.documents[unpacked.slots]
    assert np.array_equal(np.sort(pairs), np.sort(keys << 16 | doc_ids[rows]))
    assert peak_bytes < 6 * keys.nbytes


def test_counting_shingles_uses_bounded_memory(occurrences):
    doc_ids, rows, keys = occurrences
    messages = pa.table(postings.pack(*occurrences, np.full(len(keys), 3)))
    entries, peak_bytes = measure_peak_memory(shingles._count_shard, messages)
    counts = Counter(zip(keys.tolist(), doc_ids[rows].tolist()))
    doc_frequencies = Counter(key for key, _ in counts)
    expected = [
        (doc_id, count, doc_frequencies[key]) for (key, doc_id), count in counts.items()
    ]
    recurring = sorted(entry for entry in expected if entry[1:] != (1, 1))
    assert sorted(entries[["doc_id", "count", "frequency"]].tolist()) == recurring
    assert peak_bytes < 7 * keys.nbytes
