"""Weighted MinHash (improved consistent weighted sampling) and exact weighted Jaccard similarity.

Two vectors draw the same sample with a probability equal to their weighted Jaccard similarity: the
sum of their element-wise minima divided by the sum of their element-wise maxima. See Ioffe,
"Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from fullyear.llm.hashing import mix
from fullyear.llm.ragged import Ragged
from fullyear.llm.shingles import WEIGHTINGS, Weighting

# Relative tolerance for comparing weight sums, so rounding cannot drop a pair at the threshold.
TOLERANCE = 1e-9

_UNIFORMS_PER_SAMPLE = 5
_FEATURE_BATCH_SIZE = 128


def weighted_samples(
    features: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Return a 64-bit hash of each sampled (feature, level) pair. Weights must be positive.

    Random numbers are derived from feature hashes, so they match across tasks without shared state.
    """
    n_uniforms = _UNIFORMS_PER_SAMPLE * n_samples
    sample_indices = np.arange(n_samples)
    salts = mix(np.arange(1, n_uniforms // 2 + 2))
    seeds = mix(features)
    log_weights = np.log(weights).astype(np.float32)
    min_priority = np.full(n_samples, np.inf)
    signature = np.zeros(n_samples, np.uint64)
    for start in range(0, len(features), _FEATURE_BATCH_SIZE):
        batch = slice(start, start + _FEATURE_BATCH_SIZE)
        bits = mix(seeds[batch, None] + salts).view(np.uint32)[:, :n_uniforms]
        uniforms = (bits >> 8 | 1).view(np.int32).astype(np.float32) * 2.0**-24
        u1, u2, u3, u4, shift = uniforms.reshape(len(bits), -1, n_samples).swapaxes(
            0, 1
        )
        step, scale = -np.log(u1 * u2), -np.log(u3 * u4)
        level = np.floor(log_weights[batch, None] / step + shift)
        priority = np.log(scale) - step * (level - shift + 1)

        min_indices = priority.argmin(axis=0)
        samples = seeds[batch][min_indices] + level[min_indices, sample_indices].astype(
            np.int64
        ).view(np.uint64)
        signature = np.where(
            priority[min_indices, sample_indices] < min_priority, samples, signature
        )
        min_priority = np.minimum(priority[min_indices, sample_indices], min_priority)
    return mix(signature + salts[:n_samples])


def band_keys(vectors: pa.RecordBatch, n_bands: int, band_width: int) -> pa.Array:
    """Return one LSH key per vector, weighting and band. Bands with equal samples share a key."""
    bands = (
        _hash_bands(vectors, weighting, n_bands, band_width) for weighting in WEIGHTINGS
    )
    keys = np.hstack([band_hashes + i for i, band_hashes in enumerate(bands)])
    return Ragged(
        keys.ravel().view(np.int64), np.arange(len(keys) + 1) * keys.shape[1]
    ).to_lists()


def _hash_bands(
    vectors: pa.RecordBatch, weighting: Weighting, n_bands: int, band_width: int
) -> np.ndarray:
    shingles, weights = (
        Ragged.of_lists(vectors[name]) for name in ("shingles", weighting.weights)
    )
    # A document's private shingles are combined into one feature that no other document has.
    private_features = mix(~vectors["doc_id"].to_numpy()).view(np.int64)
    keys = np.empty((len(vectors), n_bands), np.uint64)
    for row, private_weight in enumerate(vectors[weighting.private].to_numpy()):
        features = shingles[row]
        row_weights = weights[row]
        if private_weight:
            features = np.append(features, private_features[row])
            row_weights = np.append(row_weights, private_weight)
        samples = weighted_samples(features, row_weights, n_bands * band_width)
        keys[row] = samples.reshape(n_bands, band_width).sum(axis=1)
    return keys


def find_spanning_edges(
    vectors: pa.Table, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield enough `doc_id` edges to connect every similar pair of left and right vectors.

    Each row holds a vector, its `bands`, the `is_left` and `is_right` flags, and the `component` it
    is already known to belong to. Exact similarity is computed for pairs that share a band and are
    not yet connected. A pair matches if it meets the threshold under any weighting.
    """
    shingles = Ragged.of_lists(vectors["shingles"])
    component_ids = vectors["component"].to_numpy().copy()
    features = Ragged(
        np.unique_inverse(shingles.values)[1].astype(np.int32), shingles.offsets
    )
    bands = Ragged.of_lists(vectors["bands"]).values.reshape(
        len(vectors), len(WEIGHTINGS), -1
    )
    for i, weighting in enumerate(WEIGHTINGS):
        yield from _find_edges_for_weighting(
            weighting, vectors, features, bands[:, i], component_ids, threshold
        )


def _find_edges_for_weighting(
    weighting: Weighting,
    vectors: pa.Table,
    features: Ragged,
    bands: np.ndarray,
    component_ids: np.ndarray,
    threshold: float,
) -> Iterator[tuple[int, int]]:
    """Yield the spanning edges for one weighting, updating `component_ids` in place."""
    doc_ids = vectors["doc_id"].to_numpy()
    weights = Ragged.of_lists(vectors[weighting.weights])
    total_weight, private_weight = (
        vectors[name].to_numpy() for name in (weighting.total, weighting.private)
    )
    max_overlap = total_weight - private_weight
    dense_weights = np.zeros(features.values.max(initial=0) + 1)

    def is_similar(overlap: np.ndarray, row: int, candidates: np.ndarray) -> np.ndarray:
        return overlap * (1 + TOLERANCE) >= threshold * (
            total_weight[row] + total_weight[candidates] - overlap
        )

    small_side, large_side = sorted(
        (np.flatnonzero(vectors[side]) for side in ("is_left", "is_right")), key=len
    )
    for row in small_side:
        large_side = large_side[large_side != row]
        candidates = large_side[component_ids[large_side] != component_ids[row]]
        candidates = candidates[
            is_similar(
                np.minimum(max_overlap[candidates], max_overlap[row]), row, candidates
            )
        ]
        if not len(
            candidates := candidates[(bands[candidates] == bands[row]).any(axis=1)]
        ):
            continue
        dense_weights[features[row]] = weights[row]
        candidate_weights = weights.take(candidates)
        min_weights = np.minimum(
            dense_weights[features.take(candidates).values], candidate_weights.values
        )
        dense_weights[features[row]] = 0
        matches = candidates[
            is_similar(
                np.add.reduceat(min_weights, candidate_weights.starts), row, candidates
            )
        ]
        matched_components, first_indices = np.unique(
            component_ids[matches], return_index=True
        )
        component_ids[np.isin(component_ids, matched_components)] = component_ids[row]
        yield from (
            (doc_ids[row], match_id) for match_id in doc_ids[matches[first_indices]]
        )
