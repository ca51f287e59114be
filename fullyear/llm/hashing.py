"""Integer hashing in NumPy."""

import numpy as np

# The shifts and multipliers of SplitMix64's finalizer.
_MIX_ROUNDS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
_LAST_SHIFT = 31


def mix(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to uint64. The mapping is bijective, so there are no collisions."""
    values = values.astype(np.uint64)
    for shift, multiplier in _MIX_ROUNDS:
        values ^= values >> shift
        values *= multiplier
    values ^= values >> _LAST_SHIFT
    return values
