"""Order-independent fingerprints for comparing groups without shuffling their rows."""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, xxhash64

_HASH_SEEDS = (1, 2)
_EXTREMES = (F.min, F.max)
_MULTISET_FIELDS = ("n_rows", *(f"sum_{seed}" for seed in _HASH_SEEDS))
_SET_SIGNATURE_FIELDS = tuple(
    f"{bound}_{seed}" for seed in _HASH_SEEDS for bound in ("low", "high")
)


def multiset_fingerprint(*columns: str) -> Column:
    """Compute a fingerprint that matches for groups with the same rows, including duplicates.

    It consists of the row count and the exact sums of two seeded 64-bit row hashes, so it has a
    fixed size and is partially aggregated before the shuffle regardless of group size. Different
    groups match only if both sums collide.
    """
    hash_sums = [
        F.sum(row_hash.cast("decimal(20,0)")) for row_hash in _row_hashes(columns)
    ]
    return _named_struct([count("*"), *hash_sums], _MULTISET_FIELDS)


def merge_multiset_fingerprints(fingerprint: str) -> Column:
    """Merge partial `multiset_fingerprint` values into the fingerprint of the whole group."""
    return _named_struct(
        [F.sum(col(fingerprint)[name]) for name in _MULTISET_FIELDS], _MULTISET_FIELDS
    )


def set_signature(*columns: str) -> Column:
    """Compute a signature that matches for groups with the same distinct rows.

    It holds the minimum and maximum row hashes, which are unaffected by duplicates, so it finds
    candidates for set equality without a shuffle to deduplicate the rows. False positives are
    possible but uncommon.
    """
    hash_bounds = [
        agg_func(row_hash)
        for row_hash in _row_hashes(columns)
        for agg_func in _EXTREMES
    ]
    return _named_struct(hash_bounds, _SET_SIGNATURE_FIELDS)


def merge_set_signatures(signature: str) -> Column:
    """Merge partial `set_signature` values into the signature of the whole group."""
    fields = zip(_SET_SIGNATURE_FIELDS, cycle(_EXTREMES))
    return _named_struct(
        [agg_func(col(signature)[name]) for name, agg_func in fields],
        _SET_SIGNATURE_FIELDS,
    )


def _named_struct(values: Sequence[Column], names: Sequence[str]) -> Column:
    return struct(
        *(value.alias(name) for value, name in zip(values, names, strict=True))
    )


def _row_hashes(columns: Sequence[str]) -> list[Column]:
    # xxhash64 skips nulls, so pair each value with a null flag to record which column was null.
    hash_inputs = [expr for name in columns for expr in (isnull(name), col(name))]
    return [xxhash64(lit(seed), *hash_inputs) for seed in _HASH_SEEDS]
