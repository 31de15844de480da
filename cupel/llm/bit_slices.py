"""Bit-sliced integer storage and arithmetic using bitmap operations.

Slice i is a bitmap holding bit i of every row's value, packed 64 rows per word. In an array of
slices, the first axis is the bit position and the last is the word. Values are in two's complement.
"""

import numpy as np

_ALL_ONES = ~np.uint64(0)
_ATTRIBUTE_GROUP_SIZE = 6


def slice_rows(values: np.ndarray, num_bits: int) -> np.ndarray:
    """Convert a (rows, attributes) matrix to bit slices of shape (num_bits, attributes, words)."""
    return np.stack(
        [to_bitmap((values.T >> bit & 1).astype(bool)) for bit in range(num_bits)]
    )


def to_bitmap(flags: np.ndarray) -> np.ndarray:
    padded = np.zeros((*flags.shape[:-1], -(-flags.shape[-1] // 64) * 64), bool)
    padded[..., : flags.shape[-1]] = flags
    return np.packbits(padded, axis=-1, bitorder="little").view(np.uint64)


def signed_bit_width(max_magnitude: int) -> int:
    """Return the bit width, including the sign bit, needed for values up to `max_magnitude`."""
    return int(max_magnitude).bit_length() + 1


def weighted_sums(slices: np.ndarray, weights: np.ndarray, width: int) -> np.ndarray:
    """Compute the bit-sliced weighted sum of the attributes for each row of `weights`.

    Attributes are processed in small groups. All subset sums of a group are precomputed, and each
    bit plane of the weights then looks up one of those sums and adds it, shifted, to a
    carry-save accumulator. The result has shape (width, weight rows, words).
    """
    num_planes = signed_bit_width(np.abs(weights).max(initial=0))
    total = np.zeros((width, len(weights), slices.shape[-1]), np.uint64)
    carry = np.zeros_like(total)
    sign_extended = np.minimum(np.arange(width), len(slices) - 1)
    for group_start in range(0, weights.shape[1], _ATTRIBUTE_GROUP_SIZE):
        group_weights = weights[:, group_start : group_start + _ATTRIBUTE_GROUP_SIZE]
        subset_sums = np.zeros((width, 1, slices.shape[-1]), np.uint64)
        for attribute in range(group_start, group_start + group_weights.shape[1]):
            new_sums = add(subset_sums, slices[sign_extended, attribute][:, None])
            subset_sums = np.concatenate([subset_sums, new_sums], axis=1)
        for plane in range(min(num_planes, width)):
            subset_indices = (group_weights >> plane & 1) @ (
                1 << np.arange(group_weights.shape[1])
            )
            lookup = (
                subset_sums
                if plane < num_planes - 1
                else add(~subset_sums, np.zeros_like(subset_sums), _ALL_ONES)
            )
            term = np.zeros_like(total)
            term[plane:] = lookup[: width - plane, subset_indices]
            half_sum = total ^ carry
            carry[1:] = (total & carry | half_sum & term)[:-1]
            total = half_sum ^ term
    return add(total, carry)


def add(
    left: np.ndarray, right: np.ndarray, carry: np.uint64 = np.uint64(0)
) -> np.ndarray:
    """Add two bit-sliced arrays with a ripple-carry adder, modulo 2 ** (number of slices)."""
    total = left ^ right
    for bit, half_sum in enumerate(total):
        next_carry = left[bit] & right[bit] | half_sum & carry
        half_sum ^= carry
        carry = next_carry
    return total


def top_k_rows(
    sums: np.ndarray, num_rows: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top k of the first `num_rows` rows for each sum, as (sum indices, row indices).

    Slices are scanned from the most significant down, marking each row as selected, still tied or
    eliminated (Rinfret, O'Neil and O'Neil, 2001). Rows still tied at the end have equal values and
    fill the remaining slots in row order.
    """
    tied = np.tile(to_bitmap(np.ones(num_rows, bool)), (sums.shape[1], 1))
    selected = np.zeros_like(tied)
    for is_higher in (~sums[-1], *sums[-2::-1]):
        candidates = selected | tied & is_higher
        exceeds_k = np.bitwise_count(candidates).sum(axis=1, keepdims=True) > k
        selected = np.where(exceeds_k, selected, candidates)
        tied &= np.where(exceeds_k, is_higher, ~is_higher)
    selected, tied = (
        np.unpackbits(b.view(np.uint8), axis=1, bitorder="little")
        for b in (selected, tied)
    )
    remaining_slots = k - selected.sum(axis=1, keepdims=True, dtype=np.int32)
    return np.nonzero(
        selected | tied & (tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
    )


def read_values(
    sums: np.ndarray, sum_indices: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    """Decode the integer in `sums` for each pair of `sum_indices` and `row_indices`."""
    bits = (
        sums[:, sum_indices, row_indices // 64] >> (row_indices % 64).astype(np.uint64)
        & 1
    ).astype(np.int64)
    bits[-1] *= -1
    return (bits << np.arange(len(sums))[:, None]).sum(axis=0)
