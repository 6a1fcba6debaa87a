"""NumPy and Arrow helpers for the work inside a task.

A batch of lists or strings is handled as flat ``values`` and ``offsets``: item ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

import numpy as np
import pyarrow as pa

# The constants of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The offsets of items with these sizes."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """For each value, the number of its item."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions in several ranges, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    positions = np.repeat(starts - offsets[:-1], sizes)
    positions += np.arange(offsets[-1])
    return positions


def segment_sums(offsets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The sum of each item's whole numbers or truth values."""
    return np.diff(sizes_to_offsets(values)[offsets])


def take_items(
    offsets: np.ndarray, values: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The offsets and values of the chosen items."""
    sizes = np.diff(offsets)[items]
    return sizes_to_offsets(sizes), values[concat_ranges(offsets[items], sizes)]


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Items as Arrow lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The offsets and values of Arrow lists of numbers. A null list is empty."""
    return (
        sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        lists.flatten().to_numpy(),
    )


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Items as Arrow byte strings that hold their values as they lie in memory."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def from_binary_array(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The offsets and bytes of Arrow strings or byte strings. A null is empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Equally long arrays as the fields of one."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_python_list(strings: pa.Array) -> list:
    """Arrow strings as a list, several times faster than ``to_pylist`` makes it."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble whole numbers into unsigned 64-bit hashes, one to one."""
    mixed = _mix_rounds(values.astype(np.uint64))
    mixed ^= mixed >> 31
    return mixed


def leading_hash_bits(values: np.ndarray, bits: int) -> np.ndarray:
    """Overwrite unsigned 64-bit numbers with up to 31 leading bits of ``mix``, which its last step leaves alone."""
    return np.right_shift(_mix_rounds(values), 64 - bits, out=values)


def _mix_rounds(mixed: np.ndarray) -> np.ndarray:
    mixed += _GOLDEN
    for shift, multiplier in ((30, _FIRST_MULTIPLIER), (27, _SECOND_MULTIPLIER)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed


def reduce_windows(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Combine the values of every window of ``width``, by doubling. The two halves of a window may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive hashes."""
    return reduce_windows(hashes, width, lambda left, right: mix64(left) + right)


def isin_row_lists(
    rows: np.ndarray, hashes: np.ndarray, lists: pa.ListArray
) -> np.ndarray:
    """Whether each hash is in the list of its row."""
    offsets, listed = from_list_array(lists)
    return np.isin(
        mix64(rows) + hashes.view(np.uint64),
        mix64(owners(offsets)) + listed.view(np.uint64),
    )
