"""Split batches of texts into words on ASCII whitespace, lowercasing ASCII letters."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from watchtide.llm.arrays import to_binary_array, from_binary_array, to_python_list

SPACE, LINE_FEED = b" \n"


class WordBatch:
    """Word boundaries for a batch of texts. Null texts have no words.

    ``data`` holds the concatenated bytes of all texts, each followed by a newline. ``text_starts`` gives the byte
    offset of each text, ``starts`` and ``ends`` give the byte range of each word, and ``offsets`` groups the words
    by text.
    """

    def __init__(self, texts: pa.Array):
        lowercased = pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
        self.text_starts, self.data = from_binary_array(
            pc.binary_join_element_wise(lowercased, "", "\n")
        )
        is_word_byte = (self.data != SPACE) & (
            (self.data < ord("\t")) | (self.data > ord("\r"))
        )
        self._edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_starts)

    def strings(self) -> pa.BinaryArray:
        """Return all words in order."""
        words_and_separators = to_binary_array(
            np.append(self._edges, len(self.data)), self.data
        )
        return words_and_separators.take(np.arange(0, len(self._edges), 2))

    def hashes(self) -> np.ndarray:
        """Return the hash of each word, in order."""
        encoded = self.strings().dictionary_encode()
        return hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]

    def line_offsets(self) -> np.ndarray:
        """Return offsets that group the words by line, skipping blank lines."""
        return np.union1d(
            [0], np.searchsorted(self.starts, np.flatnonzero(self.data == LINE_FEED))
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Map each word index to the index of the text that contains it."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1


def hash_strings(strings: pa.BinaryArray) -> np.ndarray:
    """Return an unsigned 64-bit hash of each byte string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_python_list(strings)), np.uint64, len(strings)
    )
