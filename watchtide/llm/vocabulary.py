"""Batch tokenization with a byte-level BPE vocabulary loaded from a ``tokenizers`` JSON file.

Each batch is split into chunks at spaces. Only distinct chunks that are not cached from recent batches are encoded.
"""

import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from watchtide.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    from_list_array,
    sizes_to_offsets,
    to_python_list,
    take_items,
)
from watchtide.llm.memo import BatchMemoizer
from watchtide.llm.merges import NO_TOKEN, NUM_BASE_SYMBOLS, MergeTable
from watchtide.llm.words import SPACE

# Longer words would slow down the whole batch, so they are merged individually with the library's priority queue.
MAX_BATCHED_WORD_LENGTH = 48

# Word pattern and normalizers for tokenizers that drop case and whitespace. The other supported type preserves both.
_LOWERCASE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Latin and Cyrillic letters and common punctuation, excluding the apostrophe and the dotted capital I. They behave
# the same in every Unicode version, and their word boundaries fall where the character class changes.
PLAIN_CHARACTERS = "\t-\r -&(-~\u00a1-\u012f\u0131-\u0233\u0400-\u0481\u2010-\u2027"
_BLANK, _LETTER, _NUMBER, _OTHER = range(1, 5)
_CHAR_CLASS_MATCHES = regex.finditer(
    r"(\s)|(\p{L})|(\p{N})|(.)", "".join(map(chr, range(0x2028)))
)
_CHAR_TO_CLASS = np.array([match.lastindex for match in _CHAR_CLASS_MATCHES], np.uint8)

# Vocabulary files map printable bytes to themselves and all other bytes to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted(set(range(256)) - set(_PRINTABLE))
_BYTE_TO_CHAR = {byte: byte for byte in _PRINTABLE} | {
    byte: 256 + i for i, byte in enumerate(_UNPRINTABLE)
}
_CHAR_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_CHAR.items()}


def cut_at_spaces(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Split texts before each space that follows a known non-whitespace character, returning offsets and chunks.

    In UTF-8, all non-ASCII whitespace and the SentencePiece space marker have a lead byte of C2 or E1 to E3.
    """
    text_starts, data = from_binary_array(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[3:-1] = (
        (data[3:] == SPACE)
        & (data[2:-1] > SPACE)
        & (data[1:-2] != 0xC2)
        & (data[:-3] - 0xE1 > 2)
    )
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    return (
        np.searchsorted(boundaries, text_starts),
        to_binary_array(boundaries, data).view(pa.string()).dictionary_encode(),
    )


@cache
def load_vocabulary(path: str) -> "Vocabulary":
    """Load and cache a vocabulary from a file readable by the driver. Executors receive it by broadcast."""
    return Vocabulary(Path(path).read_text(encoding="utf-8"))


class Vocabulary:
    """Encodes and decodes like the ``tokenizers`` library, without adding or skipping special tokens."""

    def __init__(self, description: str):
        spec = json.loads(description)
        self._library = Tokenizer.from_str(description)
        self._lowers = _is_lowercasing_tokenizer(spec)
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._find_added = regex.compile(
            r"(\L<added>)" if self._added else r"(?!)\L<added>", added=list(self._added)
        )
        self._word_end = spec["model"].get("end_of_word_suffix") or ""
        self._merges, self._ids = _build_merge_table(spec["model"], self._word_end)
        self._decodes_bytes = spec["decoder"] is not None
        self._spellings = [
            self._library.id_to_token(i) for i in range(self._library.get_vocab_size())
        ]
        self._pieces = pa.array(
            map(
                _token_to_bytes if self._decodes_bytes else str.encode, self._spellings
            ),
            pa.binary(),
        )
        self._ids_of_chunks = BatchMemoizer(self._encode_chunks)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts, returning offsets and token ids. Null texts are treated as empty."""
        text_offsets, chunks = cut_at_spaces(texts)
        offsets, ids = take_items(
            *from_list_array(self._ids_of_chunks(chunks.dictionary)),
            chunks.indices.to_numpy(),
        )
        return offsets[text_offsets], ids

    def decode(self, offsets: np.ndarray, ids: np.ndarray) -> pa.StringArray:
        """Decode each row of token ids into text, skipping out-of-vocabulary ids."""
        in_vocab = ids < len(self._pieces)
        pieces = to_list_array(
            sizes_to_offsets(in_vocab)[offsets], self._pieces.take(ids[in_vocab])
        )
        if not self._decodes_bytes:
            return pc.binary_join(pieces, pa.scalar(b" ")).view(pa.string())
        joined = to_python_list(pc.binary_join(pieces, pa.scalar(b"")))
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def words_of(self, chunks: pa.StringArray) -> tuple[np.ndarray, pa.DictionaryArray]:
        """Pre-tokenize chunks, returning offsets and normalized words. A special token counts as one word."""
        patterns = [f"[^{PLAIN_CHARACTERS}]", *map(regex.escape, self._added)]
        patterns += [] if self._lowers else ["[\t-\r]", ". ", " $"]
        needs_fallback = pc.match_substring_regex(chunks, "|".join(patterns)).to_numpy(
            zero_copy_only=False
        )
        plain_words = self._plain_words(chunks.filter(~needs_fallback))
        fallback_words = pa.array(
            map(self._unusual_words, to_python_list(chunks.filter(needs_fallback))),
            plain_words.type,
        )
        source_indices = (
            np.where(
                needs_fallback,
                len(plain_words) + np.cumsum(needs_fallback),
                np.cumsum(~needs_fallback),
            )
            - 1
        )
        words = pa.concat_arrays([plain_words, fallback_words]).take(source_indices)
        return words.offsets.to_numpy(), words.flatten().dictionary_encode()

    def encode_words(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Encode normalized words, returning offsets and token ids."""
        offsets, data = from_binary_array(words)
        starts = offsets[:-1]
        sizes = np.diff(offsets)
        symbols = data.astype(np.int32)
        if self._word_end:
            symbols[offsets[1:] - 1] += 256
        is_special = pc.is_in(words, pa.array(list(self._added), pa.string())).to_numpy(
            zero_copy_only=False
        )
        needs_fallback = is_special | (sizes > MAX_BATCHED_WORD_LENGTH)
        ids = self._ids[
            self._merges.encode(
                symbols, starts[~needs_fallback], sizes[~needs_fallback]
            )
        ]
        for start, word in zip(
            starts[needs_fallback],
            to_python_list(words.filter(needs_fallback)),
            strict=True,
        ):
            fallback_ids = self._encode_apart(word)
            ids[start : start + len(fallback_ids)] = fallback_ids
        return sizes_to_offsets(ids != NO_TOKEN)[offsets], ids[ids != NO_TOKEN].astype(
            "<u4"
        )

    def strings(self) -> list[str]:
        """Return the vocabulary entries as plain text, dropping incomplete UTF-8 sequences."""
        token_bytes = (
            _token_to_bytes(token.removesuffix(self._word_end))
            for token in self._spellings
        )
        return sorted({text.decode(errors="ignore") for text in token_bytes} - {""})

    def _encode_chunks(self, chunks: pa.StringArray) -> pa.ListArray:
        chunk_offsets, words = self.words_of(chunks)
        offsets, ids = take_items(
            *self.encode_words(words.dictionary), words.indices.to_numpy()
        )
        return to_list_array(offsets[chunk_offsets], ids)

    def _plain_words(self, chunks: pa.StringArray) -> pa.ListArray:
        chunk_starts, data = from_binary_array(
            pc.utf8_lower(chunks) if self._lowers else chunks
        )
        is_char_start = data & 0xC0 != 0x80
        byte_classes = np.zeros(len(data), np.uint8)
        char_classes = _CHAR_TO_CLASS[
            np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        ]
        byte_classes[is_char_start], prev_classes = char_classes, np.roll(
            char_classes, 1
        )
        is_word_start = (
            (char_classes != prev_classes) | (char_classes == _NUMBER)
            if self._lowers
            else (char_classes != prev_classes) & (prev_classes != _BLANK)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-1][is_char_start] = is_word_start
        is_boundary[chunk_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        keep_mask = (byte_classes[boundaries[:-1]] != _BLANK) | (not self._lowers)
        words = to_binary_array(boundaries, data).view(pa.string()).filter(keep_mask)
        return to_list_array(
            np.searchsorted(boundaries[:-1][keep_mask], chunk_starts), words
        )

    def _unusual_words(self, chunk: str) -> list[str]:
        words = []
        for part in self._find_added.split(chunk):
            if part in self._added:
                words.append(part)
            else:
                normalized = (
                    self._library.normalizer.normalize_str(part)
                    if self._lowers
                    else part
                )
                words += (
                    _token_to_bytes(word).decode()
                    for word, _ in self._library.pre_tokenizer.pre_tokenize_str(
                        normalized
                    )
                )
        return words

    def _encode_apart(self, word: str) -> list[int]:
        if word in self._added:
            return [self._added[word]]
        byte_level_word = word.encode().decode("latin-1").translate(_BYTE_TO_CHAR)
        return [token.id for token in self._library.model.tokenize(byte_level_word)]


def _token_to_bytes(spelling: str) -> bytes:
    return spelling.translate(_CHAR_TO_BYTE).encode("latin-1")


def _is_lowercasing_tokenizer(spec: dict) -> bool:
    """Return True for a lowercasing tokenizer and False for one with space-prefixed words.

    Raises ``ValueError`` for any other type, because its chunks may not be safe to encode independently.
    """
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    *splits, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    is_lowercasing = spec["normalizer"] == {
        "type": "Sequence",
        "normalizers": _LOWERCASE_NORMALIZERS,
    }
    expected_split = {
        "type": "Split",
        "pattern": {"Regex": _LOWERCASE_WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    unsupported_options = (
        "single_word",
        "lstrip",
        "rstrip",
        *["normalized"] * is_lowercasing,
    )
    requirements = (
        "merges" in model
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        byte_level.get("type") == "ByteLevel" and not byte_level["add_prefix_space"],
        byte_level.get("use_regex", True) != is_lowercasing,
        (
            splits == [expected_split]
            if is_lowercasing
            else not splits and spec["normalizer"] is None
        ),
        spec["decoder"] is None or spec["decoder"]["type"] == "ByteLevel",
        all(
            regex.fullmatch(r"<\S*\p{L}\S*>", token["content"])
            for token in spec["added_tokens"]
        ),
        not any(
            token[option]
            for token in spec["added_tokens"]
            for option in unsupported_options
        ),
    )
    if not all(requirements):
        raise ValueError(
            "only byte-level BPE with lower-cased or space-prefixed words is supported"
        )
    return is_lowercasing


def _build_merge_table(
    model: dict, end_of_word_suffix: str
) -> tuple[MergeTable, np.ndarray]:
    """Build the merge table and an array mapping its symbols to vocabulary ids. The last entry is for ``NO_TOKEN``."""
    tokens = [
        chr(_BYTE_TO_CHAR[symbol % 256]) + end_of_word_suffix * (symbol >= 256)
        for symbol in range(NUM_BASE_SYMBOLS)
    ]
    token_to_symbol = {
        token: symbol for symbol, token in reversed(list(enumerate(tokens)))
    }
    pairs = []
    for merge in model["merges"]:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        if (
            left not in token_to_symbol
            or right not in token_to_symbol
            or left + right in token_to_symbol
        ):
            raise ValueError(
                f"the merge {merge} does not make a new token of two earlier ones"
            )
        pairs.append((token_to_symbol[left], token_to_symbol[right]))
        token_to_symbol[left + right] = len(tokens)
        tokens.append(left + right)
    return MergeTable(pairs), np.array(
        [*(model["vocab"][token] for token in tokens), NO_TOKEN], np.int32
    )
