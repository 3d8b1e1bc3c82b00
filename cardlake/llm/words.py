"""Vectorized tokenization and feature hashing over arrays of Unicode code points."""

import unicodedata

import numpy as np

SPACE = ord(" ")

# Code points from this value upward are ideographs or unassigned, and all normalize to the same letter.
_MAX_NORMALIZED_CODE_POINT = 0x20000

# An odd multiplier for polynomial hashes, and its inverse modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


def _normalize_character(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LMN"
        else SPACE
    )


_NORMALIZATION_TABLE = np.array(
    [_normalize_character(chr(code)) for code in range(_MAX_NORMALIZED_CODE_POINT + 1)],
    np.uint32,
)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def normalize_code_points(codes: np.ndarray) -> np.ndarray:
    """Lowercase letters, marks and digits, and replace everything else with a space."""
    return _NORMALIZATION_TABLE.take(codes, mode="clip")


def hash_to_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map 64-bit hashes to ``2 ** bits`` feature buckets."""
    mixed = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(_HASH_BASE)
    return (mixed >> np.uint64(64 - bits)).astype(np.int32)


class WordBatch:
    """A batch of texts, concatenated with a newline after each and tokenized into runs of letters, marks and digits.

    ``start`` and ``end`` are each word's offsets in ``codes``, and ``text`` is the index of its text.
    ``text_start`` and ``first_word`` hold each text's offset and first word index, plus a final end-of-batch entry.
    """

    def __init__(self, texts: list[str]):
        self.codes = code_points("\n".join(texts) + "\n")
        self.text_start = np.cumsum([0, *(len(text) + 1 for text in texts)])
        normalized = normalize_code_points(self.codes)
        boundaries = np.flatnonzero(np.diff(normalized != SPACE, prepend=False))
        self.start = boundaries[::2]
        self.end = boundaries[1::2]
        self.first_word = np.searchsorted(self.start, self.text_start)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first_word))
        self._sums = np.zeros(len(normalized) + 1, np.uint64)
        np.cumsum(
            normalized * _modular_powers(_HASH_BASE, len(normalized)),
            out=self._sums[1:],
        )
        self._scale = _modular_powers(_HASH_BASE_INVERSE, len(normalized))[self.start]
        self._before = self._sums[self.start]

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Hash each normalized word plus a trailing space, truncated to ``prefix_length`` characters if given."""
        end = (
            self.end + 1
            if prefix_length is None
            else np.minimum(self.start + prefix_length, self.end + 1)
        )
        return (self._sums[end] - self._before) * self._scale


def _modular_powers(base: int, count: int) -> np.ndarray:
    """Return ``base`` raised to the powers 1 through ``count``, modulo 2^64."""
    first_block = np.full(1024, base, np.uint64).cumprod()
    return (
        np.append(np.uint64(1), np.full(count // 1024, first_block[-1]).cumprod())[
            :, None
        ]
        * first_block
    ).ravel()[:count]
