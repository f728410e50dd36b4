"""Byte-level BPE pre-tokenization, vectorized over all bytes of a batch.

A pre-token is an English contraction, a run of letters, of numbers or of other symbols with at most one
leading space, or a run of whitespace. Tokens never cross a pre-token boundary.
"""

from __future__ import annotations

import numpy as np

LETTER, NUMBER, SIGN, BLANK = range(4)
# Suffixes, after the apostrophe, of the contractions that become separate pre-tokens.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_char_kind_cache: dict[int, int] = {}


def _classify_code_points(code_points: list[int]) -> np.ndarray:
    """Classify code points by probing the tokenizer library, since Unicode versions differ on what a letter is."""
    from tokenizers.pre_tokenizers import ByteLevel

    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    probes = {LETTER: "a", NUMBER: "1", SIGN: "!"}
    for code_point in set(code_points) - _char_kind_cache.keys():
        matching_kinds = (
            kind
            for kind, probe in probes.items()
            if len(pre_tokenize(probe + chr(code_point))) == 1
        )
        _char_kind_cache[code_point] = next(matching_kinds, BLANK)
    return np.array(
        [_char_kind_cache[code_point] for code_point in code_points], np.uint8
    )


def byte_kinds(data: np.ndarray) -> np.ndarray:
    """Return the kind of character that each byte belongs to. The input must be valid UTF-8."""
    kinds = _classify_code_points(list(range(128)))[data & 0x7F]
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    lookup = np.bincount(code_points)
    unique_code_points = np.flatnonzero(lookup)
    lookup[unique_code_points] = _classify_code_points(unique_code_points.tolist())
    kinds[non_ascii] = np.repeat(
        lookup[code_points].astype(np.uint8),
        2 + (code_points >= 0x800) + (code_points >= 0x10000),
    )
    return kinds


def character_starts(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the start offset of the UTF-8 character at each byte position."""
    while (is_continuation := data[positions] & 0xC0 == 0x80).any():
        positions = positions - is_continuation
    return positions


def pretoken_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the start offset of each pre-token in a batch of texts, followed by the end offset of the last."""
    kinds = byte_kinds(data)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[offsets] = True
    is_start = is_text_boundary.copy()
    is_start[1:-1] |= kinds[1:] != kinds[:-1]

    # Split the last whitespace character before a word from its run. A plain space becomes the word's prefix.
    is_whitespace = kinds == BLANK
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]
    )
    is_start[character_starts(data, last_whitespace)] = True
    is_start[last_whitespace + 1] = data[last_whitespace] != ord(" ")

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for i, byte in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + i]]
            matches = matches[data[matches + i] == byte]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return np.flatnonzero(is_start)
