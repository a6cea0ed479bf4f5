"""Loading of public byte-level vocabularies, and word-level encoding for tokenizers that share their pre-tokenizer."""

import base64
import os

import numpy as np
import pyarrow as pa

from tastemap.llm.words import WordCache, flatten_bytes

# Pre-tokenization regex for these vocabularies. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_UNSURE, _BLANK, _LETTER, _ASCII_SIGN, _OTHER_INK = range(5)

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def _classify_byte(byte: int) -> int:
    if byte in b" \n":
        return _BLANK
    if 0x20 < byte < 0x7F:
        return _LETTER if chr(byte).isalpha() else _ASCII_SIGN
    return (
        _OTHER_INK if byte >= 0xC2 and byte not in _WHITESPACE_LEAD_BYTES else _UNSURE
    )


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a local ``.tiktoken`` file into a token-to-rank mapping. Ranks are also the token IDs."""
    with open(path, "rb") as file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, file))
        }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is not a byte-level vocabulary: it lacks some single bytes."
        )
    return ranks


def encode_by_word(texts: pa.Array, token_cache: WordCache) -> pa.ListArray:
    """Encode texts using a cache that maps each word to its 32-bit token IDs.

    Texts are split only at :data:`SPLIT_PATTERN` match boundaries where splitting does not change the matches on
    either side: before the last space or newline of a whitespace run, and between an ASCII letter and ASCII
    punctuation.
    """
    data, offsets = flatten_bytes(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_split = np.zeros(len(data) + 1, dtype=bool)
    is_split[:-2] = (byte_classes[:-1] == _BLANK) & (byte_classes[1:] > _BLANK)
    is_split[offsets - 1] = False
    is_split[1:-1] |= (byte_classes[:-1] == _LETTER) & (byte_classes[1:] == _ASCII_SIGN)
    is_split[offsets] = True
    splits = np.flatnonzero(is_split)
    ids, id_offsets = flatten_bytes(token_cache(data, splits))
    return pa.ListArray.from_arrays(
        (id_offsets[np.searchsorted(splits, offsets)] // 4).astype(np.int32),
        ids.view("<i4"),
    )
