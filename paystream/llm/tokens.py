"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library.

Both supported kinds of byte-pair encoding first cut a text into short pieces
that are encoded on their own. So a batch of texts is cut here as one array of
characters, and its distinct pieces are encoded once. Most pieces of a corpus
have been seen before, so each task keeps the ids of pieces and asks the library
for new ones only. The cutting rule is stated for Latin text; any other text goes
to the library as a whole. The ids are the library's own either way.
"""

from __future__ import annotations

import json
import os
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

CACHED_PIECES = 900_000
JOINED_PIECES = 200
# What each of the 256 Latin characters is.
SPACE, LETTER, NUMBER, SIGN = range(4)
KINDS = np.array([SPACE if c.isspace() else LETTER if c.isalpha() else NUMBER if c.isnumeric() else SIGN
                  for c in map(chr, range(256))], np.uint8)
SPACES = bytes(np.flatnonzero(KINDS == SPACE).tolist())
# Control signs that the library and the kinds above take differently. Texts with one are not cut, so one can end the others.
SEPARATORS = "\x1c\x1d\x1e\x1f"
TEXT_END = SEPARATORS[-1]


def id_type(description: str) -> str:
    """The smallest little-endian type that holds every id of a tokenizer."""
    return "<u2" if Tokenizer.from_str(description).get_vocab_size() <= 1 << 16 else "<u4"


def piece_starts(chars: np.ndarray) -> np.ndarray:
    """Where pieces begin in Latin-1 texts that each end with TEXT_END.

    Every start is one in both kinds of encoding; the library may cut a piece further.
    """
    kind = KINDS[chars]
    space, apostrophe, end = kind == SPACE, chars == ord("'"), chars == ord(TEXT_END)
    before, here, after = space[:-1], space[1:], np.append(space[2:], True)
    # Endings such as 's are cut by rules of their own, so the library gets them with their word.
    in_word = (apostrophe[:-1] | apostrophe[1:]) & ~before & ~here
    # A word keeps the space before it, and of more white space only the last character stands apart.
    change = (kind[1:] != kind[:-1]) & (chars[:-1] != ord(" ")) & ~in_word
    return np.flatnonzero(np.append(True, change | (before & here & ~after) | end[:-1] | end[1:]))


class CachedTokenizer:
    """Encodes texts into ids of the tokenizer's ``id_type``."""

    def __init__(self, description: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(description)
        self.id_type = id_type(description)
        parts = json.loads(description)
        # What stands between new pieces that are encoded together: it always is a token of its own.
        self.between = " | " if parts["model"].get("end_of_word_suffix") else "\n"
        self.between_id, = self.tokenizer.encode(self.between, add_special_tokens=False).ids
        self.uncut = [*SEPARATORS, *(t["content"] for t in parts["added_tokens"])]
        self.known: dict[bytes, bytes] = {TEXT_END.encode(): b""}

    def _library(self, texts: list[str]) -> list[bytes]:
        letter = "H" if self.id_type == "<u2" else "I"
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return [struct.pack(f"<{len(ids)}{letter}", *ids) for ids in encoded]

    def _new_pieces(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """Ids of pieces, most of them joined to longer texts, which cost the library less than single pieces."""
        alone = [p for p in pieces if b"|" in p or p[-1] in SPACES]
        found = dict(zip(alone, self._library([p.decode("latin-1") for p in alone])))
        # In order, since the library is faster on words that begin alike.
        joined, between = sorted(set(pieces).difference(alone)), self.between.encode()
        groups = [joined[k:k + JOINED_PIECES] for k in range(0, len(joined), JOINED_PIECES)]
        texts = self.tokenizer.encode_batch_fast([between.join(g).decode("latin-1") for g in groups], add_special_tokens=False)
        for group, text in zip(groups, texts):
            ids = np.array(text.ids, self.id_type)
            size, raw, start = ids.itemsize, ids.tobytes(), 0
            for piece, end in zip(group, [*np.flatnonzero(ids == self.between_id).tolist(), len(ids)], strict=True):
                found[piece] = raw[start * size:end * size]
                start = end + 1
        return found

    def _pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of distinct pieces."""
        known = self.known
        found = self._new_pieces([p for p in pieces if p not in known])
        if len(known) + len(found) <= CACHED_PIECES:
            known.update(found)
            return [known[p] for p in pieces]
        return [found[p] if p in found else known[p] for p in pieces]

    def _is_whole(self, text: str) -> bool:
        """Whether the cutting rule does not cover a text."""
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return True
        return any(part in text for part in self.uncut)

    def encode(self, texts: list[str]) -> list[bytes]:
        whole = [self._is_whole(t) for t in texts]
        cut = "".join([t + TEXT_END for t, is_whole in zip(texts, whole) if not is_whole]).encode("latin-1")
        others = iter(self._library([t for t, is_whole in zip(texts, whole) if is_whole]))
        if not cut:
            return list(others)
        chars = np.frombuffer(cut, np.uint8)
        starts = piece_starts(chars)
        pieces = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(chars))), pa.py_buffer(cut)]).dictionary_encode()
        ids = pa.array(self._pieces(pieces.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary())
        ends = np.flatnonzero(chars[starts] == ord(TEXT_END))
        by_text = pa.ListArray.from_arrays(np.append(0, ends + 1).astype(np.int32), ids.take(pieces.indices))
        own = iter(pc.binary_join(by_text, pa.scalar(b"", ids.type)).to_pylist())
        return [next(others if is_whole else own) for is_whole in whole]


_LOADED: dict[int, CachedTokenizer] = {}


def cached_tokenizer(description: str) -> CachedTokenizer:
    """One tokenizer per Python worker and file, so that tasks share what was learnt."""
    key = hash(description)
    if key not in _LOADED:
        _LOADED[key] = CachedTokenizer(description)
    return _LOADED[key]


def release_tokenizers() -> None:
    """Give back what this worker has learnt, for tasks that follow the encoding."""
    _LOADED.clear()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
