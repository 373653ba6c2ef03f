"""Token ids of whole texts with a byte-level BPE vocabulary, a batch at a time.

Most of a text's pieces recur, so each distinct piece of a batch is encoded once and its ids are
copied to every place where it stands. A cut before a space that ends a run of white space is
always a token boundary, which makes the result equal to encoding each text whole.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from tallyhouse.llm.vocabulary import byte_letters, load

# The split pattern that byte-level vocabularies of this kind are trained with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space before other white space or the end: not every space is a boundary there.
_SPACE_RUN = r" (?:[\s\x0b\x1c-\x1f\x{85}\p{Z}]|$)"


class TokenIds:
    """An encoder for one vocabulary file; special tokens written out in a text get their own ids."""

    def __init__(self, path: str):
        file = load(path)
        byte_of = {letter: b for b, letter in enumerate(byte_letters())}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in file["model"]["vocab"].items()
                 if all(c in byte_of for c in token)}
        self.special = {token["content"]: token["id"] for token in file["added_tokens"]}
        for text in self.special:
            ranks.pop(text.encode(), None)
        self._encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=self.special)
        self._lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self._lengths[list(ranks.values())] = [len(token) for token in ranks]

    def whole(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, allowed_special="all").astype(np.uint32)

    def batch(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text (NULL: none) as unsigned 32-bit integers."""
        texts = pc.fill_null(texts, "")
        alone = pc.match_substring_regex(texts, _SPACE_RUN)
        for special in self.special:
            alone = pc.or_(alone, pc.match_substring(texts, special))
        alone = alone.to_numpy(zero_copy_only=False)
        out: list[np.ndarray] = [None] * len(texts)  # type: ignore[list-item]
        for i in np.flatnonzero(alone).tolist():
            out[i] = self.whole(texts[i].as_py())
        plain = np.flatnonzero(~alone)
        if len(plain):
            for i, ids in zip(plain.tolist(), self._by_piece(texts.take(pa.array(plain)))):
                out[i] = ids
        return out

    def _by_piece(self, texts: pa.Array) -> list[np.ndarray]:
        lists = pc.split_pattern(texts, " ")
        counts = pc.list_value_length(lists).to_numpy().astype(np.int64)
        pieces = lists.flatten().dictionary_encode()
        places = pieces.indices.to_numpy()
        firsts = np.cumsum(counts) - counts
        # The first piece of a text has no space before it; all others do.
        distinct = pieces.dictionary
        spaced = b"".join(b" " + piece for piece in pc.cast(distinct, pa.binary()).to_pylist())
        ids = self._encoding.encode_to_numpy(spaced.decode(), disallowed_special=()).astype(np.uint32)
        ends = np.cumsum(self._lengths[ids])
        piece_ends = np.cumsum(pc.binary_length(distinct).to_numpy().astype(np.int64) + 1)
        stops = np.searchsorted(ends, piece_ends, side="right")
        begins = np.concatenate([[0], stops[:-1]])
        sizes = (stops - begins)[places]
        sizes[firsts] = 0
        before = np.cumsum(sizes) - sizes
        flat = ids[np.repeat(begins[places] - before, sizes) + np.arange(int(sizes.sum()))]
        text_ends = np.append(before[firsts[1:]], len(flat))
        start, out = 0, []
        for first, end in zip(distinct.take(pa.array(places[firsts])).to_pylist(), text_ends.tolist()):
            head = self._encoding.encode_to_numpy(first, disallowed_special=()).astype(np.uint32)
            out.append(np.concatenate([head, flat[start:end]]))
            start = end
        return out


@lru_cache(maxsize=2)
def token_ids(path: str) -> TokenIds:
    """The encoder of a vocabulary file, loaded once per Python process."""
    return TokenIds(path)
