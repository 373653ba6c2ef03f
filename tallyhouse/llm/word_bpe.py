"""BPE encoding over a trie of distinct words, and decoding.

The encoding of a word's prefix is that of a shorter prefix followed by one last token. Which
token is last depends only on the prefix, so it is a property of the prefix's trie node: the trie
of a batch's distinct words is walked depth first, and every node finds its last token once, from
those of the nodes above it, however many words share it.

A token may follow another if BPE, applied to both together, would give the same two tokens.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.store import read_columns
from tallyhouse.llm.vocabulary import byte_letters, default_path, load
from tallyhouse.llm.words import split_words, text_slices

WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"
#: Texts between white space whose ids are kept from batch to batch, at most (and one batch more).
_CACHE = 800_000
_SLICE_BYTES = 6 << 20


class WordBpe:
    """A vocabulary whose last token of each word carries an end mark, for lower-cased text."""

    def __init__(self, path: str):
        file = load(path)
        model = file["model"]
        self.end = model["end_of_word_suffix"]
        self.vocab: dict[str, int] = model["vocab"]
        self.special = {token["content"]: token["id"] for token in file["added_tokens"]}
        size = max(*self.vocab.values(), *self.special.values()) + 1
        self.tokens = [""] * size
        for text, i in (*self.vocab.items(), *self.special.items()):
            self.tokens[i] = text
        self.longest = max(map(len, self.vocab))
        self._ranks: dict[tuple[int, int], int] = {}
        self._made = [-1] * size  # rank of the merge that makes a token; -1: a single letter
        self._parts = [(0, 0)] * size
        for rank, (left, right) in enumerate(model["merges"]):
            pair = self.vocab[left], self.vocab[right]
            self._ranks[pair] = rank
            token = self.vocab[left + right]
            if self._made[token] < 0:
                self._made[token], self._parts[token] = rank, pair
        self._words = regex.compile(WORD_PATTERN)
        self._specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._letters = str.maketrans(dict(enumerate(byte_letters())))
        self._known: dict[str, list[int]] = {}
        self._chunks: dict[str, list[int]] = {}
        self._follows: dict[tuple[int, int], bool] = {}
        self._whole: dict[int, bool] = {}

    def follows(self, a: int, b: int) -> bool:
        """Whether BPE leaves tokens ``a`` and ``b`` side by side as they are.

        Merges are undone from the last one back. At each point, a merge over the boundary that
        would have come before the one just undone rules the pair out.
        """
        known = self._follows.get((a, b))
        if known is not None:
            return known
        x, y, before = a, b, len(self._ranks)
        while True:
            rank = self._ranks.get((x, y))
            if rank is not None and rank < before:
                good = False
                break
            if self._made[x] > self._made[y]:
                before, x = self._made[x], self._parts[x][1]
            elif self._made[y] >= 0:
                before, y = self._made[y] + 1, self._parts[y][0]
            else:
                good = True
                break
        self._follows[a, b] = good
        return good

    def whole(self, token: int) -> bool:
        """Whether BPE makes the token of its own letters; a vocabulary can hold others."""
        known = self._whole.get(token)
        if known is None:
            text = self.tokens[token]
            body = text.removesuffix(self.end)
            letters = [*body[:-1], body[-1:] + text[len(body):]]
            known = self._whole[token] = self.merge([self.vocab[x] for x in letters]) == [token]
        return known

    def merge(self, ids: list[int]) -> list[int]:
        """Plain BPE: apply the earliest merge, leftmost first, until none applies."""
        while len(ids) > 1:
            rank, i = min((self._ranks.get(pair, len(self._ranks)), i) for i, pair in enumerate(zip(ids, ids[1:])))
            if rank == len(self._ranks):
                break
            left, right = self.tokens[ids[i]], self.tokens[ids[i + 1]]
            ids = [*ids[:i], self.vocab[left + right], *ids[i + 2:]]
        return ids

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """The token ids of distinct words, written in byte letters.

        In order, the words spell out their trie depth first. ``last`` and ``start`` hold the nodes
        from the root down to the current one: each prefix's last token, and where it starts.
        """
        vocab, follows, whole, longest, end = self.vocab, self._follows, self._whole, self.longest, self.end
        last, start = [0], [0]

        def visit(prefix: str, mark: str) -> tuple[int, int]:
            # One token fits; mostly it starts where that of the shorter prefix does.
            for at in (start[-1], *range(max(0, len(prefix) - longest), len(prefix))):
                token = vocab.get(prefix[at:] + mark)
                if token is None or at and not (follows.get((last[at], token)) or self.follows(last[at], token)):
                    continue
                if whole.get(token) or self.whole(token):
                    return token, at
            raise ValueError(f"the vocabulary has no token for {prefix[-1:] + mark!r}")

        out, before = {}, ""
        for word in sorted(words):
            shared, most = 0, min(len(word), len(before)) - 1
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del last[shared + 1:], start[shared + 1:]
            for size in range(shared + 1, len(word)):
                token, at = visit(word[:size], "")
                last.append(token)
                start.append(at)
            token, at = visit(word, end)
            ids = [token]
            while at:
                ids.append(last[at])
                at = start[at]
            ids.reverse()
            out[word] = ids
            before = word
        return out

    def _split(self, chunk: str) -> list[str | int]:
        """Words in byte letters, and ids of special tokens, of a text without white space."""
        if self._specials and "<" in chunk and self._specials.search(chunk):
            parts = self._specials.split(chunk)
            return [x for part in parts for x in ([self.special[part]] if part in self.special else self._split(part))]
        if chunk.isascii() and chunk.isprintable():  # byte letters are these characters themselves
            return self._words.findall(chunk.lower())
        # A capital sigma becomes the same small one at the end of a word as elsewhere.
        plain = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        return [word.encode().decode("latin-1").translate(self._letters) for word in self._words.findall(plain)]

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; a NULL text has none."""
        words, counts = split_words(texts)
        chunks = words.dictionary_encode()
        texts_of = chunks.dictionary.to_pylist()
        if len(self._chunks) > _CACHE:
            self._known, self._chunks = {}, {}
        new = {chunk: self._split(chunk) for chunk in texts_of if chunk not in self._chunks}
        self._known |= self.encode_words({w for part in new.values() for w in part if isinstance(w, str) and w not in self._known})
        for chunk, part in new.items():
            ids = [[w] if isinstance(w, int) else self._known[w] for w in part]
            self._chunks[chunk] = ids[0] if len(ids) == 1 else [*chain.from_iterable(ids)]
        encoded = pa.array([self._chunks[chunk] for chunk in texts_of], pa.list_(pa.int32())).take(chunks.indices)
        sizes = np.concatenate([[0], np.cumsum(pc.list_value_length(encoded).to_numpy())]) if len(encoded) else np.zeros(1, np.int64)
        ends = sizes[np.concatenate([[0], np.cumsum(counts)])]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), encoded.flatten())

    def decode_batch(self, ids: pa.ListArray) -> pa.Array:
        """The tokens of each text joined by spaces, special ones too: the vocabulary names no other decoder."""
        tokens = pa.array(self.tokens, pa.string()).take(ids.flatten())
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens), " ")


@lru_cache(maxsize=2)
def word_bpe(path: str) -> WordBpe:
    """The tokenizer of a vocabulary file, loaded once per Python process."""
    return WordBpe(path)


def encode_and_decode(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every whole text, and the text that they decode to.

    Returns one row per document: its id, ``ids`` and ``decoded``. NULL and empty texts have no
    ids and decode to an empty text; an empty table gives no rows.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_bpe(vocabulary)
        for part in text_slices(batches, max_bytes=_SLICE_BYTES):
            ids = tokenizer.encode_batch(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("id"), ids, tokenizer.decode_batch(ids)], ["id", "ids", "decoded"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")) \
        .mapInArrow(run, f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", id_column)


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the token ids and of the decoded text of every row of the ``documents`` table."""
    coded = encode_and_decode(read_columns(spark, data_dir, "documents", "doc_id", "text"), default_path("word_bpe_49k.json"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
