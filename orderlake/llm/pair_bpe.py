"""Byte-pair encoding and decoding of whole partitions of text through an index of pair occurrences.

The distinct pre-tokens of a stretch of documents lie in one array of symbols. An index maps
every mergeable pair to all of its positions, and merges are applied in ascending rank, each
to all positions of its pair at once; only the lists of the pairs beside them change.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from array import array
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderlake.llm.words import find_words, slices

_SLICE_BYTES = 4 << 20  # text whose distinct words are encoded at a time
_PART_BYTES = 1 << 20  # text whose token ids are laid out at a time
_NONE = -1


def gather(values: np.ndarray, offsets: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lists ``codes`` of a ragged array (values, offsets), joined, and where each begins."""
    lengths = np.diff(offsets)[codes]
    to = np.concatenate([[0], np.cumsum(lengths)])
    return values[np.repeat(offsets[codes] - to[:-1], lengths) + np.arange(to[-1])], to


class PairEncoder:
    """The merges and vocabulary of a tokenizer file in the tokenizers library's format."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.tokenizer = Tokenizer.from_file(path)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocab, self.suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"] or ""
        self.tokens = np.full(max(*vocab.values(), *self.special.values()) + 1, "", object)
        for token, i in (vocab | self.special).items():
            self.tokens[i] = token
        letters = {t: i for t, i in vocab.items() if len(t) == 1}
        self.letter = np.full(max(map(ord, letters)) + 1, _NONE, np.int32)
        self.last_letter = self.letter.copy()
        for token, i in letters.items():
            self.letter[ord(token)] = i
            self.last_letter[ord(token)] = vocab.get(token + self.suffix, _NONE)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.left, self.right = (np.array([vocab[m[k]] for m in merges]) for k in (0, 1))
        self.made = np.array([vocab["".join(m)] for m in merges])
        keys = self.left * len(self.tokens) + self.right
        self.rank_of = np.argsort(keys)
        self.keys = keys[self.rank_of]
        # merges whose product takes part in an earlier merge: after each one, that merge is due first
        first_use = np.full(len(self.tokens), len(merges))
        np.minimum.at(first_use, np.concatenate([self.left, self.right]), np.tile(np.arange(len(merges)), 2))
        self.interrupted = first_use[self.made] < np.arange(len(merges))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or -1 if it is never merged."""
        keys = left.astype(np.int64) * len(self.tokens) + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (right >= 0), self.rank_of[at], _NONE)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of each pre-token, joined, and where each one's begin."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(w) for w in words], dtype=np.int64)
        symbols = self.letter[points]
        symbols[ends - 1] = self.last_letter[points[ends - 1]]
        n = len(symbols)
        del points
        word = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(ends, prepend=0))
        after, before = np.arange(1, n + 1, dtype=np.int32), np.arange(-1, n - 1, dtype=np.int32)
        after[ends - 1] = n  # position n stands for "no neighbour"
        before[np.concatenate([[0], ends[:-1]])] = n
        after, before, symbols = (np.append(x, np.int32(end)) for x, end in ((after, n), (before, n), (symbols, _NONE)))

        index: dict[int, list[np.ndarray]] = {}
        due: list[int] = []

        def add(at: np.ndarray) -> None:
            """Enter the pairs that begin at these positions into the index."""
            ranks = self.ranks(symbols[at], symbols[after[at]])
            found = ranks >= 0
            at, ranks = at[found], ranks[found]
            if not len(at):
                return
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            for rank, begin, end in zip(ranks[np.append(0, cuts)].tolist(), [0, *cuts.tolist()], [*cuts.tolist(), len(at)], strict=True):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(due, rank)
                index[rank].append(at[begin:end])

        add(np.arange(n, dtype=np.int32))
        while due:
            rank = heapq.heappop(due)
            lists = index.pop(rank)
            at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            left, right = self.left[rank], self.right[rank]
            at = at[(symbols[at] == left) & (symbols[after[at]] == right)]
            if self.interrupted[rank] and len(at) > 1:
                first = np.concatenate([[True], word[at[1:]] != word[at[:-1]]])
                later, at = at[~first], at[first]
                if len(later):
                    index[rank] = [later]
                    heapq.heappush(due, rank)
            elif left == right and len(at) > 1:  # in a run of one symbol, pairs are taken from the left
                run_on = np.concatenate([[False], after[at[:-1]] == at[1:]])
                start = np.maximum.accumulate(np.where(run_on, 0, np.arange(len(at))))
                at = at[(np.arange(len(at)) - start) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbols[at], symbols[gone] = self.made[rank], _NONE
            after[at] = after[gone]
            before[after[at]] = at
            previous = before[at]
            add(np.concatenate([previous[previous < n], at]))
        kept = symbols[:n] != _NONE
        return symbols[:n][kept], np.concatenate([[0], np.cumsum(np.bincount(word[kept], minlength=len(words)))])

    def split(self, text: str) -> list[str | int]:
        """Pre-tokens of a stretch without white space, and the ids of special tokens in it."""
        for token, i in self.special.items():
            if token in text:
                before, _, rest = text.partition(token)
                return [*self.split(before), i, *self.split(rest)]
        return [w for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text))] if text else []

    def encode_distinct(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of the distinct words of a column, joined, and where each one's begin; then which word stands at each place, and where each text's begin."""
        words = find_words(column)
        first, lengths = words.first, words.ends - words.starts
        if not len(lengths):
            return np.zeros(0, np.uint32), np.zeros(1, np.int64), np.zeros(0, np.int32), first
        inside = np.zeros(len(words.data) + 1, np.int8)
        inside[words.starts] = 1
        inside[words.ends] -= 1
        letters = words.data[np.cumsum(inside[:-1], dtype=np.int8) > 0]
        del words, inside
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        coded = pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
        del offsets, letters, lengths

        known: dict[str | int, int] = {}
        parts, counts = array("q"), array("q", [0])
        for word in coded.dictionary:
            found = self.split(word.as_py())
            parts.extend(known.setdefault(p, len(known)) for p in found)
            counts.append(len(found))
        plain = [w for w in known if isinstance(w, str)]
        ids, id_offsets = self.encode_words(plain) if plain else (np.zeros(0, np.int64), np.zeros(1, np.int64))
        # special tokens follow the pre-tokens as lists of one id
        fixed = [w for w in known if not isinstance(w, str)]
        place = np.empty(len(known), np.int64)
        place[[known[w] for w in [*plain, *fixed]]] = np.arange(len(known))
        ids = np.concatenate([ids, np.array(fixed, np.int64)])
        id_offsets = np.concatenate([id_offsets, id_offsets[-1] + 1 + np.arange(len(fixed))])
        by_part, to = gather(ids, id_offsets, place[np.array(parts)])
        return by_part.astype(np.uint32), to[np.cumsum(counts)], coded.indices.to_numpy(), first

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Some rows at a time, with the token ids of their texts, joined, and where each text's begin."""
        for batch in slices(batches, "text", _SLICE_BYTES):
            ids, to, words, first = self.encode_distinct(batch["text"])
            for part in slices([batch], "text", _PART_BYTES):
                begins, first = first[:len(part) + 1], first[len(part):]
                found, word_to = gather(ids, to, words[begins[0]:begins[-1]])
                yield part, found, word_to[begins - begins[0]]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' texts, special ones included, joined by spaces: these files name no other decoder."""
        return " ".join(self.tokens[ids].tolist())


@cache
def encoder(path: str) -> PairEncoder:
    return PairEncoder(path)


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode every whole text and decode it again, one row per input row.

    ``docs`` needs (doc_id, text); other columns are ignored. Returns doc_id, ids (the token
    ids in order) and decoded. A null, empty or blank text has no ids and decodes to "". Special
    tokens are recognised inside texts and none are added. Executors read the tokenizer file from the same path.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(tokenizer_path)
        for batch, ids, to in bpe.encode(batches):
            decoded = pa.array([bpe.decode(ids[a:b]) for a, b in zip(to[:-1], to[1:], strict=True)], pa.string())
            ids = pa.ListArray.from_arrays(pa.array(to, pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), ids, decoded], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, decoded string")


def digest_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """As ``encode_texts``, but only counts and digests leave the tasks: doc_id, n_tokens, ids_sha256
    (of the ids as little-endian 32-bit numbers) and decoded_sha256."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(tokenizer_path)
        for batch, ids, to in bpe.encode(batches):
            texts = [ids[a:b] for a, b in zip(to[:-1], to[1:], strict=True)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"].cast(pa.int64()), "n_tokens": np.diff(to).astype(np.int64),
                "ids_sha256": [hashlib.sha256(t.astype("<u4").tobytes()).hexdigest() for t in texts],
                "decoded_sha256": [hashlib.sha256(bpe.decode(t).encode()).hexdigest() for t in texts]})

    return docs.select("doc_id", "text").mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
