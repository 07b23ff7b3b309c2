"""Score texts with an n-gram model in memory-mapped Elias-Fano tries.

A shard holds the n-grams whose first word falls to it, one level for each length. Below every node, its
successors are sorted; monotone pointers in Elias-Fano form give their range in the next level, where a successor is
found by binary search inside that range alone. A node has its quantised probability after the words above it, and
the weight that it leaves to shorter contexts. Probabilities are rounded down and the weight is what they leave
of 1, so those after any context add up to at most 1.

Texts come to the tries, not tries to the texts: every stretch of text sends its distinct n-grams to their shards once,
where they are counted and then looked up. A shard's answers go back to one file per stretch, so
no task reads more than its own, however many shards there are. A trie's file is gone once all have their answers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.words import find_words, mix, row_sums, slices
from orderlake.plans.lake import new_run_folder

ORDER = 3
TOKENS_PER_SHARD = 2_000_000
LEAST_SHARDS = 16
_SLICE_BYTES = 8 << 20
_START, _END = np.uint64(1), np.uint64(2)
_DISCOUNT = 0.75
_ADDED = 0.1  # to every unigram count
_STEPS = 1024  # quantisation steps per factor of ten; with fewer, rounding down would leave far too much to shorter contexts
_NEVER = 65535  # code of a probability of 0
_VALUES = np.append(10 ** (np.arange(_NEVER) / -_STEPS), 0)
_CODEC = pa.Codec("zstd", 1)


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed words of all texts with an end after each text, the token before each, and where each text's begin."""
    words = find_words(column, lower=True)
    rows = len(column)
    first = words.first + np.arange(rows + 1)
    token = np.full(first[-1], _END)
    token[np.arange(len(words.starts)) + words.row()] = words.hashes() | np.uint64(4)  # never a mark
    before = np.append(_START, token[:-1])
    before[first[:-1]] = _START
    return token, before, first


def _ngrams(before: np.ndarray, token: np.ndarray, first: np.ndarray, order: int) -> list[np.ndarray]:
    """The words of the n-gram from each token's predecessor on: a hash, then short ones; 0 behind the end of its text."""
    columns = [before, (token & np.uint64(0xFFFFFFFF)).astype(np.uint32)]
    for _ in range(order - 2):
        following = np.append(columns[-1][1:], np.uint32(0))
        following[first[1:] - 1] = 0
        columns.append(following)
    return columns


def _levels(columns: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The distinct prefixes of n-grams by length, and which of them each n-gram has.

    The first level has the words; in the others, a prefix is the place of the one above it, then its own last word.
    """
    levels, places = [], []
    for column in columns:
        values, place = np.unique(places[-1].astype(np.uint64) << np.uint64(32) | column if places else column, return_inverse=True)
        levels.append(values)
        places.append(place)
    return levels, places


def _begins(level: np.ndarray, above: int) -> np.ndarray:
    """Where the successors of each of the nodes above begin in a level, and the level's end."""
    return np.searchsorted(level, np.arange(above + 1, dtype=np.uint64) << np.uint64(32))


def _name(token: np.ndarray) -> int:
    """What a stretch of text is called: a hash of its tokens in order, so reading it again gives the same."""
    return int(np.add.reduce(mix(token ^ mix(np.arange(len(token), dtype=np.uint64)))).view(np.int64))


def _seal(arrays: list[np.ndarray]) -> bytes:
    """Arrays as compressed bytes, behind the length of each; those with wider items come first."""
    return np.array([len(x) for x in arrays], np.int64).tobytes() + _CODEC.compress(b"".join(x.tobytes() for x in arrays), asbytes=True)


def _unseal(sealed: bytes, kinds: list[type]) -> list[np.ndarray]:
    lengths = np.frombuffer(sealed, np.int64, len(kinds))
    ends = np.cumsum([n * np.dtype(kind).itemsize for n, kind in zip(lengths, kinds, strict=True)])
    data = _CODEC.decompress(memoryview(sealed)[lengths.nbytes:], int(ends[-1])) if ends[-1] else b""
    return [np.frombuffer(data, kind, n, end - n * np.dtype(kind).itemsize) for n, kind, end in zip(lengths, kinds, ends, strict=True)]


def _asked(order: int) -> list[type]:
    """What a stretch sends to a shard: first words, then for every longer level its words and their number below each node above, and counts."""
    return [np.uint64] + [np.uint32] * (2 * order - 1)


def _pack(batch: pa.RecordBatch, order: int, shards: int) -> pa.RecordBatch:
    """The distinct n-grams of a stretch of text with their counts in training texts, packed by shard and level."""
    token, before, first = tokens(batch["text"])
    name = _name(token)
    training = np.repeat(~batch["held_out"].to_numpy(zero_copy_only=False), np.diff(first))
    columns = _ngrams(before, token, first, order)
    del token, before
    levels, places = _levels(columns)
    n = np.bincount(places[-1], training, len(levels[-1])).astype(np.uint32)
    del columns, places, training
    # shards are ranges of the first word, so each has a range of every level
    owner = ((levels[0] >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
    to, cut = np.unique(owner, return_index=True)
    cut = np.append(cut, len(owner))
    parts = lambda x: [x[a:b] for a, b in zip(cut[:-1], cut[1:], strict=True)]
    out = [parts(levels[0])]
    for k in range(1, order):
        begins = _begins(levels[k], len(levels[k - 1]))
        out.append(parts(np.diff(begins).astype(np.uint32)))
        cut = begins[cut]
        out.append(parts(levels[k].astype(np.uint32)))
    out.append(parts(n))
    return pa.RecordBatch.from_pydict({"shard": to, "stretch": np.full(len(to), name), "asked": [_seal(x) for x in zip(*out, strict=True)]})


def _each_stretch(work: Callable[..., pa.RecordBatch], *given):
    """Do ``work`` on one stretch of text after the other. All it needed for one is freed before the next."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            yield work(batch, *given)

    return run


def _rounded_down(x: np.ndarray) -> np.ndarray:
    """Codes of the next lower steps."""
    code = np.minimum(np.ceil(-np.log10(x) * _STEPS), _NEVER).astype(np.int64)
    return np.minimum(code + (_VALUES[code] > x), _NEVER).astype(np.uint16)


def _parts(order: int) -> dict[str, type]:
    """The arrays of a trie."""
    parts = {"words0": np.uint64, "counts": np.int64}
    for k in range(1, order):
        parts |= {f"weights{k - 1}": np.uint16, f"high{k}": np.uint64, f"ranks{k}": np.int64, f"words{k}": np.uint32, f"probabilities{k}": np.uint16}
    return parts


def build(columns: list[np.ndarray], n: np.ndarray) -> dict[str, np.ndarray]:
    """A trie of n-grams, given by column, and their counts."""
    levels, places = _levels(columns)
    counts = [np.bincount(place, n, len(level)) for place, level in zip(places, levels, strict=True)]
    parts = {"words0": levels[0], "counts": counts[0]}
    for k in range(1, len(levels)):
        above = (levels[k] >> np.uint64(32)).astype(np.int64)
        code = _rounded_down((counts[k] - _DISCOUNT) / counts[k - 1][above])
        left = 1 - np.bincount(above, _VALUES[code], len(levels[k - 1]))
        # pointer i is the number of zeros before the ith one
        pointers = _begins(levels[k], len(levels[k - 1]))
        bits = np.zeros(-(-(pointers[-1] + len(pointers)) // 64) * 64, np.uint8)
        bits[pointers + np.arange(len(pointers))] = 1
        ones = bits.reshape(-1, 64).sum(axis=1, dtype=np.int64)
        parts |= {f"weights{k - 1}": _rounded_down(np.maximum(left, 1e-15)), f"high{k}": np.packbits(bits).view(np.uint64),
                  f"ranks{k}": np.cumsum(ones) - ones, f"words{k}": levels[k].astype(np.uint32), f"probabilities{k}": code}
    return {key: np.ascontiguousarray(parts[key], kind) for key, kind in _parts(len(levels)).items()}


class Trie:
    """One shard's levels, mapped from its file."""

    def __init__(self, folder: str, name: str, order: int, sizes: list[int]):
        store, path = fs.FileSystem.from_uri(folder)
        local = isinstance(store, fs.LocalFileSystem)
        source = pa.memory_map(f"{path}/{name}") if local else store.open_input_file(f"{path}/{name}")
        buffer, at = source.read_buffer(), 0
        self.order, self.parts = order, {}
        for (key, kind), size in zip(_parts(order).items(), sizes, strict=True):
            self.parts[key] = np.frombuffer(buffer, kind, size, at)
            at += -(-size * np.dtype(kind).itemsize // 8) * 8

    def pointer(self, k: int, i: np.ndarray) -> np.ndarray:
        """Where the successors of the ith node begin in level k: its one's position, found by rank, less the ones before."""
        ranks = self.parts[f"ranks{k}"]
        word = np.searchsorted(ranks, i, "right") - 1
        bits = np.unpackbits(self.parts[f"high{k}"][word].view(np.uint8)).reshape(-1, 64)
        inside = np.argmax(np.cumsum(bits, axis=1, dtype=np.uint8) > (i - ranks[word])[:, None], axis=1)
        return word * 64 + inside - i

    def successors(self, k: int, above: np.ndarray, kinds: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Place in level k of words below the nodes ``above``, which have ``kinds`` of them each; -1 where there is none."""
        known = above >= 0
        low, end = np.full(len(above), 0), np.full(len(above), 0)
        low[known], end[known] = self.pointer(k, above[known]), self.pointer(k, above[known] + 1)
        low, end = np.repeat(low, kinds), np.repeat(end, kinds)
        high, words = end.copy(), self.parts[f"words{k}"]
        while (open_ := low < high).any():
            middle = (low + high) // 2
            less = open_ & (words[np.minimum(middle, len(words) - 1)] < word)
            low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
        found = low < end
        found[found] = words[low[found]] == word[found]
        return np.where(found, low, -1)

    def look_up(self, words: list[np.ndarray], kinds: list[np.ndarray]) -> dict[str, np.ndarray]:
        """Counts of first words, then for every longer level the weights of the nodes above and the probabilities of its own, as codes.

        ``words`` has those of each level, and ``kinds`` how many of them are below each node above.
        """
        known = self.parts["words0"]
        place = np.searchsorted(known, words[0])
        found = place < len(known)
        found[found] = known[place[found]] == words[0][found]
        place = np.where(found, place, -1)
        answer = lambda key, missing: np.where(place >= 0, self.parts[key][place] if len(self.parts[key]) else missing, missing).astype(self.parts[key].dtype)
        out = {"counts": answer("counts", 0)}
        for k in range(1, self.order):
            out[f"weights{k - 1}"] = answer(f"weights{k - 1}", 0)
            place = self.successors(k, place, kinds[k - 1], words[k])
            out[f"probabilities{k}"] = answer(f"probabilities{k}", _NEVER)
        return out


def _answer_kinds(order: int) -> list[type]:
    """What :meth:`Trie.look_up` returns: counts, then a weight and a probability for every longer level."""
    return [np.int64] + [np.uint16] * (2 * order - 2)


def _answer(folder: str, order: int):
    """Write the trie of one shard and look up in it what each stretch has asked; a task that runs again writes a file of its own."""

    def run(packed: pa.Table) -> pa.Table:
        asked = [_unseal(sealed.as_py(), _asked(order)) for sealed in packed["asked"]]
        words0, *below, n = map(np.concatenate, zip(*asked, strict=True))
        # the n-grams of all stretches, from the last word to the first
        place, columns = np.arange(len(n)), []
        for k in range(order - 1, 0, -1):
            kinds, words = below[2 * k - 2:2 * k]
            columns.insert(0, words[place])
            place = np.repeat(np.arange(len(kinds)), kinds)[place]
        columns.insert(0, words0[place])
        parts = build([c[n > 0] for c in columns], n[n > 0])
        total, kinds = int(parts["counts"].sum()), len(parts["counts"])
        del columns, place, below, words0
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        name = f"{packed['shard'][0].as_py()}-{np.random.default_rng().integers(2**62)}.trie"
        with store.open_output_stream(f"{path}/{name}") as out:
            for part in parts.values():
                out.write(part.tobytes() + bytes(-part.nbytes % 8))
        sizes = [len(part) for part in parts.values()]
        del parts, part, n
        trie = Trie(folder, name, order, sizes)
        found = [_seal(list(trie.look_up([first, *rest[1:-1:2]], rest[:-1:2]).values())) for first, *rest in asked]
        store.delete_file(f"{path}/{name}")  # all who ask have their answers
        once = np.arange(len(found)) == 0  # the shard's totals stand in one of its rows
        return pa.table({"stretch": packed["stretch"], "shard": packed["shard"], "tokens": once * total, "kinds": once * kinds, "answers": found})

    return run


def _store(folder: str, order: int):
    """Write what all shards have answered to one stretch into its file. Equal stretches have equal answers and share it."""

    def run(answers: pa.Table) -> pa.Table:
        by_shard = dict(zip(answers["shard"].to_pylist(), range(len(answers)), strict=True))
        rows = answers.take([by_shard[shard] for shard in sorted(by_shard)])
        store, path = fs.FileSystem.from_uri(folder)
        draft = f"{path}/{np.random.default_rng().integers(2**62)}.draft"
        parts = [_unseal(sealed.as_py(), _answer_kinds(order)) for sealed in rows["answers"]]
        with store.open_output_stream(draft) as out:
            out.write(_seal([np.concatenate(x) for x in zip(*parts, strict=True)]))
        store.move(draft, f"{path}/{answers['stretch'][0].as_py()}.answers")
        return pa.table({key: [sum(answers[key].to_pylist())] for key in ("tokens", "kinds")})

    return run


def _score(batch: pa.RecordBatch, folder: str, order: int, total: int, kinds: int, texts: int) -> pa.RecordBatch:
    """Scores of a stretch of text, from the answers of all shards."""
    store, path = fs.FileSystem.from_uri(folder)
    token, before, first = tokens(batch["text"])
    columns = _ngrams(before, token, first, order)
    del before
    levels, places = _levels(columns)
    del columns
    with store.open_input_file(f"{path}/{_name(token)}.answers") as file:
        counts, *answers = _unseal(file.read(), _answer_kinds(order))
    # every word is also the context of what follows it
    end = token == _END
    count = np.where(end, texts, counts[np.searchsorted(levels[0], np.where(end, _START, token))])
    del levels, token, end
    base = (count + _ADDED) / (total + _ADDED * (kinds + 1))
    position = np.arange(len(count)) - np.repeat(first[:-1], np.diff(first))
    probability = base
    for k in range(1, order):
        # the n-gram of k + 1 words that ends at each token
        begin = np.arange(len(count)) - (k - 1)
        own = _VALUES[answers[2 * k - 1][places[k][begin]]]
        weight = _VALUES[answers[2 * k - 2][places[k - 1][begin]]]
        probability = np.where(position >= k - 1, own + weight * probability, probability)
    return pa.RecordBatch.from_pydict({
        "doc_id": batch["doc_id"].cast(pa.int64()), "held_out": batch["held_out"], "n_tokens": np.diff(first), "n_known": row_sums(count > 0, first),
        "train_tokens": np.full(len(batch), total), "base_score": row_sums(np.log10(base), first), "score": row_sums(np.log10(probability), first)})


def score_texts(docs: DataFrame, held_out: Column, order: int = ORDER) -> DataFrame:
    """log10 probability of every whole text, learning from those that are not ``held_out``.

    ``docs`` needs (doc_id, text); other columns are ignored. The model looks at up to ``order`` - 1 words before each, 1 at least. Returns one row
    per input row: doc_id, held_out, n_tokens (lower-cased words and one end), n_known (seen in training), train_tokens, base_score (by single
    words) and score (by the whole model). A null, empty or blank text is one end. A null ``held_out`` counts as
    true. Without any training text, all tokens are equally unlikely. ``docs`` is read twice and has to give its rows in the
    same order, as stored tables do; checkpoint the result of a shuffle first.
    """
    if order < 2:
        raise ValueError(f"order has to be 2 at least: {order}")
    texts = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(True)).alias("held_out"))
    training = F.count_if(~F.col("held_out"))
    size, n_texts = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), training).first()
    shards = max(LEAST_SHARDS, size // (6 * TOKENS_PER_SHARD))
    folder = new_run_folder(docs.sparkSession, "tries")
    folder = folder if ":" in folder else f"file://{folder}"
    answers = (texts.mapInArrow(_each_stretch(_pack, order, shards), "shard long, stretch long, asked binary").groupBy("shard")
               .applyInArrow(_answer(folder, order), "stretch long, shard long, tokens long, kinds long, answers binary"))
    stored = answers.groupBy("stretch").applyInArrow(_store(folder, order), "tokens long, kinds long")
    total, kinds = stored.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in stored.columns]).first()  # the start stands for the end
    return texts.mapInArrow(_each_stretch(_score, folder, order, total, kinds, n_texts),
                            "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
