"""Periodic runs: stretches of a text that repeat the same words over and over, and the text without the repeats.

Texts are searched by internal pattern matching. A suffix array, sorted by prefix doubling, names every block of 2^k
words, so that the occurrences of a block are one range of the array. For each aligned block a wavelet matrix over the
array gives the occurrence before it and the one after it. In a run these form a progression whose difference is the
period; candidates are then extended as far as the period holds. Many texts share one array, so each step is one pass
over numbers, not a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: Texts share a suffix array up to so many words; a longer text has one of its own.
ARRAY_WORDS = 300_000
#: Periods in a row from which on the block next to a run's aligned block is sure to be one period away.
LEAST_REPEATS = 4
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def collapse_runs(docs: DataFrame, min_words: int = 6, min_repeats: int = LEAST_REPEATS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id with `n_words`, `runs` and `collapsed`.

    A run is a stretch of words that repeats with its smallest period, can't be extended, and has at least `min_words` words and
    `min_repeats` periods. `runs` has them by start and period, counted in words from 0. `collapsed` has the words, joined by
    single spaces, without those that any run repeats: all of a run after its first period.

    NULL, empty and blank texts have no runs and an empty `collapsed`. Rows are treated alone, so repeated rows give repeated
    results, and an empty table an empty one. Other columns, whatever their names, are left out.
    """
    if min_repeats < LEAST_REPEATS:
        raise ValueError(f"min_repeats must be at least {LEAST_REPEATS}")
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))

    def collapse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [(t or "").encode().split() for t in batch["text"]]  # on bytes, only ASCII blanks part words
            for low, high in _shares([len(w) for w in words]):
                yield _described(batch["id"].iloc[low:high], words[low:high], min_words, min_repeats)

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInPandas(collapse, f"id {kind}, n_words long, runs {RUNS}, collapsed string").withColumnRenamed("id", id_col)


def _shares(sizes: list[int]) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts that share a suffix array."""
    low = total = 0
    for i, size in enumerate(sizes):
        if i > low and total + size > ARRAY_WORDS:
            yield low, i
            low, total = i, 0
        total += size
    if low < len(sizes):
        yield low, len(sizes)


def _described(ids: pd.Series, words: list[list[bytes]], min_words: int, min_repeats: int) -> pd.DataFrame:
    sizes = np.array([len(w) for w in words])
    begins = np.cumsum(sizes) - sizes
    flat = np.empty(int(sizes.sum()), dtype=object)
    flat[:] = [w for text in words for w in text]
    starts, lengths, periods = periodic_runs(pd.factorize(flat)[0], sizes, min_words, min_repeats)

    change = np.zeros(len(flat) + 1, dtype="int64")  # +1 where repeated words begin, -1 where they end
    np.add.at(change, starts + periods, 1)
    np.add.at(change, starts + lengths, -1)
    kept = np.cumsum(change)[:-1] == 0
    text_of = np.searchsorted(begins, starts, side="right") - 1
    runs = [[] for _ in words]
    for text, start, length, period in zip(text_of, (starts - begins[text_of]).tolist(), lengths.tolist(), periods.tolist()):
        runs[text].append({"start": start, "length": length, "period": period})
    collapsed = [b" ".join(flat[b:b + n][kept[b:b + n]] if r else w).decode() for b, n, r, w in zip(begins, sizes, runs, words)]
    return pd.DataFrame({"id": ids.array, "n_words": sizes, "runs": runs, "collapsed": collapsed})


def periodic_runs(codes: np.ndarray, sizes: np.ndarray, min_words: int, min_repeats: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and periods of all runs in texts of the given sizes that lie end to end in `codes`."""
    n, sizes = len(codes), np.asarray(sizes)
    begin = np.repeat(np.cumsum(sizes) - sizes, sizes)
    end = begin + np.repeat(sizes, sizes)
    if not n:
        return (np.empty(0, dtype="int64"),) * 3
    order, names, blocks = _suffix_array(codes, begin, end)
    at, low, high, width = blocks
    before, after = _neighbours(order - begin[order], at - begin[at], low, high)
    first, period = [], []
    for distance, left in ((before, at - before), (after, at)):
        near = (2 * distance > width) & (distance <= width)  # shorter periods show in shorter blocks
        first.append(left[near])
        period.append(distance[near])
    first, period = np.concatenate(first), np.concatenate(period)
    found = np.unique(first * (n + 1) + period)  # neighbouring blocks find the same pairs
    first, period = found // (n + 1), found % (n + 1)
    back, ahead = _common(names, begin, first, first + period)
    start, length = first - back, back + period + ahead
    long = (length >= min_words) & (length >= min_repeats * period)
    start, length, period = start[long], length[long], period[long]
    by_place = np.lexsort((period, length, start))
    start, length, period = start[by_place], length[by_place], period[by_place]
    new = np.ones(len(start), dtype=bool)  # a stretch found with several periods counts with the smallest
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[new], length[new], period[new]
    by_start = np.lexsort((period, start))
    return start[by_start], length[by_start], period[by_start]


def _suffix_array(codes: np.ndarray, begin: np.ndarray, end: np.ndarray):
    """The suffix array, the names of all blocks of 2^k words for each k, and the aligned blocks that occur again.

    A block's name is the place of its first suffix in the array; texts share no names. Suffixes that are already alone are not sorted
    again, so ordinary texts take few rounds.
    """
    n = len(codes)
    order = np.argsort(begin * (int(codes.max()) + 1) + codes, kind="stable")
    key = (begin * (int(codes.max()) + 1) + codes)[order]
    slots, place = np.arange(n), np.arange(n)
    name, names, blocks = np.zeros(n, dtype="int64"), [], []
    width = 1
    while True:
        fresh = np.ones(len(slots), dtype=bool)
        fresh[1:] = key[1:] != key[:-1]
        heads = np.flatnonzero(fresh)
        count = np.diff(heads, append=len(slots))
        members = order[slots]
        name[members] = np.repeat(slots[heads], count)
        names.append(np.append(name, -1).astype("int32" if n < 1 << 31 else "int64"))
        size = np.repeat(count, count)
        again = size > 1
        slots, members, size = slots[again], members[again], size[again]
        aligned = ((members - begin[members]) % width == 0) & (members + width <= end[members])
        low = name[members[aligned]]
        blocks.append((members[aligned], low, low + size[aligned], np.full(len(low), width)))
        if not len(slots):
            break
        follower = members + width
        inside = follower < end[members]
        key = name[members] * (n + 1) + np.where(inside, name[np.where(inside, follower, 0)] + 1, 0)
        by_key = np.argsort(key, kind="stable")
        order[slots], key = members[by_key], key[by_key]
        width *= 2
    return order, names, [np.concatenate(column) for column in zip(*blocks)]


def _neighbours(values: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distances from `at` to the next smaller and the next larger of the values in each range; 0 where there is none.

    `values` become a wavelet matrix: one level for each bit, with the zeros before every place.
    """
    levels = []
    for bit in reversed(range(max(1, int(values.max()).bit_length()))):
        one = (values >> bit) & 1 == 1
        levels.append((bit, np.concatenate([[0], np.cumsum(~one)])))
        values = np.concatenate([values[~one], values[one]])

    def down(zeros: np.ndarray, place: np.ndarray, right: np.ndarray) -> np.ndarray:
        before = zeros[place]
        return np.where(right, zeros[-1] + place - before, before)

    smaller, a, b = np.zeros(len(at), dtype="int64"), low, high
    for bit, zeros in levels:
        right = (at >> bit) & 1 == 1
        smaller += np.where(right, zeros[b] - zeros[a], 0)
        a, b = down(zeros, a, right), down(zeros, b, right)

    def ranked(rank: np.ndarray, valid: np.ndarray) -> np.ndarray:
        rank, a, b = rank[valid], low[valid], high[valid]
        value = np.zeros(len(rank), dtype="int64")
        for bit, zeros in levels:
            left = zeros[b] - zeros[a]
            right = rank >= left
            rank, value = rank - np.where(right, left, 0), value + (right.astype("int64") << bit)
            a, b = down(zeros, a, right), down(zeros, b, right)
        distance = np.zeros(len(at), dtype="int64")
        distance[valid] = np.abs(value - at[valid])
        return distance

    return ranked(smaller - 1, smaller > 0), ranked(smaller + 1, low + smaller + 1 < high)


def _common(names: list[np.ndarray], begin: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For places a < b of one text: how many words before them are the same, and how many from them on."""
    x, y, u, v, first = a.copy(), b.copy(), a.copy(), b.copy(), begin[a]
    for k in reversed(range(len(names))):
        width, name = 1 << k, names[k]
        same = (u - width >= first) & (name[np.maximum(u - width, 0)] == name[np.maximum(v - width, 0)])
        u, v = u - width * same, v - width * same
        same = name[x] == name[y]
        x, y = x + width * same, y + width * same
    return a - u, x - a
