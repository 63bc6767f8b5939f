"""A Katz backoff language model: Good-Turing discounts and exactly normalised backoff weights.

P(w | h) is the discounted share of the pair (h, w) among all pairs that start
with h, or, for other pairs, the backoff weight of h times P(w). P(w) is the
discounted share of the word, and all words never seen share what the discounts
leave. The end of a text counts as a token, and the first word follows an end.

All words and all pairs of the corpus are counted and kept, those seen once too:
most pairs of natural text are of that kind. Both tables are partitioned files. A
text scores

    sum over words of (log P(w) + log backoff(w)) + sum over known pairs of gain(h, w)

where the gain turns the backed-off value into that of the pair. So scoring is
one lookup of each word and pair: tasks hold the most common ones, and the
tables give the others.

A word is known by its code: a common word by its place among the common ones,
from 1, any other by a 64-bit hash. The key of a pair of common words is both places side by side.
Most pairs are of that kind. They are dealt by ranges of their keys, and each row of
their table and of its shuffles holds many of them as sorted arrays, which costs far
less than a row for each. Pairs with a rarer word are rows that are joined with the words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.tables import free_shuffles, written
from ledgerloom.llm.words import TO_LOWER, span_hashes, text_slices, word_bounds

HELD_WORDS = 2**19
PLACE_BITS = 20
HELD_PAIRS = 2**20
DISCOUNTED_COUNTS = 5
CHUNK_TOKENS = 4_000_000
RANGE_TOKENS = 2**20
HOME_BITS = 13
LOOKUP_SHARES = 3
END = np.uint64(0xD1B54A32D192ED03)


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of each text followed by its end, and where each text starts (one more at the end)."""
    starts, ends, firsts = word_bounds(data, offsets)
    begins = firsts + np.arange(len(firsts))
    found = np.full(begins[-1], END, np.uint64)
    inside = np.ones(len(found), bool)
    inside[begins[1:] - 1] = False
    found[inside] = span_hashes(TO_LOWER[data], starts, ends)
    return found, begins


def discounts(counts_of_counts: dict[int, int]) -> np.ndarray:
    """Factor for each count up to ``DISCOUNTED_COUNTS`` (index 0 is unused), then 1 for all larger ones.

    Where too few counts are known for the Good-Turing estimate, the factor is 1.
    """
    seen = [float(counts_of_counts.get(r, 0)) for r in range(DISCOUNTED_COUNTS + 2)]
    factors = np.ones(DISCOUNTED_COUNTS + 2)
    if seen[1]:
        large = (DISCOUNTED_COUNTS + 1) * seen[-1] / seen[1]
        for r in range(1, DISCOUNTED_COUNTS + 1):
            if seen[r] and large < 1:
                factor = ((r + 1) * seen[r + 1] / (r * seen[r]) - large) / (1 - large)
                factors[r] = factor if 0 < factor < 1 else 1.0
    return factors


@dataclass
class Held:
    """What every task keeps: hashes of common words and keys of the most common pairs, each in order.

    ``word_values`` and ``pair_values`` are what a word or pair adds to the score.
    A pair of common words seen r times gains ``counted[min(r, last)] + log10(r) + after[first word] - single[second word]``.
    """

    words: np.ndarray
    times: np.ndarray
    single: np.ndarray
    word_values: np.ndarray
    after: np.ndarray
    counted: np.ndarray
    pairs: np.ndarray
    pair_values: np.ndarray
    unseen: float

    def gains(self, keys: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Gains of pairs of common words."""
        first, second = _places_in(keys)
        return self.counted[np.minimum(times, DISCOUNTED_COUNTS + 1)] + np.log10(times) + self.after[first] - self.single[second]


@dataclass
class Model:
    """``words``: (word, times, single, backoff, scale), logarithms to base 10, one row for each word.

    ``blocks`` holds the pairs, many in a row (see ``_counted_pairs``), and ``rare_pairs`` (key, gain)
    those with a word that is not common. ``edges`` are the keys at which the ranges of common pairs begin.
    ``unseen`` is the logarithm of what all words never seen have together.
    """

    words: DataFrame
    blocks: DataFrame
    rare_pairs: DataFrame
    train_tokens: int
    distinct: int
    unseen: float
    held: Held
    least_word: int
    edges: np.ndarray

    @property
    def pairs(self) -> DataFrame:
        """(key, times): one row for each pair."""
        return _single_pairs(self.blocks)


def places(found: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``found`` are among the sorted ``keys``, and where those are."""
    if not len(keys):
        return np.zeros(len(found), bool), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
    known = keys[at] == found
    return known, at[known]


def codes(found: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The codes of words given by their hashes."""
    known, at = places(found, common)
    out = found.copy()
    out[known] = at + 1
    return out


def _turned(before: np.ndarray) -> np.ndarray:
    return (before << np.uint64(PLACE_BITS)) | (before >> np.uint64(64 - PLACE_BITS))


def pair_keys(found: np.ndarray) -> np.ndarray:
    """A key for each token's code with that of the one before it."""
    return found ^ _turned(np.roll(found, 1))


def _counted(docs: DataFrame, text_col: str) -> DataFrame:
    """(word, times) of all tokens; added up per slice of text before they are shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0), CHUNK_TOKENS):
                found, times = np.unique(tokens(data, offsets)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], ["word", "times"])

    return (docs.select(F.col(text_col).cast("binary")).mapInArrow(run, "word long, times long")
            .groupBy("word").agg(F.sum("times").alias("times")))


def _places_in(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the first and the second word of each pair stand among the common words, from 0."""
    return (keys >> np.uint64(PLACE_BITS)).astype(np.int64) - 1, (keys & np.uint64(2**PLACE_BITS - 1)).astype(np.int64) - 1


def _range_edges(times: np.ndarray, ranges: int) -> np.ndarray:
    """Keys that cut the pairs of common words, seen ``times``, into ranges of like size.

    A word's share of a range follows from how common it is, so the pairs of a very common word fill several ranges.
    """
    if not len(times):
        return np.zeros(0, np.uint64)
    until = np.concatenate([[0], np.cumsum(times)])
    at = np.arange(1, ranges) * (until[-1] / ranges)
    first = np.minimum(np.searchsorted(until, at, "right") - 1, len(times) - 1)
    second = np.searchsorted(until, (at - until[first]) / times[first] * until[-1], "right") - 1
    return ((first + 1).astype(np.uint64) << np.uint64(PLACE_BITS)) | np.clip(second + 1, 1, len(times)).astype(np.uint64)


def _lists(values: np.ndarray, cuts: np.ndarray) -> pa.ListArray:
    """``values`` as one list from each of ``cuts`` to the next."""
    return pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(values))


def _cuts(keys: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Where the ranges between ``edges`` begin in the sorted ``keys``, and the end."""
    return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])


def _flat(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The values of all lists of a column."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False)


BLOCKS = "part int, keys array<long>, times array<long>, befores array<long>"


def _merged(table: pa.Table) -> pa.Table:
    """Add up the counts of one range of pairs."""
    keys, times, befores = _flat(table["keys"]).view(np.uint64), _flat(table["times"]), _flat(table["befores"])
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    befores = befores[order][starts] if len(befores) else befores
    columns = keys[starts].view(np.int64), np.add.reduceat(times[order], starts), befores
    return pa.table([table["part"].slice(0, 1).cast(pa.int32()), *(_lists(c, np.array([0, len(c)])) for c in columns)],
                    ["part", "keys", "times", "befores"])


def _counted_pairs(docs: DataFrame, text_col: str, common: np.ndarray, edges: np.ndarray, ranges: int) -> DataFrame:
    """All pairs of neighbours with their counts: one row for each range of keys, which holds them in order.

    ``part`` numbers the ranges of pairs of common words from 0, and those of other pairs downwards from -1.
    Only the latter have ``befores``, the codes of their first words.
    """
    context = docs.sparkSession.sparkContext.broadcast((common, edges))
    other_edges = np.array([k * 2**64 // ranges for k in range(1, ranges)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, edges = context.value
        held, size = [], 0

        def block(keys: np.ndarray, times: np.ndarray, befores: np.ndarray, edges: np.ndarray, parts: np.ndarray) -> pa.RecordBatch:
            cuts = _cuts(keys, edges)
            batch = pa.RecordBatch.from_arrays(
                [pa.array(parts[: len(cuts) - 1].astype(np.int32)), _lists(keys.view(np.int64), cuts), _lists(times, cuts),
                 _lists(befores.view(np.int64), cuts if len(befores) else np.zeros(len(cuts)))],
                ["part", "keys", "times", "befores"])
            return batch.filter(pa.array(np.diff(cuts) > 0))

        def emit() -> Iterator[pa.RecordBatch]:
            # Every slice ends with an end, so a slice's first word follows the end before it.
            found = np.concatenate(held)
            held.clear()
            keys, before = pair_keys(found), np.roll(found, 1)
            other = (found | before) >> np.uint64(PLACE_BITS) > 0
            yield block(*np.unique(keys[~other], return_counts=True), found[:0], edges, np.arange(ranges))
            keys, at, times = np.unique(keys[other], return_index=True, return_counts=True)
            yield block(keys, times, before[other][at], other_edges, -1 - np.arange(ranges))

        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                held.append(codes(tokens(data, offsets)[0], common))
                size += len(held[-1])
                if size >= CHUNK_TOKENS:
                    yield from emit()
                    size = 0
        if size:
            yield from emit()

    return docs.select(F.col(text_col).cast("binary")).mapInArrow(run, BLOCKS).groupBy("part").applyInArrow(_merged, BLOCKS)


def _single_pairs(blocks: DataFrame, least: int = 1) -> DataFrame:
    """(key, times): a row for each pair seen at least ``least`` times."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, times = map(_flat, batch.columns)
            kept = times >= least
            yield pa.RecordBatch.from_arrays([pa.array(keys[kept]), pa.array(times[kept])], ["key", "times"])

    return blocks.select("keys", "times").mapInArrow(run, "key long, times long")


def _histogram(table: DataFrame, times: str) -> dict[int, int]:
    """How many rows were seen how often: one entry per distinct count, about the root of the corpus size."""
    return {row[0]: row[1] for row in table.groupBy(times).agg(F.count("*")).collect()}


def _least_held(histogram: dict[int, int], most: int) -> int:
    """The smallest count such that at most ``most`` rows have it or a larger one."""
    least = max(histogram, default=0) + 1
    for times in sorted(histogram, reverse=True):
        most -= histogram[times]
        if most < 0:
            break
        least = times
    return least


def _discounted(times: str, factors: np.ndarray) -> Column:
    return F.col(times) * F.element_at(F.array(*map(F.lit, factors[1:].tolist())),
                                       F.least(times, F.lit(DISCOUNTED_COUNTS + 1)).cast("int"))


def _coded(words: DataFrame, common: np.ndarray) -> DataFrame:
    """The word counts with codes in place of hashes."""
    context = words.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = codes(batch.column(0).to_numpy().view(np.uint64), context.value)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), batch.column(1)], ["word", "times"])

    return words.select("word", "times").mapInArrow(run, "word long, times long")


def _rare_pairs(blocks: DataFrame, of_word: np.ndarray, of_before: np.ndarray) -> DataFrame:
    """(key, before, word, times, of_word, of_before): a row for each pair with a rare word.

    The last two are the values of its words where those are common, else null.
    """
    context = blocks.sparkSession.sparkContext.broadcast((of_word, of_before))

    def value(found: np.ndarray, values: np.ndarray) -> pa.Array:
        rare = found.view(np.uint64) > len(values)
        return pa.array(values[np.where(rare, 1, found) - 1] if len(values) else np.zeros(len(found)), mask=rare)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, times, before = map(_flat, batch.columns)
            word = keys ^ _turned(before.view(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, (keys, before, word, times)), value(word, context.value[0]), value(before, context.value[1])],
                ["key", "before", "word", "times", "of_word", "of_before"])

    return blocks.where("part < 0").select("keys", "times", "befores").mapInArrow(
        run, "key long, before long, word long, times long, of_word double, of_before double")


def _filled(rows: DataFrame, key: str, words: DataFrame) -> DataFrame:
    """Take what is null in ``of_<key>`` from the rare ``words`` (word, value); only those rows move."""
    column = f"of_{key}"
    rest = rows.where(F.col(column).isNull()).drop(column).join(words.toDF(key, column), key)
    return rows.where(F.col(column).isNotNull()).unionByName(rest)


def _sorted(table: DataFrame) -> list[np.ndarray]:
    """The columns of a table of bounded size, in order of the first, which becomes unsigned."""
    columns = [column.to_numpy() for column in table.toArrow().columns]
    columns[0] = columns[0].view(np.uint64)
    order = np.argsort(columns[0])
    return [column[order] for column in columns]


def train(docs: DataFrame, text_col: str = "text") -> Model:
    """Learn from every row of ``docs``; null text counts as empty, which is one end token."""
    words = written(_counted(docs, text_col), "katz_word_counts")
    word_counts = _histogram(words, "times")
    least_word = _least_held(word_counts, HELD_WORDS)
    common, times = _sorted(words.where(F.col("times") >= least_word).select("word", "times"))
    words = _coded(words, common)
    ranges = 1 + sum(r * n for r, n in word_counts.items()) // RANGE_TOKENS
    edges = _range_edges(times, ranges)
    blocks = written(_counted_pairs(docs, text_col, common, edges, ranges), "katz_pair_counts", compression="zstd", rows_per_file=1)
    free_shuffles(docs.sparkSession)
    model = _fitted(words, blocks, word_counts, common, times, least_word, edges)
    free_shuffles(docs.sparkSession)
    return model


def _sums_after(blocks: DataFrame, share: np.ndarray, factors: np.ndarray) -> DataFrame:
    """(of, paired, singles) of the pairs of common words: discounted counts and the second words' own shares, by first word."""
    context = blocks.sparkSession.sparkContext.broadcast(share)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                keys, times = _flat(batch.column(0).slice(row, 1)).view(np.uint64), _flat(batch.column(1).slice(row, 1))
                first, second = _places_in(keys)
                starts = np.flatnonzero(np.concatenate([[True], first[1:] != first[:-1]]))
                paired = times * factors[np.minimum(times, DISCOUNTED_COUNTS + 1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(first[starts] + 1), *(pa.array(np.add.reduceat(x, starts)) for x in (paired, context.value[second]))],
                    ["of", "paired", "singles"])

    return blocks.where("part >= 0").select("keys", "times").mapInArrow(run, "of long, paired double, singles double")


def _fitted(words: DataFrame, blocks: DataFrame, word_counts: dict[int, int], common: np.ndarray, common_times: np.ndarray,
            least_word: int, edges: np.ndarray) -> Model:
    """The model of the given counts of words and pairs."""
    pair_counts = _histogram(blocks.select(F.explode("times").alias("times")), "times")
    total, distinct = sum(r * n for r, n in word_counts.items()), sum(word_counts.values())
    factors = discounts(word_counts)
    seen = sum(r * n * factors[min(r, DISCOUNTED_COUNTS + 1)] for r, n in word_counts.items()) / max(1, total)
    unseen = max(1 - seen, 1 / (total + 1))
    least_pair = _least_held(pair_counts, HELD_PAIRS)
    pair_factors = discounts(pair_counts)

    per_time = (1 - unseen) / seen / total if seen else 1.0
    words = words.withColumn("single", F.log10(_discounted("times", factors) * F.lit(per_time)))
    share = common_times * factors[np.minimum(common_times, DISCOUNTED_COUNTS + 1)] * per_time
    rare = _filled(_rare_pairs(blocks, share, share), "word", words.where(F.col("times") < least_word).select(
        "word", F.pow(F.lit(10.0), "single")))
    after = _sums_after(blocks, share, pair_factors).unionByName(rare.select(
        F.col("before").alias("of"), _discounted("times", pair_factors).alias("paired"), F.col("of_word").alias("singles")))
    after = after.groupBy("of").agg(F.sum("paired").alias("paired"), F.sum("singles").alias("singles"))
    # What is left after h, over what the words without a pair after h have by themselves. Where no pair
    # of h is discounted, h keeps one part in (times + 1) for other words.
    paired = F.least(F.col("paired") / F.col("times"), F.col("times") / (F.col("times") + 1))
    words = written(words.join(after, F.col("word") == F.col("of"), "left").select(
        "word", "times", "single",
        F.coalesce(F.log10((1 - paired) / (1 - F.col("singles"))), F.lit(0.0)).alias("backoff"),
        F.log10(paired / F.col("paired")).alias("scale")), "katz_words")
    _, times, single, backoff, scale = _sorted(words.where(F.col("times") >= least_word))
    rare_words = words.where(F.col("times") < least_word)
    rare = _filled(_rare_pairs(blocks, single, scale - backoff), "word", rare_words.select("word", "single"))
    rare = _filled(rare, "before", rare_words.select("word", F.col("scale") - F.col("backoff")))
    rare_pairs = written(rare.select(
        "key", (F.log10(_discounted("times", pair_factors)) + F.col("of_before") - F.col("of_word")).cast("float").alias("gain")),
        "katz_pairs", compression="zstd")

    unseen = float(np.log10(unseen))
    none = np.zeros(0)
    held = Held(common, times, single, single + backoff, scale - backoff, np.log10(pair_factors), none.astype(np.uint64), none, unseen)
    held.pairs, times = _sorted(_single_pairs(blocks.where("part >= 0"), least_pair))
    held.pair_values = held.gains(held.pairs, times).astype(np.float32)
    return Model(words, blocks, rare_pairs, total, distinct, unseen, held, least_word, edges)


def _looked_up(local: DataFrame, model: Model, context: Broadcast) -> DataFrame:
    """(row, gain): what the pairs of common words in ``asked`` add to each row's score.

    Rows are taken in homes of 2**HOME_BITS neighbours. The keys of a home go, in order, to the ranges of
    the table, and what was found comes back to the home, where it is added up by row.
    """
    edges = model.edges

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            homes = batch.column(0).to_numpy() >> HOME_BITS
            starts = np.flatnonzero(np.concatenate([[True], homes[1:] != homes[:-1]])) if len(homes) else []
            for lo, hi in zip(starts, [*starts[1:], len(homes)]):
                asked = batch.column(1).slice(lo, hi - lo)
                keys = _flat(asked).view(np.uint64)
                rows = np.repeat((batch.column(0).to_numpy()[lo:hi] & (2**HOME_BITS - 1)).astype(np.int16), asked.value_lengths())
                order = np.argsort(keys)
                cuts = _cuts(keys[order], edges)
                dealt = pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(cuts) - 1, dtype=np.int32)), pa.array(np.full(len(cuts) - 1, homes[lo])),
                     _lists(keys[order].view(np.int64), cuts), _lists(rows[order], cuts)], ["part", "home", "keys", "rows"])
                yield dealt.filter(pa.array(np.diff(cuts) > 0))

    def sums(rows: np.ndarray, gains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        added = np.bincount(rows, gains, 2**HOME_BITS).astype(float)
        rows = np.flatnonzero(added)
        return rows, added[rows]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, part = context.value, None
        for batch in batches:
            parts, homes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for k in range(len(batch)):
                keys = _flat(batch.column(2).slice(k, 1)).view(np.uint64)
                if homes[k] < 0:  # the table's row comes before those that ask for its keys
                    part, table, times = parts[k], keys, _flat(batch.column(4).slice(k, 1))
                elif parts[k] == part:
                    known, at = places(keys, table)
                    rows, gains = sums(_flat(batch.column(3).slice(k, 1))[known], held.gains(table[at], times[at]))
                    rows, gains = rows.astype(np.int16), gains.astype(np.float32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(homes[k : k + 1]), *(_lists(c, np.array([0, len(c)])) for c in (rows, gains))], ["home", "rows", "gains"])

    def add(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        rows, gains = sums(_flat(table["rows"]), _flat(table["gains"]))
        return pa.table({"row": rows + (key[0].as_py() << HOME_BITS), "gain": gains})

    table = model.blocks.where("part >= 0").select("part", F.lit(-1).cast("long").alias("home"), "keys", "times")
    shares = []
    # One share of the homes after the other: all lookups at once would take more disk.
    for share in range(LOOKUP_SHARES):
        here = local.where(F.shiftright("row", HOME_BITS) % LOOKUP_SHARES == share).select("row", "asked")
        asked = here.mapInArrow(deal, "part int, home long, keys array<long>, rows array<smallint>")
        met = table.unionByName(asked, allowMissingColumns=True).select("part", "home", "keys", "rows", "times")
        found = met.repartition("part").sortWithinPartitions("part", "home").mapInArrow(
            find, "home long, rows array<smallint>, gains array<float>")
        shares.append(written(found.groupBy("home").applyInArrow(add, "row long, gain double"), "katz_lookups"))
        del asked, met, found
        free_shuffles(local.sparkSession)
    return reduce(DataFrame.unionByName, shares)


def score(docs: DataFrame, model: Model, columns: dict[str, Column], text_col: str = "text") -> DataFrame:
    """The model's log10 probability of each whole text: one row per input row.

    Columns: those given in ``columns``, then n_tokens (words and the end),
    n_known (tokens seen in training), base_score (add-one word model) and score.
    """
    context = docs.sparkSession.sparkContext.broadcast(model.held)
    base = np.log10(model.train_tokens + model.distinct + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = context.value
        for batch in batches:
            for lo, hi, data, offsets in text_slices(batch.column(0)):
                found, begins = tokens(data, offsets)
                common, at = places(found, held.words)
                value, add_one = np.full(len(found), held.unseen), np.zeros(len(found))
                value[common], add_one[common] = held.word_values[at], np.log10(held.times[at] + 1)

                found[common] = at + 1
                keys = pair_keys(found)
                both = np.flatnonzero(common & np.roll(common, 1))
                paired, at = places(keys[both], held.pairs)
                value[both[paired]] += held.pair_values[at]

                # Pairs of common words to look up, then rare words and their pairs, text by text.
                asked = both[~paired]
                other = np.ones(len(found), bool)
                other[both] = False
                rare = np.concatenate([np.flatnonzero(~common), np.flatnonzero(other)])
                order = np.argsort(rare, kind="stable")
                rare_keys = np.concatenate([found[~common], keys[other]])[order]
                sums = [np.add.reduceat(x, begins[:-1]) for x in (common.astype(np.int64), add_one, value)]
                yield pa.RecordBatch.from_arrays([
                    *(c.slice(lo, hi - lo) for c in batch.columns[1:]), pa.array(np.diff(begins)), *map(pa.array, sums),
                    _lists(keys[asked].view(np.int64), np.searchsorted(asked, begins)),
                    _lists(rare_keys.view(np.int64), np.searchsorted(rare[order], begins))],
                    [*batch.schema.names[1:], "n_tokens", "n_common", "add_one", "value", "asked", "rare"])

    sent = docs.select(F.col(text_col).cast("binary").alias("text"), *(c.alias(name) for name, c in columns.items()))
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in sent.schema[1:])
    local = sent.mapInArrow(run, f"{kept}n_tokens long, n_common long, add_one double, value double, asked array<long>, rare array<long>")
    local = written(local.withColumn("row", F.monotonically_increasing_id()), "katz_scores", compression="zstd")

    # Tasks took every word they don't hold for an unseen one and every such pair for an unknown one.
    word_gain = F.col("single") + F.col("backoff") - F.lit(model.unseen)
    table = model.words.where(F.col("times") < model.least_word).select(
        F.col("word").alias("key"), "times", word_gain.cast("float").alias("gain")).union(
        model.rare_pairs.select("key", F.lit(0).cast("long"), "gain"))
    # One share of the keys after the other: all lookups at once would take more disk.
    shares = []
    for share in range(LOOKUP_SHARES):
        here = F.pmod("key", F.lit(LOOKUP_SHARES)) == share
        found = local.select("row", F.explode(F.filter("rare", lambda key: F.pmod(key, F.lit(LOOKUP_SHARES)) == share)).alias("key"))
        shares.append(written(found.join(table.where(here), "key").groupBy("row").agg(
            F.count_if(F.col("times") > 0).alias("known"), F.sum(F.log10(F.col("times") + 1)).alias("add_one_gain"),
            F.sum("gain").alias("gain")), "katz_lookups"))
        free_shuffles(docs.sparkSession)
    rare = reduce(DataFrame.unionByName, shares).groupBy("row").agg(
        F.sum("known").alias("rare_known"), F.sum("add_one_gain").alias("rare_add_one"), F.sum("gain").alias("rare_value"))
    pairs = _looked_up(local, model, context)
    zero = F.lit(0)
    return local.join(rare, "row", "left").join(pairs, "row", "left").select(
        *columns, "n_tokens", (F.col("n_common") + F.coalesce("rare_known", zero)).alias("n_known"),
        (F.col("add_one") + F.coalesce("rare_add_one", zero) - F.col("n_tokens") * F.lit(float(base))).alias("base_score"),
        (F.col("value") + F.coalesce("rare_value", zero) + F.coalesce("gain", zero)).alias("score"))
