"""Spellings of one word, found as words that differ by one letter and are much rarer.

Letters fall into a few groups.  A word is told by how many of its letters each group has, and words lie in a trie, one
level for each group's count.  An inserted letter adds one to one count, a deleted one takes one away, and a replaced one
may do both.  So a search that goes down the trie has a surplus and a deficit of one each to spend, and the few words
in the leaves that it reaches are compared letter by letter.

The first levels of the trie deal the words to tasks: each word lies in one part, and is looked up in all parts that it
can reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardfolio.llm.common import spans_of_runs, starts
from cardfolio.session import cut_lineage

GROUPS = 13
#: Letters from the most frequent on; each group has one that is frequent, so that every level of the trie divides words.
FREQUENT = "etaoinshrdlucmfwypvbgkjqxz"
#: Places of the trie that a search holds at once, and pairs of words that it compares at once.
PLACES = 1 << 18
#: The trie is dealt to tasks at the first level where no part has more words than this.
PART_WORDS = 1 << 16
#: Longer words are compared one by one.
WIDE = 32


def letters_of(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words in a row, and where each word begins (with the total at the end)."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes, starts(np.fromiter(map(len, words), np.int64, len(words)))


def group_counts(codes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """How many letters of each word fall into each group."""
    word, group = np.repeat(np.arange(len(begins) - 1), np.diff(begins)), np.arange(128) % GROUPS
    group[[ord(x) for x in FREQUENT]] = np.arange(len(FREQUENT)) % GROUPS
    return np.bincount(word * GROUPS + np.where(codes < 128, group[np.minimum(codes, 127)], codes % GROUPS), minlength=GROUPS * (len(begins) - 1)).reshape(-1, GROUPS)


def padded(codes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """One row of WIDE code points for each word, with zeros after its end; long words are cut."""
    lengths = np.minimum(np.diff(begins), WIDE)
    rows = np.zeros((len(lengths), WIDE), np.uint32)
    ends = starts(lengths)
    column = np.arange(ends[-1]) - np.repeat(ends[:-1], lengths)
    rows[np.repeat(np.arange(len(lengths)), lengths), column] = codes[np.repeat(begins[:-1], lengths) + column]
    return rows


def one_edit(a: str, b: str) -> bool:
    """Whether exactly one letter is inserted, deleted or replaced between two words."""
    if len(a) > len(b):
        a, b = b, a
    first = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[first + (len(a) == len(b)):] == b[first + 1:]


class CountTrie:
    """Words by their letter-group counts."""

    def __init__(self, words: list[str]):
        codes, begins = letters_of(words)
        counts = group_counts(codes, begins)
        self.order = np.lexsort(counts.T[::-1])
        counts = counts[self.order]
        new = np.ones(len(words), bool)
        self.width = int(counts.max(initial=0)) + 3
        node = np.zeros(len(words), np.int64)
        self.levels = []  # keys of the nodes on each level: parent and count
        for level in range(GROUPS):
            key = node * self.width + counts[:, level] + 1
            new = np.append(True, key[1:] != key[:-1])
            self.levels.append(key[new])
            node = np.cumsum(new) - 1
        self.leaves = np.append(np.flatnonzero(new), len(words))

    def near(self, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Searches and the leaves that they reach, depth first and many at a time."""
        n = len(counts)
        stack = [(0, np.arange(n), np.zeros(n, np.int64), np.ones(n, np.int8), np.ones(n, np.int8))]
        while stack:
            level, search, node, surplus, deficit = stack.pop()
            if len(search) > PLACES:
                half = len(search) // 2
                stack += [(level, *(x[part] for x in (search, node, surplus, deficit)))
                          for part in (slice(half), slice(half, None))]
                continue
            if level == GROUPS:
                yield search, node
                continue
            keys, found = self.levels[level], []
            wanted = node * self.width + np.minimum(counts[search, level], self.width - 2) + 1
            for step, may in ((0, None), (1, surplus), (-1, deficit)):
                picked = np.arange(len(search)) if may is None else np.flatnonzero(may)
                at = np.searchsorted(keys, wanted[picked] + step)
                hit = keys[np.minimum(at, len(keys) - 1)] == wanted[picked] + step
                picked = picked[hit]
                found.append((search[picked], at[hit], surplus[picked] - (step == 1), deficit[picked] - (step == -1)))
            stack.append((level + 1, *map(np.concatenate, zip(*found))))


class Letters:
    """Words laid out for comparing many pairs at once."""

    def __init__(self, words: list[str]):
        codes, begins = letters_of(words)
        self.words, self.lengths, self.rows = words, np.diff(begins), padded(codes, begins)
        first, last = np.minimum(begins[:-1, None] + np.arange(3), len(codes) - 1), begins[1:, None] - 1 - np.arange(3)
        places = np.array([1, 1 << 21, 1 << 42])  # three code points in 63 bits
        self.head, self.tail = codes[first] @ places, codes[np.maximum(last, 0)] @ places

    def one_edit_from(self, mine: np.ndarray, other: Letters, theirs: np.ndarray) -> np.ndarray:
        """Whether exactly one letter differs between words ``mine`` and words ``theirs`` of ``other``."""
        alike = (self.head[mine] == other.head[theirs]) | (self.tail[mine] == other.tail[theirs])
        # Both ends can differ only if they overlap.
        alike |= np.minimum(self.lengths[mine], other.lengths[theirs]) < 6
        near = np.zeros(len(mine), bool)
        picked = np.flatnonzero(alike)
        wide = np.maximum(self.lengths[mine[picked]], other.lengths[theirs[picked]]) > WIDE
        for i in picked[wide].tolist():
            near[i] = one_edit(self.words[mine[i]], other.words[theirs[i]])
        picked = picked[~wide]
        a, b = self.rows[mine[picked]], other.rows[theirs[picked]]
        longer = self.lengths[mine[picked]] - other.lengths[theirs[picked]]
        swap = longer < 0
        a[swap], b[swap] = b[swap], a[swap]
        differs = a != b
        first = differs.argmax(1)
        # After the first difference, the rest is the same: at once, or one letter further in the longer word.
        rest = np.where((longer == 0)[:, None], ~differs[:, 1:], False)
        rest[longer != 0] = a[longer != 0, 1:] == b[longer != 0, :-1]
        before = np.arange(WIDE - 1) < first[:, None]
        near[picked] = (rest | before).all(1) & differs.any(1) & (abs(longer) < 2)
        return near


def near_words(searched: list[str], words: list[str], n: np.ndarray) -> pd.DataFrame:
    """For each word of ``searched`` that has near words in ``words``: how many, and the one that occurs most."""
    trie, mine = CountTrie(words), Letters(searched)
    words, n = [words[i] for i in trie.order.tolist()], n[trie.order]
    theirs, place = Letters(words), np.empty(len(words), np.int64)
    place[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    pairs = [np.zeros((2, 0), np.int64)]
    for search, leaf in trie.near(group_counts(*letters_of(searched))):
        sizes = trie.leaves[leaf + 1] - trie.leaves[leaf]
        block = (np.cumsum(sizes) - sizes) // PLACES
        for a, b in spans_of_runs(block):
            ends = starts(sizes[a:b])
            word = np.arange(ends[-1]) + np.repeat(trie.leaves[leaf[a:b]] - ends[:-1], sizes[a:b])
            both = np.stack([np.repeat(search[a:b], sizes[a:b]), word])
            pairs.append(both[:, mine.one_edit_from(both[0], theirs, both[1])])
    search, word = np.concatenate(pairs, 1)
    best = np.lexsort((place[word], -n[word], search))  # of those that occur equally often, the first in the alphabet
    search, word = search[best], word[best]
    first = np.flatnonzero(np.append(True, search[1:] != search[:-1])[:len(search)])
    return pd.DataFrame({"word": [searched[i] for i in search[first].tolist()],
                         "n_near": np.diff(np.append(first, len(search))), "form_n": n[word[first]],
                         "form": [words[i] for i in word[first].tolist()]})


def document_words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` of every run of Latin letters in ``text``, with A-Z in lower case; null has none."""
    lower = F.translate(F.col("text").cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(F.split(lower, "[^a-z\u00C0-\u00FF]+")).alias("word")).filter("word <> ''")


def deal_words(words: DataFrame, depth: int, splits: int = 0) -> DataFrame:
    """``part``, the first ``depth`` counts of each word, with ``word`` and ``n``.

    With ``splits``, every word also comes with a null ``n`` for each part in which its near words can lie.  Parts are then
    split further by hash, into so many.
    """
    changes = [[(0, 0)], *([(i, 1)] for i in range(depth)), *([(i, -1)] for i in range(depth)),
               *([(i, 1), (j, -1)] for i in range(depth) for j in range(depth) if i != j)]

    def rows(counts: np.ndarray, split: np.ndarray, word: pa.Array, n: pa.Array) -> pa.RecordBatch:
        keys = np.column_stack([counts, split]).astype("<i4")
        part = pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * keys.shape[1]), len(keys), [None, pa.py_buffer(keys)])
        return pa.RecordBatch.from_arrays([part.cast(pa.binary()), word, n], ["part", "word", "n"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word = batch.column("word")
            counts = group_counts(*letters_of(word.to_pylist()))[:, :depth]
            yield rows(counts, batch.column("split").to_numpy(), word, batch.column("n"))
            for change in changes if splits else []:
                other = counts.copy()
                for level, step in change:
                    other[:, level] += step
                real = np.flatnonzero((other >= 0).all(1))
                for split in range(splits):
                    yield rows(other[real], np.full(len(real), split), word.take(pa.array(real)),
                               pa.nulls(len(real), pa.int64()))

    split = F.pmod(F.xxhash64("word"), F.lit(max(splits, 1)))
    return words.select("word", "n", split.alias("split")).mapInArrow(deal, "part binary, word string, n bigint")


def spelling_forms(words: DataFrame, shortest: int = 7, least: int = 2, times: int = 10) -> DataFrame:
    """The words of a text collection, each with the spelling that it most likely stands for.

    ``words`` has one row with a ``word`` for each occurrence; other columns aren't read, and nulls are passed over.  Gives
    one row for every ``word`` of at least ``shortest`` code points and ``least`` occurrences: ``n`` (occurrences),
    ``n_near`` (words that differ by one inserted, deleted or replaced code point), ``form`` and ``form_n`` (the near word
    that occurs most, of several the first by code points, if it occurs at least ``times`` as often; else null) and
    ``root`` (the word that forms lead to, from each to its own; the word itself if it has none).  ``times`` is 2 or more.
    """
    counted = cut_lineage(words.filter(F.char_length("word") >= shortest).groupBy("word")
                          .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least))
    depth, largest = 1, PART_WORDS + 1
    while largest > PART_WORDS and depth < GROUPS:
        depth += 1
        largest = deal_words(counted, depth).groupBy("part").count().agg(F.max("count")).first()[0] or 0

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        lies = frame["n"].notna()
        if not lies.any():
            return pd.DataFrame()
        near = near_words(frame["word"][~lies].tolist(), frame["word"][lies].tolist(),
                          frame["n"][lies].to_numpy().astype(np.int64))
        return near if len(near) else pd.DataFrame()

    found = (deal_words(counted, depth, -(-largest // PART_WORDS)).groupBy("part")
             .applyInPandas(search, "word string, n_near bigint, form_n bigint, form string")
             .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("form_n"), "form")).alias("best")))
    formed = F.when(-F.col("best.col1") >= times * F.col("n"), F.col("best"))
    result = cut_lineage(counted.join(found, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), formed["form"].alias("form"),
        (-formed["col1"]).alias("form_n")))
    return result.join(roots_of(result.filter("form is not null").select("word", F.col("form").alias("root"))), "word",
                       "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def roots_of(forms: DataFrame) -> DataFrame:
    """Follow every ``word`` to its last ``root``; each round doubles the steps taken, and no chain comes back to itself."""
    while True:
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = cut_lineage(forms.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                        F.col("next").isNotNull().alias("moved")))
        forms = further.drop("moved")
        if further.filter("moved").isEmpty():
            return forms
