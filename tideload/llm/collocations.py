"""Mine phrases whose words stand together more often than their counts suggest.

Documents become blocks of word codes.  A block's dictionary is joined with the vocabulary, however
large that is, so its codes follow the words' frequency ranks and rare words drop out.  Each block then
counts its phrases of every length in arrays, and one aggregation adds up the counts of all blocks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideload.llm.lookup import join_counted
from tideload.llm.staging import staged

_UPPER = bytes(range(65, 91))
#: Lower case, every mark that ends a piece as a full stop, and tabs as spaces.
_SPELLING = bytes.maketrans(b",;:!?\n\x0b\x0c\r\t" + _UPPER, b"." * 9 + b" " + _UPPER.lower())
_NO_WORD = -1


class _Block:
    """The words of some documents, and their codes in order."""

    def __init__(self) -> None:
        self.texts: defaultdict[str, list[bytes]] = defaultdict(list)
        self.size = 0

    def add(self, lang: str, text: str) -> None:
        words = (text + ".").encode().translate(_SPELLING).replace(b".", b" . ")
        self.texts[lang].append(words)
        self.size += words.count(b" ")

    def row(self, number: int) -> pa.RecordBatch:
        codes, entries, known = [], [], 0
        for lang, texts in self.texts.items():
            # The full stop in front gets the first code, and goes again.
            text = pa.array([b". " + b"".join(texts).rstrip()], pa.large_binary()).cast(pa.large_string())
            words = pc.ascii_split_whitespace(text).values.dictionary_encode()
            places = words.indices.to_numpy()[1:]
            times = np.bincount(places, minlength=len(words.dictionary))[1:]
            codes.append(np.where(places == 0, _NO_WORD, places + (known - 1)).astype("<i4"))
            entries.append(pa.StructArray.from_arrays(
                [pa.array(np.arange(known, known + len(times))), pa.repeat(lang, len(times)),
                 words.dictionary[1:].cast(pa.string()), pa.array(times)], names=["key", "lang", "word", "n"]))
            known += len(times)
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.array([np.concatenate(codes).tobytes()]),
             pa.ListArray.from_arrays([0, known], pa.concat_arrays(entries))], names=["block", "codes", "words"])


def word_blocks(docs: DataFrame, block_words: int = 1 << 21) -> DataFrame:
    """Blocks of about ``block_words`` words: ``codes``, and ``words`` with each code's language, word and count."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, number = _Block(), TaskContext.get().partitionId() << 33
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                block.add(lang, text.as_py())
                if block.size >= block_words:
                    yield block.row(number)
                    block, number = _Block(), number + 1
        if block.size:
            yield block.row(number)

    rows = docs.select(F.coalesce("lang", F.lit("und")), F.coalesce("text", F.lit("")))
    return rows.mapInArrow(
        encode, "block long, codes binary, words array<struct<key: long, lang: string, word: string, n: long>>")


def count_cells(left: np.ndarray, right: np.ndarray, size: int, side: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs as ``left * size + right``, where ``right`` is below ``size``, and how often each occurs.

    Pairs of two codes below ``side``, the most frequent ones, are counted cell by cell, all others by sorting.
    """
    side = min(side, size)
    busy = (left < side) & (right < side)
    cells = np.bincount(left[busy] * side + right[busy])
    dense = np.flatnonzero(cells)
    found, n = np.unique(left[~busy] * size + right[~busy], return_counts=True)
    return np.concatenate([dense // max(side, 1) * size + dense % max(side, 1), found]), np.concatenate([cells[dense], n])


def count_runs(codes: np.ndarray, size: int, n_words: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct runs of ``n_words`` known codes below ``size``: the codes at each place of a run, and how often it occurs."""
    places = max(len(codes) - n_words + 1, 0)
    parts = [codes[k:k + places].astype(np.int64) for k in range(n_words)]
    known = np.all([part != _NO_WORD for part in parts], axis=0)
    parts = [part[known] for part in parts]
    if size ** n_words >= 1 << 63:
        found, times = np.unique(np.stack(parts), axis=1, return_counts=True)
        return list(found), times
    head = parts[0]
    for part in parts[1:-1]:
        head = head * size + part
    keys, times = count_cells(head, parts[-1], size)
    return [keys // max(size, 1) ** k % max(size, 1) for k in reversed(range(n_words))], times


def _mixed(words: np.ndarray) -> np.ndarray:
    """A number for each column of ids, the same for equal columns and rarely for others."""
    mixed = np.zeros(words.shape[1], np.uint64)
    for ids in words.astype(np.uint64):
        mixed = (mixed ^ ids) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return mixed


def add_equal(words: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct columns of ids, and the sum of the times of each."""
    mixed = _mixed(words)
    order = np.argsort(mixed)
    mixed, ordered = mixed[order], words[:, order]
    differs = np.any(ordered[:, 1:] != ordered[:, :-1], axis=0)
    if np.any(differs & (mixed[1:] == mixed[:-1])):
        # Different phrases share a number, so equal ones may stand apart.
        order = np.lexsort(words)
        ordered = words[:, order]
        differs = np.any(ordered[:, 1:] != ordered[:, :-1], axis=0)
    first = np.flatnonzero(np.append(True, differs))
    return ordered[:, first], np.add.reduceat(times[order], first)


def count_phrases(units: DataFrame, max_words: int, min_count: int, shares: int) -> DataFrame:
    """Phrases of 2 to ``max_words`` known words found ``min_count`` times: ``id``, the list of their words' ids, and ``n``.

    Each block's distinct phrases are dealt into ``shares``, where the counts of all blocks are added up.
    With as many shares as blocks, a share holds about as many phrases as a block, however many there are.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for codes, ids in zip(*batch.columns):
                ids = ids.values.to_numpy()
                for n_words in range(2, max_words + 1):
                    parts, times = count_runs(np.frombuffer(codes.as_buffer(), "<i4"), len(ids), n_words)
                    counted = np.stack([*(ids[part] for part in parts), times])
                    share = (_mixed(counted[:-1]) % np.uint64(shares)).astype(np.min_scalar_type(shares))
                    counted = counted[:, np.argsort(share, kind="stable")]
                    ends = np.cumsum(np.bincount(share, minlength=shares))
                    held = np.flatnonzero(np.diff(ends, prepend=0))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(held), n_words)), pa.array(held),
                         pa.array([counted[:, ends[k - 1] if k else 0:ends[k]].tobytes() for k in held], pa.binary())],
                        names=["n_words", "share", "counted"])

    def add(share: pa.Table) -> pa.Table:
        n_words = share["n_words"][0].as_py()
        counted = np.concatenate(
            [np.frombuffer(part.as_buffer(), np.int64).reshape(n_words + 1, -1) for part in share["counted"]], axis=1)
        words, times = add_equal(counted[:-1], counted[-1])
        words, times = words[:, times >= min_count], times[times >= min_count]
        ids = pa.ListArray.from_arrays(np.arange(len(times) + 1, dtype=np.int32) * n_words, words.T.ravel())
        return pa.table({"id": ids, "n": times})

    return units.select("codes", "ids").mapInArrow(deal, "n_words long, share long, counted binary").groupBy(
        "n_words", "share").applyInArrow(add, "id array<long>, n long")


def _word_keys(codes: np.ndarray) -> np.ndarray:
    return codes.astype(np.int64)


def recode(blocks: DataFrame, found: DataFrame, keys_of: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Blocks of frequent units: ``codes``, and ``ids`` with each code's global id, rising.

    ``found`` holds ``block, key, id`` of the units that stay; ``keys_of`` gives the key at each place, no
    greater than a few times the block's words.
    A block's part of ``found`` is no longer than the block.
    """

    schema = pa.schema([("block", pa.int64()), ("codes", pa.binary()), ("ids", pa.list_(pa.int64()))])

    def renumber(kept: pa.Table, blocks: pa.Table) -> pa.Table:
        if not kept.num_rows:
            return schema.empty_table()
        ids, keys = kept["id"].to_numpy(), kept["key"].to_numpy()
        rising = np.argsort(ids)
        ids, keys = ids[rising], keys[rising]
        at_places = keys_of(np.frombuffer(blocks["codes"][0].as_buffer(), "<i4"))
        # The last place stays free: a missing word has the key -1.
        code_of = np.full(max(keys.max(), at_places.max()) + 2, _NO_WORD, "<i4")
        code_of[keys] = np.arange(len(keys))
        new = code_of[at_places]
        listed = pa.ListArray.from_arrays([0, len(ids)], pa.array(ids))
        return pa.Table.from_arrays([pa.array([blocks["block"][0].as_py()]), pa.array([new.tobytes()]), listed], schema=schema)

    # Groups are sorted, which can spill, and come one at a time: a task holds one block, however many it gets.
    # Both sides stem from the blocks, so one gets a column of its own by a new alias.
    kept = found.select(F.col("block").alias("block"), "key", "id")
    return kept.groupBy("block").cogroup(
        blocks.select("block", "codes").groupBy("block")).applyInArrow(
        renumber, "block long, codes binary, ids array<long>")


def frequent_phrases(docs: DataFrame, max_words: int = 3, min_count: int = 10) -> tuple[list[DataFrame], DataFrame]:
    """Tables of all phrases of 1 to ``max_words`` words found ``min_count`` times, and each language's words.

    A phrase has an ``id``, the list of its words' ids, ``lang``, ``words``, ``n``, the ids of its ``left`` and
    ``right`` parts of one word less, and how often its beginnings (``heads``) and ends (``tails``) of 1, 2, ... words occur.
    """
    blocks = staged(word_blocks(docs), "word-blocks")
    entries = blocks.select("block", F.inline("words"))
    counts = staged(entries.groupBy("word", "lang").agg(F.sum("n").alias("n")), "word-counts")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("lang_words"))
    # Ids rise as counts fall; they have gaps.
    words = staged(counts.where(F.col("n") >= min_count).orderBy(F.desc("n")).withColumn(
        "id", F.monotonically_increasing_id()), "frequent-words")
    # Each task gets its share of the vocabulary, which is much smaller than that of the blocks' dictionaries.
    found = entries.select("block", "key", "lang", "word").join(
        words.select("word", "lang", "id").hint("shuffle_hash"), ["word", "lang"])
    units = recode(blocks, found, _word_keys)
    frequent = staged(count_phrases(units, max_words, min_count, max(blocks.count(), 1)), "frequent-phrases")
    tables = [words.select(F.array("id").alias("id"), "lang", F.array("word").alias("words"), "n", F.array("n").alias("heads"),
                           F.array("n").alias("tails"))]
    for n_words in range(2, max_words + 1):
        same_length = frequent.where(F.size("id") == n_words).select(
            "id", "n", F.slice("id", 1, n_words - 1).alias("left"), F.slice("id", 2, n_words - 1).alias("right"))
        tables.append(staged(_with_parts(same_length, tables[-1]), "phrases"))
    return tables, totals


def _with_parts(phrases: DataFrame, shorter: DataFrame) -> DataFrame:
    """Phrases with language, words and part counts, from those of their left and right parts."""
    # At most a thousand parts can each stand in a thousandth of all places.
    busy = F.col("part_n") >= F.lit(shorter.agg(F.sum("n")).first()[0] or 0) / 1000
    left = shorter.select(F.col("id").alias("left"), "lang", "words", "heads", F.col("n").alias("part_n"))
    right = shorter.select(F.col("id").alias("right"), F.element_at("words", -1).alias("last"), "tails", F.col("n").alias("part_n"))
    named = staged(join_counted(phrases, left, "left", busy).drop("part_n"), "phrase-heads")
    return join_counted(named, right, "right", busy).select(
        "id", "lang", F.concat("words", F.array("last")).alias("words"), "n", F.concat("heads", F.array("n")).alias("heads"),
        F.concat("tails", F.array("n")).alias("tails"), "left", "right")


def _scored(phrases: DataFrame, n_words: int) -> DataFrame:
    """Add ``cut``: the score, place and part counts of the cut with the lowest score, the first of equal ones."""
    cuts = []
    for k in range(1, n_words):
        head, tail, a = F.col("heads")[k - 1], F.col("tails")[n_words - k - 1], F.col("n").cast("decimal(19,0)")
        scaled = F.lit(1_000_000).cast("decimal(7,0)") * (a * a)
        score = F.call_function("div", scaled, head.cast("decimal(19,0)") * tail.cast("decimal(19,0)"))
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), head.alias("l"), tail.alias("r")))
    return phrases.withColumn("cut", F.array_min(F.array(*cuts)))


def collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, absorbed: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of 2 to ``max_words`` words counts if it occurs ``a`` >= ``min_count`` times.  Its score is
    a million times a * a / (l * r), where l and r count the two parts of its weakest cut.  A phrase goes
    if a longer one holds it in ``absorbed`` percent of its places.  Marks and line ends part phrases.
    A null language counts as ``und``; null and empty texts have no words; repeated rows count each time.
    """
    tables, totals = frequent_phrases(docs, max_words, min_count)
    scored = []
    for n_words, phrases in enumerate(tables[1:], 2):
        if n_words < max_words:
            longer = tables[n_words]
            # A phrase two words longer is never more frequent than the one between.
            within = longer.select(F.explode(F.array("left", "right")).alias("id"), F.col("n").alias("held")).groupBy("id").agg(
                F.max("held").alias("held"))
            phrases = phrases.join(within, "id", "left").where(
                F.col("held").isNull() | (100 * F.col("held") < absorbed * F.col("n")))
        scored.append(_scored(phrases, n_words).select(
            "lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"), "cut.l", "cut.r", "cut.score"))
    rows = scored[0]
    for more in scored[1:]:
        rows = rows.unionByName(more)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r",
                                            F.col("lang_words").alias("n"), "score")
