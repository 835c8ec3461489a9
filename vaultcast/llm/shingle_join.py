"""Link documents whose sets of word shingles are nearly the same.

The shingles of a document are dealt by hash into as many parts as its size allows
differences, plus one, and the hashes in each part are XORed into one word. These words
are a parity sketch: a differing shingle changes one word, so the number of differing
words never exceeds the number of differing shingles. By the pigeonhole principle two
linked documents share at least one word, and an equality join on the words finds them.
Candidates are then compared shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultcast.llm.components import connect
from vaultcast.llm.tables import broadcast_if_small, written
from vaultcast.llm.text_arrays import (
    LOWER,
    NOT_SPACE,
    Texts,
    byte_sequence,
    lists,
    map_texts,
    mix,
    shingle_hashes,
)

#: Growth of the size bands. A document meets its own band, and the next one if it may link into it.
BAND_GROWTH = 1.5

#: Turns in which every document is compared with one hub.
TURNS = 3

#: Sketches that one task compares for a group, which takes seconds. Groups that need more are split first.
GROUP_COMPARISONS = 400_000_000

#: Pairs of sketches held in memory at a time.
PAIRS_AT_ONCE = 1 << 18

#: Members compared with one copy of their hub's shingles.
SALT_ROWS = 256

#: 64-bit words of the sketch that rules out pairs before their shingles are compared. Sets of up to two
#: thousand shingles differ visibly in so many bits.
BIT_WORDS = 32

#: Sets of more shingles than that have a second sketch, of FINE_WORDS 64-bit words.
FINE_FROM = 2000
FINE_WORDS = 512

#: Shingle sets that a task remembers, to pass over copies.
REMEMBERED = 200_000


def _sum_in_runs(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values)))
    ends = np.cumsum(counts)
    return sums[ends] - sums[ends - counts]


def _set_ids(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A hash for each shingle set that only equal sets share."""
    return mix(_sum_in_runs(mix(hashes), counts)).view(np.int64)


def _bit_sketches(hashes: np.ndarray, counts: np.ndarray, words: int) -> np.ndarray:
    """A sketch of ``words`` numbers for each set, one after another. Every shingle flips one bit of it."""
    bit = mix(hashes) % np.uint64(64 * words)
    cell = np.repeat(np.arange(len(counts)), counts) * words + (bit >> np.uint64(6)).astype(np.int64)
    bits = np.zeros(len(counts) * words, np.uint64)
    np.bitwise_xor.at(bits, cell, np.uint64(1) << (bit & np.uint64(63)))
    return bits


def band_tops() -> np.ndarray:
    """Largest set size of each band."""
    tops = [1]
    while tops[-1] < 1 << 40:
        tops.append(max(tops[-1] + 1, int(tops[-1] * BAND_GROWTH)))
    return np.array(tops)


@dataclass(frozen=True)
class Sketches:
    """Members of a group with the piece, set size and sketches of each."""

    members: np.ndarray
    pieces: np.ndarray
    sizes: np.ndarray
    bits: np.ndarray
    fine: np.ndarray

    def take(self, rows: np.ndarray | slice) -> Sketches:
        return Sketches(self.members[rows], self.pieces[rows], self.sizes[rows], self.bits[rows], self.fine[rows])

    def by_size(self) -> Sketches:
        return self.take(np.argsort(self.sizes, kind="stable"))

    def with_others(self, others: Sketches) -> Sketches:
        names = ("members", "pieces", "sizes", "bits", "fine")
        return Sketches(*(np.concatenate((getattr(self, name), getattr(others, name))) for name in names))


@dataclass(frozen=True)
class Likeness:
    """What links two documents: ``percent`` of their united shingles of ``words`` words are common."""

    words: int = 5
    percent: int = 80

    def shingle_sets(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Distinct shingle hashes of all texts, in order of text and hash, and their number for each text."""
        texts = Texts(column)
        starts, ends = texts.spans(NOT_SPACE[texts.bytes])
        rows = texts.rows(starts)
        words = byte_sequence(LOWER[texts.bytes]).hashes(starts, ends)
        hashes = shingle_hashes(words, self.words)
        inside = rows[: len(hashes)] == rows[self.words - 1 :] if len(hashes) else np.zeros(0, bool)
        n_words = texts.per_text(rows)
        short = np.flatnonzero((n_words > 0) & (n_words < self.words))
        first = np.searchsorted(rows, short)
        whole = np.zeros(len(short), np.uint64)
        for shift in range(self.words - 1):
            there = shift < n_words[short]
            whole[there] = mix(whole[there] + words[first[there] + shift] + np.uint64(shift + 1))
        owners = np.concatenate((rows[: len(hashes)][inside], short))
        hashes = np.concatenate((hashes[inside], whole))
        order = np.lexsort((hashes, owners))
        owners, hashes = owners[order], hashes[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (owners[1:] != owners[:-1]) | (hashes[1:] != hashes[:-1])
        return hashes[new], np.bincount(owners[new], minlength=len(texts)).astype(np.int64)

    def identify(self, column: pa.Array) -> list[pa.Array]:
        """Size of each text's shingle set and a hash that equal sets share."""
        hashes, counts = self.shingle_sets(column)
        return [pa.array(counts), pa.array(_set_ids(hashes, counts))]

    def describe(self, column: pa.Array) -> list[pa.Array]:
        """Each text's set hash, its shingle hashes in ascending order, and sketches ``bits`` and ``fine`` of them.

        Two sketches never differ in more bits than their sets in shingles. Small sets have no fine sketch.
        """
        hashes, counts = self.shingle_sets(column)
        large = counts > FINE_FROM
        return [
            pa.array(_set_ids(hashes, counts)),
            lists(hashes.view(np.int64), counts),
            lists(_bit_sketches(hashes, counts, BIT_WORDS).view(np.int64), np.full(len(counts), BIT_WORDS)),
            lists(
                _bit_sketches(hashes[np.repeat(large, counts)], counts[large], FINE_WORDS).view(np.int64),
                np.where(large, FINE_WORDS, 0),
            ),
        ]

    def differences(self, top: np.ndarray) -> np.ndarray:
        """Most shingles that may differ between linked sets of up to ``top`` shingles."""
        return (100 - self.percent) * 2 * top // (100 + self.percent)

    def may_link(self, a: Sketches, b: Sketches) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``a`` and ``b`` of all pairs whose sizes and sketches allow a link.

        Both are in order of size, so that every part of ``a`` meets only those of a fitting size.
        """
        found = [np.zeros((2, 0), np.int64)]
        start = 0
        while start < len(a.sizes):
            first = np.searchsorted(100 * b.sizes, self.percent * a.sizes[start])
            width = np.searchsorted(self.percent * b.sizes, 100 * a.sizes[start], side="right") - first
            stop = start + max(1, PAIRS_AT_ONCE // max(1, int(width)))
            sizes, bits = a.sizes[start:stop, None], a.bits[start:stop]
            last = np.searchsorted(self.percent * b.sizes, 100 * sizes[-1, 0], side="right")
            for left in range(first, last, PAIRS_AT_ONCE):
                right = min(last, left + PAIRS_AT_ONCE)
                others = b.sizes[left:right]
                differing = np.zeros((len(sizes), right - left), np.int64)
                for number in range(BIT_WORDS):
                    differing += np.bitwise_count(bits[:, number, None] ^ b.bits[left:right, number])
                fits = (100 + self.percent) * differing <= (100 - self.percent) * (sizes + others)
                fits &= 100 * np.minimum(sizes, others) >= self.percent * np.maximum(sizes, others)
                found.append(np.array(np.nonzero(fits)) + [[start], [left]])
            start = stop
        rows, others = np.concatenate(found, axis=1)
        # Coarse sketches of large sets differ in half of their bits at most, so the fine ones decide.
        fits = np.array(
            [
                not (len(one) and len(other))
                or (100 + self.percent) * int(np.bitwise_count(one ^ other).sum()) <= (100 - self.percent) * int(together)
                for one, other, together in zip(a.fine[rows], b.fine[others], a.sizes[rows] + b.sizes[others])
            ],
            bool,
        )
        return rows[fits], others[fits]

    def are_linked(self) -> F.Column:
        return 100 * F.col("common") >= self.percent * F.col("together")

    def sketch_words(self, column: pa.Array, seen: set[int]) -> list[pa.Array]:
        """Hash of each text's shingle set, and words of its parity sketch as join keys.

        There are spare parts, so linked sets have more than that many words in common. Each set can
        therefore leave out as many of its words, if all sets choose by one order. Words of the fewest
        shingles go first, as unrelated texts share those most easily. Sets in ``seen`` get no keys.
        """
        hashes, counts = self.shingle_sets(column)
        ids = _set_ids(hashes, counts)
        if len(seen) > REMEMBERED:
            seen.clear()
        new = np.zeros(len(ids), bool)
        new[np.unique(ids, return_index=True)[1]] = True
        new &= np.array([number not in seen for number in ids.tolist()], bool) & (counts > 0)
        seen.update(ids[new].tolist())
        tops = band_tops()
        owner = np.repeat(np.arange(len(counts)), counts)
        own_band = np.searchsorted(tops, counts)
        keys, owners = [], []
        for step in (0, 1):
            band = own_band + step
            takes_part = new & (100 * counts >= self.percent * (tops[own_band] + 1)) if step else new
            allowed = self.differences(tops[band])
            spare = np.where(allowed > 0, 2 + allowed // 10, 0)
            parts = np.where(takes_part, allowed + 1 + spare, 0)
            chosen = takes_part[owner]
            who, values = owner[chosen], hashes[chosen]
            offsets = np.concatenate(([0], np.cumsum(parts)))
            total = int(offsets[-1])
            cell = offsets[who] + (mix(values) % parts[who].astype(np.uint64)).astype(np.int64)
            words = np.zeros(total, np.uint64)
            np.bitwise_xor.at(words, cell, values)
            of = np.repeat(np.arange(len(counts)), parts)
            number = np.arange(total) - offsets[of]
            word = mix(words ^ mix((band[of] * (1 << 40) + number).astype(np.uint64)))
            order = np.lexsort((word, np.bincount(cell, minlength=total), of))
            kept = order[number >= spare[of]]
            keys.append(word[kept])
            owners.append(of[kept])
        owners = np.concatenate(owners)
        order = np.argsort(owners, kind="stable")
        return [
            pa.array(ids),
            lists(np.concatenate(keys)[order].view(np.int64), np.bincount(owners, minlength=len(counts))),
        ]


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count common shingles of members with their hub, whose row comes first."""
    current, shingles = None, np.zeros(0, np.uint64)
    for batch in batches:
        hubs, members = batch.column("hub").to_pylist(), batch.column("member").to_pylist()
        sets = batch.column("shingles")
        values, bounds = sets.values.to_numpy().view(np.uint64), sets.offsets.to_numpy()
        rows = []
        for number, (hub, member) in enumerate(zip(hubs, members)):
            own = values[bounds[number] : bounds[number + 1]]
            if hub == member:
                current, shingles = hub, own.copy()
            elif hub == current:
                at = np.minimum(np.searchsorted(shingles, own), len(shingles) - 1)
                common = int(np.count_nonzero(shingles[at] == own))
                rows.append((hub, member, common, len(own) + len(shingles) - common))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, pa.int64()) for column in zip(*rows)], ["hub", "member", "common", "together"]
            )


def compare_with_hubs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Common and united shingles of each pair ``hub``, ``member``.

    The members of a large hub are spread over several tasks, each with a copy of the hub.
    """
    sizes = pairs.groupBy("hub").agg(F.ceil(F.count("*") / SALT_ROWS).alias("salts"))
    members = pairs.join(sizes, "hub").select("hub", "member", F.pmod(F.xxhash64("member"), "salts").alias("salt"))
    hubs = sizes.select(
        "hub", F.col("hub").alias("member"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("salts") - 1))
    )
    return (
        sets.join(broadcast_if_small(written(members.unionAll(hubs))), F.col("set_id") == F.col("member"))
        .select("hub", "salt", "member", "shingles")
        .repartition("hub", "salt")
        .sortWithinPartitions("hub", "salt", F.col("hub") != F.col("member"))
        .mapInArrow(_compare, "hub long, member long, common long, together long")
    )


def possible_links(groups: DataFrame, likeness: Likeness) -> DataFrame:
    """Pairs ``hub``, ``member`` of different pieces of a group whose sizes and sketches allow a link.

    ``groups`` has the columns of ``_unsettled`` with ``size`` and the sketches of each member. Those outside the
    largest piece come first and stay in memory, and all members of the group pass by them.
    """

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, outside = None, None
        for batch in batches:
            words, members, pieces, mains, sizes = (
                batch.column(name).to_numpy() for name in ("word", "member", "piece", "main", "size")
            )
            bits = batch.column("bits").flatten().to_numpy().view(np.uint64).reshape(-1, BIT_WORDS)
            numbers, bounds = batch.column("fine").values.to_numpy().view(np.uint64), batch.column("fine").offsets.to_numpy()
            fine = np.empty(len(members), object)
            for row in range(len(members)):
                fine[row] = numbers[bounds[row] : bounds[row + 1]].copy()
            rows = Sketches(members, pieces, sizes.astype(np.int64), bits, fine)
            starts = np.flatnonzero(np.concatenate(([True], words[1:] != words[:-1]))) if len(words) else []
            for start, stop in zip(starts, [*starts[1:], len(words)]):
                group = rows.take(slice(start, stop))
                new = group.take(group.pieces != mains[start])
                outside = outside.with_others(new) if words[start] == current else new
                current, outside = words[start], outside.by_size()
                group = group.by_size()
                a, b = likeness.may_link(group, outside)
                apart = group.pieces[a] != outside.pieces[b]
                a, b = group.members[a[apart]], outside.members[b[apart]]
                if len(a):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["hub", "member"]
                    )

    # With a fixed number of partitions, small rows that take long to compare are still dealt to all tasks.
    partitions = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        groups.select("word", "member", "piece", "main", "size", "bits", "fine")
        .repartition(partitions, "word")
        .sortWithinPartitions("word", F.col("piece") == F.col("main"))
        .mapInArrow(meet, "hub long, member long")
        .distinct()
    )


def _unsettled(pieces: DataFrame) -> DataFrame:
    """Members of groups that lie in several pieces: ``word``, ``member``, ``piece``, ``members``, ``main`` and ``comparisons``.

    ``members`` is the size of the group, ``main`` its largest piece, and ``comparisons`` those of the other
    members with all. Equal groups appear once.
    """
    group, part = Window.partitionBy("word"), Window.partitionBy("word", "piece")
    return (
        pieces.withColumn("size", F.count("*").over(part))
        .select(
            "member",
            "piece",
            F.count("*").over(group).alias("members"),
            F.max(F.struct("size", "piece")).over(group).alias("main"),
            F.bit_xor(F.xxhash64("member")).over(group).alias("content"),
        )
        .filter(F.col("main.size") < F.col("members"))
        .select(
            F.xxhash64("members", "content").alias("word"),
            "member",
            "piece",
            "members",
            F.col("main.piece").alias("main"),
            ((F.col("members") - F.col("main.size")) * F.col("members")).alias("comparisons"),
        )
        .distinct()
    )


def merge_groups(pieces: DataFrame) -> DataFrame:
    """Unsettled groups with the same largest piece as one group: texts in one family share many words."""
    return written(_unsettled(pieces).select(F.col("main").alias("word"), "member", "piece").distinct())


def split_groups(pieces: DataFrame, sets: DataFrame, likeness: Likeness) -> DataFrame:
    """Links that join the pieces of each group, as pairs ``a``, ``b``; none is missed.

    In most groups few members are left outside the largest piece. They are compared with all others whose
    sizes and sketches allow a link. Other groups are split. The shingles of more than half of a group are its
    common text, and each member has some differences from it. Two members without a common difference differ
    in the sum of theirs, so they link only if both link to the member closest to the common text. Other links
    need a common difference, which at most half of the group has: those members form the
    next, smaller groups. Of a member's differences, a linked one lacks no more than its size
    allows, so one more than that, in the order of their hashes, are enough to meet.
    """
    percent = likeness.percent
    sketches = sets.select(F.col("set_id").alias("member"), F.size("shingles").alias("size"), "bits", "fine")
    links = pairs = None
    while True:
        groups = written(_unsettled(pieces))
        small = groups.filter(F.col("comparisons") <= GROUP_COMPARISONS).join(sketches, "member")
        met = written(possible_links(small, likeness))
        pairs = met if pairs is None else pairs.unionAll(met)
        large = groups.filter(F.col("comparisons") > GROUP_COMPARISONS).select("word", "member", "piece", "members")
        if large.isEmpty():
            found = (
                compare_with_hubs(pairs.distinct(), sets)
                .filter(likeness.are_linked())
                .select(F.col("hub").alias("a"), F.col("member").alias("b"))
            )
            return found if links is None else links.unionAll(found)
        # Rows that repeat an id may repeat their sets.
        members = written(
            large.join(sets.drop("bits", "fine"), F.col("set_id") == F.col("member"))
            .drop("set_id")
            .dropDuplicates(["word", "member"])
        )
        common = (
            members.select("word", "members", F.explode("shingles").alias("shingle"))
            .groupBy("word", "members", "shingle")
            .count()
            .filter(2 * F.col("count") > F.col("members"))
            .groupBy("word")
            .agg(F.collect_list("shingle").alias("common"))
        )
        apart = written(
            members.join(common, "word", "left")
            .withColumn("common", F.coalesce("common", F.array().cast("array<long>")))
            .withColumn(
                "differences",
                F.concat(F.array_except("shingles", "common"), F.array_except("common", "shingles")),
            )
            .select(
                "word",
                "member",
                "piece",
                ((100 + percent) * F.size("differences") - (100 - percent) * F.size("shingles")).alias("excess"),
                F.slice(
                    F.array_sort("differences"),
                    F.lit(1),
                    F.floor((100 - percent) * F.size("shingles") / percent).cast("int") + 1,
                ).alias("differences"),
            )
        )
        centres = apart.groupBy("word").agg(F.min(F.struct("excess", "member", "piece")).alias("centre"))
        near = F.col("excess") + F.col("centre.excess") <= 0
        placed = apart.join(centres, "word")
        found = written(
            placed.filter(near & (F.col("piece") != F.col("centre.piece")))
            .select(F.col("centre.member").alias("a"), F.col("member").alias("b"))
            .distinct()
        )
        links = found if links is None else links.unionAll(found)
        pieces = written(
            placed.select(
                F.explode("differences").alias("difference"),
                "word",
                "member",
                F.when(near, F.col("centre.piece")).otherwise(F.col("piece")).alias("piece"),
            ).select(F.xxhash64("word", "difference").alias("word"), "member", "piece")
        )


def find_links(documents: DataFrame, identified: DataFrame, likeness: Likeness) -> DataFrame:
    """Links between different shingle sets: pairs ``a``, ``b`` of set hashes.

    Sets that share a sketch word form a group, and the least of them is its hub. In each turn a
    set is compared with one hub at most, so the work is in proportion to the rows. The next
    hub is the set most like the last one, which leads to the text that the others were copied
    from. Sets tied to the same hub need no comparison with each other. What the hubs leave
    in several pieces is settled group by group.
    """
    seen: set[int] = set()
    keys = map_texts(
        documents, lambda column: likeness.sketch_words(column, seen), "set_id long, words array<long>"
    ).select("set_id", F.explode("words").alias("word"))
    group = Window.partitionBy("word")
    shared = written(
        keys.select("word", "set_id", F.min("set_id").over(group).alias("hub"), F.max("set_id").over(group).alias("top"))
        .filter("hub < top")
        .select("word", F.col("set_id").alias("member"), "hub")
        .distinct()
    )
    sources = (
        identified.join(shared.select(F.col("member").alias("set_id")).distinct(), "set_id")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id")
    )
    sets = written(
        map_texts(
            documents.join(broadcast_if_small(written(sources)), "doc_id", "left_semi"),
            likeness.describe,
            "set_id long, shingles array<long>, bits array<long>, fine array<long>",
        ).select("set_id", "shingles", "bits", "fine")
    )
    links = None
    pairs = shared.filter("hub <> member").groupBy("member").agg(F.min("hub").alias("hub"))
    for turn in range(TURNS):
        compared = written(compare_with_hubs(pairs, sets)).withColumn("linked", likeness.are_linked())
        found = compared.filter("linked").select(F.col("hub").alias("a"), F.col("member").alias("b"))
        links = found if links is None else links.unionAll(found)
        nearest = compared.groupBy("hub").agg(
            F.max_by("member", F.struct(F.col("common") / F.col("together"), "member")).alias("next")
        )
        pairs = written(
            compared.filter("not linked").join(nearest, "hub").select("member", F.col("next").alias("hub")).filter("hub <> member")
        )
    tied = written(connect(links))
    pieces = shared.join(tied, F.col("member") == F.col("node"), "left").select(
        "word", "member", F.coalesce("component", "member").alias("piece")
    )
    return tied.select(F.col("node").alias("a"), F.col("component").alias("b")).unionAll(
        split_groups(merge_groups(pieces), sets, likeness)
    )


def group_near_duplicates(documents: DataFrame, likeness: Likeness = Likeness()) -> DataFrame:
    """Group documents linked directly or through others.

    Result: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id of the
    group. A null text or one without words stands alone, and one without an id is only linked to its copies. Copies are
    compared once. An empty table gives no rows.
    """
    identified = written(
        map_texts(documents, likeness.identify, "n_shingles long, set_id long").select(
            "kept.doc_id", "n_shingles", "set_id"
        )
    )
    tied = connect(find_links(documents, identified, likeness))
    placed = identified.join(tied, F.col("set_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "set_id").alias("component")
    )
    first = placed.groupBy("component").agg(F.min("doc_id").alias("first_id"))
    return placed.join(first, "component").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("first_id")).alias("component_id"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of nearly equal documents of the folder: ``doc_id``, ``n_shingles``, ``component_id``.

    Links are stricter than usual: 85 % of the shingles of four words.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return group_near_duplicates(documents, Likeness(words=4, percent=85))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without near duplicates of a smaller id, with all their columns."""
    copies = group_near_duplicates(docs).filter("doc_id <> component_id").select("doc_id")
    return docs.join(broadcast_if_small(written(copies)), "doc_id", "left_anti").select(*(f"`{name}`" for name in docs.columns))
