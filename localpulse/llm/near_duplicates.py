"""Near-duplicate documents: MinHash with tensored banding, then exact comparison of the whole shingle sets.

A plain banding of L tables with four minhashes each needs 4 L minhashes. Here two small collections of half keys
(pairs of minhashes) are kept instead, and every pair of one half key from each collection is a table key: 9 + 9 half
keys, 36 minhashes in all, give 81 tables. Two documents with a similarity of 0.8 miss every table with a probability
of about 0.0002.

The steps, none of which needs the pairs within a group:

1. One pass over the texts makes each document's shingle set and keeps a hash of the set, the half keys and a sketch.
2. Documents with equal sets form a class; its smallest id stands for it from here on.
3. Each table key links its documents to its smallest one, unless their sketches show no likeness. Documents that aren't
   very like it may have near-duplicates that are less like it still, so they stay in the key's pool. A pool whose documents
   are known to be connected is done. In the others, documents choose the next smallest one among themselves, and so on until
   none is left over; a link is kept only if it connects what wasn't connected. What is connected is a cluster: a set of
   documents among which links are possible.
4. The whole texts of each cluster's documents are compared exactly. Clusters that are too large for one task are cut
   into blocks, and the cluster's smallest document is in every block. What a block links to it is settled; only
   documents that stay unsettled are compared with the other blocks too, each pair of blocks in a task of its own.
5. The confirmed links and the classes give the components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from localpulse.llm.text import SPACED, distinct, mix, word_hashes, word_runs
from localpulse.operators.components import connected_components
from localpulse.sources.staging import stage

HALF_KEYS = 9  # in each of the two collections
HALF_WIDTH = 2  # minhashes in a half key
SKETCH_BINS = 128
CLUSTER_LIKENESS = 0.45  # sketches less alike than this don't join a cluster; true links are at 0.8
SETTLED_LIKENESS = 0.7  # near-duplicates of a document this like its leader are linked to that leader as well
POOL_DOCUMENTS = 10_000  # compared in one task; larger pools are divided
FILTER_WORDS = 1 << 18
BLOCK_DOCUMENTS = 1500
BLOCK_SHINGLES = 3_000_000

_FACTORS = mix(np.arange(1, 2 * HALF_KEYS * HALF_WIDTH + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_BIN_STARTS = np.arange(SKETCH_BINS, dtype=np.uint64) << np.uint64(57)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``words`` words; a shorter text is one run, an empty one none."""
    array = word_hashes(text, SPACED)
    return distinct(word_runs(array, min(words, len(array)))) if len(array) else array


def _half_keys(shingles: np.ndarray) -> np.ndarray:
    """The half keys of both collections, the first one's before the second one's."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(short), 8192):
        np.minimum(least, np.multiply.outer(_FACTORS, short[start : start + 8192]).min(axis=1), out=least)
    parts = least.reshape(2 * HALF_KEYS, HALF_WIDTH).astype(np.uint64)
    keys = np.arange(2 * HALF_KEYS, dtype=np.uint64)
    for i in range(HALF_WIDTH):
        keys = mix(keys + parts[:, i])
    return keys


def _sketch(shingles: np.ndarray) -> bytes:
    """For each range of hash values, a byte from its smallest one; 0 where there is none."""
    first = np.searchsorted(shingles, _BIN_STARTS)
    last = np.append(first[1:], len(shingles))
    values = shingles[np.minimum(first, len(shingles) - 1)] % np.uint64(255) + np.uint64(1)
    return np.where(first < last, values, 0).astype(np.uint8).tobytes()


def _signer(words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sets, halves, sketches = [], [], [], []
            for text in (value.as_py() for value in batch.column(1)):  # one at a time, to save memory
                shingles = shingle_set(text, words)
                sizes.append(len(shingles))
                filled = len(shingles) > 0
                sets.append(xxhash.xxh3_128_digest(shingles.tobytes()) if filled else None)
                halves.append(_half_keys(shingles).view(np.int64) if filled else np.empty(0, np.int64))
                sketches.append(_sketch(shingles) if filled else None)
            ends = np.cumsum([0, *map(len, halves)]).astype(np.int32)
            keys = pa.array(np.concatenate(halves) if halves else np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(sets, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends), keys),
                    pa.array(sketches, pa.binary()),
                ],
                names=["id", "n_shingles", "set_hash", "half_keys", "sketch"],
            )

    return sign


def signatures(documents: DataFrame, words: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, n_shingles, set_hash, half_keys, sketch`` for every row."""
    kind = dict(documents.dtypes)[id_column]
    return documents.select(F.col(id_column).alias("id"), text_column).mapInArrow(
        _signer(words), f"id {kind}, n_shingles long, set_hash binary, half_keys array<long>, sketch binary"
    )


def _likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The share of the ranges filled by either sketch on which both agree, for each row."""
    filled = ((left | right) > 0).sum(axis=-1)
    return ((left == right) & (left > 0)).sum(axis=-1) / np.maximum(filled, 1)


def _sketches(column) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint8).reshape(-1, SKETCH_BINS)


def _judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Whether each document is linked to its leader, and the keys in whose pools it stays."""
    for pairs in batches:
        alike = _likeness(_sketches(pairs["sketch"]), _sketches(pairs["leader_sketch"]))
        pairs["linked"] = alike >= CLUSTER_LIKENESS
        pairs["keys"] = pairs["keys"].where(alike < SETTLED_LIKENESS, None)
        yield pairs[["id", "leader", "linked", "keys"]]


def pool_links(sketches: np.ndarray, parts: np.ndarray) -> list[tuple[int, int]]:
    """``document, leader`` as row numbers: at most one link fewer than there are ``parts``, which number what is connected.

    The first row leads those like it, and the rows that it doesn't settle go on without it.
    """
    links, parts, rest = [], parts.copy(), np.arange(len(sketches))
    while len(rest) > 1 and (parts[rest] != parts[rest[0]]).any():
        leader, rest = rest[0], rest[1:]
        alike = _likeness(sketches[rest], sketches[leader])
        linked = rest[(alike >= CLUSTER_LIKENESS) & (parts[rest] != parts[leader])]
        joined, first = np.unique(parts[linked], return_index=True)
        links.extend((i, leader) for i in linked[first])
        parts[np.isin(parts, joined)] = parts[leader]
        rest = rest[alike < SETTLED_LIKENESS]
    return links


def _link_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pools = batch.column(0)
        ends, members = pools.offsets.to_numpy(), pools.values
        ids, sketches = members.field("id"), _sketches(members.field("sketch").to_pylist())
        parts = np.unique(members.field("cluster").to_numpy(zero_copy_only=False), return_inverse=True)[1]
        links = [
            (start + i, start + leader)
            for start, end in zip(ends[:-1], ends[1:]) for i, leader in pool_links(sketches[start:end], parts[start:end])
        ]
        at = np.array(sorted(set(links)), np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(at[:, 0])), ids.take(pa.array(at[:, 1]))], names=["id", "leader"])


def _open_pools(left: DataFrame) -> DataFrame:
    """``key, n`` of the keys whose documents are in several clusters."""
    sizes = left.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("cluster").alias("low"), F.max("cluster").alias("high"))
    return sizes.where(F.col("low") != F.col("high")).select("key", "n")


def _split_pools(left: DataFrame, classes: DataFrame) -> DataFrame:
    """``id, cluster, key`` of the pools that aren't connected yet, each with at most ``POOL_DOCUMENTS`` documents.

    Documents of a larger pool form new ones, one for each half key that some but not all of them have. Near-duplicates share
    two thirds of their half keys on average, so they meet again in many of these. A pool that no half key divides stays as it is.
    """
    done = None
    while True:
        sized = stage(left.join(_open_pools(left), "key"), "pools")
        fitting = sized.where(F.col("n") <= POOL_DOCUMENTS).select("id", "cluster", "key")
        done = fitting if done is None else done.unionByName(fitting)
        large = sized.where(F.col("n") > POOL_DOCUMENTS)
        if large.isEmpty():
            return done
        halves = large.join(classes.select("id", F.explode("half_keys").alias("half")), "id")
        shared = halves.groupBy("key", "half").agg(F.count(F.lit(1)).alias("n_half"), F.first("n").alias("n"))
        dividing = shared.where(F.col("n_half").between(2, F.col("n") - 1)).select("key", "half")
        whole = large.join(dividing, "key", "left_anti").select("id", "cluster", "key")
        done = done.unionByName(whole)
        left = halves.join(dividing, ["key", "half"]).select("id", "cluster", F.xxhash64("key", "half").alias("key"))


def _cluster_links(classes: DataFrame) -> DataFrame:
    first, second = F.slice("half_keys", 1, HALF_KEYS), F.slice("half_keys", HALF_KEYS + 1, HALF_KEYS)
    keys = (
        classes.select("id", F.explode(first).alias("first"), second.alias("second"))
        .select("id", "first", F.explode("second").alias("second"))
        .select("id", F.xxhash64("first", "second").alias("key"))
    )
    shared = keys.groupBy("key").agg(F.min("id").alias("leader"), F.max("id").alias("last"))
    shared = shared.where(F.col("leader") != F.col("last")).select("key", "leader")
    pairs = keys.join(shared.hint("merge"), "key").where(F.col("id") != F.col("leader"))  # shared keys grow with the corpus
    pairs = pairs.groupBy("id", "leader").agg(F.collect_set("key").alias("keys"))
    sketches = classes.select("id", "sketch")
    leaders = classes.select(F.col("id").alias("leader"), F.col("sketch").alias("leader_sketch"))
    kind = dict(classes.dtypes)["id"]
    judged = pairs.join(sketches, "id").join(leaders, "leader").mapInPandas(
        _judge, f"id {kind}, leader {kind}, linked boolean, keys array<long>"
    )
    judged = stage(judged.where(F.col("linked") | F.col("keys").isNotNull()), "judged")
    links = judged.where("linked").select("id", "leader")
    # Documents with the same smallest leader, or leader's leader, are connected; that settles nearly all pools.
    nearest = links.groupBy("id").agg(F.min("leader").alias("root"))
    further = nearest.select(F.col("id").alias("root"), F.col("root").alias("top"))
    nearest = nearest.join(further, "root", "left").select("id", F.coalesce("top", "root").alias("root"))
    left = judged.select("id", F.explode("keys").alias("key")).join(nearest, "id", "left")
    left = left.select("id", F.coalesce("root", "id").alias("cluster"), "key")
    pools = _split_pools(left, classes).join(sketches, "id").groupBy("key")
    pools = pools.agg(F.sort_array(F.collect_list(F.struct("id", "cluster", "sketch"))).alias("pool")).select("pool")
    return links.unionByName(pools.mapInArrow(_link_pools, f"id {kind}, leader {kind}").distinct())


def linked_pairs(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the sets are linked: 100 * intersection >= percent * union, as a square boolean matrix."""
    sizes = np.array([len(s) for s in sets])
    _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owners = np.repeat(np.arange(len(sets)), sizes)
    shared = counts > 1
    renumbered = np.cumsum(shared) - 1
    kept = shared[codes]
    codes, owners = renumbered[codes[kept]], owners[kept]
    order = np.argsort(codes, kind="stable")
    codes, owners = codes[order], owners[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    n_shared = int(shared.sum())
    width = min(max(256, 12_000_000 // len(sets)), max(1, n_shared))
    for start in range(0, n_shared, width):
        low, high = np.searchsorted(codes, [start, start + width])
        present = np.zeros((len(sets), width), np.float32)
        present[owners[low:high], codes[low:high] - start] = 1
        common += present @ present.T
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def _component_links(ids: np.ndarray, linked: np.ndarray) -> list[tuple]:
    """Links every document of a component to the one it was reached from first."""
    links, unseen = [], np.ones(len(ids), bool)
    for root in range(len(ids)):
        if not unseen[root]:
            continue
        unseen[root] = False
        frontier = np.array([root])
        while len(frontier):
            frontier = np.flatnonzero(linked[frontier].any(axis=0) & unseen)
            unseen[frontier] = False
            links.extend((ids[i], ids[root]) for i in frontier)
    return links


def _comparer(words: int, percent: int):
    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("id")  # links lead to the smallest id
        sets = [shingle_set(text, words) for text in block["text"]]
        links = _component_links(block["id"].to_numpy(), linked_pairs(sets, percent))
        return pd.DataFrame(links, columns=["id", "other"]).astype({"id": block["id"].dtype, "other": block["id"].dtype})

    return compare


def _block_count(name: str) -> Column:
    documents, shingles = F.count(F.lit(1)) / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES
    return F.ceil(F.greatest(documents, shingles)).alias(name)


def _first_blocks(members: DataFrame) -> DataFrame:
    """``id, cluster, low, high``: each document's own block; the cluster's smallest document is in all of them."""
    own = F.array(F.pmod(F.xxhash64("id"), F.col("n_blocks")))
    every = F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)
    low = F.explode(F.when(F.col("id") == F.col("cluster"), every).otherwise(own)).alias("low")
    return members.select("id", "cluster", low).withColumn("high", F.col("low"))


def _further_blocks(members: DataFrame, links: DataFrame) -> DataFrame:
    """``id, cluster, low, high``: the pairs of blocks that have unsettled documents of clusters with several blocks.

    Documents that ``links`` join to their cluster's smallest one are settled. Blocks of unsettled documents are numbered
    after the others.
    """
    settled = links.select("id", F.col("other").alias("cluster"), F.lit(True).alias("settled")).distinct()
    split = members.where(F.col("n_blocks") > 1).join(settled, ["id", "cluster"], "left")
    split = split.withColumn("settled", F.coalesce("settled", F.col("id") == F.col("cluster")))
    open_blocks = split.where(~F.col("settled")).groupBy("cluster").agg(_block_count("n_open"))
    number = F.xxhash64("id")
    own = F.when(F.col("settled"), F.pmod(number, F.col("n_blocks"))).otherwise(
        F.col("n_blocks") + F.pmod(number, F.col("n_open"))
    )
    first = F.when(F.col("settled"), F.col("n_blocks")).otherwise(F.lit(0).cast("long"))
    others = F.sequence(first, F.col("n_blocks") + F.col("n_open") - 1)
    return (
        split.join(open_blocks, "cluster")
        .select("id", "cluster", own.alias("own"), F.explode(others).alias("other"))
        .select("id", "cluster", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )


def _of_ids(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``id`` isn't in ``wanted``, so that few texts are shuffled for a join.

    A bitmap of ``FILTER_WORDS`` 64-bit words at most goes to the tasks, however many ids there are. It keeps every wanted row.
    Spark joins it to the rows itself, so that no texts wait in memory for a Python worker.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(64 * FILTER_WORDS))
    set_bits = F.bit_or(F.expr("shiftleft(1L, int(place % 64))")).alias("bits")
    words = wanted.select(place.alias("place")).groupBy(F.expr("place div 64").alias("word")).agg(set_bits)
    placed = rows.where(F.col("id").isNotNull()).withColumn("place", place).withColumn("word", F.expr("place div 64"))
    listed = F.expr("(shiftrightunsigned(bits, int(place % 64)) & 1L) = 1L")
    return placed.join(F.broadcast(words), "word").where(listed).select(*rows.columns)


def _confirmed_links(texts: DataFrame, clusters: DataFrame, sizes: DataFrame, words: int, percent: int) -> DataFrame:
    """``id, other``: links that join all documents of a cluster that exact comparison of ``texts`` connects."""
    members = clusters.select(F.col("node").alias("id"), F.col("component").alias("cluster")).join(sizes, "id")
    members = stage(members.join(members.groupBy("cluster").agg(_block_count("n_blocks")), "cluster"), "members")
    kind = dict(texts.dtypes)["id"]

    def compared(blocks: DataFrame) -> DataFrame:
        groups = _of_ids(texts, blocks).join(blocks, "id").groupBy("cluster", "low", "high")
        return stage(groups.applyInPandas(_comparer(words, percent), f"id {kind}, other {kind}"), "confirmed")

    links = compared(stage(_first_blocks(members), "blocks"))
    further = stage(_further_blocks(members, links), "blocks")
    return links if further.isEmpty() else links.unionByName(compared(further))


def near_duplicates(
    documents: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``id, n_shingles, component_id, kept`` for every row, near-duplicates sharing a component.

    Words are runs of characters other than ASCII white space, A-Z in lower case. Two documents are linked when at
    least ``percent`` in a hundred of all their distinct runs of ``words`` words are common to both; links chain.
    ``component_id`` is the smallest id of the component, and the document that has it is ``kept``. NULL and empty
    texts have no runs and stay alone. Rows that repeat an id count as one document. A row without an id is alone: it
    has no component and is kept. Other columns are ignored, and an empty table gives an empty result.
    """
    signed = stage(signatures(documents, words, id_column, text_column), "signatures")
    filled = signed.where(F.col("id").isNotNull() & F.col("set_hash").isNotNull())
    classes = stage(
        filled.groupBy("set_hash").agg(F.min_by(F.struct("id", "n_shingles", "half_keys", "sketch"), "id").alias("c"))
        .select("set_hash", "c.*"),
        "classes",
    )
    clusters = connected_components(_cluster_links(classes), "id", "leader")
    sizes = classes.groupBy("id").agg(F.max("n_shingles").alias("n_shingles"))
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    confirmed = _confirmed_links(texts, clusters, sizes, words, percent)
    equal = filled.select("id", "set_hash").join(classes.select("set_hash", F.col("id").alias("other")), "set_hash")
    components = connected_components(confirmed.unionByName(equal.select("id", "other")), "id", "other")
    component = F.coalesce("component", "id")
    return signed.select("id", "n_shingles").join(
        components.withColumnRenamed("node", "id"), "id", "left"
    ).select(
        F.col("id").alias(id_column),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``documents`` without near-duplicates: of each component, the document with the smallest ``doc_id``.

    Of rows that repeat a ``doc_id`` one stays. Rows without a ``doc_id`` all stay.
    """
    found = near_duplicates(documents, words, percent)
    kept = found.where(F.col("kept") & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    unique = documents.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return unique.unionByName(documents.where(F.col("doc_id").isNull()))
