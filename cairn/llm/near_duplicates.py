"""Near-duplicate documents by tensored MinHash banding.

Banding needs many table keys, each made of several minhashes. Here two small collections of half
keys are computed, and every pair of a left and a right half makes one table key: 12 + 12 half keys of
two minhashes each give 144 tables from 48 minhashes instead of 576. Texts with a Jaccard similarity
of 0.75 share a key with probability 0.9999.

Keys only propose candidates; links are confirmed on whole shingle sets. Within a table, all members
are compared with its smallest one. Tables whose members then still lie in several components are
finished exactly: two sets with the wanted similarity must share one of their rarest shingles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cairn.llm.components import connected_components
from cairn.llm.shingles import constants, mix, shingle_sets, text_blocks
from cairn.llm.store import saved

HALF_KEYS = 12
HALF_WIDTH = 2
#: Links have 100 * shared shingles >= PERCENT * shingles of either.
PERCENT = 75


def _half_keys(found: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Left, then right half keys of each row; rows without shingles have zeros."""
    keys = np.zeros((len(sizes), 2 * HALF_KEYS), np.uint64)
    some = sizes > 0
    if some.any():
        firsts = (np.cumsum(sizes) - sizes)[some]
        for k, factor in enumerate(constants(2 * HALF_KEYS * HALF_WIDTH, 3)):
            least = np.minimum.reduceat(found * factor, firsts)
            keys[some, k // HALF_WIDTH] = mix(keys[some, k // HALF_WIDTH] + least)
    return keys


def _signatures(batches):
    for batch in batches:
        ids = batch.column(0)
        for row, data, ends in text_blocks(batch.column(1)):
            found, sizes = shingle_sets(data, ends)
            sums = np.zeros((2, len(sizes)), np.uint64)
            if len(found):
                some = sizes > 0
                firsts = (np.cumsum(sizes) - sizes)[some]
                sums[0, some], sums[1, some] = np.add.reduceat(found, firsts), np.add.reduceat(mix(found), firsts)
            keys = pa.array(_half_keys(found, sizes).reshape(-1).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [ids.slice(row, len(sizes)), pa.array(sizes, pa.int64()), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(np.arange(0, len(keys) + 1, 2 * HALF_KEYS), pa.int32()), keys)],
                ["doc_id", "n_shingles", "set_a", "set_b", "halves"])


def _sets(batches):
    for batch in batches:
        ids = batch.column(0)
        for row, data, ends in text_blocks(batch.column(1)):
            found, sizes = shingle_sets(data, ends)
            stops = np.concatenate([[0], np.cumsum(sizes)])
            yield pa.RecordBatch.from_arrays(
                [ids.slice(row, len(sizes)), pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pa.array(found.view(np.int64)))], ["id", "shingles"])


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    shared = pairs.join(left, "a").join(right, "b").select("a", "b", (F.size("x") + F.size("y")).alias("total"), F.size(F.array_intersect("x", "y")).alias("both"))
    return shared.where(f"100 * both >= {PERCENT} * (total - both)").select("a", "b")


def _table_members(sets: DataFrame) -> DataFrame:
    """Members (key, id, n) of the tables that at least two different sets fall into."""
    halves = sets.select("id", "n", F.posexplode("halves").alias("at", "half"))
    shared = halves.groupBy("at", "half").agg(F.count("*").alias("c")).where("c > 1")
    # Only sets that meet another one on both sides can share a whole key.
    side = F.when(F.col("at") < HALF_KEYS, 1).otherwise(2)
    meets = (halves.join(shared.select(F.col("at").alias("at2"), F.col("half").alias("half2")), F.expr("half = half2 and at = at2"), "left_semi")
             .groupBy("id").agg(F.first("n").alias("n"), F.bit_or(side).alias("sides"), F.collect_list(F.struct("at", "half")).alias("met")).where("sides = 3"))
    pairs = f"flatten(transform(filter(met, x -> x.at < {HALF_KEYS}), x -> transform(filter(met, y -> y.at >= {HALF_KEYS}), y -> xxhash64(x.at, y.at, x.half, y.half))))"
    keys = meets.select("id", "n", F.explode(F.expr(pairs)).alias("key"))
    several = keys.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub != last")
    return keys.withColumn("k", F.struct("key")).join(several.select(F.struct("key").alias("k"), "hub"), "k").select("key", "hub", "id", "n")


def _rare_shingle_pairs(rest: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs from different components that share one of their rarest shingles, with that exactly those that can be similar.

    `rest` has id and comp. With shingles ordered by rising frequency, sets of the wanted similarity
    share one among the first n - ceil(0.75 n) + 1 of either.
    """
    words = sets.join(rest, "id").select("id", "comp", F.size("shingles").alias("n"), F.explode("shingles").alias("s"))
    often = words.groupBy("s").agg(F.count("*").alias("c"))
    counted = words.withColumn("k", F.struct("s")).join(often.select(F.struct("s").alias("k"), "c"), "k")
    ordered = counted.groupBy("id", "comp", "n").agg(F.array_sort(F.collect_list(F.struct("c", "s"))).alias("order"))
    first = (ordered.select("id", "comp", "n", F.posexplode(F.expr(f"slice(order, 1, n - cast(ceil(n * {PERCENT} / 100) as int) + 1)")).alias("at", "w"))
             .where("w.c > 1").select("id", "comp", "n", "at", F.col("w.s").alias("s")))
    first = saved(first, "rare-shingles")
    # The largest component of a shingle is met by the others only, so its members are not paired among themselves.
    largest = first.groupBy("s", "comp").count().groupBy("s").agg(F.max_by("comp", F.struct("count", "comp")).alias("main"), F.count("*").alias("comps")).where("comps > 1")
    # Keys made for one join alone have both sides dealt out for it, so Spark can split a frequent shingle.
    minor = (first.withColumn("k", F.struct("s")).join(largest.select(F.struct("s").alias("k"), "main"), "k").where("comp != main")
             .select(F.struct("s", F.lit(1)).alias("k"), F.col("id").alias("i"), F.col("comp").alias("ci"), F.col("n").alias("ni"), F.col("at").alias("ai")))
    # Sets of these two sizes need so many shingles in common; what precedes the first common one may not use up the rest.
    need = F.ceil((F.col("n") + F.col("ni")) * PERCENT / (100 + PERCENT))
    return (minor.join(first.withColumn("k", F.struct("s", F.lit(1))), "k").where((F.col("ci") != F.col("comp")) & (F.col("at") <= F.col("n") - need) & (F.col("ai") <= F.col("ni") - need))
            .select(F.least("i", "id").alias("a"), F.greatest("i", "id").alias("b")).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Component of every document: columns doc_id, n_shingles, component_id, kept.

    Documents are linked when their sets of five-word shingles have a Jaccard similarity of 0.75 or
    more; component_id is the smallest id reachable over links, and the document with that id is kept.
    Null and empty texts have no shingles and no links. Rows without an id are kept and linked with
    nothing. Rows that repeat an id are one document with one component. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    signs = saved(texts.mapInArrow(_signatures, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, halves array<bigint>"), "minhash-signatures")
    # Equal sets are one node; copies never meet each other in a table.
    sets = signs.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b", F.col("n_shingles").alias("n")).agg(F.min("doc_id").alias("id"), F.first("halves").alias("halves"))
    sets = saved(sets, "shingle-sets")
    members = saved(_table_members(sets), "minhash-tables")
    stars = members.where("hub != id").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    wanted = members.select("id").distinct()
    whole = texts.join(wanted, texts["doc_id"] == wanted["id"], "left_semi").dropDuplicates(["doc_id"])
    whole = saved(whole.mapInArrow(_sets, "id bigint, shingles array<bigint>"), "candidate-sets")
    links = saved(_confirmed(stars, whole), "near-links")
    roots = connected_components(links)
    labelled = members.join(roots, "id", "left").select("key", "id", F.coalesce("root", "id").alias("comp"))
    open_keys = labelled.groupBy("key").agg(F.min("comp").alias("low"), F.max("comp").alias("high"), F.count("*").alias("c")).where("low != high and c > 2").select("key")
    rest = saved(labelled.join(open_keys, "key", "left_semi").select("id", "comp").distinct(), "open-members")
    more = _confirmed(_rare_shingle_pairs(rest, whole), whole)
    ends = connected_components(links.unionByName(more))
    groups = sets.join(ends, "id", "left").select("set_a", "set_b", F.coalesce("root", "id").alias("component_id"))
    out = signs.select("doc_id", "n_shingles", "set_a", "set_b").join(groups, ["set_a", "set_b"], "left")
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), (component.eqNullSafe(F.col("doc_id"))).alias("kept"))
