"""A Merkle manifest of a corpus: one digest that vouches for every document.

Documents are leaves, ordered by id within their source.  Runs of 16 leaves are
hashed to a node, runs of nodes to further ones, up to one digest per source,
and those of all sources likewise to the root.  No leaf is sorted into place:
ids are bits of bitmaps, merged per source, and a count of the bits before an
id says where its leaf belongs.  Leaves and nodes then meet as numbered slots
of a run.

Everything is built from native expressions and grouped by source and run, so a
source of any size spreads over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import run_dir
from .ranks import number_in_order

RUN_BITS = 4  # a run has 16 members
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
# Bits of an id that choose the bit within a word, the word in its page, and the page in ever larger books.
WORD_BITS, DIRECTORY_BITS = 6, (10, 16, 16, 16)
SMALLEST = -(1 << 63)


def leaf_digest(columns: tuple[str, ...] = COLUMNS) -> Column:
    """SHA-256 over the columns' values, each with its length, or ``-`` for a null."""
    values = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _leaves(docs: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``tree``, ``id`` and ``leaf``; trees sort as their sources do, and have a name for the null source."""
    return docs.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(SMALLEST)).alias("id"),
                       F.col("doc_id"), leaf_digest(columns).alias("leaf"))


def rank_ids(ids: DataFrame) -> DataFrame:
    """``ids`` (distinct ``tree`` and ``id``) with the ``rank`` of each id in its tree, from 0.

    Tasks turn their ids into 64-bit words of a bitmap, which are merged with
    OR; only words with a bit exist.  Directories over words, pages and so on
    hold the number of bits before each entry of the same parent, so that none
    of them has more than 2^16 entries to add up, however many ids a tree has.
    """
    # Flipping the sign bit makes the order of ids that of unsigned numbers.
    word = F.call_function("shiftrightunsigned", F.col("id").bitwiseXOR(F.lit(SMALLEST)), F.lit(WORD_BITS))

    def shifted(value: int) -> Column:
        return F.call_function("shiftleft", F.lit(value).cast("long"), F.col("id").bitwiseAND(2 ** WORD_BITS - 1).cast("int"))

    words = (ids.groupBy("tree", word.alias("word")).agg(F.bit_or(shifted(1)).alias("bits"))
             .withColumn("start", F.lit(0).cast("long")))
    below = words.select("tree", F.col("word").alias("entry"), F.bit_count("bits").cast("long").alias("n"))
    shift = 0
    for width in DIRECTORY_BITS:
        parent = F.shiftright("entry", width)
        earlier = Window.partitionBy("tree", parent).orderBy("entry").rowsBetween(Window.unboundedPreceding, -1)
        before = below.select("tree", "entry", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
        words = (words.withColumn("entry", F.shiftright("word", shift)).join(before, ["tree", "entry"])
                 .withColumn("start", F.col("start") + F.col("before")).drop("entry", "before"))
        below = below.groupBy("tree", parent.alias("entry")).agg(F.sum("n").alias("n"))
        shift += width
    earlier_bits = F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(shifted(-1))))
    return (ids.withColumn("word", word).join(words, ["tree", "word"])
            .withColumn("rank", F.col("start") + earlier_bits).drop("word", "bits", "start"))


def _slots(members: DataFrame, *more: str) -> DataFrame:
    """Members (``tree``, ``rank``, ``digest``) as runs: ``digests`` in the order of their slots.

    A run has at most 16 members.  ``single`` tells that it has one, which is
    the whole tree and stays as it is; ``digest`` is the node over the run.
    """
    slot = F.struct(F.col("rank").bitwiseAND(2 ** RUN_BITS - 1).alias("slot"), "digest", *more)
    runs = members.groupBy("tree", F.shiftright("rank", RUN_BITS).alias("run")).agg(
        F.array_sort(F.collect_list(slot)).alias("slots"), F.max("size").alias("size"))
    digests = F.col("slots.digest")
    return runs.select("tree", "run", digests.alias("digests"), *[F.col(f"slots.{c}").alias(c) for c in more],
                       F.when(F.col("size") == 1, digests[0]).otherwise(F.sha2(F.array_join(digests, ""), 256)).alias("digest"),
                       (F.col("size") == 1).alias("single"), F.ceil(F.col("size") / 2 ** RUN_BITS).alias("size"))


def _around(slot: Column) -> Column:
    """What stands before and after the digest in ``slot``, joined."""
    before = F.slice("digests", F.lit(1), slot)
    after = F.slice("digests", slot + 2, F.lit(2 ** RUN_BITS))
    return F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))


class _Tree:
    """The levels of runs over the members of trees, each written once."""

    def __init__(self, members: DataFrame, folder: str, *more: str):
        self.spark: SparkSession = members.sparkSession
        self.levels: list[DataFrame] = []
        while True:
            path = f"{folder}/{len(self.levels)}"
            _slots(members, *more).write.parquet(path)
            level = self.spark.read.parquet(path)
            self.levels.append(level)
            if not level.where("size > 1").limit(1).count():
                return
            members, more = level.where("size > 1").select("tree", F.col("run").alias("rank"), "digest", "size"), ()

    def tops(self) -> DataFrame:
        """``tree`` and the ``digest`` that is left of it."""
        tops = [level.where("size = 1").select("tree", "digest") for level in self.levels]
        return _union(tops)

    def paths(self, above: DataFrame) -> DataFrame:
        """The lowest runs with their ``path``: siblings at each level above the run, from below.

        ``above`` has the path of each tree's top, and columns to hand down.
        """
        handed = [c for c in above.columns if c not in ("tree", "path")]
        found = None
        for level in reversed(self.levels):
            here = level.where("size = 1").join(above, "tree")
            if found is not None:
                here = _union([here, level.where("size > 1").join(found, ["tree", "run"])])
            if level is self.levels[0]:
                return here
            child = (F.col("run") * 2 ** RUN_BITS + F.col("slot")).alias("run")
            path = F.concat(F.array(_around(F.col("slot"))), "path").alias("path")
            found = here.select("*", F.posexplode("digests").alias("slot", "_")).select("tree", child, path, *handed)


def _union(tables: list[DataFrame]) -> DataFrame:
    whole = tables[0]
    for table in tables[1:]:
        whole = whole.unionByName(table)
    return whole


def build_manifest(docs: DataFrame, columns: tuple[str, ...] = COLUMNS) -> DataFrame:
    """The manifest of ``docs``: one row for each run of up to 16 documents of a source.

    ``ids`` and ``digests`` hold the run's documents and their leaves, ``path``
    the joined siblings before and after the run's node at every level up to
    ``root``; ``subroot`` is the source's own digest.  ``columns`` of a document
    make its leaf.

    A document is known by source and id.  Where rows share both, the smallest
    leaf stands for them, so equal copies count once.  Null sources are a source
    of their own, before all others; a null id counts as the smallest one.
    Without documents there are no rows.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "manifest")
    leaves = _leaves(docs, columns).groupBy("tree", "id").agg(F.min("leaf").alias("digest"))
    leaves.write.parquet(f"{folder}/leaves")
    leaves = spark.read.parquet(f"{folder}/leaves")
    sizes = leaves.groupBy("tree").agg(F.count("*").alias("size"))
    members = rank_ids(leaves.select("tree", "id")).join(leaves, ["tree", "id"]).join(sizes, "tree")
    sources = _Tree(members, f"{folder}/sources", "id")

    subroots = sources.tops()
    order = number_in_order(subroots, "tree", f"{folder}/order")
    tops = order.select(F.lit("").alias("tree"), "rank", "digest", F.lit(subroots.count()).alias("size"), F.col("tree").alias("source"))
    corpus = _Tree(tops, f"{folder}/corpus", "source")
    root = corpus.tops().select("tree", F.col("digest").alias("root"), F.array().cast("array<struct<before:string,after:string>>").alias("path"))
    below = corpus.paths(root).select("*", F.posexplode("source").alias("slot", "of"))
    own = F.when(F.col("single"), F.array()).otherwise(F.array(_around(F.col("slot"))))
    above = below.select(F.col("of").alias("tree"), F.concat(own, "path").alias("path"),
                         F.get("digests", F.col("slot")).alias("subroot"), "root")
    return sources.paths(above).select("tree", "run", F.col("id").alias("ids"), "digests", "single", "path", "subroot", "root")


def check_documents(docs: DataFrame, manifest: DataFrame, columns: tuple[str, ...] = COLUMNS) -> DataFrame:
    """Whether each row of ``docs`` is what the manifest vouches for: ``verified``.

    ``folded_root`` is the root as it follows from the row's own content and the
    manifest's siblings, whose digest is ``proof_sha256``; ``leaf``, ``subroot``
    and ``root`` are the manifest's.  A document that the manifest lacks has
    nulls there and is not verified.
    """
    members = manifest.select("tree", "run", F.posexplode("ids").alias("slot", "id"))
    found = _leaves(docs, columns).withColumnRenamed("leaf", "own").join(members, ["tree", "id"], "left")
    slot = F.col("slot")
    path = F.when(F.col("single"), F.col("path")).otherwise(F.concat(F.array(_around(slot)), "path"))
    rows = found.join(manifest, ["tree", "run"], "left").select(
        "doc_id", "own", F.get("digests", slot).alias("leaf"), "subroot", "root", path.alias("path"))
    siblings = F.array_join(F.transform("path", lambda p: F.concat(p["before"], p["after"])), "")
    folded = F.aggregate("path", F.col("own"), lambda node, p: F.sha2(F.concat(p["before"], node, p["after"]), 256))
    return rows.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                       folded.alias("folded_root"), F.coalesce(folded == F.col("root"), F.lit(False)).alias("verified"))
