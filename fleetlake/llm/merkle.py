"""A Merkle manifest of a table: one digest for all rows, and a proof for each row.

Rows are leaves of a tree per source; the roots of these trees are leaves of one
more tree. A node's children sit in numbered slots: an aggregate over the
children spreads them into one column per slot, and the columns in a row hash to
the node. A row's proof is made of the same columns with its own slot left out.

Leaves are numbered by ranges of the sorted table, so a source of any size is
spread over as many tasks as its share of the rows. Each level is a table of a
sixteenth of the rows of the one below, and proofs are put together from the top
down: what leaves share of them is carried by their parent's row alone.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.tables import stored
from fleetlake.sources.tables import read_table

FANOUT = 16
SLOTS = [f"slot{k}" for k in range(FANOUT)]
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def row_digest(*values: Column) -> Column:
    """SHA-256 (hexadecimal) of the values in order, each with its length in bytes; nulls are told from texts."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)), 256)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, counted from 0 within each ``tree`` in the given order, and ``n``, the tree's size."""
    by = ["tree", *order]
    ranged = stored(rows.repartitionByRange(*by).sortWithinPartitions(*by)
                    .withColumn("row", F.monotonically_increasing_id()), "ranges")
    ranged = ranged.withColumn("part", F.shiftright("row", 33))  # the partition that the number was given in
    parts = ranged.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")  # one row per range that the tree lies in
    before = F.sum("rows").over(tree.orderBy("part")) - F.col("rows")
    parts = stored(parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("n")),
                   "range-sizes")
    return (ranged.join(parts, ["tree", "part"])
            .withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift"))


def parents(nodes: DataFrame) -> DataFrame:
    """The level above ``nodes``: ``tree``, ``place``, ``n``, ``digest`` and the children in their slots."""
    own = F.pmod("place", F.lit(FANOUT))
    children = [F.max(F.when(own == k, F.col("digest"))).alias(slot) for k, slot in enumerate(SLOTS)]
    return (nodes.where("n > 1").groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place"))
            .agg(F.ceil(F.max("n") / FANOUT).alias("n"), *children)
            .withColumn("digest", F.sha2(F.concat_ws("", *SLOTS), 256)))


def levels(leaves: DataFrame) -> list[DataFrame]:
    """``leaves`` and the levels above them, up to the root of the largest tree."""
    out, widest = [leaves], leaves.agg(F.max("n")).first()[0] or 0
    while widest > 1:
        out.append(stored(parents(out[-1]), "tree-level"))
        widest = -(-widest // FANOUT)
    return out


def roots(tree_levels: list[DataFrame]) -> DataFrame:
    """``tree`` and ``digest`` of every tree's root."""
    tops = [level.where("n = 1").select("tree", "digest") for level in tree_levels]
    out = tops[0]
    for top in tops[1:]:
        out = out.union(top)
    return out


def with_paths(tree_levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with ``path`` and the other columns of ``above``, which has one row per ``tree``.

    A path lists, from a node upwards, the digests ``before`` and ``after`` it
    below the same parent; that of a root is the one that ``above`` gives it.
    """
    carried = [c for c in above.columns if c not in ("tree", "path")]
    done = None
    for level in reversed(tree_levels):
        top = level.where("n = 1").join(above, "tree")
        if done is None:
            done = top
            continue
        parent = done.select("tree", F.col("place").alias("parent"), *SLOTS, F.col("path").alias("parent_path"), *carried)
        own = F.pmod("place", F.lit(FANOUT))
        siblings = F.struct(
            F.concat_ws("", *[F.when(own > k, F.col(f"p.{slot}")) for k, slot in enumerate(SLOTS)]).alias("before"),
            F.concat_ws("", *[F.when(own < k, F.col(f"p.{slot}")) for k, slot in enumerate(SLOTS)]).alias("after"))
        child = level.where("n > 1").withColumn("parent", F.floor(F.col("place") / FANOUT)).alias("c")
        below = child.join(parent.alias("p"), ["tree", "parent"]).select(
            "tree", *[F.col(f"c.{c}") for c in level.columns if c != "tree"], *carried,
            F.concat(F.array(siblings), "parent_path").alias("path"))
        done = below.unionByName(top)
    return done


def manifest(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` (``source``, ``leaf`` and others) with ``subroot``, ``root`` and ``path``.

    Leaves of a source are taken in the given order, then sources in bytewise
    order, null first. Each run of 16 nodes (the last may be shorter) becomes one
    node until one is left. Rows may repeat; an empty table gives no rows.
    """
    # Null sources get the smallest key; all others keep their order.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    named = rows.select(tree.alias("tree"), F.col("leaf").alias("digest"),
                        F.struct(*[F.col(c) for c in rows.columns]).alias("data"), *[F.col(c).alias(f"by_{c}") for c in order])
    trees = levels(numbered(named, [f"by_{c}" for c in order] + ["digest"]))
    subroots = stored(roots(trees).select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest"), "subroots")
    top = levels(numbered(subroots, ["of"]))
    root = roots(top).select("tree", F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))
    above = stored(with_paths(top, root).select(F.col("of").alias("tree"), F.col("digest").alias("subroot"), "root", "path"),
                   "subroot-paths")
    return with_paths(trees, above).select("data.*", "subroot", "root", "path")


PATH = "array<struct<before:string,after:string>>"


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the digests along its path."""
    return F.aggregate(path, leaf, lambda digest, level: F.sha2(F.concat(level.before, digest, level.after), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all digests along a path, from the leaf upwards."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level.before, level.after)), ""), 256)


def audit(docs: DataFrame, tampered: Column, text: Column) -> DataFrame:
    """Manifest of ``docs`` and whether each row still folds to its root.

    Rows that ``tampered`` holds for are read again with ``text`` in place of
    their text. Returns ``doc_id``, ``leaf``, ``subroot``, ``root``,
    ``proof_sha256``, ``folded_root`` and ``verified``. Nulls have a mark of
    their own in the leaves, so a null and an empty text differ. Columns but
    ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text`` are ignored.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf = row_digest(*fields, F.col("text"))
    rows = docs.select("doc_id", "source", leaf.alias("leaf"), F.when(tampered, row_digest(*fields, text)).alias("changed"))
    fold = folded(F.coalesce("changed", "leaf"), F.col("path"))
    return manifest(rows, ["doc_id"]).select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), fold.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def audit_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of all documents, checked after every fifth one (by a hash) lost its capitals."""
    fifth = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return audit(read_table(spark, folder, "documents"), fifth, F.translate("text", CAPITALS, CAPITALS.lower()))
