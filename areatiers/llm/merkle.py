"""A Merkle manifest of a table: one digest that vouches for every row, and proofs for each.

A row's digest is a leaf.  The leaves of each group (a source, say) form a tree, and the
groups' roots form the tree of the whole table.  A parent's digest is the SHA-256 of its
children's, in order.  While it is computed, the parent keeps a copy of the hash state before
each child.  Checking a changed row then goes on from the state before its slot: the new
digest and the siblings to its right are hashed, those to its left never again.

Trees are cut into blocks of a few thousand leaves, so no task holds a whole tree.  Blocks
hash their leaves, their tops are the leaves of the next, far smaller table, and the siblings
above each block are handed down to it by joins.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areatiers.llm.tables import stored

FAN = 16
LEVELS = 3  # of parents within a block, which so has up to FAN ** LEVELS nodes
DIGEST = 64  # characters
PATH = "array<struct<left:string,right:string>>"


def record_digest(columns: dict[str, Column]) -> Column:
    """The SHA-256 of a row's values in order, in lower-case hex.

    A null is ``-``; any other value is the number of bytes of its text, ``:`` and the text,
    so that no two rows run together to the same bytes.
    """
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[field(c) for c in columns.values()]).cast("binary"), 256)


class Subtree:
    """The parents above some leaves; each keeps its hash state before every child."""

    def __init__(self, leaves: list[bytes], levels: int | None):
        """Raises ``levels`` levels, or until one node is left."""
        self.levels, nodes = [], leaves
        while len(nodes) > 1 if levels is None else len(self.levels) < levels:
            slots, parents = [], []
            for first in range(0, len(nodes), FAN):
                children, state = b"".join(nodes[first:first + FAN]), sha256()
                for at in range(0, len(children), DIGEST):
                    slots.append((state.copy(), children[:at], children[at + DIGEST:]))
                    state.update(children[at:at + DIGEST])
                parents.append(state.hexdigest().encode())
            self.levels.append(slots)
            nodes = parents
        self.top = nodes[0]

    def path(self, leaf: int) -> list[tuple]:
        """The leaf's slot and those of its ancestors: (state before it, left and right siblings)."""
        return [slots[leaf // FAN ** level] for level, slots in enumerate(self.levels)]


def fold(path: list[tuple], digest: bytes) -> bytes:
    """The root that follows if the node at the start of ``path`` has this digest."""
    for state, _, right in path:
        state = state.copy()
        state.update(digest + right)
        digest = state.hexdigest().encode()
    return digest


def proof(path: list[tuple]) -> str:
    """The SHA-256 of all siblings along ``path``, left to right and upwards."""
    return sha256(b"".join(part for _, left, right in path for part in (left, right))).hexdigest()


def placed(leaves: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``leaves`` with their ``place`` (from 0) in their tree and the tree's ``size``.

    Rows are sorted over all tasks at once, so a tree may be spread over many.  ``order``
    must tell all rows of a tree apart.
    """
    order = [tree, *[c for c in order if c != tree]]
    rows = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stored(rows.withColumn("at", F.monotonically_increasing_id()), "sorted_leaves")
    # The number's upper bits name the task, in which a tree's rows are numbered without gaps.
    part = F.shiftright("at", 33)
    runs = rows.groupBy(F.col(tree).alias("of"), part.alias("part")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("of")
    runs = stored(runs.select("of", "part", (F.sum("n").over(whole.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
                              F.sum("n").over(whole).alias("size")), "runs")
    joined = rows.join(runs, F.col(tree).eqNullSafe(F.col("of")) & (part == F.col("part")))
    return joined.select(*leaves.columns, (F.col("at") + F.col("shift")).alias("place"), "size")


def in_blocks(nodes: DataFrame, values: list[str], levels: int) -> DataFrame:
    """(tree, block, size, nodes): a row for so many consecutive nodes as have one ancestor
    ``levels`` levels above them."""
    return (nodes.groupBy("tree", "size", F.floor(F.col("place") / FAN ** levels).alias("block"))
            .agg(F.sort_array(F.collect_list(F.struct("place", *values))).alias("nodes")))


def subtree(row: dict, levels: int) -> Subtree:
    """The parents above a block's nodes: up to the tree's root if it has no other block."""
    return Subtree([n["digest"].encode() for n in row["nodes"]], None if row["size"] <= FAN ** levels else levels)


def single_rows(batches):
    """Rows of Arrow batches one by one, so that a task holds one block at a time."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def block_tops(blocks: DataFrame, levels: int) -> DataFrame:
    """(tree, place, size, digest): the top of every block, placed in the table above."""
    def run(batches):
        for row in single_rows(batches):
            size = -(-row["size"] // FAN ** levels)
            yield pa.RecordBatch.from_pylist([{"tree": row["tree"], "place": row["block"], "size": size,
                                               "digest": subtree(row, levels).top.decode()}], schema)

    kind = blocks.schema["tree"].dataType
    schema = pa.schema([("tree", arrow_type(kind)), ("place", pa.int64()), ("size", pa.int64()), ("digest", pa.string())])
    return blocks.mapInArrow(run, f"tree {kind.simpleString()}, place long, size long, digest string")


def arrow_type(kind) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(kind)


def paths(nodes: DataFrame, levels: int) -> DataFrame:
    """(tree, place, path, root): the siblings above every node, and its tree's root.

    Each call deals with ``levels`` levels; trees with more have their blocks' tops looked up
    in the result for these, a table some thousand times smaller.
    """
    blocks = with_upper_paths(stored(in_blocks(nodes, ["digest"], levels), "node_blocks"), levels)

    def run(batches):
        for row in single_rows(batches):
            below = subtree(row, levels)
            yield pa.RecordBatch.from_pylist(
                [{"tree": row["tree"], "place": n["place"], "root": row["root"],
                  "path": [{"left": left.decode(), "right": right.decode()} for _, left, right in below.path(i)] + row["path"]}
                 for i, n in enumerate(row["nodes"])], schema)

    kind = nodes.schema["tree"].dataType
    schema = pa.schema([("tree", arrow_type(kind)), ("place", pa.int64()),
                        ("path", pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))), ("root", pa.string())])
    return stored(blocks.mapInArrow(run, f"tree {kind.simpleString()}, place long, path {PATH}, root string"), "paths")


def with_upper_paths(blocks: DataFrame, levels: int) -> DataFrame:
    """``blocks`` with the ``path`` above each one's top and the ``root`` of its tree."""
    tops = stored(block_tops(blocks, levels), "tops")
    if tops.where("size > 1").isEmpty():
        above = tops.select("tree", "place", F.array().cast(PATH).alias("path"), F.col("digest").alias("root"))
    else:
        above = paths(tops, levels)
    above = above.withColumnRenamed("tree", "of")
    return blocks.join(above, F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("place"))).drop("of", "place")


def verify(docs: DataFrame, columns: list[str], shown: dict[str, Column] | None = None,
           id_col: str = "doc_id", group_col: str = "source", levels: int = LEVELS) -> DataFrame:
    """The manifest's entry of every row, and whether the row as ``shown`` agrees with it.

    Returns ``id_col``, ``leaf``, ``subroot`` (of the row's group), ``root`` (of the table),
    ``proof_sha256`` (of the siblings that prove the row), ``folded_root`` (what the proof
    gives for the row as shown) and ``verified`` (both roots agree).

    ``columns`` enter a row's digest; ``shown`` replaces some of them by what is to be checked,
    by default nothing.  Leaves are in order of id, nulls first, and of digest where ids
    repeat; groups are in byte order, the null group first.  Repeated rows each have a leaf.
    Null and empty values differ.  An empty table gives an empty result.  Tasks hold
    ``levels`` levels of a tree at a time, 4,096 leaves by default.
    """
    values = {c: F.col(c) for c in columns}
    leaves = docs.select(F.col(id_col).alias("id"), F.col(group_col).cast("string").alias("tree"), record_digest(values).alias("digest"),
                         (record_digest(values | shown) if shown else F.lit(None).cast("string")).alias("shown"),
                         F.monotonically_increasing_id().alias("row"))
    # Only a digest that differs is kept.
    leaves = stored(leaves.withColumn("shown", F.nullif("shown", "digest")), "leaves")
    nodes = placed(leaves, "tree", ["id", "digest", "row"])
    blocks = with_upper_paths(stored(in_blocks(nodes, ["id", "digest", "shown"], levels), "leaf_blocks"), levels)

    groups = stored(blocks.where("block = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("group"), F.col("root").alias("digest")), "groups")
    groups = stored(placed(groups, "tree", ["group"]), "placed_groups")
    whole = paths(groups.select("tree", "place", "size", "digest"), levels).toDF("tree", "place", "upper", "top")
    whole = stored(groups.join(whole, ["tree", "place"]).select("group", "upper", "top"), "group_paths")
    blocks = blocks.join(whole, F.col("tree").eqNullSafe(F.col("group"))).drop("group")

    def check(batches):
        for row in single_rows(batches):
            below, top = subtree(row, levels), row["top"].encode()
            above = [(sha256(s["left"].encode()), s["left"].encode(), s["right"].encode()) for s in row["path"] + row["upper"]]
            out = []
            for i, node in enumerate(row["nodes"]):
                path = below.path(i) + above
                folded = fold(path, (node["shown"] or node["digest"]).encode())
                out.append((node["id"], node["digest"], row["root"], row["top"], proof(path), folded.decode(), folded == top))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    kind = docs.schema[id_col].dataType
    names = [id_col, "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    types = [arrow_type(kind), *[pa.string()] * 5, pa.bool_()]
    return blocks.mapInArrow(check, f"`{id_col}` {kind.simpleString()}, leaf string, subroot string, root string, "
                                    "proof_sha256 string, folded_root string, verified boolean")
