"""Places documents on weighted shards by descending a tree of regions, racks and shards."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, functions as F

from surveyspark.functions.sqltext import ident

#: A tree of shards: a leaf is ``(shard number, weight)``, an inner node maps names to subtrees.
Tree = Mapping[str, "Tree | tuple[int, float]"]
ROWS_PER_BLOCK = 20_000


def even_tree(shards: int, racks: int = 2, per_rack: int = 5) -> dict:
    """Shards of weight 1 in racks of ``per_rack`` and regions of ``racks`` racks.

    A shard that begins a rack or region beyond the last full one stands in a
    region of its own, so a count that grows by one past full regions adds one
    subtree and changes no other subtree's weight.
    """
    tree: dict = {}
    full = shards // (racks * per_rack) * racks * per_rack
    for n in range(full):
        region, rest = divmod(n, racks * per_rack)
        tree.setdefault(f"region{region}", {}).setdefault(f"rack{rest // per_rack}", {})[f"shard{n}"] = (n, 1.0)
    for n in range(full, shards):
        tree[f"single{n}"] = {"rack0": {f"shard{n}": (n, 1.0)}}
    return tree


def with_one_more(tree: Tree, shard: int, weight: float = 1.0) -> dict:
    """``tree`` with a new shard in a region of its own.

    No other subtree changes, so keys only move into the new shard, whatever the
    tree's size.  ``even_tree`` of a larger number may group shards anew instead.
    """
    return {**tree, f"single{shard}": {"rack0": {f"shard{shard}": (shard, weight)}}}


def weight_of(node: Tree | tuple[int, float]) -> float:
    return float(node[1]) if isinstance(node, tuple) else sum(map(weight_of, node.values()))


def shard_of(key: Column, tree: Tree) -> Column:
    """Shard number that ``key`` draws by descending the tree.

    At each level every child draws ``-ln(u) / weight`` with ``u`` hashed from the
    key and the child's path, and the smallest draw wins, so a child gets keys in
    proportion to its weight.  A draw depends on nothing but that child: when a
    subtree's weight rises, keys only move into it, and levels whose weights stay
    the same keep their keys.  Children of weight 0 get none.
    """
    nodes: list[list[dict]] = []
    shards: list[int] = []
    depth = _number(tree, "", nodes, shards)
    children = F.from_json(F.lit(json.dumps(nodes)), "array<array<struct<path:string,weight:double,node:int>>>")

    def draw(child: Column) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(child["path"], key), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
        return F.struct((-F.ln(u) / child["weight"]).alias("draw"), child["node"].alias("node"))

    node = F.lit(0)
    for _ in range(depth):
        node = F.array_min(F.transform(F.get(children, node), draw))["node"]
    return F.get(F.from_json(F.lit(json.dumps(shards)), "array<int>"), node)


def _number(node: Tree | tuple[int, float], path: str, nodes: list[list[dict]], shards: list[int]) -> int:
    """Lists the children of ``node`` and all below it by number; returns the depth. A leaf is its own child."""
    own = len(nodes)
    nodes.append([])
    shards.append(node[0] if isinstance(node, tuple) else -1)
    if isinstance(node, tuple):
        nodes[own].append({"path": path, "weight": 1.0, "node": own})
        return 0
    depth = 0
    for name, child in node.items():
        if weight_of(child) > 0:
            nodes[own].append({"path": f"{path}/{name}", "weight": weight_of(child), "node": len(nodes)})
            depth = max(depth, _number(child, f"{path}/{name}", nodes, shards) + 1)
    if not nodes[own]:
        raise ValueError(f"no shard with a positive weight under {path or 'the root'}")
    return depth


def place(docs: DataFrame, tree: Tree, id_col: str = "doc_id", shard_col: str = "shard", slot_col: str = "slot",
          rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """``docs`` with the shard of each row and its slot there, counted from 0 without gaps.

    The id and the tree alone decide the shard, so rows with the same id, copies or
    not, go to one shard, and null ids share one.  Slots follow a hash of the id
    through blocks of about ``rows_per_block`` rows, each numbered in its own task
    and shifted by the number of rows in the blocks before it.  Columns of ``docs``
    named like the new ones are replaced.
    """
    key, kept = F.col(ident(id_col)), [F.col(ident(c)) for c in docs.columns if c not in (shard_col, slot_col)]
    rows = docs.select(F.struct(*kept).alias("row"), key.alias("key"), shard_of(key, tree).alias("shard"),
                       F.xxhash64(key, F.lit("slot")).alias("order"))
    shards = len(_leaves(tree))
    blocks = max(1, math.ceil(docs.count() / (shards * rows_per_block)))
    rows = rows.withColumn("block", F.pmod("order", F.lit(blocks)).cast("int"))
    sizes = rows.groupBy("shard", "block").count()
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("order", "key"))
    placed = rows.withColumn("within", within).join(offsets, ["shard", "block"])
    return placed.select("row.*", F.col("shard").alias(shard_col), (F.col("offset") + F.col("within") - 1).cast("long").alias(slot_col))


def _leaves(node: Tree | tuple[int, float]) -> list[int]:
    return [node[0]] if isinstance(node, tuple) else [n for child in node.values() for n in _leaves(child)]
