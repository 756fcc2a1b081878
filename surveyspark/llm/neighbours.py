"""Near-duplicate vectors, found by refining a neighbour graph (NN-descent)."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window, functions as F

from surveyspark.llm.components import connected_components
from surveyspark.session import new_work_dir
from surveyspark.sources.tables import materialize

LIST = 12  #: neighbours kept per vector inside its group, and as many outside, while the graph is refined
LINKS = 24  #: neighbours kept instead in a list that is full of links
FLOOR = 0.7  #: weaker neighbours lead to no link and are dropped
ORDERS = 6  #: random orders that the first graph is read from
NEAR = 128  #: vectors on each side that are compared in an order
CODE_BITS = 24
AUDITED = 512  #: vectors whose links are searched among all others to measure recall
SHARED = 2048  #: vectors of small groups that share a task when whole groups are compared
CHUNK = 16384  #: vectors in a block of a very large group
SPLIT = 8  #: blocks that a group is cut into before they grow beyond ``SHARED``
STEP = 512  #: vectors of a block that are compared with the other block at once
PAIRS = "a long, b long, cosine double, own boolean"  #: close vectors, and whether they are in one group already


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scales the last column's vectors to length 1; null where null, empty, zero or not finite."""
    for batch in batches:
        vectors = batch.column(2)
        width = pa.compute.fill_null(pa.compute.list_value_length(vectors), 0).to_numpy()
        units: list = [None] * len(width)
        for size in np.unique(width[width > 0]):
            rows = np.flatnonzero(width == size)
            x = _matrix(vectors.take(pa.array(rows))).astype(np.float64)
            top = np.abs(x).max(axis=1, keepdims=True)
            good = (np.isfinite(top) & (top > 0)).ravel()
            x = x[good] / top[good]
            for row, unit in zip(rows[good], x / np.linalg.norm(x, axis=1, keepdims=True)):
                units[row] = unit
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(units, pa.list_(pa.float64()))],
                                         names=["vec_id", "space", "unit"])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _pairs(a: np.ndarray, b: np.ndarray, cosine: np.ndarray, own: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.append(a, b), pa.int64()), pa.array(np.append(b, a), pa.int64()),
                                       pa.array(np.append(cosine, cosine), pa.float64()), pa.array(np.append(own, own))],
                                      names=["a", "b", "cosine", "own"])


def _first_graph(points: DataFrame, seed: int, threshold: float) -> DataFrame:
    """Close pairs ``(a, b, cosine, own)`` among vectors that stand near each other in random orders.

    An order sorts the vectors of a space by the sides they take of random planes.
    Tasks read their stretch of it in a sliding window, so a space or a cluster of
    any size streams through.
    """

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(2)
            width = pa.compute.list_value_length(vectors).to_numpy()
            for size in np.unique(width):
                own = batch.take(np.flatnonzero(width == size))
                x = _matrix(own.column(2))
                for n in range(ORDERS):
                    planes = np.random.default_rng((seed, n, int(size))).normal(size=(size, CODE_BITS))
                    code = (x @ planes > 0) @ (1 << np.arange(CODE_BITS)[::-1])
                    yield pa.RecordBatch.from_arrays([*own.columns, pa.array([n] * len(x), pa.int32()), pa.array(code, pa.int64())],
                                                     names=["id", "space", "unit", "component", "order", "code"])

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple | None = None
        for batch in batches:
            key = batch.column(1).to_numpy() * ORDERS + batch.column(4).to_numpy()
            ids, groups = batch.column(0).to_numpy(), batch.column(3).to_numpy()
            for part in np.split(np.arange(key.size), np.flatnonzero(np.diff(key)) + 1):
                x = _matrix(batch.column(2).take(pa.array(part)))
                own, group, skip = ids[part], groups[part], 0
                if held is not None and held[0] == key[part[0]]:
                    own, group, x, skip = np.append(held[1], own), np.append(held[2], group), np.vstack([held[3], x]), len(held[1])
                for start in range(0, len(own), NEAR):
                    stop = min(start + 2 * NEAR, len(own))
                    if stop > skip:
                        yield _closest(own[start:stop], group[start:stop], x[start:stop], threshold)
                held = key[part[0]], own[-NEAR:], group[-NEAR:], x[-NEAR:]

    order = ["space", "order", "code", "id"]
    return (points.select("id", "space", "unit", "component")
            .mapInArrow(coded, "id long, space long, unit array<double>, component long, order int, code long")
            .repartitionByRange(*order).sortWithinPartitions(*order).select("id", "space", "unit", "component", "order")
            .mapInArrow(near, PAIRS))


def _closest(ids: np.ndarray, group: np.ndarray, x: np.ndarray, threshold: float) -> pa.RecordBatch:
    """The closest others of each vector inside its group and outside: ``LIST``, or ``LINKS`` if all are links."""
    cosine = x @ x.T
    np.fill_diagonal(cosine, -1)
    own = group[:, None] == group
    kept = np.zeros(own.shape, bool)
    for side in (own, ~own):
        near = np.where(side, cosine, -1)
        for size, floor in ((LIST, FLOOR), (LINKS, threshold)):
            least = np.partition(near, -size, axis=1)[:, [-size]] if len(ids) > size else floor
            kept |= near >= np.maximum(least, floor)
    a, b = np.nonzero(kept)
    return _pairs(ids[a], ids[b], cosine[a, b], own[a, b])


def _shortened(pairs: DataFrame, threshold: float) -> DataFrame:
    """The ``LIST`` closest neighbours of each vector inside its group, and as many outside.

    A list that is full of links is enlarged to ``LINKS`` of them.
    """
    rank = F.row_number().over(Window.partitionBy("a", "own").orderBy(F.desc("cosine"), "b"))
    pairs = pairs.groupBy("a", "b", "own").agg(F.max("cosine").alias("cosine"))
    size = F.when(F.col("cosine") >= threshold, LINKS).otherwise(LIST)
    return pairs.withColumn("rank", rank).where(F.col("rank") <= size).drop("rank")


def _refined(graph: DataFrame, points: DataFrame, threshold: float) -> DataFrame:
    """The graph after every vector has introduced its neighbours to each other."""

    def introduce(group: pa.Table) -> pa.Table:
        batch = group.combine_chunks().to_batches()[0]
        ids, groups = batch.column(1).to_numpy(), batch.column(2).to_numpy()
        return pa.Table.from_batches([_closest(ids, groups, _matrix(batch.column(3)), threshold)])

    known = graph.join(points.select(F.col("id").alias("b"), "component", "unit"), "b").select("a", "b", "component", "unit")
    return _shortened(graph.unionByName(known.groupBy("a").applyInArrow(introduce, PAIRS)), threshold)


def _ends(links: DataFrame, groups: DataFrame) -> DataFrame:
    """``links`` with the groups ``ga`` and ``gb`` of their ends; a vector without links is its own group."""
    for end in "ab":
        links = links.join(groups.toDF(end, f"g{end}"), end, "left").withColumn(f"g{end}", F.coalesce(f"g{end}", end))
    return links


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups after those that ``links`` (a, b) connect have become one."""
    every = links.select("a", "b").unionByName(groups.toDF("a", "b"))
    return materialize(connected_components(every), new_work_dir(groups.sparkSession, "graph"))


def _missed(points: DataFrame, groups: DataFrame, graph: DataFrame, threshold: float, seed: int) -> tuple[float, DataFrame]:
    """Searches ``AUDITED`` vectors among all others for links between different groups.

    Half of them are drawn from all vectors and half from those with a neighbour in
    ``graph`` about as close as a link, so links are seen even where they are rare.
    Returns their share of all links found, and the pairs of groups ``(a, b)`` that they connect.
    Links inside a group are all counted later, so these are the only ones that can be missed.
    """
    close = graph.where(F.col("cosine") >= threshold - (threshold - FLOOR) / 4).select(F.col("a").alias("id")).distinct()
    half = [rows.orderBy(F.xxhash64("id", F.lit(seed))).limit(AUDITED // 2) for rows in (points.select("id"), close)]
    asked = points.join(F.broadcast(half[0].union(half[1]).distinct()), "id").select("id", "space", "unit").toPandas()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width = pa.compute.list_value_length(batch.column(2)).to_numpy()
            for space in np.unique(batch.column(1).to_numpy()):
                ours = asked[asked["space"] == space]
                own = np.flatnonzero(batch.column(1).to_numpy() == space)
                if len(ours) and width[own[0]]:
                    cosine = np.stack(ours["unit"]) @ _matrix(batch.column(2).take(pa.array(own))).T
                    a, b = np.nonzero(cosine >= threshold)
                    yield pa.RecordBatch.from_arrays([pa.array(ours["id"].to_numpy()[a]), batch.column(0).take(pa.array(own[b]))],
                                                     names=["a", "b"])

    links = points.select("id", "space", "unit").mapInArrow(search, "a long, b long").where("a <> b")
    found = materialize(_ends(links, groups).groupBy("ga", "gb").count().toDF("a", "b", "n"), new_work_dir(points.sparkSession, "graph"))
    apart = F.when(F.col("a") == F.col("b"), 0).otherwise(F.col("n"))
    return found.agg(F.sum(apart) / F.sum("n")).first()[0] or 0.0, found.where("a <> b")


def _compared(members: DataFrame, meet: Callable[[pa.Table, pa.Table, np.ndarray, bool], pa.Table], threshold: float,
              schema: str) -> DataFrame:
    """The tables that ``meet`` makes where all vectors with the same ``set`` are compared.

    ``meet(ours, theirs, near, same)`` gets two blocks of rows and which of them are
    linked; ``same`` tells that both come from one block, where each pair shows
    twice.  Small sets share a task.  A large one is cut into blocks, and every two
    blocks meet in a task of their own, so a row is sent once per block: ``SPLIT``
    times up to a set of ``SPLIT * CHUNK`` vectors.
    """
    size = F.count("*")
    blocks = F.ceil(F.greatest(F.least(size / SHARED, F.lit(SPLIT)), size / CHUNK)).cast("int")
    bins = max(1, members.count() // SHARED)
    shared = F.when(F.col("blocks") > 1, F.col("set")).otherwise(F.pmod(F.xxhash64("set"), F.lit(bins)))
    placed = (members.join(members.groupBy("set").agg(blocks.alias("blocks")), "set")
              .select("*", shared.alias("bin"), F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block")))
    ours = placed.select("*", F.col("block").alias("i"), F.explode(F.sequence("block", F.col("blocks") - 1)).alias("j"))
    theirs = placed.where("block > 0").select("*", F.explode(F.sequence(F.lit(0), F.col("block") - 1)).alias("i"), F.col("block").alias("j"))
    theirs = theirs.toDF(*theirs.columns)  # new columns, as both sides stem from one table
    empty = pa.table(dict.fromkeys([c.split()[0] for c in schema.split(", ")], pa.array([], pa.int64())))

    def compare(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        same = key[2].as_py() == key[3].as_py()
        left = left.sort_by("set").combine_chunks()
        right = left if same else right.sort_by("set").combine_chunks()
        one, other = (t.column("set").to_numpy() for t in (left, right))
        found = [empty]
        for name in np.intersect1d(one, other):
            (a, b), (c, d) = (np.searchsorted(g, [name, name + 1]) for g in (one, other))
            whole = right.slice(c, d - c)
            y, ids = _matrix(whole.column("unit").combine_chunks()), whole.column("id").to_numpy()
            for start in range(a, b, STEP):
                part = left.slice(start, min(STEP, b - start))
                near = _matrix(part.column("unit").combine_chunks()) @ y.T >= threshold
                found.append(meet(part, whole, near & (part.column("id").to_numpy()[:, None] != ids), same))
        return pa.concat_tables(found)

    keys = ["blocks", "bin", "i", "j"]
    return ours.groupBy(*keys).cogroup(theirs.groupBy(*keys)).applyInArrow(compare, schema)


def _counted(groups: DataFrame, points: DataFrame, threshold: float) -> DataFrame:
    """``(id, links)``: copies linked to each vector that has links.

    Every vector is compared with its whole group, so no link depends on the
    neighbour lists.
    """

    def count(ours: pa.Table, theirs: pa.Table, near: np.ndarray, same: bool) -> pa.Table:
        ids, links = [ours.column("id").to_numpy()], [near @ theirs.column("copies").to_numpy()]
        if not same:
            ids.append(theirs.column("id").to_numpy())
            links.append(ours.column("copies").to_numpy() @ near)
        return pa.table({"id": np.concatenate(ids), "links": np.concatenate(links)})

    members = groups.join(points, groups["node"] == points["id"]).select(F.col("component").alias("set"), "id", "copies", "unit")
    return _compared(members, count, threshold, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))


def _all_joined(placed: DataFrame, threshold: float) -> DataFrame:
    """Pairs of groups ``(a, b)`` with a link between them, from comparing all vectors of each space."""

    def join(ours: pa.Table, theirs: pa.Table, near: np.ndarray, same: bool) -> pa.Table:
        one, other = (t.column("component").to_numpy() for t in (ours, theirs))
        a, b = np.nonzero(near & (one[:, None] != other))
        pairs = np.unique(np.column_stack([one[a], other[b]]), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    members = placed.select(F.col("space").alias("set"), "id", "component", "unit").where("size(unit) > 0")
    return _compared(members, join, threshold, "a long, b long").distinct()


def _placed(points: DataFrame, groups: DataFrame) -> DataFrame:
    """``points`` with the ``component`` of each; a vector without links is its own."""
    return (points.join(groups, points["id"] == groups["node"], "left")
            .select("id", "space", "unit", F.coalesce("component", "id").alias("component")))


def near_duplicate_vectors(table: DataFrame, threshold: float = 0.93, recall: float = 0.98, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label", max_graphs: int = 4) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` of every row, linking cosines of ``threshold`` or more.

    Only vectors with equal labels and lengths are compared; equal vectors enter
    the search once.  A first graph comes from random orders; then neighbours of
    neighbours are compared until that adds no link.  Linked vectors become a group,
    and the search is repeated for neighbours outside the groups until it joins no
    more of them, so very close neighbours never hide looser links.  An audit
    searches a few hundred vectors among all others and joins the groups it finds
    linked.  While more than ``1 - recall`` of their links were missed, the search
    goes on.  If ``max_graphs`` searches were not enough, all vectors of a label are
    compared, which is exact and takes time with the square of their number;
    ``max_graphs=0`` does so at once.  ``n_links``
    counts other rows linked directly and ``component_id`` is the smallest id
    reachable.  A row with a null label, or a vector that is null, zero or not
    finite, has no link and its own id.
    """
    if threshold <= FLOOR:
        raise ValueError(f"threshold must be above {FLOOR}")
    spark = table.sparkSession
    source = table.select(table[id_col].cast("long").alias("vec_id"), table[label_col].alias("label"),
                          F.size(table[vector_col]).alias("width"), table[vector_col].alias("unit"))
    spaces = materialize(source.where("label is not null").select("label", "width").distinct()
                         .select(F.col("label").alias("of"), F.col("width").alias("size"), F.monotonically_increasing_id().alias("space")),
                         new_work_dir(spark, "spaces"))
    rows = materialize(source.join(spaces, (F.col("label") == F.col("of")) & (F.col("width") == F.col("size")), "left")
                       .select("vec_id", "space", "unit")
                       .mapInArrow(_units, "vec_id long, space long, unit array<double>"), new_work_dir(spark, "vectors"))
    valid = rows.where("space is not null and unit is not null and vec_id is not null")
    points = materialize(valid.groupBy("space", "unit").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")),
                         new_work_dir(spark, "vectors"))

    graph, orders = None, 0
    groups = spark.createDataFrame([], "node long, component long")
    for attempt in range(max_graphs):
        while True:
            placed = _placed(points, groups)
            first = _first_graph(placed, orders, threshold)
            if graph is not None:
                first = first.unionByName(_ends(graph, groups).select("a", "b", "cosine", (F.col("ga") == F.col("gb")).alias("own")))
            graph, orders = materialize(_shortened(first, threshold), new_work_dir(spark, "graph")), orders + 1
            joining = (F.col("cosine") >= threshold) & ~F.col("own")
            links = graph.where(joining).count()
            while True:
                graph = materialize(_refined(graph, placed, threshold), new_work_dir(spark, "graph"))
                before, links = links, graph.where(joining).count()
                if links <= before:
                    break
            if not links:
                break
            groups = _merged(groups, graph.where(joining))
        missed, joined = _missed(points, groups, graph, threshold, attempt)
        if missed:
            groups = _merged(groups, joined)
        if missed <= 1 - recall:
            break
    else:
        groups = _merged(groups, _all_joined(_placed(points, groups), threshold))

    found = (points.join(_counted(groups, points, threshold), "id", "left")
             .join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select("space", "unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    return (rows.join(found, ["space", "unit"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
