"""A Merkle manifest of a dataset: one root hash for all rows, and for each row the proof that it belongs.

Every row is a leaf.  The rows of a group (a language) form a tree in the order
of their ids, and the roots of the groups form one more tree.  A node is the
hash of two neighbours one level down, or of one where the last has no
neighbour; a tree of one leaf is that leaf.

The built levels are stored as node rows.  A row names the node that it leads to,
``STRIDE`` levels up or at the top of its tree, and holds the siblings passed on
the way.  A recursive query then climbs from every leaf to the root: each step
appends the siblings and folds them into the leaf's hash.  A leaf that was
tampered with ends at another root.

Rows with the same id are ordered by their leaf hash; equal rows are leaves of
their own.  Null ids and groups come first.  An empty table has no rows and no root.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantflow.llm.tables import laid_out, saved

#: Levels between a stored node and the one it leads to; 2^STRIDE nodes are hashed together in one group.
STRIDE = 10


def sha(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the parts put together."""
    return F.sha2(F.concat(*parts), 256)


def leaf_hash(*columns: Column) -> Column:
    """Hash of a row: each value with its length in bytes ahead of it, so that no two rows read the same; null is ``-``."""
    texts = [column.cast("string") for column in columns]
    return sha(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _node(stage: int, tree: Column, pos: Column) -> Column:
    return F.concat_ws("/", F.lit(stage), tree, pos)


def _next_level(below: Column) -> Column:
    """The hashes of neighbours two by two; the last may be alone."""
    return F.transform(
        F.sequence(F.lit(0), F.shiftright(F.size(below) - 1, 1)),
        lambda i: sha(F.get(below, 2 * i), F.coalesce(F.get(below, 2 * i + 1), F.lit(""))),
    )


def _stored_levels(nodes: DataFrame, stage: int, last: bool) -> DataFrame:
    """The next ``STRIDE`` levels above ``nodes``, as rows that lead to the uppermost of them.

    ``nodes`` has ``tree``, ``size`` (nodes of that tree), ``pos`` (from 0 in it)
    and ``hash``; other columns are kept.  The first row of each group also holds
    the hash of the node it leads to, ``top``.  In the ``last`` stage of the
    groups' trees each top is a node of the one tree above them.
    """
    row = F.struct("pos", *[c for c in nodes.columns if c not in ("tree", "size", "pos")])
    level = nodes.groupBy("tree", "size", F.shiftright("pos", STRIDE).alias("block")).agg(
        F.sort_array(F.collect_list(row)).alias("rows"))
    level = level.withColumn("level0", F.transform("rows", lambda one: one["hash"]))
    for k in range(STRIDE):
        below = F.col(f"level{k}")
        level = level.withColumn(f"level{k + 1}", F.when(F.col("size") > 2**k, _next_level(below)).otherwise(below))
    siblings = F.array(*[
        F.unhex(F.get(f"level{k}", F.shiftright("at", k).bitwiseXOR(F.lit(1)))) for k in range(STRIDE)])
    height = sum((F.col("size") > 2**k).cast("int") for k in range(STRIDE))
    up = _node(stage + 1, F.lit(0), F.col("tree")) if last else _node(stage + 1, F.col("tree"), F.col("block"))
    return level.select("*", F.posexplode("rows").alias("at", "row")).select(
        "tree", "size", "row.*", _node(stage, F.col("tree"), F.col("row.pos")).alias("node"), up.alias("up"),
        F.slice(siblings, 1, height).alias("siblings"),
        F.when(F.col("at") == 0, F.get(f"level{STRIDE}", F.lit(0))).alias("top"),
    )


def _tops(stored: DataFrame) -> DataFrame:
    """The nodes that stored rows lead to, as nodes of the next stage."""
    return stored.where("top IS NOT NULL").select(
        "tree", F.shiftright(F.col("size") + (2**STRIDE - 1), STRIDE).alias("size"),
        F.shiftright("pos", STRIDE).alias("pos"), F.col("top").alias("hash"))


# A hash folded with the siblings of a row; a node at an odd place has its sibling on the left.
FOLDED = """aggregate(n.siblings, named_struct('hash', {start}, 'pos', n.pos), (below, sibling) -> named_struct(
    'hash', sha2(CASE WHEN sibling IS NULL THEN below.hash
                      WHEN below.pos % 2 = 1 THEN concat(lower(hex(sibling)), below.hash)
                      ELSE concat(below.hash, lower(hex(sibling))) END, 256),
    'pos', shiftright(below.pos, 1)), done -> done.hash)"""
PASSED = "aggregate(n.siblings, X'', (passed, sibling) -> concat(passed, coalesce(sibling, X'')))"
CLIMB = f"""
WITH RECURSIVE climb (id, tree, leaf, at, folded, passed) AS (
    SELECT n.id, n.tree, n.hash, n.up, {FOLDED.format(start="coalesce(n.seen, n.hash)")}, {PASSED} FROM {{leaves}} n
    UNION ALL
    SELECT c.id, c.tree, c.leaf, n.up, {FOLDED.format(start="c.folded")}, concat(c.passed, {PASSED})
    FROM climb c JOIN {{nodes}} n ON n.node = c.at
)
SELECT id, tree, leaf, folded, sha2(lower(hex(passed)), 256) AS proof FROM climb WHERE at = '{{end}}'
"""
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"


def _climb(leaves: DataFrame, nodes: DataFrame, end: str) -> DataFrame:
    """Every leaf taken up to the node ``end``, with the hash it arrives with and the hash of the siblings passed."""
    spark = leaves.sparkSession
    views = {"leaves": f"leaves_{uuid.uuid4().hex}", "nodes": f"nodes_{uuid.uuid4().hex}"}
    leaves.createTempView(views["leaves"])
    nodes.createTempView(views["nodes"])
    limit = spark.conf.get(ROW_LIMIT)
    try:
        # The query returns a row per leaf and step; Spark's default limit would end it at a million.
        spark.conf.set(ROW_LIMIT, "-1")
        return saved(spark.sql(CLIMB.format(end=end, **views)), "proofs")
    finally:
        spark.conf.set(ROW_LIMIT, limit)
        for view in views.values():
            spark.catalog.dropTempView(view)


def prove_rows(docs: DataFrame, leaf: Column, seen: Column, id_col: str = "doc_id", group_col: str = "lang") -> DataFrame:
    """For every row its ``leaf``, the ``subroot`` of its group, the ``root``, and what its proof says of it.

    ``leaf`` is the hash of the row as it was when the manifest was built,
    ``seen`` that of the row as it is now.  ``proof`` is the hash of all siblings
    on the way to the root, ``folded_root`` the root that ``seen`` leads to, and
    ``verified`` tells whether that is the root.
    """
    hashed = saved(
        docs.select(F.col(id_col).alias("id"), F.col(group_col).cast("string").alias("name"), leaf.alias("hash"),
                    seen.alias("seen")).withColumn("seen", F.expr("nullif(seen, hash)")), "leaves")
    # One row per group: its place among the groups and the number of rows before it.
    in_order = Window.orderBy(F.col("name").asc_nulls_first())
    groups = saved(hashed.groupBy("name").agg(F.count("*").alias("size")).select(
        "name", "size", (F.row_number().over(in_order) - 1).cast("long").alias("tree"),
        (F.sum("size").over(in_order) - F.col("size")).alias("first")), "groups")
    n_groups, largest = groups.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    placed = hashed.join(groups, hashed["name"].eqNullSafe(groups["name"])).select(
        "tree", "size", "first", "id", "hash", "seen", F.lit(1).alias("one"))
    leaves = laid_out(placed, ["tree", "id", "hash"], "one", "leaf-order").select(
        "tree", "size", (F.col("before") - F.col("first")).cast("long").alias("pos"), "hash", "id", "seen")

    stored: list[DataFrame] = []

    def build(nodes: DataFrame, size: int, groups: bool) -> DataFrame:
        """Store all levels above ``nodes``, whose largest tree has ``size`` of them, and return the tops of the trees."""
        while True:
            last = size <= 2**STRIDE
            stored.append(saved(_stored_levels(nodes, len(stored), last and groups), "levels"))
            nodes, size = _tops(stored[-1]), -(-size // 2**STRIDE)
            if last:
                return nodes

    subroots = build(leaves, largest, True).select("tree", F.col("hash").alias("subroot"))
    tops = subroots.select(F.lit(0).cast("long").alias("tree"), F.lit(n_groups).cast("long").alias("size"),
                           F.col("tree").alias("pos"), F.col("subroot").alias("hash"))
    top = build(tops, n_groups, False).first()
    root = F.lit(top["hash"] if top else None).cast("string")
    upper = reduce(DataFrame.union, [rows.select("node", "pos", "siblings", "up") for rows in stored[1:]])
    climbed = _climb(stored[0], upper, f"{len(stored)}/0/0")
    return climbed.join(subroots, "tree").select(
        "id", "leaf", "subroot", root.alias("root"), "proof", F.col("folded").alias("folded_root"),
        (F.col("folded") == root).alias("verified"))
