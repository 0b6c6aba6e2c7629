"""A Merkle manifest of a table: one digest that vouches for every row, with a proof for each.

Rows are leaves. Within each group they stand in order, and every eight neighbours
become one parent digest until a single one is left; the groups' digests become the
root in the same way. All nodes below the root are stored with a link to their parent
and the digests beside them. A recursive query climbs these links from the leaves: it
gathers the digests beside its path, which are the row's proof, and folds the row as it
is found now into them. A row is unchanged if that gives the root.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.storage import stored

# Neighbours that share a parent.
RUN = 8


class Manifest(NamedTuple):
    """Runs of leaves with the id of the node that each becomes, the links of all nodes below the root, and the root's id and digest."""

    runs: DataFrame  # node, members: array of (id, leaf, found)
    links: DataFrame  # node, parent, before, after, subroot
    top: str | None
    root: bytes | None


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, a colon and its text, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts)), 256))


def _text(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _folded(digests: Column) -> Column:
    """The digest of digests that stand one behind the other, each taken as its hex text."""
    return F.unhex(F.sha2(_text(digests), 256))


def _joined(digests: Column) -> Column:
    return F.aggregate(digests, F.lit(b""), lambda all_, one: F.concat(all_, one))


def _beside(digests: Column, at: Column) -> tuple[Column, Column]:
    """The digests before and behind place ``at`` (from 0) of a run."""
    return _joined(F.slice(digests, F.lit(1), at)), _joined(F.slice(digests, at + 2, F.lit(RUN)))


def _node(tree: str, level: Column, at: Column) -> Column:
    return F.concat_ws("/", tree, level.cast("string"), at.cast("string"))


def _placed(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``at``, their place from 0 within their ``tree`` in the given order, and ``size``, the tree's rows.

    Tasks take ranges of the order, so a tree, or even one repeated row, may be
    larger than what a task can hold.
    """
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "rows")
    keys = ["tree", *order, "row"]
    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranged = stored(ranged.drop("row").withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}), "ranges")
    tree = Window.partitionBy("tree")
    parts = ranged.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return ranged.join(parts, ["tree", "part"]).withColumn("at", F.col("place") + F.col("shift")).drop("part", "place", "shift")


def _runs(nodes: DataFrame, *fields: str) -> DataFrame:
    """Each run of neighbours as one row: tree, size, run and its members in order."""
    run = F.floor(F.col("at") / RUN).cast("long")
    return nodes.groupBy("tree", "size", run.alias("run")).agg(F.sort_array(F.collect_list(F.struct("at", *fields))).alias("members"))


def _climbed(nodes: DataFrame, largest: int, subroots: bool = False) -> tuple[list[DataFrame], list[DataFrame]]:
    """Parents level by level until each tree has one node: the links of all nodes below these, and the nodes left over.

    ``nodes`` have node, tree, level, at, size and digest; ``subroots`` marks them in their links.
    """
    links, done = [], []
    while largest > 1:
        done.append(nodes.where("size = 1"))
        level = nodes.where("size > 1").withColumn("level", F.col("level") + 1)
        groups = stored(_runs(level, "node", "digest", "level").withColumn("parent", _node("tree", F.col("members")[0]["level"], F.col("run"))), "nodes")
        before, after = _beside(F.col("members.digest"), F.col("k"))
        own = F.col("member.digest") if subroots else F.lit(None).cast("binary")
        links.append(groups.select("parent", "members", F.posexplode("members").alias("k", "member")).select("member.node", "parent", before.alias("before"), after.alias("after"), own.alias("subroot")))
        nodes = groups.select(F.col("parent").alias("node"), "tree", F.col("members")[0]["level"].alias("level"), F.col("run").alias("at"), F.ceil(F.col("size") / RUN).alias("size"), _folded(_joined(F.col("members.digest"))).alias("digest"))
        largest, subroots = -(-largest // RUN), False
    return links, [*done, nodes]


def build_manifest(leaves: DataFrame) -> Manifest:
    """The manifest of ``leaves``: group (text, may be null), id, leaf and found (digests of the row, first and now).

    Leaves stand in the order of their ids, null first, and repeated ones by their
    digests; groups stand in the byte order of their names, null first.
    """
    named = leaves.select(F.coalesce(F.concat(F.lit("="), "group"), F.lit("-")).alias("tree"), "id", "leaf", "found")
    runs = _runs(_placed(named, ["id", "leaf"]), "id", "leaf", "found")
    lone = F.col("size") == 1  # such a leaf stands for its group as it is
    level = F.when(lone, 0).otherwise(1)
    runs = stored(runs.withColumns({"level": level, "node": _node("tree", level, F.col("run")), "lone": lone}), "leaf_runs")
    digest = F.when(F.col("lone"), F.col("members")[0]["leaf"]).otherwise(_folded(_joined(F.col("members.leaf"))))
    nodes = runs.select("node", "tree", "level", F.col("run").alias("at"), F.ceil(F.col("size") / RUN).alias("size"), digest.alias("digest"))
    links, subroots = _climbed(nodes, nodes.agg(F.max("size")).first()[0] or 0)
    tops = subroots[0]
    for more in subroots[1:]:
        tops = tops.unionByName(more)
    # "-" sorts before "=", so a group without a name comes first.
    tops = stored(_placed(tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node", "digest"), ["name"]), "groups").withColumn("level", F.lit(0))
    upper, root = _climbed(tops.drop("name"), tops.agg(F.max("size")).first()[0] or 0, subroots=True)
    links += upper
    linked = links[0] if links else runs.select("node", F.col("node").alias("parent"), *(F.lit(None).cast("binary").alias(c) for c in ("before", "after", "subroot"))).where("false")
    for more in links[1:]:
        linked = linked.unionByName(more)
    top = root[-1].first()
    return Manifest(runs.select("node", "lone", "members"), stored(linked, "links"), *((top["node"], bytes(top["digest"])) if top else (None, None)))


def prove(manifest: Manifest) -> DataFrame:
    """For each leaf: id, leaf, subroot, root, proof_sha256, folded_root and verified, digests as lower-case hex text.

    The up to eight leaves of a run have all further steps in common and climb
    together, so what travels grows with the runs and not with the leaves.
    """
    spark = manifest.runs.sparkSession
    leaves = F.col("members.leaf")

    def first_step(member: Column, at: Column) -> Column:
        before, after = _beside(leaves, at)
        return F.when(F.col("lone"), member["found"]).otherwise(_folded(F.concat(before, member["found"], after)))

    start = manifest.runs.select("node", F.transform("members", first_step).alias("folded"), F.transform("members", lambda m: F.struct(m["id"].alias("id"), m["leaf"].alias("leaf"))).alias("members"), F.lit(b"").alias("path"), F.lit(None).cast("binary").alias("subroot"))
    setting = "spark.sql.cteRecursionRowLimit"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, "-1")  # the climb has as many rows as the table needs
    try:
        climbed = spark.sql(
            """
            WITH RECURSIVE climb AS (
                SELECT node, folded, members, path, subroot FROM {start}
                UNION ALL
                SELECT above.parent,
                       transform(climb.folded, one -> unhex(sha2(lower(hex(concat(above.before, one, above.after))), 256))),
                       climb.members, concat(climb.path, above.before, above.after), coalesce(climb.subroot, above.subroot)
                FROM climb JOIN {links} AS above ON climb.node = above.node
            )
            SELECT * FROM climb
            """,
            start=start,
            links=manifest.links,
        )
        arrived = stored(climbed.where(F.col("node") == F.lit(manifest.top)), "climbed")
    finally:
        spark.conf.set(setting, usual)
    root = F.lit(manifest.root)
    before, after = _beside(F.col("members.leaf"), F.col("k"))
    rows = arrived.select("*", F.posexplode("members").alias("k", "member"))
    folded = F.col("folded")[F.col("k")]
    return rows.select(
        F.col("member.id").alias("id"),
        _text(F.col("member.leaf")).alias("leaf"),
        _text(F.coalesce("subroot", root)).alias("subroot"),
        _text(root).alias("root"),
        F.sha2(_text(F.concat(before, after, "path")), 256).alias("proof_sha256"),
        _text(folded).alias("folded_root"),
        (folded == root).alias("verified"),
    )


def verify_rows(table: DataFrame, columns: Sequence[str], id_col: str, group_col: str, found: dict[str, str] | None = None) -> DataFrame:
    """Whether each row of ``table`` is as its manifest says, with the row's proof.

    The manifest is made from ``columns``. ``found`` names, for a column whose
    values may have changed since, the column that holds them as they are now.
    Nulls are values of their own. Equal rows are separate leaves. An empty table
    has no rows to prove.
    """
    digest = lambda names: row_digest([F.col(n) for n in names])
    now = [(found or {}).get(c, c) for c in columns]
    leaves = table.select(F.col(group_col).cast("string").alias("group"), F.col(id_col).alias("id"), digest(columns).alias("leaf"), digest(now).alias("found"))
    return prove(build_manifest(leaves))
