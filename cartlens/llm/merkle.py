"""A manifest of a dataset as a hash tree: one digest names all of it, and a short path proves that a row belongs to it.

Rows are the leaves.  Within each group (a language, say) they stand in the order
of their ids; as long as a group has several nodes, each run of ``arity``
neighbours becomes the digest of their digests.  The groups' roots, in the order
of the groups, then form one more tree.

Every level is one equijoin: the first node of each run computes the places of its
siblings, finds them by group and place, and emits the parent.  No task ever holds
a group.  A row's path goes the other way, from each parent to its children.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.operators.ordering import row_number_within
from cartlens.session import ensure_checkpoint_dir

#: Bytes of a SHA-256 digest.
DIGEST = 32


def record_digest(*fields: Column) -> Column:
    """Digest of a record: each field is '-' if null, else its length in bytes, ':' and its text."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _parents(nodes: DataFrame, arity: int) -> DataFrame:
    """tree, place and ``run`` (the children's digests in order) of the level above ``nodes`` (tree, place, digest)."""
    first = nodes.where(F.col("place") % arity == 0).select(
        "tree", (F.col("place") / arity).cast("long").alias("parent"),
        F.explode(F.sequence("place", F.col("place") + (arity - 1))).alias("place"))
    run = F.array_sort(F.collect_list(F.struct("place", _hex(F.col("digest")).alias("digest"))))
    return first.join(nodes, ["tree", "place"]).groupBy("tree", F.col("parent").alias("place")) \
        .agg(F.unhex(F.array_join(run.getField("digest"), "")).alias("run"))


def _grow(leaves: DataFrame, arity: int) -> tuple[DataFrame, DataFrame]:
    """(root of each tree, path of each leaf) for ``leaves`` (tree, place, digest).

    A path lists, from the leaf up, the digests ``before`` and ``after`` the node in its run.
    """
    nodes, levels, roots = leaves, [], None
    while True:
        above = _parents(nodes, arity).checkpoint()
        alone = (F.col("place") == 0) & (F.length("run") == DIGEST)  # the only node of its tree: the root
        done = above.where(alone).select("tree", F.col("run").alias("digest"))
        roots = done if roots is None else roots.union(done)
        above = above.where(~alone)
        if above.isEmpty():
            break
        levels.append(above)
        nodes = above.select("tree", "place", F.unhex(F.sha2(_hex(F.col("run")), 256)).alias("digest"))
    none = F.array().cast("array<struct<before: binary, after: binary>>")
    paths = None
    for i in range(len(levels) - 1, -2, -1):  # a level's paths extend those of the level above it
        here = levels[i].select("tree", "place", "run") if i >= 0 else leaves.select("tree", "place")
        if paths is None:
            paths = here.withColumn("path", none)
            continue
        start = (F.col("place") % arity * DIGEST).cast("int")
        step = F.struct(F.substring("_run", F.lit(1), start).alias("before"),
                        F.substring("_run", start + DIGEST + 1, F.lit(arity * DIGEST)).alias("after"))
        above = paths.select("tree", F.col("place").alias("_parent"), F.col("run").alias("_run"), F.col("path").alias("_path"))
        paths = here.withColumn("_parent", (F.col("place") / arity).cast("long")).join(above, ["tree", "_parent"], "left") \
            .withColumn("path", F.when(F.col("_run").isNull(), none).otherwise(F.concat(F.array(step), "_path"))) \
            .drop("_parent", "_run", "_path")
    return roots, paths


def manifest(rows: DataFrame, group_col: str, id_col: str, digest_col: str, arity: int = 8) -> DataFrame:
    """Add ``subroot`` (the group's digest), ``root`` (the dataset's) and ``path`` to rows that carry a digest.

    Rows of a group are ordered by id, nulls first, equal ids by digest; a null group
    is one of its own and comes first.  All columns of ``rows`` are kept and written
    once to the checkpoint folder, so leave long texts out; ``subroot``, ``root``,
    ``path``, ``tree`` and ``place`` are replaced.  An empty table has no root and
    gives no rows.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.drop("subroot", "root", "path", "tree", "place")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    placed = row_number_within(rows.withColumn("tree", tree), ["tree"], [id_col, digest_col], "place") \
        .withColumn("place", F.col("place") - 1).checkpoint()
    subroots, paths = _grow(placed.select("tree", "place", F.unhex(digest_col).alias("digest")), arity)
    ordered = row_number_within(subroots, [], ["tree"], "place").select(
        F.lit("").alias("tree"), (F.col("place") - 1).alias("place"), "digest", F.col("tree").alias("group")).checkpoint()
    root, tops = _grow(ordered.select("tree", "place", "digest"), arity)
    groups = ordered.join(tops, ["tree", "place"]).join(root.select("tree", F.col("digest").alias("_root")), "tree").select(
        F.col("group").alias("tree"), _hex(F.col("digest")).alias("subroot"), _hex(F.col("_root")).alias("root"), F.col("path").alias("_top"))
    return placed.join(paths, ["tree", "place"]).join(groups, "tree").select(
        *rows.columns, "subroot", "root", F.concat("path", "_top").alias("path"))


def siblings_digest(path: Column) -> Column:
    """Digest of all sibling digests on a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda p: _hex(F.concat(p.before, p.after))), ""), 256)


def folded(digest: Column, path: Column) -> Column:
    """The root that a row's digest leads to; equal to the manifest's root if neither row nor path has changed."""
    return F.aggregate(path, digest, lambda own, p: F.sha2(F.concat(_hex(p.before), own, _hex(p.after)), 256))
