"""A Merkle tree over a document table: one digest for the whole table, and a proof per document.

Documents are leaves, in one tree per language. Every eight consecutive nodes form a run, whose
digest is their parent, until one node is left: the language's subroot. The subroots form the top
tree in the same way. Every run is stored once, with a link to its own parent. A recursive query then
climbs from each document to the root: at every run it puts the digest it carries in the place of
the stored one and hashes the run anew, so a changed document arrives with another root.

The digests beside the way up are the same for all documents of a run, so they are gathered by one
climb per run and not per document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transect.llm.staging import read_corpus, staged

RUN = 8
#: Name of the tree over the subroots; language trees are named ``=en`` and so on, or empty for null.
TOP = "top"
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

CLIMB = """
WITH RECURSIVE climb(start, parent, place, digest, beside) AS (
    SELECT start, parent, place, digest, beside FROM {starts}
    UNION ALL
    SELECT c.start, r.parent, r.place,
        unhex(sha2(lower(hex(substring(r.run, 1, 32 * c.place) || c.digest || substring(r.run, 32 * c.place + 33))), 256)),
        c.beside || substring(r.run, 1, 32 * c.place) || substring(r.run, 32 * c.place + 33)
    FROM climb c JOIN {runs} r ON c.parent = r.node
)
SELECT start, digest, beside FROM climb WHERE parent IS NULL"""


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def leaf_digest(columns: dict[str, Column]) -> Column:
    """SHA-256 over a row's values: ``-`` for null, else the value's length in bytes, ``:`` and the value."""
    texts = [columns[c].cast("string") for c in COLUMNS]
    return _digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Add ``pos`` (from 0) within each ``tree`` by ``order``, and ``left``, the tree's number of rows.

    Spark sorts the table in ranges. A table of one row per tree and range holds how many rows of the
    tree stand in earlier ranges, so a tree with a third of all rows is never numbered in one task.
    """
    ordered = staged(
        rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
        .withColumns({"_line": F.monotonically_increasing_id(), "_range": F.spark_partition_id()}), "ordered")
    parts = ordered.groupBy(tree, "_range").agg(F.min("_line").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy(tree)
    parts = parts.select(tree, "_range", F.sum("_n").over(whole).alias("left"), (
        F.sum("_n").over(whole.orderBy("_range")) - F.col("_n") - F.col("_first")).alias("_shift"))
    return ordered.join(parts, [tree, "_range"]).withColumn("pos", F.col("_line") + F.col("_shift")).drop(
        "_line", "_range", "_shift")


def _build(nodes: DataFrame) -> list[DataFrame]:
    """All levels of every tree, the given ``nodes`` (``tree``, ``pos``, ``digest``, ``left``) first."""
    levels = [nodes.select("tree", F.lit(0).alias("level"), "pos", "digest", "left", F.lit(None).cast("binary").alias("run"))]
    widest = nodes.agg(F.max("left")).first()[0] or 0
    while widest > 1:
        widest = -(-widest // RUN)
        below = levels[-1].where("left > 1")
        members = F.array_sort(F.collect_list(F.struct(F.col("pos"), F.col("digest"))))
        runs = below.groupBy("tree", F.expr(f"pos DIV {RUN}").alias("pos")).agg(
            F.ceil(F.first("left") / RUN).alias("left"), members.alias("members"))
        runs = runs.withColumn("run", F.expr("aggregate(members, X'', (run, m) -> run || m.digest)"))
        levels.append(staged(runs.select("tree", F.lit(len(levels)).alias("level"), "pos", _digest(_hex(F.col("run"))).alias("digest"),
                                         "left", "run"), "runs"))
    return levels


def _linked(nodes: DataFrame, subroots: DataFrame) -> DataFrame:
    """Add each node's own name ``node``, its ``parent`` run (null for the root) and its ``place`` there."""
    def name(tree: Column, level: Column, pos: Column) -> Column:
        return F.struct(tree.alias("tree"), level.alias("level"), pos.alias("pos"))

    tree, level, pos = (F.col(c) for c in ("tree", "level", "pos"))
    inner = nodes.where("left > 1").withColumns({
        "parent": name(tree, level + 1, F.expr(f"pos DIV {RUN}")), "place": (pos % RUN).cast("int")})
    above = subroots.select(F.col("lang_tree").alias("tree"), F.col("pos").alias("_pos"), F.col("left").alias("_left"))
    tops = nodes.where("left = 1").join(above, "tree", "left").withColumns({
        "parent": F.when(F.col("_left") > 1, name(F.lit(TOP), F.lit(1), F.expr(f"_pos DIV {RUN}"))),
        "place": (F.col("_pos") % RUN).cast("int")}).drop("_pos", "_left")
    return inner.unionByName(tops).withColumn("node", name(tree, level, pos))


def verify_documents(docs: DataFrame, received: Column) -> DataFrame:
    """Check every document's text as ``received`` against the tree built over ``docs``.

    Needs ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``, all of which may be null.
    Returns ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (digest of all digests beside
    the way up), ``folded_root`` (the root that the received text leads to) and ``verified``. Rows with
    one ``doc_id`` are leaves of their own, ordered by digest. An empty table gives no rows.
    """
    spark = docs.sparkSession
    columns = {c: F.col(c) for c in COLUMNS}
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    leaves = staged(docs.select(
        "doc_id", tree.alias("tree"), leaf_digest(columns).alias("digest"),
        leaf_digest(columns | {"text": received}).alias("received")), "leaves")
    leaves = staged(numbered(leaves, "tree", ["doc_id", "digest"]), "numbered_leaves")
    levels = _build(leaves)
    subroots = reduce(DataFrame.union, [level.where("left = 1") for level in levels]).select(
        F.col("tree").alias("lang_tree"), "digest", F.lit(TOP).alias("tree"))
    subroots = staged(numbered(subroots, "tree", ["lang_tree"]), "subroots")
    top = _build(subroots)
    root = reduce(DataFrame.union, [level.where("left = 1") for level in top]).first()
    root = _hex(F.lit(bytes(root.digest) if root else None).cast("binary"))

    runs = [_linked(level, subroots) for level in levels[1:] + top[1:]]
    linked = _linked(leaves.withColumn("level", F.lit(0)), subroots)
    start, no_bytes = F.col("node").alias("start"), F.lit(None).cast("binary")
    starts = linked.select(start, "parent", "place", F.col("received").alias("digest"), no_bytes.alias("beside"))
    if runs:
        runs = staged(reduce(DataFrame.unionByName, runs), "linked_runs")
        families = runs.where("level = 1").select(start, "parent", "place", no_bytes.alias("digest"), F.expr("X''").alias("beside"))
        limit = spark.conf.get(ROW_LIMIT)
        spark.conf.set(ROW_LIMIT, "-1")
        try:
            ends = staged(spark.sql(CLIMB, starts=starts.union(families), runs=runs.select("node", "parent", "place", "run")), "climbed")
        finally:
            spark.conf.set(ROW_LIMIT, limit)
        families = ends.where("start.level = 1").join(runs, F.col("start") == F.col("node")).select(
            F.col("start").alias("parent"), "run", ends["beside"])
    else:
        ends = starts.select("start", "digest", "beside")
        families = ends.select(F.col("start").alias("parent"), F.col("digest").alias("run"), "beside")
    folded = ends.where("start.level = 0").select(F.col("start").alias("node"), F.col("digest").alias("folded"))
    proof = F.expr("substring(run, 1, 32 * place) || substring(run, 32 * place + 33) || beside")
    roots = subroots.select(F.col("lang_tree").alias("tree"), F.col("digest").alias("subroot"))
    return linked.join(folded, "node").join(families, "parent", "left").join(roots, "tree").select(
        "doc_id", _hex(F.col("digest")).alias("leaf"), _hex(F.col("subroot")).alias("subroot"), root.alias("root"),
        F.sha2(F.coalesce(_hex(proof), F.lit("")), 256).alias("proof_sha256"), _hex(F.col("folded")).alias("folded_root"),
        (_hex(F.col("folded")) == root).alias("verified"))


def verify_tampered_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Verify all ``documents`` after a third of their texts, chosen by id, lost their capital letters."""
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return verify_documents(read_corpus(spark, folder, "documents"), F.when(changed, lower).otherwise(F.col("text")))
