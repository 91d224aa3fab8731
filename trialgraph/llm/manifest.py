"""A Merkle tree over a dataset: one digest for all rows, and a proof for each.

Rows of a group (a language) are the leaves of one tree, in key order; the
groups' roots are the leaves of a last tree.  Every eight consecutive nodes
become the digest of their joined digests, until one node remains.

Leaves are appended to a growing tree as a stream.  Each leaf holds a witness,
the digests beside its path.  While its subtree is open the witness is partial;
each time a run of siblings is complete, the witnesses below it are extended.
Aligned blocks of 4,096 leaves grow in separate tasks, and the roots of these
blocks are appended in turn, in further blocks, until a tree has one root.  On
the way back, each block starts from the witness of its own root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import position_by
from .components import stored

#: Nodes joined to one, and levels that grow inside a task: blocks of 8 ** 4 leaves.
WIDTH = 8
LEVELS = 4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STEPS = "array<struct<left: string, right: string>>"


def joined_digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(*fields: Column) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and the value, or ``-``."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t),
                                        F.lit("-")) for t in texts]), 256)


class GrowingTree:
    """An append-only tree.  A witness is a list of (digests before, digests after) by level."""

    def __init__(self) -> None:
        self.runs: list[list[tuple[str, list]]] = [[]]
        self.leaves = 0

    def append(self, node: str, witness: list | None = None) -> None:
        self.leaves += 1
        self._put(0, node, [] if witness is None else [witness])

    def _put(self, level: int, node: str, below: list) -> None:
        if level == len(self.runs):
            self.runs.append([])
        self.runs[level].append((node, below))
        if len(self.runs[level]) == WIDTH:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        nodes = [node for node, _ in run]
        for i, (_, below) in enumerate(run):
            if below:
                step = "".join(nodes[:i]), "".join(nodes[i + 1:])
                for witness in below:
                    witness.append(step)
        self._put(level + 1, joined_digest("".join(nodes)), [w for _, below in run for w in below])

    def close(self, levels: int | None = None) -> str:
        """The root ``levels`` above the leaves (by default the first single node)."""
        if levels is None:
            levels = 0
            while WIDTH ** levels < self.leaves:
                levels += 1
        for level in range(levels):
            if self.runs[level]:
                self._complete(level)
        return self.runs[levels][0][0]


def fold(node: str, witness: list[tuple[str, str]]) -> str:
    """The root that a leaf and its witness lead to."""
    for left, right in witness:
        node = joined_digest(left + node + right)
    return node


def _height(block: int, levels: int) -> int | None:
    """Every block but the first has its full height; the first may be a whole tree."""
    return levels if block else None


def _block_roots(nodes: DataFrame, levels: int) -> DataFrame:
    """One node (``tree``, ``pos``, ``node``) for each block of nodes."""
    dealt = nodes.withColumn("block", F.floor(F.col("pos") / WIDTH ** levels)).repartition(
        "tree", "block").sortWithinPartitions("tree", "block", "pos")

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, tree, out = None, None, []
        for b in batches:
            for name, block, node in zip(*(b.column(i).to_pylist() for i in range(3))):
                if (name, block) != last:
                    if last:
                        out.append((*last, tree.close(_height(last[1], levels))))
                    last, tree = (name, block), GrowingTree()
                tree.append(node)
        if last:
            out.append((*last, tree.close(_height(last[1], levels))))
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in out], t) for i, t in enumerate((pa.string(), pa.int64(), pa.string()))],
            names=["tree", "pos", "node"])

    return dealt.select("tree", "block", "node").mapInArrow(
        grow, "tree string, pos long, node string")


def _grown(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes, their blocks' roots, the roots of those, until every tree has one."""
    rounds = [nodes]
    while not rounds[-1].where("pos > 0").isEmpty():
        rounds.append(stored(_block_roots(rounds[-1], levels), "tree-nodes"))
    return rounds


def _block_streams(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """Each block's nodes after a row with its root's witness (``steps``), trees' and last root."""
    heads = above.select("tree", (F.col("pos") * WIDTH ** levels).alias("pos"), F.lit(True).alias("head"),
                         F.lit(None).cast("string").alias("node"), "steps", "subroot", "root")
    body = nodes.withColumn("head", F.lit(False))
    both = body.unionByName(heads, allowMissingColumns=True)
    return both.withColumn("block", F.floor(F.col("pos") / WIDTH ** levels)).repartition(
        "tree", "block").sortWithinPartitions("tree", "block", F.desc("head"), "pos")


def _witnessed(batches: Iterator[pa.RecordBatch], levels: int
               ) -> Iterator[tuple[dict, list[tuple[dict, list]]]]:
    """For each block: its first row, and every node's row with its complete witness."""
    head, rows, tree = None, [], None

    def complete():
        tree.close(_height(head["block"], levels))
        above = [(s["left"], s["right"]) for s in head["steps"]]
        for _, witness in rows:
            witness += above
        return head, rows

    for b in batches:
        for row in b.to_pylist():
            if row["head"]:
                if head:
                    yield complete()
                head, rows, tree = row, [], GrowingTree()
            else:
                witness: list = []
                tree.append(row["node"], witness)
                rows.append((row, witness))
    if head:
        yield complete()


def _with_steps(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """Inner nodes with their witnesses."""
    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for head, rows in _witnessed(batches, levels):
            yield pa.RecordBatch.from_pylist(
                [{"tree": r["tree"], "pos": r["pos"], "node": r["node"], "subroot": head["subroot"],
                  "root": head["root"], "steps": [{"left": a, "right": b} for a, b in w]}
                 for r, w in rows], schema=pa.schema([
                     ("tree", pa.string()), ("pos", pa.int64()), ("node", pa.string()),
                     ("subroot", pa.string()), ("root", pa.string()),
                     ("steps", pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())])))]))

    return _block_streams(nodes, above, levels).mapInArrow(
        grow, f"tree string, pos long, node string, subroot string, root string, steps {STEPS}")


def _proofs(leaves: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """Every leaf's digests: of its proof, and of what the shown row leads to."""
    names = ["key", "leaf", "subroot", "root", "proof_sha256", "folded_root"]

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for head, rows in _witnessed(batches, levels):
            columns = zip(*((r["key"], r["node"], head["subroot"], head["root"],
                             joined_digest("".join(a + b for a, b in w)), fold(r["shown"], w))
                            for r, w in rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.string() if i else pa.int64()) for i, c in enumerate(columns)],
                names=names)

    return _block_streams(leaves, above, levels).mapInArrow(
        grow, "key long, " + ", ".join(f"{n} string" for n in names[1:]))


def verified_manifest(rows: DataFrame, shown: str = "shown_text", text: str = "text",
                      key: str = "doc_id", group: str = "lang", fields: tuple[str, ...] = FIELDS,
                      levels: int = LEVELS) -> DataFrame:
    """Build the manifest of a table and check against it what a holder of the rows shows.

    ``shown`` holds each row's text as the holder has it; the other fields are
    taken as they are.  Returns for each row ``doc_id``, ``leaf`` (its digest),
    ``subroot`` (of its group), ``root`` (of the dataset), ``proof_sha256``,
    ``folded_root`` (what the shown row and the original proof lead to) and
    ``verified``.  Missing values have a digest of their own; rows without a
    group form one, which comes first; rows without a key come first in their
    group; rows that repeat a key are ordered by their digest, so equal rows
    can stand in any order.  An empty table gives no rows; columns outside
    ``fields`` are ignored.
    """
    digests = rows.select(
        F.col(key).cast("long").alias("key"),
        # A mark before the name keeps a missing name first and apart from an empty one.
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        row_digest(*map(F.col, fields)).alias("node"),
        row_digest(*[F.col(shown if f == text else f) for f in fields]).alias("shown"))
    leaves = stored(position_by(stored(digests, "row-digests"), [F.col("key"), F.col("node")],
                                out="pos", group=["tree"]), "leaves")
    trees = _grown(leaves, levels)
    groups = position_by(trees[-1].select(F.col("tree").alias("name"), "node"), [F.col("name")],
                         out="pos").withColumn("tree", F.lit(""))
    tops = _grown(stored(groups, "group-roots"), levels)
    above = tops[-1].select("tree", "pos", "node", F.array().cast(STEPS).alias("steps"),
                            F.lit(None).cast("string").alias("subroot"), F.col("node").alias("root"))
    for nodes in reversed(tops[:-1]):
        above = stored(_with_steps(nodes.select("tree", "pos", "node"), above, levels), "witnesses")
    names = tops[0].select(F.col("pos").alias("at"), "name")
    above = above.join(names, F.col("pos") == F.col("at")).select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("pos"), "node", "steps",
        F.col("node").alias("subroot"), "root")
    for nodes in reversed(trees[1:-1]):
        above = stored(_with_steps(nodes, above, levels), "witnesses")
    if len(trees) == 1:
        # Every group is one row: the leaves are the groups' roots already.
        leaves = leaves.withColumn("pos", F.lit(0).cast("long"))
    return _proofs(leaves, above, levels).select(
        F.col("key").alias("doc_id"), "leaf", "subroot", "root", "proof_sha256", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
