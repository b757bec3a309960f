"""The tree of shared beginnings of conversations, by truncation peeling.

Two conversations that begin with the same turns share a path from the root,
so a model needs to read those turns only once. Nodes are found from the
deepest turn upwards: at each depth the conversations that end there join the
nodes left from below, equal ones become one node, and its last turn is
stripped. Every node is found once, with all totals of its subtree.

Conversations are compared by hashes of their turns (128 bits), never by text.
Equal conversations are merged first. Peeling runs inside tasks up to the
depth where a beginning is shared by more than ``GROUP`` different
conversations; from there on Spark merges one depth at a time, adding up
before it shuffles, so a first turn that everyone shares is no burden.

Turns are ordered by number, null first, and by their hashes where numbers are
equal. A null role or text is an empty one. Repeated turns are turns of their
own. Turns without a conversation id are left out. A conversation travels as
one row of 28 bytes a turn, whatever the length of its texts. The ids of
conversations that end at one node pass through one task, a batch at a time,
since their digest needs them in order. Other columns are ignored. No
conversations give no nodes.
"""

from __future__ import annotations

import hashlib
import struct
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartledger.llm.common import cut, small
from chartledger.llm.mixing import word_count

#: Different conversations that a task peels together.
GROUP = 1000

_PATHS = "conv_id long, keys array<binary>, words array<long>"
_ENDS = "conv_id long, n_convs long, ends_sha256 string"
_NODES = (
    "depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string, keys array<binary>, words array<long>"
)
_ARROW = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "array<binary>": pa.list_(pa.binary()), "array<long>": pa.list_(pa.int64())}
NO_ENDS = hashlib.sha256().hexdigest()


def _schema(columns: str) -> pa.Schema:
    return pa.schema([(c.split()[0], _ARROW[c.split()[1]]) for c in columns.split(", ")])


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each conversation, a key per beginning and the words of each turn."""
    for batch in batches:
        rows = []
        for conv, turns in zip(*(c.to_pylist() for c in batch.columns)):
            key, keys = b"", []
            for turn in turns:
                key = hashlib.blake2b(key + struct.pack("<qq", turn["one"], turn["two"]), digest_size=16).digest()
                keys.append(key)
            rows.append({"conv_id": conv, "keys": keys, "words": [t["words"] for t in turns]})
        yield pa.RecordBatch.from_pylist(rows, schema=_schema(_PATHS))


def _merge_equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (key, conv_id) in order: one row per key with its first id, their number and digest."""
    done, key, first, n, digest = [], None, None, 0, None
    for batch in batches:
        for own, conv in zip(*(c.to_pylist() for c in batch.columns)):
            if own != key:
                if n:
                    done.append({"conv_id": first, "n_convs": n, "ends_sha256": digest.hexdigest()})
                key, first, n, digest = own, conv, 0, hashlib.sha256()
            digest.update(b",%d" % conv if n else b"%d" % conv)
            n += 1
        yield pa.RecordBatch.from_pylist(done, schema=_schema(_ENDS))
        done = []
    if n:
        done.append({"conv_id": first, "n_convs": n, "ends_sha256": digest.hexdigest()})
        yield pa.RecordBatch.from_pylist(done, schema=_schema(_ENDS))


def _merged(depth: int, nodes: list[dict], ends: dict | None) -> dict:
    """One node from its children and the conversations that end there."""
    some = nodes[0] if nodes else ends
    n = sum(c["n_convs"] for c in nodes) + (ends["n_convs"] if ends else 0)
    return {
        "depth": depth, "conv_id": min(c["conv_id"] for c in (*nodes, *([ends] if ends else []))), "parent_conv_id": None, "n_convs": n,
        "n_children": len(nodes), "n_leaves": sum(c["n_leaves"] for c in nodes) or 1,
        "saved_tokens": sum(c["saved_tokens"] for c in nodes) + (n - 1) * some["words"][depth - 1],
        "ends_sha256": ends["ends_sha256"] if ends else NO_ENDS, "keys": some["keys"], "words": some["words"],
    }


def peel(conversations: list[dict], top: int) -> Iterator[dict]:
    """The nodes of different conversations down from depth ``top``, those at ``top`` with their path to the root."""
    ending = defaultdict(list)
    for conversation in conversations:
        ending[len(conversation["keys"])].append(conversation)
    nodes: list[dict] = []
    for depth in range(max(ending, default=0), top - 1, -1):
        below, ends = defaultdict(list), {c["keys"][depth - 1]: c for c in ending[depth]}
        for node in nodes:
            below[node["keys"][depth - 1]].append(node)
        nodes = []
        for key in below.keys() | ends.keys():
            node = _merged(depth, below.get(key, []), ends.get(key))
            nodes.append(node)
            for child in below.get(key, ()):
                yield child | {"parent_conv_id": node["conv_id"], "keys": None, "words": None}
    for node in nodes:
        yield node | {"keys": node["keys"][:top], "words": node["words"][:top]}


def _peel(top: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Conversations come in order of their beginning; whole groups are peeled together."""
        held: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if len(held) >= GROUP and row["keys"][top - 1] != held[-1]["keys"][top - 1]:
                    yield pa.RecordBatch.from_pylist(list(peel(held, top)), schema=_schema(_NODES))
                    held = []
                held.append(row)
        if held:
            yield pa.RecordBatch.from_pylist(list(peel(held, top)), schema=_schema(_NODES))

    return run


def _strip(depth: int, below: DataFrame, ending: DataFrame) -> DataFrame:
    """The nodes at ``depth`` from those one deeper and the conversations that end there."""
    key = F.col("keys")[depth - 1] if depth else F.lit(b"")
    zero = F.lit(0).cast("long")
    both = below.select(key.alias("key"), "conv_id", "n_convs", F.lit(1).alias("child"), "n_leaves", "saved_tokens", F.lit(None).cast("string").alias("ends"), "keys", "words").union(
        ending.select(key, "conv_id", "n_convs", F.lit(0), zero, zero, "ends_sha256", "keys", "words")
    )
    n = F.sum("n_convs")
    again = (n - 1) * F.first("words")[depth - 1] if depth else zero
    return both.groupBy("key").agg(
        F.lit(depth).alias("depth"), F.min("conv_id").alias("conv_id"), n.alias("n_convs"), F.sum("child").alias("n_children"),
        F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"), (F.sum("saved_tokens") + again).alias("saved_tokens"),
        F.coalesce(F.max("ends"), F.lit(NO_ENDS)).alias("ends_sha256"),
        F.slice(F.first("keys"), 1, depth).alias("keys"), F.slice(F.first("words"), 1, depth).alias("words"),
    )


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, group: int = GROUP) -> DataFrame:
    """One row per different beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) can name more conversations, which have no
    turns and end at the root. ``conv_id`` and ``parent_conv_id`` name a node
    and its parent by the smallest conversation through them; ``depth`` tells
    nodes of one conversation apart. ``saved_tokens`` are the words that need
    not be read again below and at a node.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.xxhash64(role, text).alias("one"), F.xxhash64(F.lit(1), text, role).alias("two"), word_count().alias("words"))
    gathered = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), turn.alias("said")).groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("turns"))
    if conversations is not None:
        gathered = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct().join(gathered, "conv_id", "full").select("conv_id", F.coalesce("turns", F.array()).alias("turns"))
    paths = cut(gathered.mapInArrow(_paths, _PATHS))

    last = F.coalesce(F.try_element_at("keys", F.lit(-1)), F.lit(b"")).alias("last")
    equal = paths.select(last, "conv_id").repartition("last").sortWithinPartitions("last", "conv_id").mapInArrow(_merge_equal, _ENDS)
    different = cut(paths.join(equal, "conv_id"))

    shared = different.select(F.posexplode("keys").alias("place", "key")).groupBy("place", "key").count().where(F.col("count") > group)
    top = (shared.agg(F.max("place")).first()[0] or 0) + (2 if shared.take(1) else 1)
    deep = different.where(F.size("keys") >= top).withColumn("home", F.col("keys")[top - 1])
    nodes = cut(deep.repartition("home").sortWithinPartitions("home").drop("home").mapInArrow(_peel(top), _NODES))
    columns = nodes.drop("keys", "words").columns
    found, below = nodes.where("keys is null").select(columns), nodes.where("keys is not null")
    for depth in range(top - 1, -1, -1):
        level = cut(_strip(depth, below, different.where(F.size("keys") == depth)))
        key = F.col("keys")[depth - 1] if depth else F.lit(b"")
        parents = small(level.select("key", F.col("conv_id").alias("parent")))
        found = found.union(below.withColumn("key", key).join(parents, "key").withColumn("parent_conv_id", F.col("parent")).select(columns))
        below = level
    return found.union(below.withColumn("parent_conv_id", F.lit(None).cast("long")).select(columns))
