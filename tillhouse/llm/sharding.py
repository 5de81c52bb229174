"""Partition a corpus into shards of roughly equal byte size, co-locating related documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    unhex,
)

from tillhouse.llm.label_propagation import assign_balanced_shards
from tillhouse.operators.ordering import with_dense_key
from tillhouse.operators.skew import lookup_join
from tillhouse.sources.datasets import write_dataset
from tillhouse.sources.scratch import materialize

_RESERVED_COLUMNS = ("doc_id", "size", "shard", "slot")


def shard_documents(
    docs: DataFrame,
    shard_count: int,
    links: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``shard``, ``slot`` (contiguous from 0 per shard) and the columns in ``keep``.

    Documents with identical text are linked to the first occurrence. ``links`` may add pairs of ids, such as
    hyperlinks; each id resolves to the first row that has it, and unknown ids are ignored. Balance takes
    priority: a group that is too large for one shard is split.

    ``size`` is the text's UTF-8 byte length plus one, with null text treated as empty. Documents are never split.
    Rows with null or duplicate ids each get a slot. The result does not depend on partitioning. The four columns
    above replace any columns of the same name, and empty input returns no rows.
    """
    text = coalesce("text", lit(""))
    size = (octet_length(text).cast("long") + 1).alias("size")
    row = struct(
        "doc_id", size, *(name for name in keep if name not in _RESERVED_COLUMNS)
    ).alias("row")
    digest = unhex(sha2(text, 256)).alias("digest")
    row_id = monotonically_increasing_id().alias("serial")
    doc_metadata = materialize(docs.select("doc_id", size, row, digest, row_id))
    nodes = with_dense_key(doc_metadata, ["digest", "doc_id", "serial"], "node")

    edges = lookup_join(
        nodes.select("digest", "node"),
        _representative_nodes(nodes, "digest", at_least=2),
        "digest",
        "inner",
    )
    edges = edges.select("node", "first")
    if links is not None:
        edges = edges.union(
            _map_links_to_nodes(
                links, _representative_nodes(nodes, "doc_id", at_least=1)
            )
        )
    assignments = assign_balanced_shards(nodes, edges, shard_count)

    numbered = with_dense_key(
        materialize(nodes.select("node", "row").join(assignments, "node")),
        ["shard", "node"],
        "place",
    )
    shard_starts = numbered.groupBy("shard").agg(F.min("place").alias("start"))
    slot = (col("place") - col("start")).alias("slot")
    return numbered.join(broadcast(shard_starts), "shard").select(
        "row.*", "shard", slot
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one partition directory per shard. Multiple tasks can write a shard, and its files are ordered by slot."""
    write_dataset(sharded.orderBy("shard", "slot"), path, partition_by=["shard"])


def _representative_nodes(nodes: DataFrame, key: str, at_least: int) -> DataFrame:
    groups = nodes.groupBy(key).agg(
        F.min("node").alias("first"), count("*").alias("members")
    )
    return materialize(groups.filter(col("members") >= at_least).drop("members"))


def _map_links_to_nodes(links: DataFrame, node_lookup: DataFrame) -> DataFrame:
    id_type = node_lookup.schema["doc_id"].dataType
    edges = links.toDF("left", "right").select(
        col("left").cast(id_type), col("right").cast(id_type)
    )
    for endpoint in ("left", "right"):
        edges = materialize(
            lookup_join(
                edges, node_lookup.toDF(endpoint, f"{endpoint}_node"), endpoint, "inner"
            )
        )
    return edges.select("left_node", "right_node")
