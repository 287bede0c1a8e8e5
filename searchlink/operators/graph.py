"""Connected components of an edge table, as iterated DataFrame joins.

Every vertex starts labelled with its own id. A round gives each vertex the smallest label
among itself and its neighbours, then jumps each label to its label's label (pointer
jumping), which roughly halves the remaining distance to the component minimum. Labels only
ever decrease, so the rounds end by themselves, when no label changes. Each round's labels are
checkpointed to the shared checkpoint folder, so lineage stays short and a lost executor
recomputes one round only. The final label of a vertex is the smallest id of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import checkpoint_dir


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every vertex of ``vertices(id)``; ``edges(src, dst)`` are
    undirected and may repeat. ``component`` is the smallest id in the component."""
    checkpoint_dir(vertices.sparkSession)
    und = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    und = und.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = vertices.select("id").distinct().withColumn("label", F.col("id")).checkpoint()
    while True:
        neighbours = und.join(labels.select(F.col("id").alias("src"), F.col("label").alias("near")), "src")
        smallest = neighbours.groupBy(F.col("dst").alias("id")).agg(F.min("near").alias("near"))
        hooked = labels.join(smallest, "id", "left").select(
            "id", F.col("label").alias("old"), F.least("label", F.coalesce("near", "label")).alias("label")
        )
        jumps = labels.select(F.col("id").alias("label"), F.col("label").alias("beyond"))
        moved = hooked.join(jumps, "label", "left").select(
            "id", F.least("label", F.coalesce("beyond", "label")).alias("label"), "old"
        ).checkpoint()
        labels = moved.select("id", "label")
        if moved.where(F.col("label") != F.col("old")).isEmpty():
            return labels.withColumnRenamed("label", "component")
