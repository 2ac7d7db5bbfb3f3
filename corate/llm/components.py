"""Connected components of links between numbers: within a task in NumPy, and across the cluster by joins."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.llm.frames import materialize
from corate.llm.joins import salted_join


def local_connected_components(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links, given as two rows, by one from each node to the smallest node that it is connected with."""
    nodes, ends = np.unique(links.ravel(), return_inverse=True)
    label = np.arange(len(nodes))
    ends = ends.reshape(2, -1)
    while (ends := ends[:, ends[0] != ends[1]]).size:
        np.minimum.at(label, ends.max(axis=0), ends.min(axis=0))
        while not np.array_equal(label, label[label]):
            label = label[label]
        ends = label[ends]
    moved = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[moved], nodes[label[moved]]


def connected_components(links: DataFrame) -> DataFrame:
    """Turn links from ``node`` to a smaller ``root`` into one link per node to the smallest of its component.

    That smallest node itself has no row. Large-star and small-star steps alternate (Kiveris et al., SoCC 2014), so
    long chains take few passes. Minima are aggregated partially and joined back with a salt, so no task ever gets a
    large neighbourhood whole.
    """
    links = materialize(links.distinct())
    while not _is_star_forest(links):
        # Large star: the larger neighbours of each node move to the smallest node around it.
        above = _min_root_per_node(links).toDF("root", "lowest")
        moved = salted_join(links, above, ["root"], ["node"], "left")
        moved = materialize(
            moved.select("node", F.coalesce("lowest", "root").alias("root"))
        )
        # Small star: each node and its smaller neighbours move to the smallest of them.
        around = salted_join(moved, _min_root_per_node(moved), ["node"], ["root"])
        mover = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
            F.col("root")
        )
        links = materialize(
            around.select(mover.alias("node"), F.col("lowest").alias("root")).distinct()
        )
    return links


def _min_root_per_node(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(links: DataFrame) -> bool:
    """Whether no node has two roots, or both has one and is one."""
    ends = links.select(F.posexplode(F.array("root", "node")).alias("has_root", "end"))
    degrees = ends.groupBy("end").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("has_root") == 1) & (F.col("degree") > 1)).isEmpty()
