"""PageRank over a weighted edge list, iterated as DataFrame joins.

The normalized edge list and the node list are written once; every iteration
joins the current rank vector to the edges, sums contributions per
destination and writes the new rank vector as a small Parquet table below the
session's checkpoint folder.  Reading it back gives the next iteration a plan
that starts at a file scan, so neither the plan nor the work grows with the
iteration count.  Dangling nodes spread their rank uniformly, the teleport is
uniform, and the loop stops when the L1 change falls below the tolerance.
Iteration folders are removed once superseded; the final ranks stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import fresh_dir


def _fs(spark, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def pagerank(
    edges: DataFrame,
    nodes: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-9,
    max_iter: int = 500,
) -> DataFrame:
    """``edges``: src, dst, w (weight > 0); ``nodes``: node.  Returns node, rank."""
    spark = edges.sparkSession
    root = fresh_dir(spark, "pagerank")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def stage(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    norm = stage(
        edges.join(out_w, "src").select(
            F.col("src").alias("node"), "dst", (F.col("w") / F.col("out_w")).alias("share")
        ).repartition(parts, "node"),
        "edges",
    )
    all_nodes = (
        nodes.select("node")
        .unionByName(norm.select("node"))
        .unionByName(norm.select(F.col("dst").alias("node")))
        .distinct()
    )
    base = stage(
        all_nodes.join(norm.select("node").distinct().withColumn("has_out", F.lit(True)), "node", "left")
        .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out"))
        .repartition(parts, "node"),
        "nodes",
    )
    n, dangling_nodes = base.agg(F.count(F.lit(1)), F.count(F.when(~F.col("has_out"), 1))).first()
    if n == 0:
        return base.select("node", F.lit(0.0).alias("rank"))
    ranks = base.select("node", "has_out", F.lit(1.0 / n).alias("rank"))
    dangling = dangling_nodes / n
    previous = None
    for i in range(1, max_iter + 1):
        contrib = norm.join(ranks.select("node", "rank"), "node").groupBy(F.col("dst").alias("node")).agg(
            F.sum(F.col("rank") * F.col("share")).alias("inflow")
        )
        teleport = (1 - damping) / n + damping * dangling / n
        new = (
            base.join(contrib, "node", "left")
            .join(ranks.select("node", F.col("rank").alias("old")), "node")
            .select(
                "node",
                "has_out",
                (F.lit(teleport) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank"),
                "old",
            )
        )
        current = f"iter-{i}"
        new = stage(new, current)
        # One small action per iteration: the L1 change and the next dangling mass.
        delta, dangling = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))),
            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0)),
        ).first()
        ranks = new.drop("old")
        if previous is not None:
            fs, p = _fs(spark, f"{root}/{previous}")
            fs.delete(p, True)
        previous = current
        if delta is not None and delta < tol:
            return ranks.select("node", "rank")
    raise RuntimeError(f"ranks still change by {delta} after {max_iter} iterations")
