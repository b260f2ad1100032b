"""K-means over whole-number vectors, written in Spark's own expressions.

Centroids are literal arrays in the plan. A row's squared distances come from ``zip_with`` and
``aggregate``, the least struct of distance and number names its centroid, and a round's new
centroids come from one sum for each component. No row leaves the JVM, and a round moves one row
of sums for each task and centroid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscope.llm.integer_vectors import floored, is_finite
from cohortscope.llm.storage import stored

#: Largest component whose squared distances fit a long for any usual number of components.
SMALL = 1 << 24
CLUSTER = "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>"
COLUMNS = ("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def literal_arrays(centroids: list[list[int]], kind: str) -> Column:
    """The centroids as one constant, an array of arrays."""
    rows = ("array(" + ", ".join(f"{x}BD" for x in c) + ")" for c in centroids)
    return F.expr(f"array({', '.join(rows)})").cast(f"array<array<{kind}>>")


def squared_distance(vector: Column, centroid: Column, kind: str) -> Column:
    """Sum of the squared differences of two arrays, exact in ``kind``."""
    squares = F.zip_with(vector, centroid, lambda a, b: ((a - b) * (a - b)).cast(kind))
    return F.aggregate(squares, F.lit(0).cast(kind), lambda total, x: (total + x).cast(kind))


def assigned(vectors: DataFrame, centroids: list[list[int]], kind: str) -> DataFrame:
    """Adds ``nearest``, a struct of the distance and number of each vector's centroid."""

    def option(centroid: Column, number: Column) -> Column:
        return F.struct(squared_distance(F.col("vector"), centroid, kind).alias("distance"), number.alias("cluster"))

    return vectors.withColumn("nearest", F.array_min(F.transform(literal_arrays(centroids, kind), option)))


def moved(vectors: DataFrame, centroids: list[list[int]], kind: str) -> list[list[int]]:
    """Centroids after one round: the floored mean of their vectors; empty ones stay."""
    total = [F.sum(F.col("vector")[i]) for i in range(len(centroids[0]))]
    sums = assigned(vectors, centroids, kind).groupBy("nearest.cluster").agg(F.count("*"), *total)
    found = {row[0]: [int(s) // row[1] for s in row[2:]] for row in sums.collect()}
    return [found.get(number, c) for number, c in enumerate(centroids)]


def cluster_vectors(
    table: DataFrame, clusters: int = 16, rounds: int = 3, components: int = 64, scale: int = 64, seed: int = 1
) -> DataFrame:
    """Assign every vector to one of ``clusters`` centroids.

    ``table`` has ``vec_id`` and ``embedding``. Returns ``vec_id, cluster, distance,
    cluster_inertia, inertia, centroid``: the squared distance to the vector's centroid, its sum
    over the cluster and over all, and the centroid itself.

    Components become ``floor(scale * x)``. Centroids start as the vectors whose SHA-256 of
    ``seed:vec_id`` is least, in that order, and move ``rounds`` times to the floored mean of
    their vectors. Ties go to the smaller number; a centroid without vectors stays.

    Vectors with another number of components, null vectors and those with a null or non-finite
    component take no part and get no row. Repeated rows count each. With fewer vectors than
    clusters each starts one; an empty table gives an empty result. Only the centroids and their
    sums, which do not grow with the table, reach the driver.
    """
    spark = table.sparkSession
    usable = is_finite(F.col("embedding")) & (F.size("embedding") == components)
    vectors = stored(table.where(usable).select("vec_id", floored(F.col("embedding"), scale).alias("vector")), "vectors")
    largest = vectors.agg(F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))).first()[0]
    if largest is None:
        return spark.createDataFrame([], f"vec_id {dict(table.dtypes)['vec_id']}, distance bigint, {CLUSTER}").select(*COLUMNS)
    kind = "bigint" if largest < SMALL else "decimal(38,0)"
    vectors = vectors.withColumn("vector", F.col("vector").cast(f"array<{kind}>"))

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(order, "vector").limit(clusters).select("vector").collect()
    centroids = [[int(x) for x in row.vector] for row in first]
    for _ in range(rounds):
        centroids = moved(vectors, centroids, kind)

    nearest = assigned(vectors, centroids, kind).select(
        "vec_id", "nearest.cluster", F.col("nearest.distance").cast("long").alias("distance")
    )
    nearest = stored(nearest, "clusters")
    spread = {row[0]: row[1] for row in nearest.groupBy("cluster").agg(F.sum("distance")).collect()}
    known = [(n, spread[n], sum(spread.values()), centroids[n]) for n in spread]
    return nearest.join(F.broadcast(spark.createDataFrame(known, CLUSTER)), "cluster").select(*COLUMNS)
