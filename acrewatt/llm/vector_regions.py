"""Cluster vectors into regions by cosine similarity, so a query does not have to probe every shard of an index."""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acrewatt.llm.batches import to_list_array
from acrewatt.llm.vectors import to_matrix, units

# Approximate limits on the number of vectors and components in the random sample used to fit centroids.
SAMPLE_ROWS = 2**17
_SAMPLE_COMPONENTS = 2**23

_SAMPLES_PER_REGION = 64
_KMEANS_ITERATIONS = 12
_BATCH_ROWS = 1024

# A region id is its dimensionality times this value, plus its index among the regions of that dimensionality.
_IDS_PER_DIMENSIONALITY = 2**32


class _Centroids(NamedTuple):
    """The ids, centroids and vector counts of the regions for one dimensionality."""

    ids: np.ndarray
    directions: np.ndarray
    sizes: np.ndarray


@dataclass(frozen=True)
class Regions:
    """Centroids keyed by dimensionality. If a dimensionality has no centroids, its vectors form a single region."""

    centres: dict[int, _Centroids]

    @classmethod
    def fit(
        cls, vectors: DataFrame, rows_per_region: int, sample_rows: int = SAMPLE_ROWS
    ) -> Self:
        """Fit regions of about `rows_per_region` valid vectors, or fewer, larger ones if the sample is too small."""
        num_rows, num_components = vectors.agg(
            F.count("*"), F.sum("dimensions")
        ).first()
        if num_rows <= rows_per_region:
            return cls({})
        fraction = min(
            _SAMPLES_PER_REGION / rows_per_region,
            sample_rows / num_rows,
            _SAMPLE_COMPONENTS / num_components,
        )
        uniform_hash = (
            F.shiftrightunsigned(F.xxhash64("embedding", "vec_id"), 11) / 2**53
        )
        sample = (
            vectors.filter(uniform_hash < fraction)
            .select("dimensions", "embedding")
            .distinct()
            .toArrow()
        )
        centroids_by_dim = {}
        for dim, group in _group_by_dimensions(sample).items():
            if (count := len(group) // _SAMPLES_PER_REGION) > 1:
                centroids = _spherical_kmeans(
                    units(np.unique(to_matrix(group["embedding"]), axis=0)), count
                )
                centroids_by_dim[dim] = _Centroids(
                    dim * _IDS_PER_DIMENSIONALITY + np.arange(count),
                    centroids,
                    np.ones(count),
                )
        return cls(centroids_by_dim)

    @classmethod
    def of_index(cls, index: DataFrame) -> Self:
        """Load the regions an index was built with. The sample size limit also bounds the number of regions."""
        regions = index.filter("size(centre) > 0").groupBy(
            "dimensions", "region", "centre"
        )
        region_stats = (
            regions.agg(F.expr("sum(size(ids)) AS size")).toArrow().sort_by("region")
        )
        return cls(
            {
                dim: _Centroids(
                    group["region"].to_numpy(),
                    to_matrix(group["centre"]),
                    group["size"].to_numpy(),
                )
                for dim, group in _group_by_dimensions(region_stats).items()
            }
        )

    @property
    def count(self) -> int:
        """The maximum number of regions a query can probe."""
        return max(
            (len(centroids.ids) for centroids in self.centres.values()), default=1
        )

    def centre(self, region_id: int) -> np.ndarray:
        """Return a region's centroid, or an empty array if it is the only region of its dimensionality."""
        centroids = self.centres.get(region_id // _IDS_PER_DIMENSIONALITY)
        return (
            centroids.directions[centroids.ids == region_id]
            if centroids
            else np.empty(0, np.float32)
        )

    def place(
        self, vectors: DataFrame, num_probes: int = 1, min_rows: int = 0
    ) -> DataFrame:
        """Explode each valid vector into its `num_probes` nearest regions, adding `region` and zero-based rank `probe`.

        If those regions hold fewer than `min_rows` vectors, the next nearest are added until the minimum is met.
        """

        def find_nearest_regions(embeddings: pa.Array) -> pa.Array:
            batches = (
                embeddings[start : start + _BATCH_ROWS]
                for start in range(0, len(embeddings), _BATCH_ROWS)
            )
            return pa.concat_arrays(
                [self._nearest(batch, num_probes, min_rows) for batch in batches]
            )

        default_region = F.array(F.col("dimensions") * _IDS_PER_DIMENSIONALITY)
        region_ids = (
            F.arrow_udf(find_nearest_regions, "array<bigint>").asNondeterministic()(
                "embedding"
            )
            if self.centres
            else default_region
        )
        return vectors.select("*", F.posexplode(region_ids).alias("probe", "region"))

    def _nearest(
        self, embeddings: pa.Array, num_probes: int, min_rows: int
    ) -> pa.Array:
        dims = embeddings.value_lengths().to_numpy().astype(np.int64)
        region_ids = np.zeros((len(dims), self.count), np.int64)
        region_ids[:, 0] = dims * _IDS_PER_DIMENSIONALITY
        for dim in self.centres.keys() & set(dims.tolist()):
            (ids, centroids, sizes), dim_mask = self.centres[dim], dims == dim
            order = np.argsort(
                -units(to_matrix(embeddings.filter(dim_mask))) @ centroids.T, axis=1
            )
            rows_before = np.cumsum(sizes[order], axis=1) - sizes[order]
            is_probed = (np.arange(len(ids)) < num_probes) | (rows_before < min_rows)
            region_ids[dim_mask, : len(ids)] = np.where(is_probed, ids[order], 0)
        return to_list_array(
            region_ids[region_ids > 0], np.count_nonzero(region_ids, axis=1)
        )


def _group_by_dimensions(table: pa.Table) -> dict[int, pa.Table]:
    dims = pc.unique(table["dimensions"]).to_pylist()
    return {dim: table.filter(pc.equal(table["dimensions"], dim)) for dim in dims}


def _spherical_kmeans(sample: np.ndarray, count: int) -> np.ndarray:
    """Fit `count` unit-length centroids with spherical k-means. An empty cluster keeps its previous centroid."""
    centroids = sample[
        np.random.default_rng(0).choice(len(sample), count, replace=False)
    ]
    batches = np.array_split(sample, len(sample) // _BATCH_ROWS + 1)
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        for batch in batches:
            np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
        centroids = units(np.where(sums.any(axis=1, keepdims=True), sums, centroids))
    return centroids
