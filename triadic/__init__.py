"""Triangle and clustering analytics for graphs stored as Spark edge tables.

Every operator is a plain function from DataFrames to DataFrames built from
Spark SQL expressions, so it composes with ``DataFrame.transform`` and lets
Catalyst and adaptive query execution choose the physical plan.  Operators
accept ``by`` key columns: with ``by=("graph_id",)`` one Spark job measures
every graph of a collection side by side.
"""

from triadic.operators.edges import (
    drop_reciprocal_edges,
    reciprocal_edges,
    simplify,
    symmetrize,
    vertices,
)
from triadic.operators.degree import (
    bin_degree_ranges,
    bin_degrees,
    degree_distribution,
    degrees,
    top_degree_vertices,
    total_wedges,
    wedges_per_bin,
)
from triadic.operators.exact import (
    clustering_ranks,
    edge_triangle_support,
    exact_clustering_profile,
    exact_global_clustering,
    exact_triangle_count,
    local_clustering,
    triangles,
    vertex_triangles,
)
from triadic.operators.sampling import (
    close_wedges,
    edge_triplets,
    sample_centers,
    sample_wedges,
    sampled_neighbors,
)
from triadic.operators.estimate import (
    approx_clustering_profile,
    approx_global_clustering,
    approx_triangle_count,
    estimate_by_bin,
    tally_wedges,
    with_error_bound,
)
from triadic.operators.compare import check_coverage, stack_profiles
from triadic.operators.components import connected_components
from triadic.operators.history import profile_history
from triadic.operators.labels import (
    hash_vertex_ids,
    label_hash_collisions,
    named_vertex_dictionary,
)

__all__ = [
    "approx_clustering_profile",
    "approx_global_clustering",
    "approx_triangle_count",
    "bin_degree_ranges",
    "bin_degrees",
    "check_coverage",
    "close_wedges",
    "connected_components",
    "degree_distribution",
    "degrees",
    "drop_reciprocal_edges",
    "clustering_ranks",
    "edge_triangle_support",
    "edge_triplets",
    "estimate_by_bin",
    "exact_clustering_profile",
    "exact_global_clustering",
    "exact_triangle_count",
    "hash_vertex_ids",
    "label_hash_collisions",
    "local_clustering",
    "named_vertex_dictionary",
    "profile_history",
    "reciprocal_edges",
    "sample_centers",
    "sample_wedges",
    "sampled_neighbors",
    "simplify",
    "stack_profiles",
    "symmetrize",
    "tally_wedges",
    "top_degree_vertices",
    "total_wedges",
    "triangles",
    "vertex_triangles",
    "vertices",
    "wedges_per_bin",
    "with_error_bound",
]
