"""Vector and graph jobs against the SQL that states their rows."""

import pytest

from trialgraph.plans import graphs

from .oracle import assert_same

CASES = [
    (graphs.cosine_scores, graphs.COSINE_SCORES_SQL),
    (graphs.standardized_embeddings, graphs.STANDARDIZED_EMBEDDINGS_SQL),
    (graphs.similarity_edges, graphs.SIMILARITY_EDGES_SQL),
    (graphs.dissimilarity_edges, graphs.DISSIMILARITY_EDGES_SQL),
    (graphs.similar_topk, graphs.SIMILAR_TOPK_SQL),
    (graphs.labelled_vertices, graphs.LABELLED_VERTICES_SQL),
    (graphs.embedding_graph_summary, graphs.EMBEDDING_GRAPH_SUMMARY_SQL),
    (graphs.graph_roundtrip, graphs.GRAPH_ROUNDTRIP_SQL),
    (graphs.neighbor_mean, graphs.NEIGHBOR_MEAN_SQL),
    (graphs.gcn_conv, graphs.GCN_CONV_SQL),
    (graphs.graph_conv, graphs.GRAPH_CONV_SQL),
    (graphs.graph_attention, graphs.GRAPH_ATTENTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_graph_job_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_similarity_edge_count(spark, sf001):
    assert graphs.similarity_edges(spark, sf001).count() == 1984
