"""Vector and graph jobs over the embeddings table: scores, links, properties, layers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import vectors
from ..operators import graph, layers, similarity
from ..session import fresh_dir
from ..sources.catalog import read_table

ID = "vec_id"
VEC = "embedding"
EDGE_THRESHOLD = 0.3
DISSIMILAR_THRESHOLD = -0.3
TOP_K = 10
QUERY_COUNT = 5


def _embeddings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "embeddings")


def cosine_scores(spark: SparkSession, root: str, queries: int = QUERY_COUNT) -> DataFrame:
    """Every embedding scored against the few query rows with the smallest ids.

    The query vectors (a fixed, small number) travel as literals, so each
    row computes its scores in place: no join and no shuffle.
    """
    df = _embeddings(spark, root)
    picked = df.orderBy(ID).limit(queries).select(ID, VEC).collect()
    scored = []
    for r in picked:
        if r[VEC] is None:
            qv = F.lit(None).cast("array<double>")
        else:
            qv = F.array(*[F.lit(float(x)) for x in r[VEC]])
        scored.append(F.struct(F.lit(int(r[ID])).cast("long").alias("query_id"),
                               vectors.cosine(vectors.as_doubles(VEC), qv).alias("cosine")))
    return df.select(ID, F.explode(F.array(*scored)).alias("s")).select(
        "s.query_id", ID, "s.cosine")


_VEC_CTES = """
e AS (SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings WHERE embedding IS NOT NULL),
nrm AS (SELECT vec_id, v, sqrt(list_dot_product(v, v)) AS n FROM e),
pairs AS (SELECT a.vec_id AS src, b.vec_id AS dst,
                 CASE WHEN a.n = 0 OR b.n = 0 THEN 0.0
                      ELSE list_dot_product(a.v, b.v) / (a.n * b.n) END AS w
          FROM nrm a JOIN nrm b ON a.vec_id < b.vec_id),
sim AS (SELECT src, dst, w FROM pairs WHERE abs(w) > 0.3),
dir AS (SELECT src, dst FROM sim UNION ALL SELECT dst AS src, src AS dst FROM sim),
cells AS (SELECT vec_id, unnest(v) AS x, generate_subscripts(v, 1) AS d FROM e)
"""

COSINE_SCORES_SQL = """
WITH q AS (SELECT vec_id AS query_id, embedding::DOUBLE[] AS qv FROM embeddings
           ORDER BY vec_id LIMIT 5)
SELECT q.query_id, t.vec_id,
  CASE WHEN sqrt(list_dot_product(t.embedding::DOUBLE[], t.embedding::DOUBLE[]))
            * sqrt(list_dot_product(q.qv, q.qv)) > 0
       THEN list_dot_product(t.embedding::DOUBLE[], q.qv)
            / (sqrt(list_dot_product(t.embedding::DOUBLE[], t.embedding::DOUBLE[]))
               * sqrt(list_dot_product(q.qv, q.qv)))
       ELSE 0.0 END AS cosine
FROM q CROSS JOIN embeddings t
"""


def standardized_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings centred and scaled per dimension (population std)."""
    df = _embeddings(spark, root)
    return vectors.standardize(df, VEC, out="vector").select(ID, "vector")


STANDARDIZED_EMBEDDINGS_SQL = """
WITH e AS (SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings WHERE embedding IS NOT NULL),
cells AS (SELECT vec_id, unnest(v) AS x, generate_subscripts(v, 1) AS d FROM e),
st AS (SELECT d, avg(x) AS m, stddev_pop(x) AS sd FROM cells GROUP BY d)
SELECT vec_id, list(CASE WHEN sd > 1e-12 * greatest(1.0, abs(m)) THEN (x - m) / sd ELSE 0.0 END
                    ORDER BY d) AS vector
FROM cells JOIN st USING (d) GROUP BY vec_id
UNION ALL SELECT vec_id, NULL AS vector FROM embeddings WHERE embedding IS NULL
"""


def similarity_graph(df: DataFrame, threshold: float = EDGE_THRESHOLD) -> graph.Graph:
    """Every row a vertex; edges where |cosine| exceeds the threshold."""
    edges = similarity.similarity_edges(df, threshold, ID, VEC, mode="abs_above")
    return graph.Graph(df.select(F.col(ID).cast("long").alias("id")), edges)


def similarity_edges(spark: SparkSession, root: str) -> DataFrame:
    """Edges between embeddings with |cosine| > 0.3, saved with a vertex table."""
    g = similarity_graph(_embeddings(spark, root))
    path = fresh_dir(spark, "similarity-graph")
    g.save(path)
    return graph.Graph.load(spark, path).edges


SIMILARITY_EDGES_SQL = "WITH " + _VEC_CTES + "SELECT src, dst, w AS weight FROM sim"


def dissimilarity_edges(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted pairs whose signed cosine is below -0.3."""
    edges = similarity.similarity_edges(_embeddings(spark, root), DISSIMILAR_THRESHOLD,
                                        ID, VEC, mode="below")
    return edges.select("src", "dst")


DISSIMILARITY_EDGES_SQL = "WITH " + _VEC_CTES + "SELECT src, dst FROM pairs WHERE w < -0.3"


def similar_topk(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding's ten nearest others by |cosine| above 0.3."""
    return similarity.top_k_similar(_embeddings(spark, root), TOP_K, EDGE_THRESHOLD, ID, VEC)


SIMILAR_TOPK_SQL = "WITH " + _VEC_CTES + """,
both_ways AS (SELECT src AS vec_id, dst AS other_id, w FROM pairs WHERE abs(w) > 0.3
              UNION ALL SELECT dst, src, w FROM pairs WHERE abs(w) > 0.3),
r AS (SELECT vec_id, other_id, w,
             row_number() OVER (PARTITION BY vec_id ORDER BY abs(w) DESC, other_id) AS rank
      FROM both_ways)
SELECT vec_id, rank::INTEGER AS rank, other_id, w AS cosine FROM r WHERE rank <= 10
"""


def labelled_vertices(spark: SparkSession, root: str) -> DataFrame:
    """Embedding vertices carrying their label as the string property v_label."""
    df = _embeddings(spark, root)
    vertices = df.select(F.col(ID).cast("long").alias("id"))
    return graph.attach_properties(vertices, df.select(ID, "label"), ID)


LABELLED_VERTICES_SQL = "SELECT vec_id AS id, CAST(label AS VARCHAR) AS v_label FROM embeddings"


def embedding_graph_summary(spark: SparkSession, root: str) -> DataFrame:
    """Vertex, edge, feature-width and class counts of the similarity graph."""
    df = _embeddings(spark, root)
    g = similarity_graph(df)
    return graph.graph_summary(g.vertices, g.edges, df, VEC, "label")


EMBEDDING_GRAPH_SUMMARY_SQL = "WITH " + _VEC_CTES + """
SELECT (SELECT count(*) FROM embeddings) AS vertices, (SELECT count(*) FROM sim) AS edges,
       (SELECT max(len(embedding))::INTEGER FROM embeddings) AS features,
       (SELECT count(DISTINCT label) FROM embeddings) AS classes
"""


def graph_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Save the labelled similarity graph and load it back; the edges are returned."""
    df = _embeddings(spark, root)
    g = similarity_graph(df)
    g = graph.Graph(graph.attach_properties(g.vertices, df.select(ID, "label"), ID), g.edges)
    path = fresh_dir(spark, "graph-roundtrip")
    g.save(path)
    return graph.Graph.load(spark, path).edges


GRAPH_ROUNDTRIP_SQL = SIMILARITY_EDGES_SQL


def _layer_inputs(spark: SparkSession, root: str
                  ) -> tuple[DataFrame, DataFrame, similarity.Links]:
    df = _embeddings(spark, root)
    nodes_all = df.select(F.col(ID).cast("long").alias(ID),
                          vectors.as_doubles(VEC).alias("x"))
    nodes = nodes_all.filter(F.col("x").isNotNull())
    return nodes_all, nodes, similarity.Links(df, EDGE_THRESHOLD, ID, VEC)


def _keep_all(nodes_all: DataFrame, res: DataFrame, out: str = "h") -> DataFrame:
    return nodes_all.select(ID).join(res, ID, "left").select(ID, out)


def neighbor_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each embedding and its similarity neighbours."""
    nodes_all, nodes, edges = _layer_inputs(spark, root)
    return _keep_all(nodes_all, layers.neighbor_mean(nodes, edges, ID))


NEIGHBOR_MEAN_SQL = "WITH " + _VEC_CTES + """,
msgs AS (SELECT dir.dst AS vec_id, c.d, c.x FROM dir JOIN cells c ON c.vec_id = dir.src
         UNION ALL SELECT vec_id, d, x FROM cells),
agg AS (SELECT vec_id, d, avg(x) AS h FROM msgs GROUP BY vec_id, d),
res AS (SELECT vec_id, list(h ORDER BY d) AS h FROM agg GROUP BY vec_id)
SELECT t.vec_id, res.h FROM embeddings t LEFT JOIN res ON t.vec_id = res.vec_id
"""


def gcn_conv(spark: SparkSession, root: str) -> DataFrame:
    """Symmetric-normalized graph convolution of the embeddings, identity weights."""
    nodes_all, nodes, edges = _layer_inputs(spark, root)
    return _keep_all(nodes_all, layers.gcn_conv(nodes, edges, ID))


GCN_CONV_SQL = "WITH " + _VEC_CTES + """,
deg AS (SELECT e.vec_id, 1 + (SELECT count(*) FROM dir WHERE dir.dst = e.vec_id) AS k FROM e),
msgs AS (SELECT dir.dst AS vec_id, c.d, c.x / sqrt(dj.k * di.k) AS x
         FROM dir JOIN cells c ON c.vec_id = dir.src
         JOIN deg dj ON dj.vec_id = dir.src JOIN deg di ON di.vec_id = dir.dst
         UNION ALL SELECT c.vec_id, c.d, c.x / di.k FROM cells c JOIN deg di USING (vec_id)),
agg AS (SELECT vec_id, d, sum(x) AS h FROM msgs GROUP BY vec_id, d),
res AS (SELECT vec_id, list(h ORDER BY d) AS h FROM agg GROUP BY vec_id)
SELECT t.vec_id, res.h FROM embeddings t LEFT JOIN res ON t.vec_id = res.vec_id
"""


def graph_conv(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding plus the sum of its neighbours', identity weights."""
    nodes_all, nodes, edges = _layer_inputs(spark, root)
    return _keep_all(nodes_all, layers.graph_conv(nodes, edges, ID))


GRAPH_CONV_SQL = "WITH " + _VEC_CTES + """,
msgs AS (SELECT dir.dst AS vec_id, c.d, c.x FROM dir JOIN cells c ON c.vec_id = dir.src
         UNION ALL SELECT vec_id, d, x FROM cells),
agg AS (SELECT vec_id, d, sum(x) AS h FROM msgs GROUP BY vec_id, d),
res AS (SELECT vec_id, list(h ORDER BY d) AS h FROM agg GROUP BY vec_id)
SELECT t.vec_id, res.h FROM embeddings t LEFT JOIN res ON t.vec_id = res.vec_id
"""


def attention_vector(width: int, value: float = 0.01) -> np.ndarray:
    """``value`` for the receiving half and ``-value`` for the sending half."""
    return np.concatenate([np.full(width, value), np.full(width, -value)])[None, :]


def graph_attention(spark: SparkSession, root: str) -> DataFrame:
    """One-head attention over each embedding's neighbourhood, identity weights."""
    nodes_all, nodes, edges = _layer_inputs(spark, root)
    width = int(nodes.select(F.max(F.size("x"))).first()[0] or 0)
    return _keep_all(nodes_all, layers.graph_attention(
        nodes, edges, attention_vector(width), ID))


GRAPH_ATTENTION_SQL = "WITH " + _VEC_CTES + """,
sc AS (SELECT vec_id, 0.01 * list_sum(v) AS sl, -0.01 * list_sum(v) AS sr FROM e),
nb AS (SELECT src, dst FROM dir UNION ALL SELECT vec_id, vec_id FROM e),
sc2 AS (SELECT nb.src, nb.dst, CASE WHEN di.sl + dj.sr > 0 THEN di.sl + dj.sr
                                    ELSE 0.2 * (di.sl + dj.sr) END AS ev
        FROM nb JOIN sc di ON di.vec_id = nb.dst JOIN sc dj ON dj.vec_id = nb.src),
mx AS (SELECT dst, max(ev) AS m FROM sc2 GROUP BY dst),
wt AS (SELECT sc2.src, sc2.dst, exp(sc2.ev - mx.m) AS w FROM sc2 JOIN mx USING (dst)),
tot AS (SELECT dst, sum(w) AS s FROM wt GROUP BY dst),
agg AS (SELECT wt.dst AS vec_id, c.d, sum(wt.w * c.x) / any_value(tot.s) AS h
        FROM wt JOIN cells c ON c.vec_id = wt.src JOIN tot ON tot.dst = wt.dst
        GROUP BY wt.dst, c.d),
res AS (SELECT vec_id, list(h ORDER BY d) AS h FROM agg GROUP BY vec_id)
SELECT t.vec_id, res.h FROM embeddings t LEFT JOIN res ON t.vec_id = res.vec_id
"""


def seeded_weights(shape: tuple[int, ...], seed: int) -> np.ndarray:
    """Glorot-uniform weights from a fixed seed."""
    rng = np.random.default_rng(seed)
    limit = np.sqrt(6.0 / sum(shape[-2:])) if len(shape) >= 2 else 0.1
    return rng.uniform(-limit, limit, size=shape)


def argmax_index(c: str):
    """Index of the largest value, the smallest index on ties."""
    return (F.array_position(F.col(c), F.array_max(F.col(c))) - 1).cast("int")


def gnn_scores(nodes: DataFrame, edges: DataFrame | similarity.Links, layer: str, params: dict,
               id_col: str = ID) -> DataFrame:
    """Two layers of ``layer`` ("GCN", "GraphConv" or "GAT"), relu between; logits and argmax."""
    def apply(n: DataFrame, p: dict, x: str) -> DataFrame:
        if layer == "GCN":
            return layers.gcn_conv(n, edges, id_col, x, p["weight"], p.get("bias"))
        if layer == "GraphConv":
            return layers.graph_conv(n, edges, id_col, x, p["weight_self"],
                                     p["weight_neigh"], p.get("bias"))
        if layer == "GAT":
            return layers.graph_attention(n, edges, p["attention"], id_col, x, p["weight"],
                                          p.get("bias"), heads=p.get("heads", 1))
        raise ValueError(f"unknown layer {layer!r}")
    h1 = apply(nodes, params["layer1"], "x")
    # Stored, since the next layer reads it several times.
    h1 = h1.select(id_col, layers.relu("h").alias("x")).checkpoint()
    out = apply(h1, params["layer2"], "x")
    return out.select(id_col, F.col("h").alias("logits"), argmax_index("h").alias("prediction"))


def gnn_predictions(spark: SparkSession, root: str, layer: str = "GCN",
                    hidden: int = 16, seed: int = 42) -> DataFrame:
    """Two-layer GCN logits for every embedding under fixed seeded weights."""
    nodes_all, nodes, edges = _layer_inputs(spark, root)
    stats = _embeddings(spark, root).agg(F.max(F.size(VEC)).alias("f"),
                                         F.count_distinct("label").alias("c")).first()
    f, c = int(stats["f"]), max(1, int(stats["c"]))
    params = {"layer1": {"weight": seeded_weights((hidden, f), seed),
                         "bias": np.zeros(hidden)},
              "layer2": {"weight": seeded_weights((c, hidden), seed + 1),
                         "bias": np.zeros(c)}}
    res = gnn_scores(nodes, edges, layer, params)
    return nodes_all.select(ID).join(res, ID, "left")


def _embedding_graph(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    df = _embeddings(spark, root)
    g = similarity_graph(df)
    return g.vertices, graph.both_directions(g.edges.select("src", "dst"))


def embedding_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Degree-corrected block-model communities of the embedding similarity graph."""
    from ..operators import communities
    v, e = _embedding_graph(spark, root)
    return communities.fit_blocks(v, e)[0]


def embedding_block_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Nested block partitions of the embedding similarity graph, level by level."""
    from ..operators import communities
    v, e = _embedding_graph(spark, root)
    return communities.nested_blocks(v, e)


#: For each head, the weight of a vertex's own entries and of its neighbour's.
HEADS = ((-0.2, 0.3), (0.1, -0.1))


def embedding_attention(spark: SparkSession, root: str, width: int = 64) -> DataFrame:
    """Attention of every embedding to its similarity neighbours, each head seeing half its entries.

    Embeddings that are not ``width`` finite numbers are left out.
    """
    x = vectors.as_doubles(VEC)
    whole = _embeddings(spark, root).where((F.size(x) == width) & F.forall(
        x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    half = width // len(HEADS)
    sums = [F.aggregate(F.slice(x, 1 + k * half, half), F.lit(0.0), lambda a, v: a + v)
            for k in range(len(HEADS))]
    nodes = whole.select(F.col(ID).cast("long").alias(ID),
                         F.array(*[s * p for s, (p, _) in zip(sums, HEADS)]).alias("own"),
                         F.array(*[s * q for s, (_, q) in zip(sums, HEADS)]).alias("other"))
    return layers.attention_weights(nodes, similarity.Links(whole, EDGE_THRESHOLD, ID, VEC), ID)
