"""trialgraph: Spark jobs for clinical-trial registries and other record collections.

The package turns a registry of studies and their child tables into wide
per-study rows, profiles every column into a role, embeds the free text,
links similar studies into a graph and trains node classifiers on it.
Every step is a DataFrame job, so the same code runs on a laptop and on a
cluster.
"""

__version__ = "0.1.0"
