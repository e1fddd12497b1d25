"""tessera: grid-cell feature tables from vector layers and rasters on Spark.

Shapes and pixels are cut into grid cells (British National Grid squares or
an equal-area hexagonal grid), then aggregated, pivoted and joined into
labelled feature tables with DataFrame operations. See the README for the
jobs and how to run them.
"""

__version__ = "0.1.0"
