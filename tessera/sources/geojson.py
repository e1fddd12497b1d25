"""GeoJSON feature reader: attributes as columns, geometry as WKB.

Two layouts are read:

* newline-delimited features (one Feature per line), split across tasks by
  Spark's text reader like any line-oriented file;
* FeatureCollection files, read whole and exploded into one row per feature,
  then redistributed so parsing and WKB encoding run on every core; or,
  with :func:`read_geojson_collections`, split by feature byte ranges so no
  task holds a whole large file as one row.

Each feature's ``geometry`` is kept as raw JSON text while properties are
parsed with an inferred schema, so Polygon and MultiPolygon features (whose
coordinate arrays nest to different depths) mix freely. Geometries become
little-endian 2-D WKB in Arrow batches; a null geometry stays null.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..geometry import wkb as W
from ..operators.partitioning import spread

_KINDS = {"Point": 0, "LineString": 1, "Polygon": 2, "MultiPoint": 1, "MultiLineString": 2, "MultiPolygon": 3}


def geojson_geometry_to_wkb(text: str | None) -> bytes | None:
    """GeoJSON geometry object text -> little-endian 2-D WKB."""
    if text is None:
        return None
    g = json.loads(text)
    if g is None:
        return None
    kind, c = g["type"], g["coordinates"]

    def arr(pts):
        a = np.asarray(pts, dtype=float).reshape(-1, len(pts[0]) if len(pts) else 2)
        return a[:, :2] if len(a) else np.zeros((0, 2))
    if kind == "Point":
        parts = [np.asarray(c, dtype=float)[:2].reshape(1, 2)] if c else []
    elif kind in ("LineString", "MultiPoint"):
        parts = [arr(c)] if kind == "LineString" else [np.asarray(p, dtype=float)[:2].reshape(1, 2) for p in c]
    elif kind == "Polygon":
        parts = [[arr(r) for r in c]] if c else []
    elif kind == "MultiLineString":
        parts = [arr(p) for p in c]
    elif kind == "MultiPolygon":
        parts = [[arr(r) for r in poly] for poly in c]
    else:
        raise ValueError(f"unsupported GeoJSON geometry {kind!r}")
    return W.encode(W.Geometry(kind, parts))


@F.pandas_udf(T.BinaryType())
def _to_wkb(s: pd.Series) -> pd.Series:
    return pd.Series([geojson_geometry_to_wkb(t) for t in s], dtype=object)


def feature_texts(spark: SparkSession, path: str, line_delimited: bool) -> DataFrame:
    """One row per feature, column ``value`` holding the feature's JSON."""
    if line_delimited:
        lines = spark.read.text(path)
        return lines.where(F.trim("value") != "")
    whole = spark.read.text(path, wholetext=True)
    fc = F.from_json("value", "struct<features: array<string>>")
    return whole.select(F.explode(fc.features).alias("value"))


def read_geojson(spark: SparkSession, path: str, line_delimited: bool = False,
                 geometry_col: str = "geom_0") -> DataFrame:
    """Read GeoJSON features: property columns plus ``geometry_col`` (WKB)."""
    return _parse_features(spark, spread(feature_texts(spark, path, line_delimited)), geometry_col)


def _parse_features(spark: SparkSession, feats: DataFrame, geometry_col: str) -> DataFrame:
    inferred = spark.read.json(feats.rdd.map(lambda r: r[0])).schema
    props = inferred["properties"].dataType if "properties" in inferred.names else T.StructType([])
    schema = T.StructType([T.StructField("properties", props), T.StructField("geometry", T.StringType())])
    parsed = feats.select(F.from_json("value", schema).alias("_f"))
    cols = [F.col(f"_f.properties.{f.name}").alias(f.name) for f in props.fields]
    return parsed.select(*cols, _to_wkb(F.col("_f.geometry")).alias(geometry_col))


# ------------------------------------------------- split FeatureCollections

_TOKEN = re.compile(rb'"(?:[^"\\]|\\.)*"|[\[\]{}]')


def feature_spans(data: bytes) -> list[tuple[int, int]]:
    """Byte ranges of the objects directly inside the collection's top-level
    array member (the features), found by tracking brackets outside
    strings. Other top-level members (``bbox``, ``crs``) are skipped."""
    spans, stack, start = [], [], None
    for m in _TOKEN.finditer(data):
        tok = m.group()
        c = tok[:1]
        if c == b'"':
            continue
        if c in (b"{", b"["):
            if c == b"{" and len(stack) == 2 and stack[1] == b"[" and stack[0] == b"{":
                start = m.start()
            stack.append(c)
        else:
            stack.pop()
            if c == b"}" and len(stack) == 2 and stack[1] == b"[" and start is not None:
                spans.append((start, m.end()))
                start = None
    return spans


def _spans(batches):
    for pdf in batches:
        rows = []
        for path in pdf["path"]:
            local = path.replace("file:", "")
            with open(local, "rb") as f:
                data = f.read()
            rows.extend((local, a, b - a) for a, b in feature_spans(data))
        yield pd.DataFrame(rows, columns=["file", "offset", "length"])


def _features(batches):
    for pdf in batches:
        out = []
        for file, grp in pdf.groupby("file", sort=False):
            with open(file, "rb") as f:
                for off, ln in zip(grp["offset"], grp["length"]):
                    f.seek(int(off))
                    out.append(f.read(int(ln)).decode("utf-8"))
        yield pd.DataFrame({"value": out})


def read_geojson_collections(spark: SparkSession, path: str, geometry_col: str = "geom_0",
                             glob: str = "*") -> DataFrame:
    """FeatureCollection files read in parallel: one light task per file
    finds each feature's byte range, the ranges are redistributed, and the
    features are read by seeking and parsed on every core."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path")
    spans = spread(files, "path").mapInPandas(_spans, "file string, offset long, length long")
    feats = spread(spans, "file", "offset").mapInPandas(_features, "value string")
    return _parse_features(spark, feats, geometry_col)
