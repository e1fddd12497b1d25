"""UK flood features on British National Grid squares.

Three layers in EPSG:27700 — flood warning areas, outlines of past floods
and agricultural land grades — are cut into grid squares (1 km by default)
and combined into one feature row per square: a flag per flood layer and a
chip count per land grade. Only non-null shapes that parse (either byte
order, Z ignored), are non-empty and are OGC-valid are cut.

Plan notes:

* Exact repeated warning rows (equal ``fid``) are cut once and carry a copy
  count, so a hot group of copies costs one tessellation.
* The three layers are combined with one union and one ``groupBy`` on the
  cell, instead of two full outer joins followed by a pivot.
* Grade columns are discovered from the small per-cell, per-grade table,
  not from the raw layer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geometry import st_describe, st_first_vertex, st_transform_report
from ..functions.grids import bng_reference, bng_reference_xy
from ..operators.components import connected_components
from ..operators.overlay import under_covers
from ..operators.partitioning import spread
from ..operators.tessellate import tessellate_bng
from ..session import cut_lineage
from ..sources.tables import read_layer, save_table

UK_LAYERS = ("warning_areas", "historic_floods", "land_grades")
DEFAULT_RESOLUTION = 3  # 1 km squares


def _distinct_rows(df: DataFrame, key: str, geom: str, extra: list[str]) -> DataFrame:
    """One row per key with its copy count; copies are identical rows.

    The explicit hash partitioning on the key is the aggregation's only
    exchange, and it also spreads the geometry work that follows.
    """
    aggs = [F.count(F.lit(1)).alias("copies"), F.first(geom, ignorenulls=False).alias(geom)]
    aggs += [F.first(c, ignorenulls=False).alias(c) for c in extra]
    return spread(df, key).groupBy(key).agg(*aggs)


def layer_chips(spark: SparkSession, data_dir: str, layer: str, resolution: int = DEFAULT_RESOLUTION,
                with_wkb: bool = True, with_copies: bool = False) -> DataFrame:
    """Chips of one UK layer: one row per distinct feature and cell with a
    positive-area part (``fid, index_id, ix, iy, chip_area, is_core, wkb``;
    ``alc_grade`` for land grades; ``copies`` when asked for)."""
    extra = ["alc_grade"] if layer == "land_grades" else []
    src = read_layer(spark, data_dir, layer, ["fid", "geom_0", *extra])
    if layer == "warning_areas" or with_copies:
        src = _distinct_rows(src, "fid", "geom_0", extra)
        keep = ["fid", *extra, "copies"]
    else:
        keep = ["fid", *extra]
    chips = tessellate_bng(src, "geom_0", resolution, keep, with_wkb=with_wkb,
                           spread=not (layer == "warning_areas" or with_copies))
    cols = ["fid", "index_id", "ix", "iy", "chip_area", "is_core"] + (["wkb"] if with_wkb else []) + extra
    if with_copies:
        cols.append("copies")
    return chips.select(*cols)


def warning_area_chips(spark: SparkSession, data_dir: str, resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    """Every valid warning area cut into grid squares; exact repeats once."""
    return layer_chips(spark, data_dir, "warning_areas", resolution).select(
        "fid", "index_id", "chip_area", "is_core", "wkb")


def historic_flood_chips(spark: SparkSession, data_dir: str, resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    """Every valid past-flood outline cut into grid squares."""
    return layer_chips(spark, data_dir, "historic_floods", resolution).select(
        "fid", "index_id", "chip_area", "is_core", "wkb")


def land_grade_chips(spark: SparkSession, data_dir: str, resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    """Every valid land-grade parcel cut into grid squares, grade carried."""
    return layer_chips(spark, data_dir, "land_grades", resolution).select(
        "fid", "index_id", "chip_area", "is_core", "wkb", "alc_grade")


def grade_column_name(grade: str | None) -> str:
    """Feature column for a grade: spaces become underscores; null -> ``null``."""
    return "null" if grade is None else grade.replace(" ", "_")


def grade_columns(grades: list) -> list[tuple[object, str]]:
    """Map grade values to column names; fails when two names collide."""
    names = {}
    for g in sorted(grades, key=lambda v: (v is None, "" if v is None else v)):
        n = grade_column_name(g)
        if n in names or n in ("index_id", "Flood_warning", "Historical_floods"):
            raise ValueError(f"grade {g!r} collides with another column as {n!r}")
        names[n] = g
    return [(g, n) for n, g in names.items()]


def union_layer_chips(spark: SparkSession, data_dir: str, layers: dict, resolution: int = DEFAULT_RESOLUTION,
                      with_wkb: bool = False) -> DataFrame:
    """Chips of several UK layers from one pass: the layers are unioned
    (tagged by ``layers[name]`` in column ``_layer``), exact copies are
    collapsed per (layer, fid) with their count in ``copies``, then all
    shapes are decoded and cut together. ``alc_grade`` is carried (null for
    layers without it)."""
    raw = None
    for name, tag in layers.items():
        cols = ["fid", "geom_0"] + (["alc_grade"] if name == "land_grades" else [])
        df = read_layer(spark, data_dir, name, cols)
        grade = F.col("alc_grade") if name == "land_grades" else F.lit(None).cast("string")
        df = df.select(F.lit(tag).alias("_layer"), "fid", "geom_0", grade.alias("alc_grade"))
        raw = df if raw is None else raw.unionByName(df)
    # by fid alone: with one layer, Spark drops the constant and would shuffle again, into few tasks
    rows = spread(raw, "fid").groupBy("_layer", "fid").agg(
        F.count(F.lit(1)).alias("copies"), F.first("geom_0").alias("geom_0"), F.first("alc_grade").alias("alc_grade"))
    return tessellate_bng(rows, "geom_0", resolution, ["_layer", "fid", "alc_grade", "copies"],
                          with_wkb=with_wkb, spread=False)


def cell_layer_counts(spark: SparkSession, data_dir: str, resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    """Long per-cell table: ``index_id, is_land, alc_grade, warn_chips,
    hist_chips, land_rows``.

    The three layers are unioned before any geometry work, so one
    copy-counting aggregation, one decode and one clipping pass serve all
    of them. Warning and history chips count with input multiplicity
    (copies); land rows are counted per grade.
    """
    chips = union_layer_chips(spark, data_dir, {"warning_areas": "w", "historic_floods": "h", "land_grades": "g"},
                              resolution)
    lay = F.col("_layer")
    return (chips.select(
        "index_id", (lay == "g").alias("is_land"), F.when(lay == "g", F.col("alc_grade")).alias("alc_grade"),
        F.when(lay == "w", F.col("copies")).otherwise(F.lit(0)).cast("long").alias("warn_chips"),
        F.when(lay == "h", F.col("copies")).otherwise(F.lit(0)).cast("long").alias("hist_chips"),
        F.when(lay == "g", F.col("copies")).otherwise(F.lit(0)).cast("long").alias("land_rows"))
        .groupBy("index_id", "is_land", "alc_grade")
        .agg(F.sum("warn_chips").alias("warn_chips"), F.sum("hist_chips").alias("hist_chips"),
             F.sum("land_rows").alias("land_rows")))


def features_from_counts(counts: DataFrame, grades: list | None = None, binary: bool = False,
                         keep_duplicates: bool = False) -> DataFrame:
    """Wide feature rows from :func:`cell_layer_counts`.

    ``grades`` fixes the grade columns; otherwise they are the grades
    present in ``counts`` (a small distinct over the per-cell table).
    """
    if grades is None:
        grades = [r[0] for r in counts.where("is_land").select("alc_grade").distinct().collect()]
    cols = grade_columns(grades)
    aggs = [F.sum("warn_chips").alias("_m"), F.sum("hist_chips").alias("_n")]
    for g, name in cols:
        match = F.col("alc_grade").isNull() if g is None else (F.col("alc_grade") == F.lit(g))
        v = F.sum(F.when(F.col("is_land") & match, F.col("land_rows")).otherwise(F.lit(0)))
        aggs.append((F.least(v, F.lit(1)).cast("int") if binary else v.cast("long")).alias(name))
    wide = counts.groupBy("index_id").agg(*aggs)
    out = wide.select(
        "index_id", "_m", "_n",
        (F.col("_m") > 0).cast("int").alias("Flood_warning"),
        (F.col("_n") > 0).cast("int").alias("Historical_floods"),
        *[F.col(name) for _, name in cols])
    if keep_duplicates:
        copies = F.greatest(F.col("_m"), F.lit(1)) * F.greatest(F.col("_n"), F.lit(1))
        out = out.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), copies)))
    return out.select("index_id", "Flood_warning", "Historical_floods", *[name for _, name in cols])


def uk_flood_features(spark: SparkSession, data_dir: str, resolution: int = DEFAULT_RESOLUTION,
                      binary: bool = False, keep_duplicates: bool = False, grades: list | None = None,
                      table: str | None = "uk_flood_features") -> DataFrame:
    """One feature row per grid square holding a chip of any UK layer.

    ``Flood_warning`` / ``Historical_floods`` are 1 when the layer has a
    chip in the square. Each grade (spaces as underscores, null grade as
    ``null``) counts land rows with a chip there, or flags presence with
    ``binary=True``. ``keep_duplicates=True`` repeats each square
    max(m,1) x max(n,1) times for m warning and n history chips, the row
    multiplicity of a pair-wise join of the layers. The result is saved as
    ``table`` (overwriting) unless ``table`` is None.
    """
    counts = cell_layer_counts(spark, data_dir, resolution).persist()
    out = features_from_counts(counts, grades, binary, keep_duplicates)
    if table:
        out = save_table(out, table)
        counts.unpersist()
    return out


def uk_flood_features_binary(spark: SparkSession, data_dir: str, resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    """Feature rows with land grades as 0/1 presence flags."""
    return uk_flood_features(spark, data_dir, resolution, binary=True, table=None)


def uk_flood_features_reference_rows(spark: SparkSession, data_dir: str,
                                     resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    """Feature rows repeated max(m,1) x max(n,1) times per square, as a
    pair-wise join of warning and history chips would give; saved as the
    feature table."""
    return uk_flood_features(spark, data_dir, resolution, keep_duplicates=True)


def uk_features_preview(spark: SparkSession, data_dir: str, n: int = 1000,
                        resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    """The first ``n`` feature rows by grid reference (plain string order)."""
    return uk_flood_features(spark, data_dir, resolution, table=None).orderBy("index_id").limit(int(n))


def grade_chip_counts(spark: SparkSession, data_dir: str, resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    """Long form of the grade pivot: land rows with a chip per cell and grade."""
    land = layer_chips(spark, data_dir, "land_grades", resolution, with_wkb=False)
    return land.groupBy("index_id", "alc_grade").agg(F.count(F.lit(1)).alias("chips"))


def grade_area_by_cell(spark: SparkSession, data_dir: str, resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    """Area of each grade inside each square (overlaps counted per row)."""
    land = layer_chips(spark, data_dir, "land_grades", resolution, with_wkb=False)
    cell_area = float(10 ** (6 - resolution)) ** 2
    return (land.groupBy("index_id", "alc_grade").agg(F.sum("chip_area").alias("area_m2"))
            .withColumn("share", F.col("area_m2") / F.lit(cell_area)))


def _all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [read_layer(spark, data_dir, name, ["fid", "geom_0"]).withColumn("layer", F.lit(name))
             for name in UK_LAYERS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def uk_invalid_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features left out of gridding, with the first reason that applies:
    null, malformed, empty, unclosed or invalid. Exact repeats appear once."""
    d = _all_layers(spark, data_dir).dropDuplicates(["layer", "fid"])
    d = d.select("layer", "fid", st_describe("geom_0").alias("_g"))
    reason = F.when(F.col("_g.reason").isNull() & ~F.col("_g.geom_type").isin("Polygon", "MultiPolygon"),
                    F.lit("invalid")).otherwise(F.col("_g.reason"))
    return d.select("layer", "fid", reason.alias("reason")).where(F.col("reason").isNotNull())


def uk_layers_lonlat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three UK layers in longitude and latitude (WGS84), for web maps and
    for joins with other lon/lat data.

    One row per layer and ``fid``, with the shape's bounds and the greatest
    error of a transformation back to the National Grid, in metres. Vertices
    keep their order; validity is not judged."""
    d = _all_layers(spark, data_dir)
    d = spread(d, "layer", "fid").groupBy("layer", "fid").agg(F.first("geom_0").alias("geom_0"))
    d = d.select("layer", "fid", st_transform_report("geom_0", 27700, 4326).alias("_g"))
    return d.select("layer", "fid", "_g.wkb", "_g.points", F.col("_g.xmin").alias("lon_min"), F.col("_g.ymin").alias("lat_min"),
                    F.col("_g.xmax").alias("lon_max"), F.col("_g.ymax").alias("lat_max"), F.col("_g.back_error").alias("back_error_m"))


def bng_cell_of_first_vertex(spark: SparkSession, data_dir: str, resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    """Grid reference of each feature's first vertex (null off the grid)."""
    d = _all_layers(spark, data_dir).dropDuplicates(["layer", "fid"])
    v = d.select("layer", "fid", st_first_vertex("geom_0").alias("_v")).where(F.col("_v.x").isNotNull())
    return v.select("layer", "fid", bng_reference_xy(F.col("_v.x"), F.col("_v.y"), resolution).alias("index_id"))


def approx_distinct_cells(spark: SparkSession, data_dir: str, resolution: int = DEFAULT_RESOLUTION,
                          rsd: float | None = None) -> DataFrame:
    """Distinct squares touched per layer; one cut serves all three layers.

    By default the count is exact: the distinct (layer, square) pairs are
    bounded by the grid itself, are de-duplicated map-side before the
    shuffle, and cost less than a fine sketch. With ``rsd`` a
    HyperLogLog++ sketch of that relative standard deviation is used
    instead (its registers grow as 1/rsd^2 per group and partition).
    """
    chips = union_layer_chips(spark, data_dir, {name: name for name in UK_LAYERS}, resolution)
    count = F.countDistinct("index_id") if rsd is None else F.approx_count_distinct("index_id", rsd)
    return chips.groupBy(F.col("_layer").alias("layer")).agg(count.cast("long").alias("approx_cells"))


def _flagged_cells(spark: SparkSession, data_dir: str, resolution: int) -> DataFrame:
    chips = layer_chips(spark, data_dir, "warning_areas", resolution, with_wkb=False)
    return chips.select("index_id", "ix", "iy").distinct()


def warning_zone_clusters(spark: SparkSession, data_dir: str, resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    """Connected zones of warning-flagged squares (edge adjacency): each
    square with the smallest grid reference of its zone and the zone size.

    Neighbour pairs come from equi-joins on shifted cell indices, and the
    components from distributed star contraction rounds.
    """
    cells = cut_lineage(_flagged_cells(spark, data_dir, resolution))
    right = cells.select(F.col("index_id").alias("v"), (F.col("ix") - 1).alias("ix"), "iy")
    up = cells.select(F.col("index_id").alias("v"), "ix", (F.col("iy") - 1).alias("iy"))
    base = cells.select(F.col("index_id").alias("u"), "ix", "iy")
    edges = base.join(right, ["ix", "iy"]).select("u", "v").unionByName(base.join(up, ["ix", "iy"]).select("u", "v"))
    comp = connected_components(cells.select(F.col("index_id").alias("id")), edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("zone_cells"))
    return comp.join(sizes, "component").select(F.col("id").alias("index_id"), F.col("component").alias("zone"),
                                                "zone_cells")


def _union_area_udf():
    import pandas as pd

    from ..geometry import wkb as W
    from ..geometry.union import union_area

    def per_group(pdf: pd.DataFrame) -> pd.DataFrame:
        polys = []
        for b in pdf["wkb"]:
            polys.extend(W.decode(b).polygons)
        return pd.DataFrame({"ix": [pdf["ix"].iloc[0]], "iy": [pdf["iy"].iloc[0]],
                             "layer": [pdf["layer"].iloc[0]], "area": [union_area(polys)]})
    return per_group


def _cover_areas(chips: DataFrame, cell_w: float) -> tuple[DataFrame, DataFrame]:
    """Per (layer, ix, iy): covered area where it needs no geometry work (a
    fully covering chip, or a single chip), and the keys of crowded cells."""
    stats = chips.groupBy("layer", "ix", "iy").agg(
        F.max(F.col("is_core").cast("int")).alias("_core"), F.count(F.lit(1)).alias("_n"),
        F.sum("chip_area").alias("_a"))
    simple = stats.where((F.col("_core") == 1) | (F.col("_n") == 1)).select(
        "layer", "ix", "iy", F.when(F.col("_core") == 1, F.lit(cell_w * cell_w)).otherwise(F.col("_a")).alias("area"))
    crowded = stats.where((F.col("_core") == 0) & (F.col("_n") > 1)).select("layer", "ix", "iy")
    return simple, crowded


def union_cover(chips: DataFrame, resolution: int) -> DataFrame:
    """Covered area per (``layer``, ``ix``, ``iy``) square, overlaps counted
    once, from chips carrying ``layer, fid, ix, iy, chip_area, is_core,
    wkb``.

    A square with a fully covering chip is full and one with a single chip
    takes that chip's area, with no geometry work. Only crowded squares
    (several partial chips) are cut again into ten-times-finer sub-squares,
    where the same two shortcuts apply and the remaining crowded
    sub-squares go through the exact slab union. The finer cut also spreads
    a square crowded with shapes over many groups.
    """
    w = float(10 ** (6 - resolution))
    chips = cut_lineage(chips)  # read three times, as are the finer ones
    simple, crowded = _cover_areas(chips, w)
    again = (chips.join(crowded, ["layer", "ix", "iy"], "left_semi")
             .select("layer", "fid", F.col("ix").alias("_pix"), F.col("iy").alias("_piy"), "wkb"))
    sub = cut_lineage(tessellate_bng(again, "wkb", resolution + 1, ["layer", "fid", "_pix", "_piy"],
                                     with_wkb=True, validate=False).drop("_pix", "_piy"))
    sub_simple, sub_crowded = _cover_areas(sub, w / 10.0)
    # few bytes, much work: small shuffles would be merged into few tasks. Other keys than the join's, or Spark reuses its shuffle
    unions = (spread(sub.join(sub_crowded, ["layer", "ix", "iy"], "left_semi").select("layer", "ix", "iy", "wkb"), "ix", "iy")
              .groupBy("layer", "ix", "iy").applyInPandas(_union_area_udf(),
                                                           "ix long, iy long, layer string, area double"))
    fine = sub_simple.unionByName(unions).select(
        "layer", F.floor(F.col("ix") / 10).alias("ix"), F.floor(F.col("iy") / 10).alias("iy"), "area")
    return simple.unionByName(fine).groupBy("layer", "ix", "iy").agg(F.sum("area").alias("area"))


def uk_cell_flood_cover(spark: SparkSession, data_dir: str, resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    """Share of each square covered by the union of warning areas and by the
    union of past-flood outlines (overlaps count once)."""
    chips = (union_layer_chips(spark, data_dir, {"warning_areas": "warning_areas", "historic_floods": "historic_floods"},
                               resolution, with_wkb=True)
             .select(F.col("_layer").alias("layer"), "fid", "ix", "iy", "chip_area", "is_core", "wkb"))
    cover = union_cover(chips, resolution)
    cell_area = float(10 ** (6 - resolution)) ** 2
    out = cover.groupBy("ix", "iy").agg(
        (F.sum(F.when(F.col("layer") == "warning_areas", F.col("area")).otherwise(0.0)) / cell_area).alias("warning_share"),
        (F.sum(F.when(F.col("layer") == "historic_floods", F.col("area")).otherwise(0.0)) / cell_area).alias("history_share"))
    return out.select(bng_reference("ix", "iy", resolution).alias("index_id"),
                      F.least(F.lit(1.0), "warning_share").alias("warning_share"),
                      F.least(F.lit(1.0), "history_share").alias("history_share"))


def uk_cell_grade_cover(spark: SparkSession, data_dir: str, resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    """Share of each square covered by each land grade, overlapping parcels
    of one grade counted once (the area-true companion of the grade chip
    counts). The null grade is its own group."""
    chips = union_layer_chips(spark, data_dir, {"land_grades": "g"}, resolution, with_wkb=True)
    key = F.coalesce(F.concat(F.lit("="), F.col("alc_grade")), F.lit("null"))
    chips = chips.select(key.alias("layer"), "fid", "ix", "iy", "chip_area", "is_core", "wkb")
    cover = union_cover(chips, resolution)
    grade = F.when(F.col("layer") == "null", F.lit(None).cast("string")).otherwise(F.substring("layer", 2, 1 << 20))
    cell_area = float(10 ** (6 - resolution)) ** 2
    return cover.select(bng_reference("ix", "iy", resolution).alias("index_id"), grade.alias("alc_grade"),
                        F.least(F.lit(1.0), F.col("area") / cell_area).alias("share"))


def _under(spark: SparkSession, data_dir: str, layer: str, covers: list[str], resolution: int, pairs: bool = True) -> tuple[DataFrame, DataFrame | None]:
    kinds = {layer: -1} | {name: k for k, name in enumerate(covers)}
    chips = union_layer_chips(spark, data_dir, kinds, resolution, with_wkb=True)
    return under_covers(chips.withColumnRenamed("_layer", "kind"), len(covers), resolution, pairs)


def warning_area_flood_history(spark: SparkSession, data_dir: str, resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    """How often, when last and how much each flood warning area has flooded on record.

    One row per valid warning area, flooded or not. A flood counts if it shares
    area with the warning area; ``flooded_share`` is what all of them cover,
    overlaps once. ``resolution`` only decides how the work is spread."""
    areas, pairs = _under(spark, data_dir, "warning_areas", ["historic_floods"], resolution)
    floods = read_layer(spark, data_dir, "historic_floods", ["fid", "start_date"]).withColumnRenamed("fid", "cover")
    history = pairs.join(floods, "cover").groupBy("fid").agg(
        F.count("*").alias("floods"), F.min("start_date").alias("first_start"), F.max("start_date").alias("last_start"))
    names = read_layer(spark, data_dir, "warning_areas", ["fid", "ta_name"]).groupBy("fid").agg(F.first("ta_name").alias("ta_name"))
    share = F.col("areas")[1] / (F.col("areas")[0] + F.col("areas")[1])
    return (areas.join(names, "fid").join(history, "fid", "left")
            .select("fid", "ta_name", F.coalesce("floods", F.lit(0)).cast("long").alias("floods"), "first_start", "last_start",
                    share.alias("flooded_share")))


def land_flood_exposure(spark: SparkSession, data_dir: str, resolution: int = DEFAULT_RESOLUTION) -> DataFrame:
    """Hectares of each land parcel that have flooded on record, that lie in
    warning areas, and that flooded without being in one."""
    areas, _ = _under(spark, data_dir, "land_grades", ["historic_floods", "warning_areas"], resolution, pairs=False)
    grades = read_layer(spark, data_dir, "land_grades", ["fid", "alc_grade"])
    part = lambda *sets: sum((F.col("areas")[k] for k in sets), F.lit(0.0)) / 10_000.0
    return areas.join(grades, "fid").select(
        "fid", "alc_grade", part(0, 1, 2, 3).alias("area_ha"), part(1, 3).alias("flooded_ha"), part(2, 3).alias("warned_ha"),
        part(1).alias("unwarned_ha"))
