"""Jobs that start from downloaded files, kept whole in the table ``raw_files``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.grids import hex_cell
from ..operators.tessellate import tessellate_hex, to_grid_plane
from ..session import cut_lineage
from ..sources.stored import read_stored_grids, read_stored_layers, unpacked
from ..sources.tables import read_layer, save_table
from .raster import WEATHER_BANDS
from .soil import HEX_RESOLUTION, flood_score, targets_from_parts

SOIL_LAYERS = ("mupolygon", "component", "comonth")
SOIL_FEATURES = ("compname", "hydgrp", "drainagecl", "slope_r", "elev_r")


def _named(df: DataFrame, kinds: dict[str, str]) -> list:
    """Attributes as columns of the given types, under lower-case names."""
    return [F.col("attributes")[name.upper()].cast(kind).alias(name) for name, kind in kinds.items()]


def hydrography_from_shapefiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored hydrography shapefiles into the tables ``stored_water_area`` and ``stored_water_line``.

    One row per record of the files NHDArea and NHDLine, with attributes,
    coordinate system, shape and what it consists of."""
    files = read_layer(spark, data_dir, "raw_files", ["path", "content"])
    records = cut_lineage(read_stored_layers(files, ["NHDArea", "NHDLine"]))
    layer = F.when(F.lower("layer") == "nhdarea", "area").otherwise("line")
    size = F.coalesce(F.col("attributes")["AREASQKM"], F.col("attributes")["LENGTHKM"]).cast("double")
    out = records.select(
        layer.alias("layer"), F.col("attributes")["PERMANENT_"].alias("permanent_id"), F.to_date(F.col("attributes")["FDATE"], "yyyyMMdd").alias("fdate"),
        F.col("attributes")["GNIS_NAME"].alias("gnis_name"), *_named(records, {"ftype": "int", "fcode": "int"}), size.alias("size"),
        "srid", "geom_type", "parts", "holes", "points", "wkb")
    saved = [save_table(out.where(F.col("layer") == name), f"stored_water_{name}") for name in ("area", "line")]
    return saved[0].unionByName(saved[1])


def soil_targets_from_archives(spark: SparkSession, data_dir: str, resolution: int = HEX_RESOLUTION) -> DataFrame:
    """The flood target and soil features per hexagonal cell, from the stored
    survey archives (zip files in folders named ``soil``), saved as ``stored_soil_targets``.

    Each archive has its own coordinate system. All of its map units count."""
    files = read_layer(spark, data_dir, "raw_files", ["path", "content"])
    archives = files.where(F.col("path").rlike(r"(?i)(^|/)soil/[^/]+\.zip$"))
    records = cut_lineage(read_stored_layers(unpacked(archives, SOIL_LAYERS), SOIL_LAYERS))
    polygons, components, months = (records.where(F.lower("layer") == name) for name in SOIL_LAYERS)

    labels = (months.select(F.col("attributes")["COKEY"].alias("cokey"), flood_score(F.col("attributes")["FLODFREQCL"]).alias("score"))
              .groupBy("cokey").agg(F.avg("score").alias("target")))
    kinds = {"cokey": "string", "mukey": "string"} | {name: "double" if name.endswith("_r") else "string" for name in SOIL_FEATURES}
    labelled = components.select(*_named(components, kinds)).join(labels, "cokey")

    shapes = polygons.select("stem", "nr", "srid", "wkb", *_named(polygons, {"mukey": "string"})).where("wkb IS NOT NULL")
    chips = tessellate_hex(to_grid_plane(shapes, "wkb", "srid"), ["stem", "nr", "mukey"], resolution, with_wkb=True)
    out = targets_from_parts(labelled, chips.select("mukey", "cell_id", "wkb"), only=list(SOIL_FEATURES))
    return save_table(out.select("cell_id", "wkb", *SOIL_FEATURES, "target"), "stored_soil_targets")


def weather_from_netcdf(spark: SparkSession, data_dir: str, resolution: int = HEX_RESOLUTION) -> DataFrame:
    """The first nine daily precipitation bands per hexagonal cell, from the
    stored NetCDF files, saved as ``stored_weather``. Means are pooled over
    pixels and files; a band without any is null."""
    files = read_layer(spark, data_dir, "raw_files", ["path", "content"]).where(F.lower("path").endswith(".nc"))
    pixels = read_stored_grids(files, "precip", WEATHER_BANDS)
    out = pixels.groupBy(hex_cell("lon", "lat", resolution).alias("cell_id")).agg(*(
        F.avg(F.when(F.col("band") == b, F.col("value"))).alias(f"weather_band_{b}") for b in WEATHER_BANDS))
    return save_table(out, "stored_weather")
