"""End-to-end NY flood dataset build, resumable after a stop.

Stages run in dependency order, each writing its tables: roads,
hydrography, soil layers, weather, the road manifest, the per-split soil
targets, the train/test key split and the train/test feature tables. After
a stage's tables are written a completion marker is stored under the
shared checkpoint folder; a rerun skips marked stages (re-registering their
tables from storage) and redoes only the rest. Every stage overwrites its
tables whole, so a stage stopped half way leaves nothing that the rerun
does not replace. A stage counts as complete only when its marker exists
and every table it writes is present in storage.

Command line::

    python -m tessera.plans.build --data-dir DIR [--schema NAME] [--splits a,b]
"""

from __future__ import annotations

import argparse
import hashlib
import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root, get_spark
from ..sources.tables import point_table, save_table, table_folder
from . import features, layers, listing, raster, soil


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _marker_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def _write_marker(spark: SparkSession, path: str, folders: dict[str, str]) -> None:
    """Note which folders hold the stage's tables."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(json.dumps(folders).encode()))
    out.close()


def _read_marker(spark: SparkSession, path: str) -> dict[str, str]:
    """The folders of a stage that was completed; empty if any is missing."""
    if not _marker_exists(spark, path):
        return {}
    folders = json.loads("".join(r[0] for r in spark.read.text(path, wholetext=True).collect()) or "{}")
    return folders if all(_marker_exists(spark, f"{f}/_SUCCESS") for f in folders.values()) else {}


def _stage_manifest(spark, data_dir):
    save_table(listing.listing_to_manifest(spark, data_dir), "road_manifest")


def _stage_targets(splits):
    def run(spark, data_dir):
        if splits:
            for name in splits:
                soil.soil_flood_targets(spark, data_dir, name)
        else:
            soil.soil_targets_all_splits(spark, data_dir).count()
    return run


def stages(splits: list[str] | None = None) -> list[tuple[str, object, list[str]]]:
    """(stage name, function of (spark, data_dir), tables it writes)."""
    return [
        ("load_roads", lambda s, d: layers.load_roads(s, d), ["roads"]),
        ("load_hydrography", lambda s, d: layers.load_hydrography(s, d), ["hydrography_area", "hydrography_line"]),
        ("load_soil_layers", lambda s, d: layers.load_soil_layers(s, d), ["mupolygon", "component", "comonth"]),
        ("weather_by_cell", lambda s, d: raster.weather_by_cell(s, d), ["weather"]),
        ("listing_to_manifest", _stage_manifest, ["road_manifest"]),
        ("soil_targets_all_splits", _stage_targets(splits), None),
        ("stratified_holdout", lambda s, d: soil.stratified_holdout(s, d),
         ["holdout_keys", "holdout_keys_train", "holdout_keys_test"]),
        ("assemble_features", lambda s, d: features.assemble_features(s, d), ["features_train", "features_test"]),
    ]


def flood_dataset_build(spark: SparkSession, data_dir: str, schema: str | None = None,
                        splits: list[str] | None = None, stop_after: int | None = None) -> DataFrame:
    """Run every stage not yet complete; one row per written table with its
    row count. ``stop_after`` ends the run after that many stages (a later
    run resumes from there)."""
    if schema:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}`")
        spark.catalog.setCurrentDatabase(schema)
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    tag = hashlib.sha1(f"{os.path.abspath(data_dir)}|{warehouse}|{schema}|{splits}".encode()).hexdigest()[:12]
    root = f"{checkpoint_root(spark)}/builds/{tag}"
    split_names = splits or sorted(r[0] for r in soil.parse_split_lists(spark, data_dir)
                                   .select("list_name").distinct().collect())
    written: dict[str, str] = {}
    plan = stages(splits)
    if stop_after is not None:
        plan = plan[:stop_after]
    for name, run, tables in plan:
        tables = tables if tables is not None else [f"targets_{n}" for n in split_names]
        marker = f"{root}/{name}.done"
        folders = _read_marker(spark, marker)
        if folders.keys() == set(tables):
            for t, folder in folders.items():
                point_table(spark, t, folder)  # another build may have saved tables of these names since
        else:
            run(spark, data_dir)
            folders = {t: table_folder(spark, t) for t in tables}
            _write_marker(spark, marker, folders)
        written |= folders
    parts = [spark.read.parquet(folder).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
             for t, folder in written.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description="Build the NY flood train and test feature tables.")
    ap.add_argument("--data-dir", required=True, help="folder holding the input layers as <name>.parquet")
    ap.add_argument("--schema", default=None, help="database for the output tables")
    ap.add_argument("--splits", default=None, help="comma-separated split names (default: all present)")
    ap.add_argument("--stop-after", type=int, default=None, help="run only the first N stages")
    ap.add_argument("--master", default=None)
    a = ap.parse_args(argv)
    spark = get_spark(a.master, "tessera-flood-dataset-build")
    splits = [s for s in a.splits.split(",") if s] if a.splits else None
    flood_dataset_build(spark, a.data_dir, a.schema, splits, a.stop_after).show(truncate=False)


if __name__ == "__main__":
    main()
