"""Soil survey jobs: key splits, flood labels and per-cell soil targets.

Data model: a map unit (``mukey``) has many polygons and many components
(``cokey``); a component has monthly rows with a flood frequency class.

The per-cell target is the mean, over every (component, chip) pair of a
cell, of the component's flood label, and each soil attribute is averaged
(numbers) or summarised by its most frequent value (text) over the same
pairs. Rather than materialising the pairs — a map unit with many polygons
and many components multiplies — components are first reduced to one row
per map unit (sums, counts and value frequencies) and chips to one row per
(cell, map unit) with a chip count ``k``; a pair-weighted mean is then
``sum(k * S) / sum(k * C)``. This keeps the hot map unit (about a tenth of
all polygons) to one row per cell it touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ..functions.geometry import st_describe, st_measure_albers, st_transform
from ..functions.grids import hex_neighbours
from ..operators.partitioning import spread
from ..operators.tessellate import tessellate_hex, to_grid_plane
from ..session import cut_lineage
from ..sources.tables import read_layer, save_table

# ordinal score of each flood frequency class; any other text, or null, is 0
FLOOD_FREQUENCY_SCORES = {
    "Very frequent": 5,
    "Frequent": 4,
    "Occasional": 3,
    "Rare": 2,
    "Very rare": 1,
}
# the class texts of the survey's vocabulary ("None" is a class, not a null)
CANONICAL_FLOOD_CLASSES = ("Very frequent", "Frequent", "Occasional", "Rare", "Very rare", "None")

DEFAULT_SPLIT = "sample_small"
HEX_RESOLUTION = 7
KEY_COLUMNS = ("mukey", "cokey")
MEAN_TYPES = (T.DoubleType, T.FloatType, T.LongType)


def flood_score(c) -> Column:
    """Exact-match score of a flood frequency class (null and others -> 0)."""
    c = F.col(c) if isinstance(c, str) else c
    expr = F.when(F.lit(False), F.lit(0))
    for text, score in FLOOD_FREQUENCY_SCORES.items():
        expr = expr.when(c == F.lit(text), F.lit(score))
    return expr.otherwise(F.lit(0)).cast("int")


def mukey_as_int(c="mukey") -> Column:
    """Map unit key as an integer; null when the text is not a number."""
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast("bigint")


# ----------------------------------------------------------------- key splits

def parse_split_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per split name and distinct map unit key in its bodies.

    Bodies are JSON arrays of integers in any layout; a body that is not
    such an array fails the job instead of being skipped.
    """
    s = read_layer(spark, data_dir, "split_lists", ["list_name", "body"])
    parsed = F.from_json(F.col("body"), T.ArrayType(T.LongType()), {"mode": "FAILFAST"})
    checked = F.when(
        parsed.isNull() | F.exists(parsed, lambda x: x.isNull()),
        F.raise_error(F.concat(F.lit("split body is not a JSON array of integers: "),
                               F.substring(F.col("body"), 1, 80))),
    ).otherwise(parsed)
    return (s.select("list_name", F.explode(checked).alias("mukey"))
            .dropDuplicates(["list_name", "mukey"]))


def split_keys(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """Distinct integer keys of one split; rejects an unknown split name."""
    names = read_layer(spark, data_dir, "split_lists", ["list_name"])
    if names.where(F.col("list_name") == F.lit(split)).limit(1).count() == 0:
        raise ValueError(f"unknown split name {split!r}")
    return parse_split_lists(spark, data_dir).where(F.col("list_name") == F.lit(split)).select("mukey")


def split_key_audit(spark: SparkSession, data_dir: str, test_name: str = "test") -> DataFrame:
    """Per list: key counts, repeats, unknown keys, overlap with the test
    list and the other lists holding the same key set.

    Equal key sets are found by a fingerprint (distinct count plus two
    independent 64-bit hash sums), so lists are never paired key by key.
    """
    s = read_layer(spark, data_dir, "split_lists", ["list_name", "body"])
    bodies = s.select("list_name", F.from_json("body", T.ArrayType(T.LongType())).alias("_keys"))
    sizes = bodies.groupBy("list_name").agg(F.sum(F.coalesce(F.array_size("_keys"), F.lit(0))).alias("keys"))
    dk = bodies.select("list_name", F.explode("_keys").alias("mukey")).dropDuplicates(["list_name", "mukey"])
    known = (read_layer(spark, data_dir, "soil_polygons", ["mukey"])
             .unionByName(read_layer(spark, data_dir, "soil_components", ["mukey"]))
             .select(mukey_as_int("mukey").alias("mukey")).where(F.col("mukey").isNotNull()).distinct())
    unknown = dk.join(known, "mukey", "left_anti").groupBy("list_name").agg(F.count(F.lit(1)).alias("unknown_keys"))
    test = dk.where(F.col("list_name") == F.lit(test_name)).select("mukey")
    shared = dk.join(test, "mukey", "left_semi").groupBy("list_name").agg(F.count(F.lit(1)).alias("shared_with_test"))
    fp = dk.groupBy("list_name").agg(
        F.count(F.lit(1)).alias("distinct_keys"),
        F.sum(F.xxhash64("mukey").cast("decimal(28,0)")).alias("_h1"),
        F.sum(F.hash(F.col("mukey"), F.lit("tessera")).cast("decimal(28,0)")).alias("_h2"))
    fp = sizes.select("list_name").join(fp, "list_name", "left").na.fill(0)  # lists without keys equal each other
    groups = fp.groupBy("distinct_keys", "_h1", "_h2").agg(F.collect_list("list_name").alias("_names"))
    out = (fp.join(groups, ["distinct_keys", "_h1", "_h2"])
           .withColumn("identical_to", F.array_sort(F.array_remove("_names", F.col("list_name")))))
    return (sizes.join(out.select("list_name", "distinct_keys", "identical_to"), "list_name")
            .join(unknown, "list_name", "left").join(shared, "list_name", "left")
            .select("list_name", "keys", "distinct_keys",
                    F.coalesce("unknown_keys", F.lit(0)).cast("long").alias("unknown_keys"),
                    F.coalesce("shared_with_test", F.lit(0)).cast("long").alias("shared_with_test"),
                    "identical_to"))


# -------------------------------------------------------------------- labels

def month_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    m = read_layer(spark, data_dir, "component_months", ["cokey", "flodfreqcl"])
    return m.select("cokey", "flodfreqcl", flood_score("flodfreqcl").alias("score"))


def component_flood_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean month score per component (repeated rows count each time)."""
    return (month_scores(spark, data_dir).groupBy("cokey")
            .agg(F.avg("score").alias("target"), F.count(F.lit(1)).alias("months")))


def flood_class_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of raw flood class texts: rows, components, score, canonical."""
    m = read_layer(spark, data_dir, "component_months", ["cokey", "flodfreqcl"])
    return (m.groupBy("flodfreqcl")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("cokey").alias("components"))
            .select("flodfreqcl", "rows", "components", flood_score("flodfreqcl").alias("score"),
                    F.coalesce(F.col("flodfreqcl").isin(*CANONICAL_FLOOD_CLASSES), F.lit(False)).alias("canonical")))


def component_columns(components: DataFrame) -> tuple[list[str], list[str]]:
    """(text columns summarised by mode, numeric columns averaged).

    Keys are excluded; only double, float and bigint count as numeric, as
    in the original roll-up, so int, smallint and decimal columns drop.
    """
    modes, means = [], []
    for f in components.schema.fields:
        if f.name in KEY_COLUMNS:
            continue
        if isinstance(f.dataType, T.StringType):
            modes.append(f.name)
        elif isinstance(f.dataType, MEAN_TYPES):
            means.append(f.name)
    return modes, means


def soil_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role of each component attribute in the roll-up: mode, mean or dropped."""
    comps = read_layer(spark, data_dir, "soil_components")
    modes, means = component_columns(comps)
    rows = [(f.name, f.dataType.simpleString(), "mode" if f.name in modes else "mean" if f.name in means else "dropped")
            for f in comps.schema.fields if f.name not in KEY_COLUMNS]
    return spark.createDataFrame(rows, "column_name string, spark_type string, role string")


def labelled_components(spark: SparkSession, data_dir: str, keys: DataFrame | None) -> DataFrame:
    """Components (of the keys' map units, when given) with their label;
    components with no month row drop."""
    comps = read_layer(spark, data_dir, "soil_components")
    if keys is not None:
        comps = comps.join(keys.select(F.col("mukey").alias("_key")).distinct(),
                           mukey_as_int("mukey") == F.col("_key"), "left_semi")
    labels = component_flood_label(spark, data_dir).select("cokey", "target")
    return comps.join(labels, "cokey", "inner")


def labelled_split_components(spark: SparkSession, data_dir: str, split: str = DEFAULT_SPLIT) -> DataFrame:
    """Components of a split's map units with their flood label attached."""
    out = labelled_components(spark, data_dir, split_keys(spark, data_dir, split))
    return out.select("cokey", "mukey", "compname", "comppct_r", "slope_r", "target")


# ------------------------------------------------------------------ holdout

def stratified_holdout(spark: SparkSession, data_dir: str, test_fraction: float = 0.2, seed: int = 0,
                       table: str | None = "holdout_keys", buckets_bits: int = 16) -> DataFrame:
    """Split map units into disjoint train and test keys, per flood stratum.

    Keys are the integer mukeys of components with a month row; the stratum
    is ``risk`` when any such row scores above 0, else ``none``. Exactly
    round-half-up(test_fraction * n) keys of each stratum go to test: those
    with the smallest seeded hash. The selection is distributed: hashes are
    counted per (stratum, hash bucket), cumulative counts pick the bucket
    where the cut falls, and only that bucket's keys are ranked.
    """
    months = month_scores(spark, data_dir).groupBy("cokey").agg(F.max("score").alias("best"))
    comps = read_layer(spark, data_dir, "soil_components", ["cokey", "mukey"])
    keys = (comps.join(months, "cokey", "inner")
            .select(mukey_as_int("mukey").alias("mukey"), "best").where(F.col("mukey").isNotNull())
            .groupBy("mukey").agg(F.max("best").alias("best"))
            .select("mukey", F.when(F.col("best") > 0, F.lit("risk")).otherwise(F.lit("none")).alias("stratum"),
                    F.xxhash64(F.lit(int(seed)), F.col("mukey")).alias("_h")))
    shift = 64 - int(buckets_bits)
    # buckets are the hash's top bits, so within a bucket signed order is
    # the same as unsigned order and buckets follow each other in order
    keys = keys.withColumn("_b", F.shiftrightunsigned(F.col("_h"), shift))
    frac = F.lit(str(test_fraction)).cast("decimal(20,10)")
    stats = keys.groupBy("stratum", "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    # bucket statistics are bounded by 2 strata x 2**buckets_bits rows
    w = F.sum("_cnt").over(Window.partitionBy("stratum").orderBy("_b")
                           .rowsBetween(Window.unboundedPreceding, -1))
    totals = stats.groupBy("stratum").agg(F.sum("_cnt").alias("_n"))
    stats = (stats.join(totals, "stratum")
             .withColumn("_before", F.coalesce(w, F.lit(0)))
             .withColumn("_k", F.floor(F.col("_n") * frac + F.lit(0.5)).cast("long"))
             .withColumn("_take", F.greatest(F.lit(0), F.least(F.col("_cnt"), F.col("_k") - F.col("_before")))))
    ranked = keys.join(stats.select("stratum", "_b", "_take"), ["stratum", "_b"])
    rank = F.row_number().over(Window.partitionBy("stratum", "_b").orderBy("_h", "mukey"))
    out = (ranked.withColumn("_r", rank)
           .select("mukey", "stratum",
                   F.when(F.col("_r") <= F.col("_take"), F.lit("test")).otherwise(F.lit("train")).alias("split")))
    if table:
        out = save_table(out, table)
        save_table(out.where("split = 'train'").select("mukey"), f"{table}_train")
        save_table(out.where("split = 'test'").select("mukey"), f"{table}_test")
    return out


# ------------------------------------------------------------------ polygons

def soil_polygons_lonlat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soil polygons reprojected from their row's SRID to lon/lat WKB."""
    p = read_layer(spark, data_dir, "soil_polygons", ["poly_id", "mukey", "shape", "shape_srid"])
    p = p.where(F.col("shape").isNotNull() & F.col("shape_srid").isin(5070, 4326))
    out = p.select("poly_id", "mukey", st_transform("shape", "shape_srid", F.lit(4326)).alias("wkb"))
    return out.where(F.col("wkb").isNotNull())


def map_unit_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable polygon count and Albers (EPSG:5070) area per map unit."""
    p = spread(read_layer(spark, data_dir, "soil_polygons", ["mukey", "shape", "shape_srid"]))
    d = p.select("mukey", st_describe("shape").alias("_g"), "shape", "shape_srid")
    ok = (F.col("_g.reason").isNull() & F.col("_g.geom_type").isin("Polygon", "MultiPolygon")
          & F.col("shape_srid").isin(5070, 4326, 4269))
    area = F.when(ok, st_measure_albers("shape", "shape_srid").area)
    d = d.select("mukey", ok.alias("_ok"), area.alias("_a"))
    return (d.groupBy("mukey")
            .agg(F.sum(F.col("_ok").cast("long")).alias("polygons"),
                 (F.sum("_a") / 1e6).alias("area_km2"),
                 F.sum((~F.col("_ok")).cast("long")).alias("invalid"))
            .where(F.col("polygons") > 0))


def soil_chips(spark: SparkSession, data_dir: str, keys: DataFrame | None = None,
               resolution: int = HEX_RESOLUTION, with_wkb: bool = False) -> DataFrame:
    """Hexagonal chips of usable soil polygons (of the keys' map units)."""
    p = read_layer(spark, data_dir, "soil_polygons", ["poly_id", "mukey", "shape", "shape_srid"])
    if keys is not None:
        p = p.join(keys.select(F.col("mukey").alias("_key")).distinct(),
                   mukey_as_int("mukey") == F.col("_key"), "left_semi")
    plane = to_grid_plane(p, "shape", "shape_srid")
    return tessellate_hex(plane, ["poly_id", "mukey"], resolution, with_wkb=with_wkb)


def soil_polygon_hex_chips(spark: SparkSession, data_dir: str, resolution: int = HEX_RESOLUTION) -> DataFrame:
    """Every usable soil polygon cut into hexagonal cells, with chip areas."""
    return soil_chips(spark, data_dir, None, resolution).select(
        "poly_id", "mukey", "cell_id", F.col("chip_area").alias("chip_area_m2"), "is_core")


# ------------------------------------------------------------------- targets

def _component_stats(comps: DataFrame, modes: list[str], means: list[str]) -> tuple[DataFrame, DataFrame]:
    """Per map unit: component count, label and attribute sums / counts; and
    per (map unit, attribute, value) the number of components."""
    aggs = [F.count(F.lit(1)).alias("_nc"), F.sum("target").alias("_st")]
    for c in means:
        aggs += [F.sum(F.col(c).cast("double")).alias(f"_s_{c}"), F.count(c).alias(f"_c_{c}")]
    num = comps.groupBy("mukey").agg(*aggs)
    if modes:
        stacked = comps.select("mukey", F.explode(F.array(*[
            F.struct(F.lit(c).alias("attr"), F.col(c).alias("value")) for c in modes])).alias("_kv"))
        txt = (stacked.select("mukey", "_kv.attr", "_kv.value").where(F.col("value").isNotNull())
               .groupBy("mukey", "attr", "value").agg(F.count(F.lit(1)).alias("_n")))
    else:
        txt = None
    return num, txt


def cell_units(chips: DataFrame) -> DataFrame:
    """One row per cell and map unit: the number of chips and the smallest one.
    ``chips``: ``mukey, cell_id, wkb`` of kept polygons."""
    return chips.groupBy("cell_id", "mukey").agg(F.count(F.lit(1)).alias("_k"), F.min("wkb").alias("_w"))


def targets_from_parts(comps: DataFrame, chips: DataFrame, only: list[str] | None = None) -> DataFrame:
    """Per-cell target roll-up from labelled components and hex chips.

    ``comps``: labelled components (``mukey``, ``target`` and attributes).
    ``chips``: ``mukey, cell_id, wkb`` of kept polygons. ``only`` limits
    the attribute roll-ups to those columns (the target is always made).
    """
    return targets_from_units(comps, cut_lineage(cell_units(chips)), only)  # read twice, so polygons are cut once


def targets_from_units(comps: DataFrame, cell_unit: DataFrame, only: list[str] | None = None) -> DataFrame:
    """:func:`targets_from_parts` for chips that :func:`cell_units` has counted."""
    modes, means = component_columns(comps.drop("target"))
    if only is not None:
        modes = [c for c in modes if c in only]
        means = [c for c in means if c in only]
    num, txt = _component_stats(comps, modes, means)
    joined = cell_unit.join(num, "mukey", "inner")
    k = F.col("_k")
    aggs = [F.min("_w").alias("wkb"), (F.sum(k * F.col("_st")) / F.sum(k * F.col("_nc"))).alias("target")]
    for c in means:
        cnt = F.sum(k * F.col(f"_c_{c}"))
        aggs.append(F.when(cnt > 0, F.sum(k * F.col(f"_s_{c}")) / cnt).alias(c))
    per_cell = joined.groupBy("cell_id").agg(*aggs)
    if txt is not None:
        weighted = (cell_unit.select("cell_id", "mukey", "_k").join(txt, "mukey", "inner")
                    .groupBy("cell_id", "attr", "value").agg(F.sum(F.col("_k") * F.col("_n")).alias("_w")))
        best = (weighted.groupBy("cell_id", "attr")
                .agg(F.min(F.struct((-F.col("_w")).alias("nw"), F.col("value").alias("v"))).alias("_m")))
        wide = best.groupBy("cell_id").pivot("attr", modes).agg(F.first(F.col("_m.v")))
        per_cell = per_cell.join(wide, "cell_id", "left")
    for c in modes:
        if c not in per_cell.columns:
            per_cell = per_cell.withColumn(c, F.lit(None).cast("string"))
    return per_cell.select("cell_id", "wkb", *modes, *means, "target")


def soil_flood_targets(spark: SparkSession, data_dir: str, split: str = DEFAULT_SPLIT,
                       resolution: int = HEX_RESOLUTION, table: str | None = "default") -> DataFrame:
    """Flood target and soil features per hexagonal cell for one key split,
    saved as ``targets_<split>`` (rows and schema replaced)."""
    keys = split_keys(spark, data_dir, split)
    comps = labelled_components(spark, data_dir, keys)
    chips = soil_chips(spark, data_dir, keys, resolution, with_wkb=True).select("mukey", "cell_id", "wkb")
    out = targets_from_parts(comps, chips)
    name = f"targets_{split}" if table == "default" else table
    if name:
        out = save_table(out, name)
    return out


def soil_targets_all_splits(spark: SparkSession, data_dir: str, resolution: int = HEX_RESOLUTION,
                            save: bool = True) -> DataFrame:
    """The target job for every split name, one table per split, plus the
    union with a ``split`` column. Polygons are tessellated, and their chips
    counted, once for the union of all split keys and reused by every split."""
    keys = parse_split_lists(spark, data_dir)
    names = sorted(r[0] for r in read_layer(spark, data_dir, "split_lists", ["list_name"]).distinct().collect())
    all_keys = keys.select("mukey").distinct()
    chips = soil_chips(spark, data_dir, all_keys, resolution, with_wkb=True).select("mukey", "cell_id", "wkb")
    units = cut_lineage(cell_units(chips).withColumn("_mk", mukey_as_int("mukey")))
    comps_all = cut_lineage(labelled_components(spark, data_dir, all_keys).withColumn("_mk", mukey_as_int("mukey")))
    parts = []
    for name in names:
        k = keys.where(F.col("list_name") == F.lit(name)).select(F.col("mukey").alias("_mk"))
        c = comps_all.join(k, "_mk", "left_semi").drop("_mk")
        t = targets_from_units(c, units.join(k, "_mk", "left_semi").drop("_mk"))
        if save:
            t = save_table(t, f"targets_{name}")
        parts.append(t.select(F.lit(name).alias("split"), *t.columns))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def spatial_leakage_cells(spark: SparkSession, data_dir: str, resolution: int = HEX_RESOLUTION) -> DataFrame:
    """Hexagonal cells holding chips of both train and test map units."""
    hold = stratified_holdout(spark, data_dir, table=None).select("mukey", "split")
    chips = soil_chips(spark, data_dir, None, resolution)
    cu = chips.select("cell_id", mukey_as_int("mukey").alias("mukey")).distinct()
    j = cu.join(hold, "mukey", "inner")
    out = j.groupBy("cell_id").agg(
        F.countDistinct(F.when(F.col("split") == "train", F.col("mukey"))).alias("train_keys"),
        F.countDistinct(F.when(F.col("split") == "test", F.col("mukey"))).alias("test_keys"))
    return out.where((F.col("train_keys") > 0) & (F.col("test_keys") > 0))


def target_neighbour_mean(spark: SparkSession, data_dir: str, split: str = "all",
                          resolution: int = HEX_RESOLUTION) -> DataFrame:
    """Mean target of each target cell's six edge-sharing neighbours."""
    # the targets are read three times
    t = cut_lineage(soil_flood_targets(spark, data_dir, split, resolution, table=None).select("cell_id", "target"))
    nb = t.select("cell_id", F.explode(hex_neighbours("cell_id")).alias("_nb"))
    j = nb.join(t.select(F.col("cell_id").alias("_nb"), F.col("target").alias("_t")), "_nb", "inner")
    agg = j.groupBy("cell_id").agg(F.count(F.lit(1)).cast("int").alias("neighbours"), F.avg("_t").alias("neighbour_mean"))
    return (t.select("cell_id").join(agg, "cell_id", "left")
            .select("cell_id", F.coalesce("neighbours", F.lit(0)).alias("neighbours"), "neighbour_mean"))


def duplicate_feature_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated records: warning-area and month-row copies, and road ids
    found in more than one row (with the number of county files)."""
    w = (read_layer(spark, data_dir, "warning_areas", ["fid"]).groupBy("fid")
         .agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
         .select(F.lit("warning_areas").alias("table_name"), F.col("fid").cast("string").alias("key_value"),
                 "copies", F.lit(None).cast("long").alias("files")))
    m = (read_layer(spark, data_dir, "component_months", ["comonthkey"]).groupBy("comonthkey")
         .agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
         .select(F.lit("component_months").alias("table_name"), F.col("comonthkey").alias("key_value"),
                 "copies", F.lit(None).cast("long").alias("files")))
    r = (read_layer(spark, data_dir, "road_segments", ["linearid", "source_file"]).groupBy("linearid")
         .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("source_file").alias("files")).where("copies > 1")
         .select(F.lit("road_segments").alias("table_name"), F.col("linearid").alias("key_value"), "copies", "files"))
    return w.unionByName(m).unionByName(r)


# Reference SQL (DuckDB dialect) stating what the relational soil jobs
# return; the tests compare the Spark jobs with them on the same tables.
COMPONENT_FLOOD_LABEL_SQL = """
SELECT cokey,
       avg(CASE flodfreqcl WHEN 'Very frequent' THEN 5 WHEN 'Frequent' THEN 4 WHEN 'Occasional' THEN 3
                           WHEN 'Rare' THEN 2 WHEN 'Very rare' THEN 1 ELSE 0 END) AS target,
       count(*) AS months
FROM component_months GROUP BY cokey
"""

FLOOD_CLASS_VALUES_SQL = """
SELECT flodfreqcl, count(*) AS rows, count(DISTINCT cokey) AS components,
       CASE flodfreqcl WHEN 'Very frequent' THEN 5 WHEN 'Frequent' THEN 4 WHEN 'Occasional' THEN 3
                       WHEN 'Rare' THEN 2 WHEN 'Very rare' THEN 1 ELSE 0 END AS score,
       coalesce(flodfreqcl IN ('Very frequent', 'Frequent', 'Occasional', 'Rare', 'Very rare', 'None'), false)
           AS canonical
FROM component_months GROUP BY flodfreqcl
"""

PARSE_SPLIT_LISTS_SQL = """
SELECT DISTINCT list_name, unnest(CAST(body AS BIGINT[])) AS mukey FROM split_lists
"""

LABELLED_SPLIT_COMPONENTS_SQL = """
WITH keys AS (SELECT DISTINCT unnest(CAST(body AS BIGINT[])) AS k FROM split_lists WHERE list_name = 'sample_small'),
labels AS (
  SELECT cokey,
         avg(CASE flodfreqcl WHEN 'Very frequent' THEN 5 WHEN 'Frequent' THEN 4 WHEN 'Occasional' THEN 3
                             WHEN 'Rare' THEN 2 WHEN 'Very rare' THEN 1 ELSE 0 END) AS target
  FROM component_months GROUP BY cokey)
SELECT c.cokey, c.mukey, c.compname, c.comppct_r, c.slope_r, l.target
FROM soil_components c JOIN labels l USING (cokey)
WHERE TRY_CAST(c.mukey AS BIGINT) IN (SELECT k FROM keys)
"""

DUPLICATE_FEATURE_REPORT_SQL = """
SELECT 'warning_areas' AS table_name, CAST(fid AS VARCHAR) AS key_value, count(*) AS copies,
       CAST(NULL AS BIGINT) AS files
FROM warning_areas GROUP BY fid HAVING count(*) > 1
UNION ALL
SELECT 'component_months', comonthkey, count(*), CAST(NULL AS BIGINT)
FROM component_months GROUP BY comonthkey HAVING count(*) > 1
UNION ALL
SELECT 'road_segments', linearid, count(*), count(DISTINCT source_file)
FROM road_segments GROUP BY linearid HAVING count(*) > 1
"""
