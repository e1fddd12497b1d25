"""File staging as Spark jobs: inventory, archive expansion, sidecar
bundling and fetching a manifest of URLs.

Each step is distributed: listings come from Spark's ``binaryFile`` source
(content is not read unless selected), archives are expanded per file in
Arrow batches, sidecars are bundled per stem with a grouped function, and
downloads run per partition of the manifest. A download is written under a
temporary name and renamed only when complete, so a failed or interrupted
fetch never leaves a partial file under the final name; every URL gets a
status row.
"""

from __future__ import annotations

import io
import os
import urllib.request
import uuid
import zipfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.partitioning import spread


def file_inventory(spark: SparkSession, path: str, glob: str | None = None, recursive: bool = True) -> DataFrame:
    """Files under ``path`` (optionally matching ``glob``) as rows of
    ``path, length, modificationTime``; file contents are not read."""
    r = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        r = r.option("pathGlobFilter", glob)
    return r.load(path).select("path", "length", "modificationTime")


MEMBER_SCHEMA = "archive string, member string, size long, content binary"


def _expand(batches):
    for pdf in batches:
        rows = []
        for path, content in zip(pdf["path"], pdf["content"]):
            try:
                with zipfile.ZipFile(io.BytesIO(content)) as z:
                    for info in z.infolist():
                        if info.is_dir():
                            continue
                        rows.append((path, info.filename, int(info.file_size), z.read(info)))
            except zipfile.BadZipFile:
                rows.append((path, None, None, None))
        yield pd.DataFrame(rows, columns=["archive", "member", "size", "content"])


def expand_archives(spark: SparkSession, path: str, glob: str = "*.zip") -> DataFrame:
    """One row per member of every zip archive under ``path``: archive,
    member name, size and bytes. A corrupt archive gives one row with null
    member."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path", "content")
    return spread(files, "path").mapInPandas(_expand, MEMBER_SCHEMA)


def file_stem_of(path_col) -> F.Column:
    c = F.col(path_col) if isinstance(path_col, str) else path_col
    return F.regexp_replace(F.substring_index(c, "/", -1), r"\.[^.]*$", "")


def bundle_sidecars(spark: SparkSession, path: str, out_dir: str, main_ext: str = ".shp") -> DataFrame:
    """Zip the loose files of each stem that has a ``main_ext`` member into
    ``<out_dir>/<stem><main_ext>.zip``; one row per archive written."""
    files = (spark.read.format("binaryFile").load(path).select("path", "content")
             .withColumn("stem", file_stem_of("path"))
             .withColumn("name", F.substring_index("path", "/", -1)))
    has_main = files.where(F.lower("name").endswith(main_ext)).select("stem").distinct()
    todo = files.join(has_main, "stem", "left_semi")

    def bundle(pdf: pd.DataFrame) -> pd.DataFrame:
        stem = pdf["stem"].iloc[0]
        target = os.path.join(out_dir, f"{stem}{main_ext}.zip")
        tmp = f"{target}.{uuid.uuid4().hex}.part"
        os.makedirs(out_dir, exist_ok=True)
        with zipfile.ZipFile(tmp, "w", zipfile.ZIP_DEFLATED) as z:
            for name, content in sorted(zip(pdf["name"], pdf["content"])):
                z.writestr(name, content)
        os.replace(tmp, target)
        return pd.DataFrame({"stem": [stem], "archive": [target], "members": [len(pdf)]})

    return todo.groupBy("stem").applyInPandas(bundle, "stem string, archive string, members long")


FETCH_SCHEMA = "url string, path string, bytes long, status string"


def _fetch(timeout: float):
    def run(batches):
        for pdf in batches:
            out = []
            for url, path in zip(pdf["url"], pdf["path"]):
                if os.path.isfile(path):
                    out.append((url, path, None, "stored"))
                    continue
                tmp = f"{path}.{uuid.uuid4().hex}.part"
                try:
                    os.makedirs(os.path.dirname(path) or ".", exist_ok=True)
                    with urllib.request.urlopen(url, timeout=timeout) as r, open(tmp, "wb") as f:
                        code = getattr(r, "status", 200)
                        if code is not None and code >= 400:
                            raise OSError(f"HTTP {code}")
                        n = 0
                        while True:
                            chunk = r.read(1 << 20)
                            if not chunk:
                                break
                            f.write(chunk)
                            n += len(chunk)
                    os.replace(tmp, path)
                    out.append((url, path, n, "fetched"))
                except Exception as e:
                    if os.path.exists(tmp):
                        os.remove(tmp)
                    out.append((url, path, None, f"failed: {type(e).__name__}"))
            yield pd.DataFrame(out, columns=["url", "path", "bytes", "status"]).astype({"bytes": "Int64"})
    return run


def fetch_missing(spark: SparkSession, targets: DataFrame, timeout: float = 30.0) -> DataFrame:
    """Fetch ``targets(url, path)`` whose path is not stored yet; one status
    row per URL (``fetched``, ``stored`` when already present, or
    ``failed: <reason>``)."""
    return spread(targets.select("url", "path"), "url").mapInPandas(_fetch(timeout), FETCH_SCHEMA)


def _extract_to(out_dir: str):
    def run(batches):
        for pdf in batches:
            rows = []
            for path, content in zip(pdf["path"], pdf["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as z:
                    for info in z.infolist():
                        if info.is_dir():
                            continue
                        target = os.path.join(out_dir, os.path.basename(info.filename))
                        tmp = f"{target}.{uuid.uuid4().hex}.part"
                        os.makedirs(out_dir, exist_ok=True)
                        with open(tmp, "wb") as f:
                            f.write(z.read(info))
                        os.replace(tmp, target)
                        rows.append((path, info.filename, target, int(info.file_size)))
            yield pd.DataFrame(rows, columns=["archive", "member", "path", "size"])
    return run


def extract_archives(spark: SparkSession, path: str, out_dir: str, glob: str = "*.zip") -> DataFrame:
    """Unpack every zip archive under ``path`` into ``out_dir`` (members
    written under a temporary name, then renamed); one row per member."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path", "content")
    return spread(files, "path").mapInPandas(_extract_to(out_dir.replace("file:", "")),
                                             "archive string, member string, path string, size long")
