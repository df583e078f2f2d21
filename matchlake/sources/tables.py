"""Reading and writing tables.

Raw zone: one table per name, either ``<root>/<name>.parquet`` as delivered
by the feed export or headed CSV as the scraper wrote it. Everything is text.

Managed zone (trusted, star, quarantine, ...): each write goes to a new
version folder ``<root>/<name>/v<time>-<id>``, whole only once Spark's commit
has written its ``_SUCCESS`` marker. Tables that belong together come into use
together: ``<root>/_commits`` has a numbered file for each such commit, which
names a version of every table (:func:`commit_tables`). So a failed or stopped
run leaves the tables as they were. A table that is in no commit is read at its
newest whole version. Nothing is deleted in place; retention of old versions is
left to the storage's own lifecycle rules.
"""

from __future__ import annotations

import json
import re
import time
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_raw_parquet(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw table exported as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def scan_csv(spark: SparkSession, path: str, schema: StructType | None = None, multi_line: bool = True) -> DataFrame:
    """Headed UTF-8 CSV, every column as text unless a schema is given.

    An empty field is NULL; quoted fields may hold commas and doubled quotes;
    dotted header names are kept as they are. Fields may hold line breaks, so
    each file is read by one task; without ``multi_line`` a large file is split
    over many tasks, but must not have such fields.
    """
    reader = (spark.read.option("header", True).option("inferSchema", False)
              .option("escape", '"').option("multiLine", multi_line).option("encoding", "UTF-8"))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


#: Columns as the flatten jobs name them, and what the raw tables call them.
FLATTENED_NAMES = {
    "raw_matches": {"match_id": "id", "round_name": "round_info_name", "home_team": "home_team_name",
                    "away_team": "away_team_name"},
    "raw_lineups": {"minutes_played": "statistics_minutes_played", "goals": "statistics_goals",
                    "assists": "statistics_assists", "statistics_goal_assist": "statistics_assists"},
    "raw_shotmap": {"shot_id": "id", "minute": "time_minute", "coord_x": "player_coordinates_x",
                    "coord_y": "player_coordinates_y"},
}


def read_raw_csv(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw table from CSV: ``<root>/<name>.csv``, one file or a folder of parts, or what a flatten job wrote there.

    Feed headers such as ``playerCoordinates.x`` become ``player_coordinates_x``
    and those of the flatten jobs the raw tables' names, so the builds find the
    columns of any source, in any order. Empty text is NULL. Fields may hold line
    breaks, so each part is read by one task.
    """
    fs, file = _hadoop_fs(spark, f"{root.rstrip('/')}/{name}.csv")
    path = file.toString() if fs.exists(file) else current_version(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no CSV of {name!r} under {root}")
    raw, known = scan_csv(spark, path), FLATTENED_NAMES.get(name, {})
    names = [_column_name(c) for c in raw.columns]
    return raw.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(known.get(n, n)) for c, n in zip(raw.columns, names)])


def _column_name(header: str) -> str:
    if header == "time":
        return "time_minute"
    return re.sub(r"(?<=[a-z])(?=[A-Z])", "_", header).replace(".", "_").lower()


TEAM_LOOKUP_SCHEMA = "team_key string, team_code string, team_name string, continent string"


def seed_teams(spark: SparkSession, rows) -> DataFrame:
    """The hand-kept team lookup from literal (team_key, team_code, team_name, continent) rows.

    Every value is text, as in the lookup file, so the trusted team build
    casts it like any other raw table.
    """
    return spark.createDataFrame([tuple(None if v is None else str(v) for v in r) for r in rows],
                                 TEAM_LOOKUP_SCHEMA)


def union_batches(frames) -> DataFrame:
    """Append batches by column name; a column missing from a batch is NULL there.

    Rows are kept as they are (repeats included). Meant for a handful of
    feeds or loads, not one frame per match: a long chain of unions makes a
    deep plan, so many small inputs belong in one scan of their folder.
    """
    frames = list(frames)
    if not frames:
        raise ValueError("union_batches needs at least one frame")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _new_version() -> str:
    return f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, root: str, name: str, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new committed version of table ``name``; returns its path."""
    path = f"{root.rstrip('/')}/{name}/{_new_version()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        # Text keeps its outer spaces, and times their microseconds.
        (writer.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False)
         .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))
    else:
        writer.format(fmt).save(path)
    return path


def committed_folders(spark: SparkSession, root: str, name: str, prefix: str) -> list[str]:
    """Names of the committed folders of table ``name`` that start with ``prefix``, oldest first."""
    fs, base = _hadoop_fs(spark, f"{root.rstrip('/')}/{name}")
    if not fs.exists(base):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    names = [s.getPath().getName() for s in fs.listStatus(base) if s.isDirectory()]
    return sorted(n for n in names if n.startswith(prefix) and fs.exists(path(base, f"{n}/_SUCCESS")))


class CommittedMeanwhile(RuntimeError):
    """Another writer has committed since this one read the tables; run again on what is there now."""


def last_commit(spark: SparkSession, root: str) -> tuple[int, dict[str, str]]:
    """Number of the newest common commit under ``root``, and the version of each table in it; 0 and none before."""
    fs, base = _hadoop_fs(spark, f"{root.rstrip('/')}/_commits")
    names = [s.getPath().getName() for s in fs.listStatus(base)] if fs.exists(base) else []
    numbers = [int(n[:-5]) for n in names if n.endswith(".json") and not n.startswith(".")]
    if not numbers:
        return 0, {}
    jvm = spark.sparkContext._jvm
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(base, f"{max(numbers):010d}.json"))
    try:
        return max(numbers), json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def commit_tables(spark: SparkSession, root: str, paths: dict[str, str], seen: int) -> None:
    """Put written versions of several tables into use at once.

    ``seen`` is the number of the commit that the writer started from. If
    there is a newer one by now, nothing changes and :class:`CommittedMeanwhile`
    is raised. Tables that are not in ``paths`` keep their version.
    """
    number, versions = last_commit(spark, root)
    if number != seen:
        raise CommittedMeanwhile(f"commit {number} under {root} came after {seen}")
    versions |= {name: path.rstrip("/").rsplit("/", 1)[1] for name, path in paths.items()}
    jvm = spark.sparkContext._jvm
    fs, draft = _hadoop_fs(spark, f"{root.rstrip('/')}/_commits/.{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write(json.dumps(versions, indent=1).encode())
    out.close()
    # Renaming fails if another writer took the number first, and shows readers the whole file or none.
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    final = jvm.org.apache.hadoop.fs.Path(draft.getParent(), f"{number + 1:010d}.json")
    try:
        context.rename(draft, final, options)
    except Py4JJavaError as failed:
        if "FileAlreadyExists" in str(failed.java_exception):
            raise CommittedMeanwhile(f"another writer made commit {number + 1} under {root}") from failed
        raise


def publish_table(df: DataFrame, root: str, name: str) -> str:
    """Write one table and put it into use; the others under ``root`` keep their version. Returns its path."""
    path, spark = write_table(df, root, name), df.sparkSession
    number, _ = last_commit(spark, root)
    if number:
        commit_tables(spark, root, {name: path}, number)
    return path


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of the version of table ``name`` in use, or None.

    That is the one in the newest common commit, and for a table that is in
    none, the newest version.
    """
    version = last_commit(spark, root)[1].get(name) or next(
        reversed(committed_folders(spark, root, name, "v")), None)
    return version and f"{root.rstrip('/')}/{name}/{version}"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """The newest committed version of table ``name``; fails when there is none."""
    path = current_version(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no committed version of table {name!r} under {root}")
    if fmt == "csv":
        return scan_csv(spark, path)
    return spark.read.format(fmt).load(path)
