"""The warehouse: trusted tables and the star, built lazily or read back.

:class:`Warehouse` holds the ten tables as DataFrames. Built from raw tables
(:meth:`Warehouse.from_raw`) every table is a lazy plan over the raw scans,
so Catalyst prunes columns and pushes filters down to them; only the
appearance fact's gap-free numbering materialises (into the checkpoint
folder), and only when that table is used. Read from a written warehouse
(:meth:`Warehouse.load`) every table is a Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.operators import star, trusted
from matchlake.operators.quality import RULE_TABLES, rules_of_table, table_quality_reports, trusted_report_tables
from matchlake.sources.tables import commit_tables, last_commit, read_raw_parquet, read_table, write_table

RAW_TABLES = ["raw_matches", "raw_lineups", "raw_shotmap", "raw_players_age", "national_teams"]
TRUSTED_TABLES = ["trusted_matches", "trusted_lineups", "trusted_shots", "trusted_ages", "trusted_teams"]
STAR_TABLES = ["dim_match", "dim_national_teams", "dim_player", "fact_player_match", "fact_shots"]


@dataclass
class Warehouse:
    """Trusted tables plus the star schema of one data set."""

    trusted_matches: DataFrame
    trusted_lineups: DataFrame
    trusted_shots: DataFrame
    trusted_ages: DataFrame
    trusted_teams: DataFrame
    typed_ages: DataFrame | None = None
    typed_matches: DataFrame | None = None
    typed_lineups: DataFrame | None = None
    _stored: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    # ------------------------------------------------------------ builders

    @classmethod
    def from_typed(cls, matches: DataFrame, lineups: DataFrame, shots: DataFrame,
                   ages: DataFrame, teams_raw: DataFrame) -> "Warehouse":
        """From typed inputs (flattened responses or typed raw files)."""
        return cls(
            trusted_matches=trusted.clean_matches(matches),
            trusted_lineups=trusted.clean_lineups(lineups),
            trusted_shots=trusted.clean_shots(shots),
            trusted_ages=trusted.clean_ages(ages),
            trusted_teams=trusted.trusted_teams(teams_raw),
            typed_ages=ages,
            typed_matches=matches,
            typed_lineups=lineups,
        )

    @classmethod
    def from_raw(cls, spark: SparkSession, raw_dir: str, read=read_raw_parquet) -> "Warehouse":
        """Lazy plans from the raw text tables under ``raw_dir``, which ``read`` opens by name."""
        raw = {n: read(spark, raw_dir, n) for n in RAW_TABLES}
        return cls.from_typed(
            trusted.type_raw_matches(raw["raw_matches"]),
            trusted.type_raw_lineups(raw["raw_lineups"]),
            trusted.type_raw_shots(raw["raw_shotmap"]),
            trusted.type_raw_ages(raw["raw_players_age"]),
            raw["national_teams"],
        )

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Warehouse":
        """The ten tables under ``root`` as one commit left them.

        Tables that were built one by one, without a common commit, are read
        at their newest version. Fails if any of the ten is missing.
        """
        _, versions = last_commit(spark, root)
        return cls.of_tables({
            n: spark.read.parquet(f"{root.rstrip('/')}/{n}/{versions[n]}") if n in versions else read_table(spark, root, n)
            for n in TRUSTED_TABLES + STAR_TABLES})

    @classmethod
    def of_tables(cls, tables: dict[str, DataFrame]) -> "Warehouse":
        """A warehouse of ten tables that exist already."""
        wh = cls(**{n: tables[n] for n in TRUSTED_TABLES})
        wh._stored = {n: tables[n] for n in STAR_TABLES}
        return wh

    # ------------------------------------------------------------ star

    @cached_property
    def team_lookup(self) -> DataFrame:
        """(team_name, team_key), broadcast once its size is checked; shared by both facts."""
        return star.team_keys_by_name(self.trusted_teams)

    @cached_property
    def dim_match(self) -> DataFrame:
        return self._stored["dim_match"] if "dim_match" in self._stored else star.dim_match(self.trusted_matches)

    @cached_property
    def dim_national_teams(self) -> DataFrame:
        return self._stored["dim_national_teams"] if "dim_national_teams" in self._stored else star.dim_national_teams(self.trusted_teams)

    @cached_property
    def dim_player(self) -> DataFrame:
        return self._stored["dim_player"] if "dim_player" in self._stored else star.dim_player(self.trusted_lineups, self.trusted_ages)

    @cached_property
    def fact_player_match(self) -> DataFrame:
        """The numbered appearance fact (numbering materialises on first use)."""
        return self._stored["fact_player_match"] if "fact_player_match" in self._stored else star.fact_player_match(
            self.trusted_lineups, self.trusted_matches, self.trusted_teams, self.team_lookup)

    @cached_property
    def appearances(self) -> DataFrame:
        """Appearance rows without the key: enough for counts and first-team lookups."""
        if "fact_player_match" in self._stored:
            return self._stored["fact_player_match"].select(*star.APPEARANCE_ORDER)
        return star.appearances(self.trusted_lineups, self.trusted_matches, self.trusted_teams, self.team_lookup)

    @cached_property
    def fact_shots(self) -> DataFrame:
        if "fact_shots" in self._stored:
            return self._stored["fact_shots"]
        if "fact_player_match" in self._stored:
            return star.shots_with_teams(self.trusted_shots, self._stored["fact_player_match"])
        return star.fact_shots(
            self.trusted_shots, self.trusted_lineups, self.trusted_matches, self.trusted_teams, self.team_lookup)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def open_views(self) -> None:
        """Make the five star tables queryable by name with ``spark.sql``."""
        for name in STAR_TABLES:
            self.table(name).createOrReplaceTempView(name)

    def column_fill(self) -> DataFrame:
        """Per column of the star tables, how many rows fill it and with how many distinct values."""
        parts = []
        for name in STAR_TABLES:
            table = self.table(name)
            counts = [F.struct(F.lit(name).alias("view_name"), F.lit(c).alias("column_name"), F.count(c).alias("filled"),
                               F.count_distinct(c).alias("distinct_values")) for c in table.columns]
            parts.append(table.agg(F.array(*counts).alias("counts")).select(F.inline("counts")))
        return reduce(DataFrame.unionByName, parts)

    # ------------------------------------------------------------ writing

    def write(self, root: str, with_reports: bool = False, seen: int | None = None) -> DataFrame:
        """Write all ten tables under ``root`` and put them into use at once.

        The trusted tables are written first and the star is built from the
        written copies, so the star's joins start from clean Parquet instead
        of re-running the cleaning; the shot fact takes its teams from the
        written appearance fact. With ``with_reports`` every trusted quality
        report is written too, computed from the written tables. Until the
        last one is there, readers see the tables of before. ``seen`` is the
        commit that this warehouse was made from (default: the newest one); if
        another writer commits before the end, the run fails and changes nothing.
        Returns one row per table with its row count, counted from the written files.
        """
        spark = self.trusted_matches.sparkSession
        seen = last_commit(spark, root)[0] if seen is None else seen
        paths = {n: write_table(self.table(n), root, n) for n in TRUSTED_TABLES}
        written = Warehouse(**{n: spark.read.parquet(paths[n]) for n in TRUSTED_TABLES},
                            typed_ages=self.typed_ages, typed_matches=self.typed_matches,
                            typed_lineups=self.typed_lineups)
        for name in STAR_TABLES:
            paths[name] = write_table(written.table(name), root, name)
            written._stored[name] = spark.read.parquet(paths[name])
        extra = {}
        if with_reports:
            reports = trusted_report_tables(written)
            extra["quality_report"] = write_table(reports.pop("quality_report"), root, "quality_report")
            combined = spark.read.parquet(extra["quality_report"])
            for name, prefix in RULE_TABLES.items():
                extra[name] = write_table(rules_of_table(combined, prefix), root, name)
            for name, report in reports.items():
                extra[name] = write_table(report, root, name)
        commit_tables(spark, root, paths | extra, seen)
        counts = [spark.read.parquet(paths[n]).agg(F.count(F.lit(1)).alias("row_count"))
                  .select(F.lit(n).alias("table_name"), "row_count") for n in paths]
        out = counts[0]
        for c in counts[1:]:
            out = out.unionByName(c)
        return out

    def quality_reports(self) -> DataFrame:
        """All trusted-table rule counts, as (rule, violations)."""
        return table_quality_reports(self)

    def report_tables(self) -> dict[str, DataFrame]:
        """Every trusted quality report by table name (rule counts, value sets, repeats)."""
        reports = trusted_report_tables(self)
        for name, prefix in RULE_TABLES.items():
            reports[name] = rules_of_table(reports["quality_report"], prefix)
        return reports
