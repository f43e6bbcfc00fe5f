"""DataFrame and SQL versions of the gold reports: counts by borough, and by crime and outcome."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.stacking import union_with_label
from blotter.street import REPORT_BOROUGHS
from blotter.tables.changes import overwrite_unless_current
from blotter.tables.versioned import VersionedTable
from blotter.tables.warehouse import Warehouse

OUTCOME_GROUP_COLUMNS = ("crime", "latest_outcome")

_BOROUGH_REPORT_SQL = """
    SELECT borough, count(*) AS number_of_crimes, rank() OVER (ORDER BY count(*) DESC) AS rank
    FROM IDENTIFIER(:silver)
    WHERE borough IN ({markers})
    GROUP BY ALL
    ORDER BY 2 DESC, 1
"""

_OUTCOME_REPORT_SQL = """
    SELECT crime, latest_outcome, count(*) AS number_of_crimes,
           rank() OVER (ORDER BY count(*) DESC) AS rank
    FROM IDENTIFIER(:silver)
    GROUP BY ALL
    ORDER BY 3 DESC, 1, 2
"""


def in_boroughs(boroughs: Sequence[str] = REPORT_BOROUGHS) -> Column:
    """Return whether ``borough`` exactly matches one of ``boroughs``."""
    return F.col("borough").isin(*boroughs)


def borough_counts(
    silver: DataFrame, boroughs: Sequence[str] = REPORT_BOROUGHS
) -> DataFrame:
    """Count rows for each of ``boroughs``. Boroughs with no rows are omitted."""
    return silver.where(in_boroughs(boroughs)).groupBy("borough").count()


def outcome_counts(silver: DataFrame) -> DataFrame:
    """Count rows per crime and latest outcome across all boroughs, including null crimes."""
    return silver.groupBy(*OUTCOME_GROUP_COLUMNS).count()


def query_borough_report(
    spark: SparkSession, table_name: str, boroughs: Sequence[str] = REPORT_BOROUGHS
) -> DataFrame:
    """Query the borough report from a registered silver table, ranked by descending count."""
    params = {f"borough_{index}": borough for index, borough in enumerate(boroughs)}
    query = _BOROUGH_REPORT_SQL.format(markers=", ".join(f":{name}" for name in params))
    return spark.sql(query, {"silver": table_name, **params})


def query_outcome_report(spark: SparkSession, table_name: str) -> DataFrame:
    """Query the outcome report from a registered silver table, ranked by descending count."""
    return spark.sql(_OUTCOME_REPORT_SQL, {"silver": table_name})


@dataclass(frozen=True)
class GoldTables:
    """The tables that store the two gold reports. The borough report covers ``boroughs``."""

    borough: VersionedTable
    outcomes: VersionedTable
    boroughs: Sequence[str] = REPORT_BOROUGHS

    @classmethod
    def open(
        cls,
        warehouse: Warehouse,
        prefix: str = "crime",
        boroughs: Sequence[str] = REPORT_BOROUGHS,
    ) -> "GoldTables":
        """Open the tables ``<prefix>_gold_borough`` and ``<prefix>_gold_outcomes``."""
        return cls(
            warehouse.table("gold", f"{prefix}_gold_borough"),
            warehouse.table("gold", f"{prefix}_gold_outcomes"),
            boroughs,
        )

    def refresh(self, silver: VersionedTable) -> None:
        """Refresh both reports from the latest silver version."""
        self.refresh_borough(silver)
        self.refresh_outcomes(silver)

    def refresh_borough(self, silver: VersionedTable) -> None:
        """Overwrite the borough report, unless it is up to date with silver and ``boroughs``."""
        count_fn = partial(borough_counts, boroughs=self.boroughs)
        _refresh_report(self.borough, silver, count_fn, f" for {sorted(self.boroughs)}")

    def refresh_outcomes(self, silver: VersionedTable) -> None:
        """Overwrite the outcome report, unless it is up to date with silver."""
        _refresh_report(self.outcomes, silver, outcome_counts)

    def stacked(self, **totals: DataFrame) -> DataFrame:
        """Union both reports, read by table name, with one-row ``totals``, labelled by ``report``."""
        reports = {
            "borough": self.borough.read_by_name(),
            "outcomes": self.outcomes.read_by_name(),
        }
        return union_reports(reports | totals)


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union borough, outcome and total counts into one DataFrame, labelled by ``report``."""
    return union_with_label("report", reports).select(
        "report", "borough", *OUTCOME_GROUP_COLUMNS, "count"
    )


def _refresh_report(
    report: VersionedTable,
    silver: VersionedTable,
    count_fn: Callable[[DataFrame], DataFrame],
    label_suffix: str = "",
) -> None:
    """Refresh the report incrementally if it is one append behind silver, otherwise in full."""
    silver_commit = silver.commit()
    report_commit = report.head()
    version = silver_commit.version
    is_append = silver_commit.operation == "APPEND" and silver_commit.version > 0
    if (
        is_append
        and report_commit
        and report_commit.label == silver.content_label(version - 1) + label_suffix
    ):
        partial_counts = report.read().unionByName(
            count_fn(silver.read_unshared(version, version - 1))
        )
        counts = partial_counts.groupBy(partial_counts.drop("count").columns).agg(
            F.sum("count").alias("count")
        )
    else:
        counts = count_fn(silver.read(version))
    overwrite_unless_current(
        report, counts, silver.content_label(version) + label_suffix
    )
