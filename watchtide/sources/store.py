"""The analytics store: the event, rollup and quarantine tables under one root location."""

from collections.abc import Iterable, Sequence
from datetime import date
from enum import Enum
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from watchtide import schema
from watchtide.functions.times import HOUR, epoch_hours_to_dates, epoch_seconds
from watchtide.sources.files import Folder
from watchtide.sources.table import Layout, ParquetTable, partition_by_day

DEFAULT_NAMESPACE = "analytics"

HOURLY_LAYOUT = Layout(
    schema.HOURLY_ENGAGEMENT, ("hour", "action", "region"), partition_by_day("hour")
)
KPI_LAYOUT = Layout(
    schema.ENGAGEMENT_KPIS,
    ("window_start", "action", "region"),
    partition_by_day("window_start"),
)
QUARANTINE_LAYOUT = Layout(
    schema.REJECTED_MESSAGES,
    tuple(schema.MESSAGE_POSITION),
    partition_by_day("appended_at"),
)

_DEFAULT_DATE = "CAST(timestamp AS DATE)"


class NamespaceConflictError(ValueError):
    """Raised when the namespace is already registered in the catalog for a store at another location."""


class HourlyRollup(Enum):
    """How ``hourly_engagement`` is maintained when events are inserted.

    ``EXACT`` maintains one row per key with exact distinct counts. It stores each hour's users and videos
    in ``hourly_members`` and reads them back for the hours affected by an insert.
    ``SUMMING`` appends per-insert counts without reading existing data, and ``merge_hourly`` sums them, so a
    user is counted once for every insert they appear in.
    """

    EXACT = "exact"
    SUMMING = "summing"
    OFF = "off"


class EventTable(ParquetTable):
    """Events partitioned by ``event_date``, with each file sorted by user and timestamp.

    ``event_date`` defaults to the date of ``timestamp``, but rows may override it. The table tracks partitions
    with mismatched dates, so event-time reads can prune the others without missing rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        extra_columns: schema.Columns | None = None,
    ):
        columns = {**schema.EVENTS, **(extra_columns or {})}
        layout = Layout(
            columns,
            ("user_id", "timestamp"),
            partition_by_day("event_date", "event_date"),
        )
        super().__init__(spark, location, layout)

    def covering(self, days: Iterable[str]) -> DataFrame:
        """Read every partition that may contain events whose ``timestamp`` or ``event_date`` falls on ``days``."""
        return self.read([*days, *self.folder.names("_other_dates")])

    def covering_since(self, start_date: date) -> DataFrame:
        """Like ``covering``, for all dates on or after ``start_date``."""
        return self.covering(
            day for day in self.partitions() if day >= start_date.isoformat()
        )

    def _arranged(self, df: DataFrame, spread: bool) -> DataFrame:
        dated_df = (
            df
            if "event_date" in df.columns
            else df.withColumn("event_date", F.expr(_DEFAULT_DATE))
        )
        return super()._arranged(dated_df, spread)

    def _stage(self, df: DataFrame, location: str) -> None:
        """Detect partitions with mismatched dates during the write, and record them before the rows are visible."""
        observation = Observation()
        mismatched_dates = F.collect_set(F.nullif("event_date", F.expr(_DEFAULT_DATE)))
        super()._stage(
            df.observe(
                observation, mismatched_dates.cast("array<string>").alias("days")
            ),
            location,
        )
        for day in observation.get["days"]:
            self.folder.create(f"_other_dates/{day}")


class HourIndexedTable(ParquetTable):
    """A table partitioned by the date of a timestamp column, with support for reading individual hours.

    Data skipping on Parquet statistics does not work for TIMESTAMP_NTZ, so files are sorted by a numeric
    ``epoch_hour`` column.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        columns: schema.Columns,
        time_col: str = "timestamp",
    ):
        super().__init__(
            spark,
            location,
            Layout(
                {**columns, "epoch_hour": "bigint"},
                ("epoch_hour",),
                partition_by_day(time_col),
            ),
        )
        self._time = time_col

    def read_hours(self, epoch_hours: Sequence[int]) -> DataFrame:
        """Read the rows for the given hours, expressed as hours since the Unix epoch."""
        predicate = (
            f"epoch_hour IN ({', '.join(f'{hour}L' for hour in epoch_hours)})"
            if epoch_hours
            else "false"
        )
        return (
            self.read(epoch_hours_to_dates(epoch_hours))
            .filter(predicate)
            .drop("epoch_hour")
        )

    def _arranged(self, df: DataFrame, spread: bool) -> DataFrame:
        return super()._arranged(
            df.withColumn("epoch_hour", F.floor(epoch_seconds(self._time) / HOUR)),
            spread,
        )


class Store:
    """The analytics tables under one root location.

    With a ``namespace``, the three main tables can be registered in the Spark catalog and queried in SQL. With
    ``keep_positions``, each event retains the topic partition and offset of its source message.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        namespace: str | None = None,
        *,
        hourly_rollup: HourlyRollup = HourlyRollup.EXACT,
        keep_positions: bool = False,
    ):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.namespace = namespace
        self.hourly_rollup = hourly_rollup
        extra_columns = schema.MESSAGE_POSITION if keep_positions else None
        self.events = EventTable(spark, self.folder.path("user_events"), extra_columns)
        self.kpis = self.table("engagement_kpis", KPI_LAYOUT)
        self.hourly = self.table("hourly_engagement", HOURLY_LAYOUT)
        self.members = HourIndexedTable(
            spark, self.folder.path("hourly_members"), schema.HOURLY_MEMBERS, "hour"
        )
        self.digests = HourIndexedTable(
            spark, self.folder.path("event_digests"), schema.EVENT_DIGESTS, "hour"
        )
        self.increments = self.table("hourly_increments", HOURLY_LAYOUT)
        self.quarantine = self.table("rejected_events", QUARANTINE_LAYOUT)

    @property
    def main_tables(self) -> dict[str, ParquetTable]:
        """The tables exposed in the catalog namespace, keyed by name."""
        return {
            "user_events": self.events,
            "engagement_kpis": self.kpis,
            "hourly_engagement": self.hourly,
        }

    def table(self, name: str, layout: Layout) -> ParquetTable:
        """Return a handle to a table in the store. The table is created on first write."""
        return ParquetTable(self.spark, self.folder.path(name), layout)

    def progress(self, job_name: str = "") -> str:
        """Return a streaming job's default checkpoint location, or the store's checkpoint root if no job is given."""
        return self.folder.path(f"progress/{job_name}".rstrip("/"))

    def create(self) -> None:
        """Create the main tables and their namespace if they do not exist. Existing data is preserved."""
        for table in self.main_tables.values():
            table.folder.create()
        if self.namespace is None:
            return
        location = self.folder.uri()
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.namespace}` LOCATION {_quote_sql_literal(location)}"
        )
        db_location = Folder(
            self.spark,
            unquote(self.spark.catalog.getDatabase(self.namespace).locationUri),
        ).uri()
        if db_location != location:
            raise NamespaceConflictError(
                f"the namespace {self.namespace} belongs to the store at {db_location}"
            )
        for name, table in self.main_tables.items():
            self.spark.sql(_create_table_statement(f"`{self.namespace}`.{name}", table))
        self.sync_catalog()

    def sync_catalog(self) -> None:
        """Register new event partitions in the catalog and refresh the main tables to pick up new files."""
        if self.namespace is None:
            return
        if partition_specs := " ".join(
            f"PARTITION (event_date = '{day}')" for day in self.events.partitions()
        ):
            self.spark.sql(
                f"ALTER TABLE `{self.namespace}`.user_events ADD IF NOT EXISTS {partition_specs}"
            )
        for name in self.main_tables:
            self.spark.catalog.refreshTable(f"`{self.namespace}`.{name}")


def _create_table_statement(name: str, table: ParquetTable) -> str:
    columns = table.layout.columns
    partition_col = table.layout.partitioning.name
    # A rollup's date partition column is derived from its timestamps and is not part of the table schema.
    clause = (
        f"PARTITIONED BY ({partition_col})"
        if partition_col in columns
        else "OPTIONS (recursiveFileLookup true)"
    )
    location = _quote_sql_literal(table.folder.uri())
    return f"CREATE TABLE IF NOT EXISTS {name} ({schema.to_ddl(columns)}) USING parquet {clause} LOCATION {location}"


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
