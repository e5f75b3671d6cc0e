"""Read a directory of tables, each a Parquet file or directory named ``<table>.parquet``."""

from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanlens import schemas
from loanlens.filesystem import Journal, Location, ProgressMarker, join_path
from loanlens.sinks.keyed import KeyedTable


class IncompleteLoadError(RuntimeError):
    """A load that overwrites the tables is still in progress or was interrupted."""


class LoanBook(NamedTuple):
    """The four loan tables."""

    borrowers: DataFrame
    loans: DataFrame
    schedules: DataFrame
    payments: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by stored table name."""
        return {
            "borrowers": self.borrowers,
            "loans": self.loans,
            "payment_schedules": self.schedules,
            "loan_payments": self.payments,
        }


def table_path(folder: str, name: str) -> str:
    """Return the path of the table ``name`` in ``folder``."""
    return join_path(folder, f"{name}.parquet")


def get_load_marker(spark: SparkSession, folder: str) -> ProgressMarker:
    """Return the progress marker for loads that overwrite the loan tables in ``folder``."""
    return ProgressMarker(Location(spark, join_path(folder, "_load")))


def require_finished_load(spark: SparkSession, folder: str) -> None:
    if get_load_marker(spark, folder).is_unfinished():
        raise IncompleteLoadError(
            f"The load into {folder} did not finish; run it again."
        )


def get_version_journal(spark: SparkSession, folder: str) -> Journal:
    """Return the journal whose latest entry names the published version's subdirectory."""
    return Journal(Location(spark, join_path(folder, "_editions")))


class TableReader:
    """Reads tables with their declared schemas. Only the requested tables need to exist.

    Raises ``IncompleteLoadError`` if the last load did not finish, so reports never use partial
    data. For versioned loan books, all tables come from the latest version at construction time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        require_finished_load(spark, folder)
        version = get_version_journal(spark, folder).latest()
        self.spark = spark
        self.folder = join_path(folder, version["name"]) if version else str(folder)

    def read(self, name: str, schema: StructType) -> DataFrame:
        path = table_path(self.folder, name)
        keyed_table = KeyedTable.at(self.spark, path)
        df = (
            keyed_table.read()
            if keyed_table
            else self.spark.read.schema(schema).parquet(path)
        )
        return df.select(schema.names)

    @property
    def borrowers(self) -> DataFrame:
        return self.read("borrowers", schemas.BORROWERS)

    @property
    def loans(self) -> DataFrame:
        return self.read("loans", schemas.LOANS)

    @property
    def schedules(self) -> DataFrame:
        """Payment schedules, read with wide decimals unless known to use the narrow schema."""
        try:
            schema = self.spark.read.parquet(
                table_path(self.folder, "payment_schedules")
            ).schema
        except AnalysisException:
            schema = None
        is_narrow = schema == schemas.PAYMENT_SCHEDULES
        return self.read(
            "payment_schedules", schema if is_narrow else schemas.DELIVERED_SCHEDULES
        )

    @property
    def payments(self) -> DataFrame:
        return self.read("loan_payments", schemas.LOAN_PAYMENTS)

    @property
    def rates(self) -> DataFrame:
        return self.read("rates", schemas.RATES)

    @property
    def source_files(self) -> DataFrame:
        return self.read("source_files", schemas.SOURCE_FILES)

    @property
    def payment_feed(self) -> DataFrame:
        return self.read("payment_feed", schemas.PAYMENT_FEED)

    @property
    def fx_responses(self) -> DataFrame:
        return self.read("fx_responses", schemas.FX_RESPONSES)

    @property
    def payment_reviews(self) -> DataFrame:
        return self.read("payment_reviews", schemas.PAYMENT_REVIEWS)

    @property
    def losses(self) -> DataFrame:
        return self.read("loan_losses", schemas.LOAN_LOSSES)

    @property
    def book(self) -> LoanBook:
        return LoanBook(self.borrowers, self.loans, self.schedules, self.payments)
