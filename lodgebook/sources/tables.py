"""Readers that load the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession

from lodgebook.config import SITE, Crawl, Facility, SearchFilter, Site
from lodgebook.functions.facilities import build_flag_name
from lodgebook.functions.text import literal_array
from lodgebook.schemas import (
    FLAG_COLUMNS,
    SOURCE_KEY_TYPES,
    ORIGINS,
    TABLE_SCHEMAS,
    require_columns,
    build_schema,
)

MAX_SETTING_ROWS = 1000
INPUT_TASKS_SETTING = "spark.lodgebook.inputTasks"


def collect_settings(df: DataFrame, label: str, n_existing: int = 0) -> list[Row]:
    """Collect config rows used to build a query plan, such as facilities. Raise rather than truncate if over the limit."""
    rows = df.coalesce(1).take(MAX_SETTING_ROWS + 1)
    if n_existing + len(rows) > MAX_SETTING_ROWS:
        raise ValueError(
            f"More than {MAX_SETTING_ROWS} {label}: these are settings, not data"
        )
    return rows


class Tables:
    """A directory of input tables, each stored as a file or directory named ``{name}.parquet``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(build_schema(TABLE_SCHEMAS[name])).parquet(
            self.path(name)
        )

    def check(self, name: str) -> None:
        """Raise ``SchemaError`` if the table's files lack a declared column, which ``read`` would fill with nulls."""
        require_columns(
            self.spark.read.parquet(self.path(name), mergeSchema=True),
            TABLE_SCHEMAS[name],
        )

    def version(self, name: str) -> str:
        """Return a hash of the table's file metadata that changes whenever a file does. No files are opened."""
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.path(name))
        )
        hash_expr = (
            "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
        )
        return files_df.selectExpr(hash_expr).first()[0]

    def history_records(self) -> DataFrame:
        """Read ``listing_history`` as dataset records. Previously exported rows keep their original source key."""
        reader = self.spark.read.schema(
            build_schema({**TABLE_SCHEMAS["listing_history"], **SOURCE_KEY_TYPES})
        )
        return reader.parquet(self.path("listing_history")).selectExpr(
            "* EXCEPT (origin, source_id)",
            f"IF(origin IN {ORIGINS}, origin, 'stored') AS origin",
            f"IF(origin IN {ORIGINS}, source_id, row_id) AS source_id",
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files."""
        reader = self.spark.readStream.schema(build_schema(TABLE_SCHEMAS[name]))
        # By default the source ignores files a week older than the newest one, which would drop late-arriving data.
        reader = reader.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The braces turn the path into a glob, which can match a single file as well as a directory.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def read_spread(self, name: str) -> DataFrame:
        """Like ``read``, with optional repartitioning for jobs with expensive per-row work.

        There is no shuffle by default. If the session sets ``INPUT_TASKS_SETTING``, rows are repartitioned into that
        many partitions, which helps when a table has fewer input splits than there are task slots.
        """
        return self._spread(self.read(name))

    def stream_spread(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Streaming equivalent of ``read_spread``."""
        return self._spread(self.stream(name, files_per_batch))

    def _spread(self, df: DataFrame) -> DataFrame:
        n_tasks = self.spark.conf.get(INPUT_TASKS_SETTING, None)
        return df.repartition(int(n_tasks)) if n_tasks else df

    def fetch_log(self) -> DataFrame:
        """Read the fetched search pages for jobs that parse their HTML."""
        return self.read_spread("search_pages")

    def crawl(self, site: Site = SITE) -> Crawl:
        """Build a crawl covering every search filter for every listed place."""
        return Crawl(self.read("places"), self.search_filters(), site)

    def search_filters(self) -> list[SearchFilter]:
        """Return the search filters applied to every place, sorted by label."""
        rows = collect_settings(self.read("search_filters"), "search filters")
        return sorted(
            (SearchFilter(*row) for row in rows),
            key=lambda search_filter: search_filter.label,
        )

    def vocabulary(self) -> list[Facility]:
        """Return the known facilities in flag order, deriving a column name for those without a declared flag."""
        name_expr = f"coalesce(get({literal_array(FLAG_COLUMNS)}, flag_pos - 1), {build_flag_name('facility')}) AS column_name"
        rows = collect_settings(
            self.read("facilities").selectExpr("flag_pos", "facility", name_expr),
            "facilities",
        )
        return [Facility(row.facility, row.column_name) for row in sorted(rows)]
