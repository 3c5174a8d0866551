"""The landing zone: CSV files at ``YYYY-tripdata/FOLDER/NAME.csv``, where the year determines the schema era.

Jobs use the ``Landing`` interface. It is backed either by a folder or by a table with one file per row,
which is the more efficient way to store many small files.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass, replace
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from pedalake.files import (
    SharedPath,
    literal_path,
    write_file_atomically,
    task_filesystem,
)
from pedalake.functions.csv_text import is_blank, leading_fields, strip_trailing_cr
from pedalake.operators.joins import join_lookup
from pedalake.operators.sequences import with_running_totals
from pedalake.schemas import ERAS, Era
from pedalake.session import materialize_with_metrics, task_count
from pedalake.sources.listing import list_files
from pedalake.sources.streams import FILE_STREAM_OPTIONS, MAX_BATCH_BYTES

NAME_SUFFIX = "-tripdata"
LANDING_PATH_PATTERN = rf"^(\d{{4}}){NAME_SUFFIX}/([^/]+)/[^/]+\.csv\z"

# Missing fields become null and extra fields are dropped. Quotes inside quoted fields are escaped by doubling.
_CSV_OPTIONS = {"mode": "PERMISSIVE", "escape": '"'}
# Spark's CSV parser fails on lines with more fields than this.
_MAX_FIELDS = 20_000
# Make the CSV source read whole LF-terminated lines, so that each file's header is skipped without a shuffle.
# An input buffer is allocated per file, and the default size is far larger than many of the files.
_LINE_OPTIONS = {
    "header": "true",
    "lineSep": "\n",
    "sep": "\x1f(a separator that no line holds)\x1f",
    "quote": "",
    "inputBufferSize": "65536",
}

# Paths that Spark's file sources ignore as hidden.
_HIDDEN_PATH_PATTERN = r"(?:^|/)(?:\.|_[^/=]*+(?:/|\z))"
_SCHEME_AND_HOST_PATTERN = r"^[^/]*+(?://[^/]*+)?+"
_BYTE_ORDER_MARK = "\ufeff"


def era_from_path(file_path: Column | str, eras: tuple[Era, ...] = ERAS) -> Column:
    """Return a landing file's era name, or null if its path does not match the layout or any era's years."""
    return era_from_year(F.regexp_extract(file_path, LANDING_PATH_PATTERN, 1), eras)


def era_from_year(year_text: Column, eras: tuple[Era, ...] = ERAS) -> Column:
    """Return the era name for a year string, or null if no era covers that year."""
    year = year_text.try_cast("int")
    return F.coalesce(
        *[F.when(year.between(era.years[0], era.years[-1]), era.name) for era in eras]
    )


def month_file_path(month_key: str) -> str:
    """Return the path of a month's combined file, relative to the landing folder."""
    name = f"{month_key}{NAME_SUFFIX}"
    return f"{month_key[:4]}{NAME_SUFFIX}/{name}/{name}.csv"


class Landing(ABC):
    """Interface for reading the landing files that belong to one of the ``eras``.

    Lines end in LF or CRLF. A data line is any non-blank line after a file's header.
    """

    eras: tuple[Era, ...]

    @abstractmethod
    def listing(self) -> DataFrame:
        """List all files, whatever their name or depth: file_path, size_bytes, landed_at and is_hidden (from Spark)."""

    @abstractmethod
    def files(self) -> DataFrame:
        """Return one row per file, including empty files: file_path, schema_era and header_line (null if empty)."""

    @abstractmethod
    def lines(self) -> DataFrame:
        """Return one row per data line: the ``files`` columns, line_no (1-based, counting all lines) and line_text."""

    @abstractmethod
    def records(self, era: Era, extra_columns: tuple[str, ...] = ()) -> DataFrame:
        """Parse the era's data lines by position into its columns, then ``extra_columns``, and add source_file."""

    @abstractmethod
    def only(self, files_df: DataFrame) -> "Landing":
        """Return the landing zone filtered to the file_path values in ``files_df``."""


def parse_lines(lines_df: DataFrame, columns: list[str]) -> DataFrame:
    """Parse rows of file_path and line_text into records. Both ``Landing`` implementations share this parser."""
    line = F.col("line_text")
    parsable_line = F.when(
        F.octet_length(line) > _MAX_FIELDS, leading_fields(line, len(columns))
    ).otherwise(line)
    record = F.from_csv(
        parsable_line,
        ", ".join(f"`{column}` string" for column in columns),
        _CSV_OPTIONS,
    )
    return lines_df.select(record.alias("record"), "file_path").select(
        "record.*", F.col("file_path").alias("source_file")
    )


@dataclass(frozen=True)
class PackedLanding(Landing):
    """Landing files stored as rows of file_path and file_text."""

    packed: DataFrame
    eras: tuple[Era, ...] = ERAS

    def listing(self) -> DataFrame:
        return self.packed.selectExpr(
            "file_path",
            "bigint(octet_length(file_text)) AS size_bytes",
            "landed_at",
            "false AS is_hidden",
        )

    def files(self) -> DataFrame:
        return self._era_files().drop("file_text")

    def lines(self) -> DataFrame:
        text = F.ltrim("file_text", F.lit(_BYTE_ORDER_MARK))
        leading_blank_lines = F.regexp_count(
            F.regexp_extract(text, r"^[\x00-\x20]*", 0), F.lit("\n")
        )
        files_df = self._era_files().withColumn("header_index", leading_blank_lines)
        lines_df = files_df.select(
            "*", F.posexplode(F.split(text, "\n")).alias("index", "line_text")
        )
        data_lines_df = lines_df.where(
            (F.col("index") > F.col("header_index")) & ~is_blank(F.col("line_text"))
        )
        line_no = (F.col("index").cast("bigint") + 1).alias("line_no")
        return data_lines_df.select(
            "file_path", "schema_era", "header_line", line_no, _line_text()
        )

    def records(self, era: Era, extra_columns: tuple[str, ...] = ()) -> DataFrame:
        return parse_lines(
            self.lines().where(F.col("schema_era") == era.name),
            [*era.columns, *extra_columns],
        )

    def only(self, files_df: DataFrame) -> "PackedLanding":
        return replace(
            self,
            packed=self.packed.join(
                files_df.select("file_path"), "file_path", "left_semi"
            ),
        )

    def restore(self, root: str) -> "LandingFolder":
        """Write the files under ``root`` directly from the executors."""
        folder = LandingFolder.at(
            self.packed.sparkSession, root, self.eras, escaped_names=True
        )
        location = folder.root

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, base_path = task_filesystem(location)
            for batch in batches:
                for path, text in zip(*batch.columns):
                    write_file_atomically(
                        filesystem,
                        f"{base_path}/{_encode_path(path.as_py())}",
                        [text.as_buffer()],
                    )
                yield batch.select(["file_path"])

        written_df = (
            self._era_files()
            .select("file_path", "file_text")
            .mapInArrow(write_files, "file_path string")
        )
        written_df.write.format("noop").mode("append").save()
        return folder

    def _era_files(self) -> DataFrame:
        first_line = F.regexp_replace(
            F.substring_index("file_text", "\n", 1), rf"^{_BYTE_ORDER_MARK}|\r\z", ""
        )
        return self.packed.select(
            "file_path",
            era_from_path("file_path", self.eras).alias("schema_era"),
            F.when(F.col("file_text") != "", first_line).alias("header_line"),
            "file_text",
        ).where(F.col("schema_era").isNotNull())


@dataclass(frozen=True)
class LandingFolder(Landing):
    """Landing files on shared storage. Large files are read in splits, so no file has to fit into one task."""

    spark: SparkSession
    root: str
    eras: tuple[Era, ...] = ERAS
    escaped_names: bool = False
    chosen: DataFrame | None = None
    chosen_folders: tuple[str, ...] = ()

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        eras: tuple[Era, ...] = ERAS,
        escaped_names: bool = False,
    ) -> "LandingFolder":
        """Open the folder at ``root``, creating it if missing. Set ``escaped_names`` if ``restore`` wrote it."""
        folder = SharedPath(spark, root)
        folder.make_folder()
        return cls(spark, folder.qualified(), eras, escaped_names)

    def csv_files(self) -> DataFrame:
        """Filter ``listing`` to non-hidden CSV files, whether or not they belong to an era."""
        return self.listing().where("endswith(file_path, '.csv') AND NOT is_hidden")

    def listing(self) -> DataFrame:
        path = F.col("file_path")
        files_df = list_files(self.spark, self.root).withColumnRenamed(
            "modified_at", "landed_at"
        )
        listing_df = files_df.withColumns(
            {
                "is_hidden": path.rlike(_HIDDEN_PATH_PATTERN),
                "file_path": self._unescaped(path),
            }
        )
        return self._if_chosen(listing_df)

    def files(self) -> DataFrame:
        """List files with their headers. Tasks read only the start of each file, avoiding a full text scan."""
        first_line_udf = F.pandas_udf(_read_first_lines, "string")
        paths_df = self._era_paths().repartition(task_count(self.spark), "location")
        return paths_df.select(
            "file_path", "schema_era", first_line_udf("location").alias("header_line")
        )

    def lines(self) -> DataFrame:
        reader = self.spark.read.format("text").option("lineSep", "\n")
        position_columns = {
            "split_start": F.col("_metadata.file_block_start"),
            "scan_order": F.monotonically_increasing_id(),
        }
        is_non_blank = ~is_blank(F.col("line_text"))
        numbered_df = with_running_totals(
            self._with_path(self._load(reader, self._starts(*self.eras))).withColumns(
                position_columns
            ),
            ["file_path"],
            F.col("split_start"),
            ["scan_order"],
            line_no=F.lit(1),
            filled_lines=is_non_blank.cast("int"),
        )
        data_lines_df = join_lookup(
            numbered_df.where(is_non_blank & (F.col("filled_lines") > 1)),
            self.files(),
            ["file_path"],
        )
        return data_lines_df.select(
            "file_path", "schema_era", "header_line", "line_no", _line_text()
        )

    def records(self, era: Era, extra_columns: tuple[str, ...] = ()) -> DataFrame:
        raw_df = self._load(
            self.spark.read.format("csv").options(**_LINE_OPTIONS), self._starts(era)
        )
        return parse_lines(
            self._if_chosen(self._data_lines(raw_df)), [*era.columns, *extra_columns]
        )

    def record_stream(self, era: Era, batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
        """Stream the era's ``records`` as files arrive."""
        pattern = f"{literal_path(self.root)}/{{{','.join(self._year_folders(era))}}}"
        reader = self.spark.readStream.schema("line_text string")
        reader = reader.options(
            maxBytesPerTrigger=batch_bytes, **_LINE_OPTIONS, **FILE_STREAM_OPTIONS
        )
        return parse_lines(
            self._data_lines(reader.csv(pattern, pathGlobFilter="*.csv")), era.columns
        )

    def only(self, files_df: DataFrame) -> "LandingFolder":
        """Prune the scan to the given files' month folders. A semi join drops the other files in those folders."""
        matched_df = self._era_paths().join(
            files_df.select("file_path"), "file_path", "left_semi"
        )
        folder = F.regexp_extract("location", "(?s)^(.*)/", 1)
        selected_df, metrics = materialize_with_metrics(
            matched_df, folders=F.collect_set(folder)
        )
        return replace(
            self,
            chosen=selected_df.select("file_path"),
            chosen_folders=tuple(metrics["folders"]),
        )

    def _if_chosen(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self.chosen is None
            else df.join(self.chosen, "file_path", "left_semi")
        )

    def _year_folders(self, era: Era) -> list[str]:
        return [
            f"{year}{NAME_SUFFIX}"
            for candidate in self.eras
            if candidate.name == era.name
            for year in candidate.years
        ]

    def _starts(self, *eras: Era) -> list[str]:
        """Return the paths to scan: the eras' year folders or, if filtered, the selected folders within them."""
        existing_names = SharedPath(self.spark, self.root).child_names()
        year_paths = [
            f"{self.root}/{folder}"
            for era in eras
            for folder in self._year_folders(era)
            if folder in existing_names
        ]
        if self.chosen is None:
            return year_paths
        return [
            folder
            for folder in self.chosen_folders
            if folder.rpartition("/")[0] in year_paths
        ]

    def _load(self, reader: DataFrameReader, scan_paths: list[str]) -> DataFrame:
        if not scan_paths:
            return self._load(reader, [self.root]).limit(0)
        reader = reader.schema("line_text string").options(
            recursiveFileLookup=True, pathGlobFilter="*.csv"
        )
        return reader.load(list(map(literal_path, scan_paths)))

    def _era_paths(self) -> DataFrame:
        files_df = self.listing().withColumn(
            "schema_era", era_from_path("file_path", self.eras)
        )
        return files_df.where("schema_era IS NOT NULL AND NOT is_hidden")

    def _data_lines(self, raw_df: DataFrame) -> DataFrame:
        return self._with_path(raw_df).select("file_path", _line_text())

    def _with_path(self, raw_df: DataFrame) -> DataFrame:
        """Keep rows from files exactly two folders below the root, and add their relative file_path."""
        uri_column = "_metadata.file_path"
        relative_path = self._unescaped(
            _decode_path(F.substring_index(uri_column, "/", -3))
        )
        return raw_df.where(self._is_two_folders_down(uri_column)).withColumn(
            "file_path", relative_path
        )

    def _is_two_folders_down(self, uri_column: str) -> Column:
        depth = (
            re.sub(_SCHEME_AND_HOST_PATTERN, "", self.root).rstrip("/").count("/") + 3
        )
        return F.col(uri_column).rlike(
            rf"{_SCHEME_AND_HOST_PATTERN}(?:/[^/]++){{{depth}}}\z"
        )

    def _unescaped(self, file_path: Column) -> Column:
        return _decode_path(file_path) if self.escaped_names else file_path


def _line_text() -> Column:
    return strip_trailing_cr(F.col("line_text")).alias("line_text")


def _encode_path(file_path: str) -> str:
    """Percent-encode characters that would hide a file from Spark, break Hadoop paths or allow path traversal."""
    return re.sub(
        r"(?<![^/])[._]", lambda match: f"%{ord(match.group()):02X}", quote(file_path)
    )


def _decode_path(path: Column) -> Column:
    return F.when(
        path.contains("%"), F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    ).otherwise(path)


def _read_first_lines(locations: pd.Series) -> pd.Series:
    def read_first_line(location: str) -> str | None:
        filesystem, path = task_filesystem(location)
        chunks = []
        with filesystem.open_input_stream(path) as stream:
            while chunk := stream.read(1 << 14):
                chunks.append(chunk)
                if b"\n" in chunk:
                    break
        line = b"".join(chunks).partition(b"\n")[0].removesuffix(b"\r")
        return line.decode("utf-8-sig", "replace") if chunks else None

    return locations.map(read_first_line)
