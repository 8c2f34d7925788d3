"""The inbox folder that receives daily files, and its archive."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import date, datetime, timezone
from fnmatch import fnmatchcase
from itertools import chain, count
from secrets import token_hex
from time import time_ns

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.sources.files import Files, escape_glob

# File name patterns for each feed, and the suffix appended to archived files.
TRANSACTION_FILES = "transactions*.csv"
TERMINAL_FILES = "terminals*"
BLACKLIST_FILES = "passport_blacklist*"
ARCHIVE_SUFFIX = ".backup"

# Spark config key for the date format in file names, using the tokens yyyy, MM and dd.
DAY_FORMAT_SETTING = "spark.ledgerwatch.fileDateFormat"
DAY_FORMAT = "yyyy-MM-dd"
DAY_PARTS = ("yyyy", "MM", "dd")
SECONDS_PER_DAY = 86_400


@dataclass(frozen=True, order=True)
class Delivery:
    """A pending file. Size and modification time distinguish files with the same name."""

    name: str
    size: int
    modified: int


class FileDateResolver:
    """Resolves a file's date from its name, falling back to its modification date in UTC."""

    def __init__(self, spark: SparkSession):
        self.format = spark.conf.get(DAY_FORMAT_SETTING, DAY_FORMAT)
        token_pattern = "|".join(DAY_PARTS)
        tokens = re.findall(token_pattern, self.format)
        if sorted(tokens) != sorted(DAY_PARTS):
            raise ValueError(f"{DAY_FORMAT_SETTING} must hold each of {DAY_PARTS} once")
        self._groups = [tokens.index(token) + 1 for token in DAY_PARTS]
        escaped = re.escape(self.format)
        self._pattern = re.sub(
            token_pattern, lambda match: f"([0-9]{{{len(match[0])}}})", escaped
        )

    def in_name(self, delivery: Delivery) -> date | None:
        if match := re.search(self._pattern, delivery.name):
            with suppress(ValueError):
                return date(*map(int, match.group(*self._groups)))
        return None

    def of(self, delivery: Delivery) -> date:
        modified_at = datetime.fromtimestamp(delivery.modified / 1000, timezone.utc)
        return self.in_name(delivery) or modified_at.date()

    def of_row(self, file_name: Column, modified_at: Column) -> Column:
        """Build the column expression equivalent of :meth:`of` from file metadata columns."""
        parts = (
            F.regexp_extract(file_name, self._pattern, group) for group in self._groups
        )
        days = F.floor(F.unix_seconds(modified_at) / SECONDS_PER_DAY).cast("int")
        return F.coalesce(
            F.concat_ws("-", *parts).try_cast("date"), F.date_from_unix_date(days)
        )

    def latest(self, deliveries: Sequence[Delivery]) -> list[Delivery]:
        """Return the files with the latest date. A full snapshot supersedes earlier ones."""
        latest_date = max(map(self.of, deliveries), default=None)
        return [delivery for delivery in deliveries if self.of(delivery) == latest_date]


def decode_file_name(name_col: str) -> Column:
    """Decode the percent-encoded file name reported by a Spark file scan."""
    return F.url_decode(F.replace(name_col, F.lit("+"), F.lit("%2B")))


class Inbox:
    """A folder of pending files. Producers must finish writing a file, then rename it into here."""

    # Regex for the prefix or suffix that this folder type adds to the original file name.
    ADDED_TO_NAMES = "^"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.days = FileDateResolver(spark)
        self._files = Files(spark)
        self.folder = self._files.absolute(str(folder))
        if not self._files.exists(self.folder):
            raise FileNotFoundError(f"there is no folder {self.folder}")

    def delivered_name(self, delivery: Delivery) -> str:
        return re.sub(self.ADDED_TO_NAMES, "", delivery.name)

    def waiting(self, pattern: str = "*") -> list[Delivery]:
        """List the pending files that match a case-sensitive glob pattern, sorted by name."""
        entries = self._files.entries(self.folder)
        files = (
            Delivery(e.name, e.size, e.modified) for e in entries if not e.is_folder
        )
        return sorted(
            file for file in files if fnmatchcase(self.delivered_name(file), pattern)
        )

    def paths(self, deliveries: Iterable[Delivery]) -> list[str]:
        """Return glob-escaped paths so that Spark reads exactly these files."""
        return [
            escape_glob(f"{self.folder}/{delivery.name}") for delivery in deliveries
        ]

    def archive(
        self, deliveries: Iterable[Delivery], archive_dir: str
    ) -> dict[str, str]:
        """Move files to the archive and return a mapping from inbox name to archived name.

        Files that are no longer in the inbox are skipped, so an interrupted call is safe to retry.
        On a name collision, the new file gets a numeric suffix and the existing one is preserved.
        """
        archived = {}
        for delivery in sorted(set(deliveries) & set(self.waiting())):
            new_name = self._unused_name(self.delivered_name(delivery), archive_dir)
            self._files.move(
                f"{self.folder}/{delivery.name}", f"{archive_dir}/{new_name}"
            )
            archived[delivery.name] = new_name
        return archived

    def _unused_name(self, name: str, archive_dir: str) -> str:
        stems = chain([name], (f"{name}.{number}" for number in count(1)))
        names = (f"{stem}{ARCHIVE_SUFFIX}" for stem in stems)
        return next(
            name for name in names if not self._files.exists(f"{archive_dir}/{name}")
        )


class ClaimedFiles(Inbox):
    """A staging folder for files claimed from an inbox, each renamed with a unique prefix.

    Spark's file stream source tracks files by path and would skip a new file that reuses a name.
    """

    ADDED_TO_NAMES = "^[0-9a-f]{32}_"

    def __init__(self, spark: SparkSession, folder: str):
        Files(spark).make_folder(folder)
        super().__init__(spark, folder)

    def take_from(self, inbox: Inbox, pattern: str) -> None:
        for delivery in inbox.waiting(pattern):
            claimed_name = f"{time_ns():016x}{token_hex(8)}_{delivery.name}"
            self._files.move(
                f"{inbox.folder}/{delivery.name}", f"{self.folder}/{claimed_name}"
            )


class ArchivedInbox(Inbox):
    """A read-only inbox over archived files, optionally filtered to a single day."""

    ADDED_TO_NAMES = rf"(\.[0-9]+)?{re.escape(ARCHIVE_SUFFIX)}$"

    def __init__(self, spark: SparkSession, folder: str, day: date | None = None):
        super().__init__(spark, folder)
        self._day = day

    def waiting(self, pattern: str = "*") -> list[Delivery]:
        files = (
            file
            for file in super().waiting(pattern)
            if file.name.endswith(ARCHIVE_SUFFIX)
        )
        return [file for file in files if self._day in (None, self.days.of(file))]

    def archive(
        self, deliveries: Iterable[Delivery], archive_dir: str
    ) -> dict[str, str]:
        return {}
