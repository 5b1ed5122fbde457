"""Shared folder access for Python tasks, which cannot use the Hadoop client."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from stat import S_ISDIR
from typing import NamedTuple
from urllib.parse import quote

from pyarrow.fs import FileSelector, FileSystem, FileType

MISSING, FORBIDDEN = "missing", "forbidden"

# Match object store permission errors by message, since Arrow has no exception class for them.
_ACCESS_DENIED_PATTERN = re.compile(
    "ACCESS_DENIED|PERMISSION_DENIED|AuthorizationPermissionMismatch"
)

# Map Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class FileEntry(NamedTuple):
    """A file or folder, identified by its path relative to the root folder."""

    file_name: str
    modified_at: datetime | None = None
    is_folder: bool = False


class FetchResult(NamedTuple):
    """A file's content, or an error code and message if it could not be read."""

    content: bytes | None
    fault: str | None = None
    detail: str | None = None


class TaskFolder:
    """Executor-side client for a folder, given its fully qualified path."""

    def __init__(self, folder: str):
        scheme, host, path = re.fullmatch(
            r"(?s)([^:/]+):(?://([^/]*))?(.*)", folder
        ).groups("")
        uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}{quote(path)}"
        self._files, self._path = FileSystem.from_uri(uri)

    def has(self, names: list[str]) -> list[bool]:
        """Return whether each name exists as a file in the folder."""
        file_infos = self._files.get_file_info(
            [f"{self._path}/{name}" for name in names]
        )
        return [info.is_file for info in file_infos]

    def entries(self, subfolder: str) -> Iterator[FileEntry]:
        """Yield the direct children of ``subfolder``; pass '' to list the root folder.

        A subfolder that no longer exists yields nothing. One that cannot be listed due to
        permissions is yielded as a file with a trailing slash, so it is reported, not skipped.
        """
        is_local = self._files.type_name == "local"
        try:
            yield from (self._mounted_entries if is_local else self._remote_entries)(
                subfolder
            )
        except OSError as error:
            if not subfolder:
                raise
            if self._fault_behind(error, subfolder, FileType.Directory) == FORBIDDEN:
                yield FileEntry(f"{subfolder}/")

    def read(self, name: str, most_bytes: int | None = None) -> bytes:
        """Read a file's content, up to ``most_bytes`` bytes if given."""
        with self._files.open_input_stream(
            f"{self._path}/{name}", compression=None
        ) as stream:
            return stream.read(most_bytes)

    def fetch(self, name: str, most_bytes: int | None = None) -> FetchResult:
        """Read a file like :meth:`read`, but return an error result if it is missing or forbidden.

        Other errors are raised so that Spark retries the task. All errors are raised while the root
        folder is unreachable, since that indicates a problem with the node rather than the file.
        """
        try:
            return FetchResult(self.read(name, most_bytes))
        except OSError as error:
            return FetchResult(
                None, self._fault_behind(error, name, FileType.File), repr(error)
            )

    def write(self, name: str, content: bytes, staging_subfolder: str) -> None:
        """Write a temporary file in ``staging_subfolder``, then move it to ``name``.

        This prevents failed tasks and concurrent attempts from leaving a partial file at ``name``.
        """
        temp_path = f"{self._path}/{staging_subfolder}/{uuid.uuid4().hex}.partial"
        with self._files.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        self._files.move(temp_path, f"{self._path}/{name}")

    def _fault_behind(self, error: OSError, name: str, expected_type: FileType) -> str:
        """Classify the error as ``MISSING`` or ``FORBIDDEN``, or re-raise it if it is neither."""
        if self._files.get_file_info(self._path).type == FileType.Directory:
            if isinstance(error, FileNotFoundError):
                return MISSING
            if isinstance(error, PermissionError) or _ACCESS_DENIED_PATTERN.search(
                str(error)
            ):
                return FORBIDDEN
            if self._files.get_file_info(f"{self._path}/{name}").type != expected_type:
                return MISSING
        raise error

    def _remote_entries(self, subfolder: str) -> Iterator[FileEntry]:
        root = self._path.rstrip("/") + "/"
        for info in self._files.get_file_info(FileSelector(root + subfolder)):
            yield FileEntry(
                info.path.removeprefix(root),
                info.mtime,
                info.type == FileType.Directory,
            )

    def _mounted_entries(self, subfolder: str) -> Iterator[FileEntry]:
        """List a local folder lazily with ``os.scandir``; Arrow would hold all names in memory."""
        with os.scandir(f"{self._path}/{subfolder}") as listing:
            for entry in listing:
                name = os.path.join(
                    subfolder, os.fsencode(entry.name).decode(errors="replace")
                )
                try:
                    status = entry.stat()
                except OSError as error:
                    self._fault_behind(error, name, FileType.File)
                    yield FileEntry(name)
                else:
                    modified_at = datetime.fromtimestamp(status.st_mtime, UTC)
                    yield FileEntry(name, modified_at, S_ISDIR(status.st_mode))
