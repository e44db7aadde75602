"""List and route the members of ZIP archives without extracting them to disk."""

from __future__ import annotations

import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator
from typing import IO, NamedTuple

from pyspark.sql import DataFrame

from balancete.sources.deliveries import decode_files

# Maps file name suffixes to routes; the first match is used.
ROUTES = {
    "Cabecalho.csv": "headers",
    "Itens.csv": "items",
    "VR MENSAL 05.2025.xlsx": "denied",
    ".xlsx": "workbook",
}

# Standard library errors for truncated, corrupt or encrypted archives and unsupported compression.
ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

UNREADABLE_ARCHIVE = "unreadable_archive"

_BLOCK_BYTES = 1 << 20
_UTF8_NAME_FLAG = 0x800


class ArchiveMember(NamedTuple):
    """A file inside an archive."""

    name: str
    route: str
    md5: str
    entry: zipfile.ZipInfo


def route_by_name(file_name: str) -> str:
    """Return the route for a file name's suffix (case-sensitive), or 'ignored' if none matches."""
    matching_routes = (
        route for suffix, route in ROUTES.items() if file_name.endswith(suffix)
    )
    return next(matching_routes, "ignored")


def read_blocks(stream: IO[bytes]) -> Iterator[bytes]:
    """Yield the content of a stream in blocks of bounded size."""
    with stream:
        while block := stream.read(_BLOCK_BYTES):
            yield block


def _decode_entry_name(entry: zipfile.ZipInfo) -> str:
    """Decode an entry name, preserving accents in UTF-8 names written without the UTF-8 flag."""
    if entry.flag_bits & _UTF8_NAME_FLAG:
        return entry.filename
    try:
        return entry.filename.encode("cp437").decode("utf-8")
    except UnicodeError:
        return entry.filename


def open_archive(content: bytes) -> tuple[zipfile.ZipFile, list[ArchiveMember]]:
    """Open an archive and read every member to detect corruption before any rows are emitted.

    Raises one of `ARCHIVE_ERRORS` if it cannot be read.
    """
    archive = zipfile.ZipFile(io.BytesIO(content))
    members = []
    for entry in archive.infolist():
        if entry.is_dir():
            continue
        digest = hashlib.md5(usedforsecurity=False)
        for block in read_blocks(archive.open(entry)):
            digest.update(block)
        name = _decode_entry_name(entry)
        route = "nested" if "/" in name else route_by_name(name)
        members.append(ArchiveMember(name, route, digest.hexdigest(), entry))
    return archive, members


def _describe_members(file_name: str, content: bytes) -> list[tuple]:
    try:
        _, members = open_archive(content)
    except ARCHIVE_ERRORS:
        return [(None, "unreadable", None, None)]
    return [
        (member.name, member.route, member.entry.file_size, member.md5)
        for member in members
    ]


def list_zip_members(archives: DataFrame) -> DataFrame:
    """Return one row per member with its route, size and MD5, and one per unreadable archive."""
    columns_ddl = "member string, route string, size_bytes bigint, member_md5 string"
    return decode_files(archives, _describe_members, columns_ddl)
