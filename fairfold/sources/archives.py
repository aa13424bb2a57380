"""Stream a member of nested ZIP archives in bounded memory, without temporary files."""

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Callable, Sequence
from functools import partial
from typing import BinaryIO

READ_BUFFER_BYTES = 2**20
# Cache the tail of an inner archive, which holds its central directory. Small archives are then decompressed only once.
TAIL_BYTES = 4 * 2**20

# Exceptions raised when reading a corrupt, truncated, encrypted or missing file or member.
ARCHIVE_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    KeyError,
    ValueError,
    EOFError,
    OSError,
    RuntimeError,
    OverflowError,
)


def open_member(file: BinaryIO, members: Sequence[str]) -> BinaryIO:
    """Open the nested member at the path ``members`` (outermost first), or return ``file`` if the path is empty.

    The checksums at every nesting level have been verified once the stream is read to EOF.
    """
    for member in members[:-1]:
        file = _SeekableMember(partial(zipfile.ZipFile(file).open, member))
    return zipfile.ZipFile(file).open(members[-1]) if members else file


class _SeekableMember(io.IOBase):
    """Seekable view of a compressed member, as ``ZipFile`` requires. Seeking backwards restarts decompression."""

    def __init__(self, reopen: Callable[[], BinaryIO]):
        self.reopen, self.size, self.tail = reopen, 0, b""
        with reopen() as stream:
            while chunk := stream.read(TAIL_BYTES):
                self.size, self.tail = (
                    self.size + len(chunk),
                    self.tail[-TAIL_BYTES:] + chunk,
                )
        self.stream = None
        self.streamed = 0
        self.position = 0

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self.position, self.size)[whence]
        if position < 0:
            raise OSError("a position before the start of the archive")
        self.position = position
        return position

    def read(self, size: int = -1) -> bytes:
        start = min(self.position, self.size)
        self.position = self.size if size < 0 else min(start + size, self.size)
        tail_offset = self.size - len(self.tail)
        if start >= tail_offset:
            return self.tail[start - tail_offset : self.position - tail_offset]
        if self.stream is None or self.streamed > start:
            self.stream, self.streamed = self.reopen(), 0
        for skip_offset in range(self.streamed, start, READ_BUFFER_BYTES):
            self.stream.read(min(READ_BUFFER_BYTES, start - skip_offset))
        self.streamed = self.position
        return self.stream.read(self.position - start)
