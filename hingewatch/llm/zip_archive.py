"""Members of a ZIP file found by reading only its directories."""

from __future__ import annotations

import struct
from dataclasses import dataclass

END, END64, LOCATOR64 = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07"
ENTRY, LOCAL = b"PK\x01\x02", b"PK\x03\x04"
FULL16, FULL32 = 0xFFFF, 0xFFFFFFFF


@dataclass(frozen=True)
class Member:
    name: str
    method: int
    size: int
    header_at: int

    def data_at(self, file) -> int:
        """Where the stored bytes begin. The local header's own extra field may
        differ in length from the directory's."""
        header = read_range(file, self.header_at, 30)
        if header[:4] != LOCAL:
            raise ValueError(f"no member at {self.header_at}")
        if self.method:
            raise ValueError(f"{self.name} is compressed, so its records have no place of their own")
        name, extra = struct.unpack("<HH", header[26:30])
        return self.header_at + 30 + name + extra


def read_range(file, start: int, length: int) -> bytes:
    file.seek(start)
    return file.read(length)


def _directory(file, size: int) -> tuple[int, int]:
    """Start and length of the central directory."""
    tail_at = max(0, size - 22 - FULL16 - 20)
    tail = read_range(file, tail_at, size - tail_at)
    end = tail.rfind(END)
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    length, start = struct.unpack("<II", tail[end + 12 : end + 20])
    locator = tail[end - 20 : end] if end >= 20 else b""
    if locator[:4] == LOCATOR64:
        record = read_range(file, struct.unpack("<Q", locator[8:16])[0], 56)
        if record[:4] != END64:
            raise ValueError("the ZIP64 end record is not where its locator says")
        length, start = struct.unpack("<QQ", record[40:56])
    return start, length


def members(file, size: int) -> dict[str, Member]:
    """Members by name. Sizes and places of 4 GB and more come from ZIP64 fields."""
    start, length = _directory(file, size)
    data, at, found = read_range(file, start, length), 0, {}
    while data[at : at + 4] == ENTRY:
        method, = struct.unpack("<H", data[at + 10 : at + 12])
        packed, full, name_len, extra_len, note_len = struct.unpack("<IIHHH", data[at + 20 : at + 34])
        header_at, = struct.unpack("<I", data[at + 42 : at + 46])
        name = data[at + 46 : at + 46 + name_len].decode()
        field, extra_end = at + 46 + name_len, at + 46 + name_len + extra_len
        while field + 4 <= extra_end:
            kind, n = struct.unpack("<HH", data[field : field + 4])
            if kind == 1:
                wide = iter(struct.unpack(f"<{n // 8}Q", data[field + 4 : field + 4 + n // 8 * 8]))
                full = next(wide) if full == FULL32 else full
                packed = next(wide) if packed == FULL32 else packed
                header_at = next(wide) if header_at == FULL32 else header_at
            field += 4 + n
        found[name] = Member(name, method, packed, header_at)
        at = extra_end + note_len
    return found
