"""Read stored members of ZIP packages by their place, without unpacking them.

``members`` parses the directory at the end of a package, in its classic or its 64-bit
form, and ``data_start`` finds where a member's own bytes begin. A member that is
stored, not compressed, can then be read in ranges like a file of its own.
"""

from __future__ import annotations

import struct
from typing import NamedTuple

#: Signatures of the records at the end of a package.
END, END64, END64_PLACE, ENTRY = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07", b"PK\x01\x02"
END_BYTES, END64_PLACE_BYTES, ENTRY_BYTES, HEADER_BYTES = 22, 20, 46, 30
#: These values say that the true one is in a 64-bit field.
FULL16, FULL32 = 0xFFFF, 0xFFFFFFFF


class Member(NamedTuple):
    name: str
    stored: bool
    size: int
    header: int


def _at(file, start: int, size: int) -> bytes:
    file.seek(start)
    data = file.read(size)
    if len(data) != size:
        raise ValueError(f"package ends within {size} bytes at {start}")
    return data


def _directory(file, size: int) -> tuple[int, int]:
    """Where the directory begins and how long it is."""
    tail_start = max(0, size - END_BYTES - FULL16)
    tail = _at(file, tail_start, size - tail_start)
    at = tail.rfind(END)
    # A comment may follow the end record, and may hold its signature.
    while at >= 0 and at + END_BYTES + int.from_bytes(tail[at + 20 : at + 22], "little") != len(tail):
        at = tail.rfind(END, 0, at)
    if at < 0:
        raise ValueError("not a ZIP package")
    length, start = struct.unpack_from("<II", tail, at + 12)
    place = tail[at - END64_PLACE_BYTES : at] if at >= END64_PLACE_BYTES else b""
    if place.startswith(END64_PLACE):
        record = _at(file, int.from_bytes(place[8:16], "little"), 56)
        if not record.startswith(END64):
            raise ValueError("the 64-bit end record is missing")
        length, start = struct.unpack_from("<QQ", record, 40)
    return start, length


def members(file, size: int) -> list[Member]:
    """All members of the package in ``file``, which is ``size`` bytes long."""
    start, length = _directory(file, size)
    directory, at, found = _at(file, start, length), 0, []
    while at < length:
        if directory[at : at + 4] != ENTRY:
            raise ValueError(f"damaged directory at {at}")
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + ENTRY_BYTES : at + ENTRY_BYTES + n_name]
        extra = directory[at + ENTRY_BYTES + n_name :][:n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:
                # Holds, in this order, only those fields that are full in the entry.
                values = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = next(values) if full == FULL32 else full
                packed = next(values) if packed == FULL32 else packed
                header = next(values) if header == FULL32 else header
            extra = extra[4 + n :]
        found.append(Member(name.decode("utf-8", "replace"), method == 0, packed, header))
        at += ENTRY_BYTES + n_name + n_extra + n_comment
    return found


def data_start(file, member: Member) -> int:
    """Where the bytes of a member begin: after its own header, name and extra field."""
    n_name, n_extra = struct.unpack_from("<HH", _at(file, member.header, HEADER_BYTES), 26)
    return member.header + HEADER_BYTES + n_name + n_extra


def read_range(file, start: int, size: int) -> bytes:
    return _at(file, start, size)
