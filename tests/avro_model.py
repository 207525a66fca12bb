"""A plain-Python model of the framed binary records, used as the expected side in tests."""

import struct

from railyard.contracts import Contract


def _varint(n: int) -> bytes:
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _zigzag(n: int) -> int:
    return (n << 1) ^ (n >> 63)


def encode(contract: Contract, row: dict, schema_id: int) -> bytes:
    out = bytearray(b"\x00" + schema_id.to_bytes(4, "big"))
    for f in contract.fields:
        v = row[f.name]
        if f.nullable:
            if v is None:
                out += _varint(0)
                continue
            out += _varint(2)
        if f.kind == "string":
            b = v.encode("utf-8")
            out += _varint(_zigzag(len(b))) + b
        elif f.kind == "int":
            out += _varint(_zigzag(v))
        elif f.kind == "double":
            out += struct.pack("<d", v)
        elif f.kind == "float":
            out += struct.pack("<f", v)
    return bytes(out)


def decode(contract: Contract, value: bytes, schema_id: int):
    """The record as a tuple, or None when the value does not decode exactly."""
    if value is None or len(value) < 5 or value[0] != 0 or int.from_bytes(value[1:5], "big") != schema_id:
        return None
    pos = 5

    def varint():
        nonlocal pos
        n = shift = 0
        for _ in range(10):
            if pos >= len(value):
                raise ValueError
            b = value[pos]
            pos += 1
            n |= (b & 0x7F) << shift
            shift += 7
            if b < 0x80:
                return (n >> 1) ^ -(n & 1)
        raise ValueError

    out = []
    try:
        for f in contract.fields:
            if f.nullable:
                branch = varint()
                if branch == 0:
                    out.append(None)
                    continue
                if branch != 1:
                    return None
            if f.kind == "string":
                n = varint()
                if n < 0 or pos + n > len(value):
                    return None
                out.append(bytes(value[pos:pos + n]).decode("utf-8"))
                pos += n
            elif f.kind == "int":
                n = varint()
                if not -2 ** 31 <= n < 2 ** 31:
                    return None
                out.append(n)
            else:
                width = 8 if f.kind == "double" else 4
                if pos + width > len(value):
                    return None
                out.append(struct.unpack("<d" if width == 8 else "<f", bytes(value[pos:pos + width]))[0])
                pos += width
    except (ValueError, UnicodeDecodeError):
        return None
    return tuple(out) if pos == len(value) else None
