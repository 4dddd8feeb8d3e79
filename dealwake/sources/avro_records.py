"""Vectorized decoder for Avro binary records.

``from_avro`` requires a package that is not bundled with PySpark, and does not detect trailing bytes after
a record. This reader tracks one offset per record and advances them all together, so Python code runs
once per field per Arrow batch rather than once per row. It supports the types used in relational row
images: records, nullable unions, enums, decimals and primitives. Arrays, maps and unions of multiple
non-null types are skipped and decoded as null.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_VARINT_BYTES = 10
_DECIMAL_BYTES = 16


def read_records(
    payloads: pa.Array, schema: dict, lossless: bool = False
) -> pa.StructArray:
    """Decode each payload with ``schema``, returning null for any that is not exactly one valid record.

    If ``lossless`` is set, records that contain a skipped value are also returned as null.
    """
    reader = _Reader(payloads.cast(pa.large_binary()).fill_null(b""))
    records = reader.read(schema, np.ones(len(payloads), bool))
    is_valid = (
        reader.sound & (reader.position == reader.end) & ~(reader.skipped & lossless)
    )
    return pc.if_else(is_valid, records, None)


class _Reader:
    """Batch decoder. Each read consumes one value from the records in ``mask`` without advancing the others."""

    def __init__(self, payloads: pa.LargeBinaryArray) -> None:
        _, offset_buffer, data = payloads.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[
            payloads.offset : payloads.offset + len(payloads) + 1
        ]
        self._data = np.frombuffer(data or b"\0", np.uint8)
        self._named: dict[str, dict] = {}
        self.position = offsets[:-1].copy()
        self.end = offsets[1:]
        self.sound = np.ones(len(payloads), bool)
        self.skipped = np.zeros(len(payloads), bool)

    def read(self, schema: dict | list | str, mask: np.ndarray) -> pa.Array:
        if isinstance(schema, list):
            return self._union(schema, mask)
        if schema == "null":
            return pa.nulls(len(mask))
        if isinstance(schema, str):
            schema = self._named.get(schema.rpartition(".")[2], {"type": schema})
        values = self._value(schema, mask)
        if "name" in schema:
            self._named[schema["name"].rpartition(".")[2]] = schema
        return pc.if_else(mask & self.sound, values, None)

    def _value(self, schema: dict, mask: np.ndarray) -> pa.Array:
        match schema["type"]:
            case "record":
                fields = {
                    field["name"]: self.read(field["type"], mask)
                    for field in schema["fields"]
                }
                return pa.StructArray.from_arrays(list(fields.values()), list(fields))
            case "long":
                return pa.array(self._varint(mask))
            case "int":
                return pa.array(self._bounded(mask, -(2**31), 2**31).astype(np.int32))
            case "enum":
                return pa.array(schema["symbols"]).take(
                    self._bounded(mask, 0, len(schema["symbols"]))
                )
            case "boolean":
                return pa.array(self._number(mask, "u1") != 0)
            case "float":
                return pa.array(self._number(mask, "<f4"))
            case "double":
                return pa.array(self._number(mask, "<f8"))
            case "string":
                return self._text(self._binary(*self._span(mask, self._varint(mask))))
            case "bytes" | "fixed":
                span = self._span(
                    mask, schema["size"] if "size" in schema else self._varint(mask)
                )
                return (
                    self._decimal(*span, schema)
                    if schema.get("logicalType") == "decimal"
                    else self._binary(*span)
                )
            case "array":
                return self._skip_blocks([schema["items"]], mask)
            case "map":
                return self._skip_blocks(["string", schema["values"]], mask)
        raise ValueError(f"Unsupported Avro type: {schema['type']}")

    def _union(self, branches: list, mask: np.ndarray) -> pa.Array:
        tags = self._bounded(mask, 0, len(branches))
        values = [
            self.read(branch, mask & (tags == i))
            for i, branch in enumerate(branches)
            if branch != "null"
        ]
        if len(values) == 1:
            return values[0]
        self.skipped |= mask & np.array([branch != "null" for branch in branches])[tags]
        return pa.nulls(len(mask))

    def _skip_blocks(self, item_schemas: list, mask: np.ndarray) -> pa.Array:
        """Skip array or map blocks until an empty one. A negative item count is followed by the block's byte size."""
        self.skipped |= mask
        items_left = np.zeros(len(mask), np.int64)
        while True:
            count = self._varint(mask & (items_left == 0))
            self._varint(count < 0)
            items_left += np.abs(count)
            self.sound &= (items_left >= 0) & (items_left <= self.end - self.position)
            mask = mask & self.sound & (items_left > 0)
            for item_schema in item_schemas:
                self.read(item_schema, mask)
            if not mask.any():
                return pa.nulls(len(mask))
            items_left -= mask

    def _span(
        self, mask: np.ndarray, sizes: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance by ``sizes`` bytes and return the start offsets and lengths of the consumed spans."""
        self.sound &= ~mask | ((sizes >= 0) & (sizes <= self.end - self.position))
        sizes = np.where(mask & self.sound, sizes, 0)
        self.position += sizes
        return self.position - sizes, sizes

    def _varint(self, mask: np.ndarray) -> np.ndarray:
        zigzag = np.zeros(len(mask), np.uint64)
        has_more = mask
        for byte_index in range(_MAX_VARINT_BYTES):
            starts, sizes = self._span(has_more, 1)
            byte = np.where(sizes > 0, self._data.take(starts, mode="clip"), 0)
            zigzag |= (byte & 0x7F).astype(np.uint64) << np.uint64(7 * byte_index)
            has_more = byte >= 0x80
            if not has_more.any():
                break
        self.sound &= ~has_more
        return (zigzag >> np.uint64(1)).astype(np.int64) ^ -(
            zigzag & np.uint64(1)
        ).astype(np.int64)

    def _bounded(
        self, mask: np.ndarray, min_inclusive: int, max_exclusive: int
    ) -> np.ndarray:
        values = self._varint(mask)
        self.sound &= (values >= min_inclusive) & (values < max_exclusive)
        return np.where(self.sound, values, 0)

    def _number(self, mask: np.ndarray, dtype: str) -> np.ndarray:
        width = np.dtype(dtype).itemsize
        starts, _ = self._span(mask, width)
        return (
            self._data.take(starts[:, None] + np.arange(width), mode="clip")
            .view(dtype)
            .ravel()
        )

    def _binary(self, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Extract byte spans by viewing the buffer as alternating spans and gaps, then taking every other value."""
        offsets = np.append(
            np.column_stack([starts, starts + sizes]).ravel(), len(self._data)
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).take(
            np.arange(len(starts)) * 2
        )

    def _text(self, values: pa.Array) -> pa.Array:
        try:
            return values.cast(pa.string())
        except pa.ArrowInvalid:
            self.sound &= np.array(
                [
                    raw.decode(errors="ignore").encode() == raw
                    for raw in values.to_pylist()
                ]
            )
            return pc.if_else(self.sound, values, b"").cast(pa.string())

    def _decimal(self, starts: np.ndarray, sizes: np.ndarray, schema: dict) -> pa.Array:
        """Convert variable-width big-endian two's complement to Arrow's 16-byte little-endian decimals."""
        byte_indices = np.arange(_DECIMAL_BYTES)
        sign_extension = np.where(
            (sizes > 0) & (self._data.take(starts, mode="clip") >= 0x80), 0xFF, 0
        )
        reversed_bytes = self._data.take(
            (starts + sizes - 1)[:, None] - byte_indices, mode="clip"
        )
        raw = np.where(
            byte_indices < sizes[:, None], reversed_bytes, sign_extension[:, None]
        ).astype(np.uint8)
        unscaled = pa.Array.from_buffers(
            pa.decimal128(38, 0), len(starts), [None, pa.py_buffer(raw)]
        )
        in_range = pc.less_equal(
            pc.abs(unscaled), pa.scalar(10 ** schema["precision"] - 1, unscaled.type)
        )
        self.sound &= (sizes <= _DECIMAL_BYTES) & in_range.to_numpy(
            zero_copy_only=False
        )
        return unscaled.view(pa.decimal128(schema["precision"], schema.get("scale", 0)))
