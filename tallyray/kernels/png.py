"""PNG validation and decoding for cases that Spark's image data source cannot handle.

That source does not support streaming, skips checksum validation, rejects unusual chunk orders, and does not
preserve the high byte of 16-bit samples. It also takes far longer to open a small file than to decode it, so
small images are packed into sprite sheets first.
"""

import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Channel counts and allowed bit depths by PNG colour type: grayscale, RGB, palette, grayscale with alpha, RGBA.
_CHANNELS_BY_COLOUR_TYPE = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
_BIT_DEPTHS_BY_COLOUR_TYPE = {
    0: (1, 2, 4, 8, 16),
    2: (8, 16),
    3: (1, 2, 4, 8),
    4: (8, 16),
    6: (8, 16),
}
_PALETTE_COLOUR_TYPE = 3

# (start row, start column, row step, column step) for each pass, without and with Adam7 interlacing.
_INTERLACE_PASSES = (
    [(0, 0, 1, 1)],
    [
        (0, 0, 8, 8),
        (0, 4, 8, 8),
        (4, 0, 8, 4),
        (0, 2, 4, 4),
        (2, 0, 4, 2),
        (0, 1, 2, 2),
        (1, 0, 2, 1),
    ],
)

# Number of decompressed bytes to buffer before unfiltering.
_DECODE_BATCH_BYTES = 32 << 20

# Maximum pixels per sprite sheet, and maximum side length of an image packed into one.
_SHEET_PIXELS, _SHEET_SIDE = 1 << 20, 512


class _Header(NamedTuple):
    width: int
    height: int
    depth: int
    colour: int
    methods: int
    interlaced: int

    def passes(self) -> Iterator[tuple[tuple[slice, slice], int, int, int]]:
        """Yield the pixel slices, row count, column count and filtered size in bytes of each non-empty pass."""
        for top, left, row_step, col_step in _INTERLACE_PASSES[self.interlaced]:
            rows = len(range(top, self.height, row_step))
            columns = len(range(left, self.width, col_step))
            if rows and columns:
                size = rows * (
                    1
                    + (columns * _CHANNELS_BY_COLOUR_TYPE[self.colour] * self.depth + 7)
                    // 8
                )
                yield np.s_[top::row_step, left::col_step], rows, columns, size


def decode_all(contents: Sequence[bytes | None]) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the input index and 8-bit ``(height, width, channels)`` pixels of each valid PNG, in arbitrary order.

    Palette indices are mapped to RGB, 16-bit samples keep their high byte, and depths below 8 are scaled to 0-255.
    """
    by_header, buffered_bytes = defaultdict(list), 0
    for index, content in enumerate(contents):
        if inflated := _inflate(content or b""):
            header, data, palette = inflated
            by_header[header].append((index, data, palette))
            buffered_bytes += data.size
        if buffered_bytes >= _DECODE_BATCH_BYTES or index == len(contents) - 1:
            for header, group in by_header.items():
                for (image_index, _, palette), samples in zip(
                    group,
                    _decode_samples(np.stack([data for _, data, _ in group]), header),
                ):
                    if header.colour != _PALETTE_COLOUR_TYPE:
                        yield image_index, samples * (
                            255 // (2 ** min(header.depth, 8) - 1)
                        )
                    elif samples.max() < len(palette):
                        yield image_index, palette[samples[:, :, 0]]
            by_header, buffered_bytes = defaultdict(list), 0


def channels(content: bytes | None) -> int | None:
    """Return the channel count, or None if ``content`` is not a valid PNG."""
    inflated = _inflate(content or b"")
    if inflated and inflated[0].colour == _PALETTE_COLOUR_TYPE:
        return next((image.shape[2] for _, image in decode_all([content])), None)
    return _CHANNELS_BY_COLOUR_TYPE[inflated[0].colour] if inflated else None


def build_sprite_sheets(
    contents: Sequence[bytes | None],
) -> Iterator[tuple[bytes, dict[int, tuple[int, int, int]]]]:
    """Pack small, non-interlaced, non-palette 8-bit PNGs into vertical sprite sheets.

    Yields each sheet's PNG bytes and a mapping from input index to ``(top, height, width)``.

    Scanlines are copied without unfiltering. PNG filters only reference pixels above and to the left, so a
    black row above each image and any padding to its right leave its decoded pixels unchanged.
    """
    buckets = defaultdict(list)
    for index, content in enumerate(contents):
        header, data, _ = _inflate(content or b"") or (None, None, None)
        if (
            not header
            or header.depth != 8
            or header.colour == _PALETTE_COLOUR_TYPE
            or header.interlaced
        ):
            continue
        if max(header.width, header.height) <= _SHEET_SIDE:
            key = header.colour, (header.width - 1).bit_length()
            if (
                sum(len(rows) + 1 for _, rows in buckets[key]) + header.height
                >= _SHEET_PIXELS >> key[1]
            ):
                yield _build_sprite_sheet(header.colour, buckets.pop(key))
            buckets[key].append((index, data.reshape(header.height, -1)))
    yield from (
        _build_sprite_sheet(colour_type, images)
        for (colour_type, _), images in buckets.items()
    )


def _build_sprite_sheet(
    colour_type: int, images: Sequence[tuple[int, np.ndarray]]
) -> tuple[bytes, dict[int, tuple[int, int, int]]]:
    regions = {}
    height = 0
    num_channels = _CHANNELS_BY_COLOUR_TYPE[colour_type]
    for index, rows in images:
        regions[index], height = (
            height + 1,
            len(rows),
            (rows.shape[1] - 1) // num_channels,
        ), height + 1 + len(rows)
    width = max(width for _, _, width in regions.values())
    sheet = np.zeros((height, 1 + width * num_channels), np.uint8)
    for (top, _, _), (_, rows) in zip(regions.values(), images):
        sheet[top : top + len(rows), : rows.shape[1]] = rows
    chunks = (
        b"IHDR" + struct.pack(">IIBB3x", width, height, 8, colour_type),
        b"IDAT" + zlib.compress(sheet, 1),
        b"IEND",
    )
    return (
        SIGNATURE
        + b"".join(
            (len(c) - 4).to_bytes(4) + c + zlib.crc32(c).to_bytes(4) for c in chunks
        ),
        regions,
    )


def _inflate(content: bytes) -> tuple[_Header, np.ndarray, np.ndarray] | None:
    """Return a PNG's header, filtered scanlines and palette, or None if it is truncated, malformed or fails a CRC."""
    if not content.startswith(SIGNATURE):
        return None
    chunks, offset = defaultdict(list), len(SIGNATURE)
    try:
        while b"IEND" not in chunks:
            length, chunk_type = struct.unpack_from(">I4s", content, offset)
            end = offset + 8 + length
            if struct.unpack_from(">I", content, end)[0] != zlib.crc32(
                content[offset + 4 : end]
            ):
                return None
            chunks[chunk_type].append(content[offset + 8 : end])
            offset = end + 4
        header = _Header(*struct.unpack(">IIBBHB", b"".join(chunks[b"IHDR"])))
        if (
            header.depth not in _BIT_DEPTHS_BY_COLOUR_TYPE.get(header.colour, ())
            or header.methods
            or header.interlaced > 1
        ):
            return None
        size, inflater = sum(size for *_, size in header.passes()), zlib.decompressobj()
        data = inflater.decompress(b"".join(chunks[b"IDAT"]), size + 1)
        palette = np.frombuffer(b"".join(chunks[b"PLTE"]), np.uint8).reshape(-1, 3)
    except (struct.error, zlib.error, OverflowError, ValueError):
        return None
    if not size or len(data) != size or not inflater.eof:
        return None
    start = 0
    for _, rows, _, size in header.passes():
        if max(data[start : start + size : size // rows]) > 4:
            return None
        start += size
    return header, np.frombuffer(data, np.uint8), palette


def _decode_samples(data: np.ndarray, header: _Header) -> np.ndarray:
    """Decode a batch of images that share a header into ``uint8`` samples."""
    count = len(data)
    num_channels = _CHANNELS_BY_COLOUR_TYPE[header.colour]
    depth = header.depth
    images = np.empty((count, header.height, header.width, num_channels), np.uint8)
    pixel_bytes = max(1, num_channels * depth // 8)
    for slices, rows, columns, size in header.passes():
        scanlines = data[:, :size].reshape(count, rows, -1)
        data = data[:, size:]
        values = _unfilter(
            scanlines, rows, (size // rows - 1) // pixel_bytes, pixel_bytes
        ).reshape(count, rows, -1)
        if depth < 8:
            shifts = np.arange(8 - depth, -1, -depth).astype(np.uint8)
            values = (values[..., None] >> shifts & 2**depth - 1).reshape(
                count, rows, -1
            )[:, :, :columns]
        images[:, *slices] = values[:, :, :: max(1, depth // 8)].reshape(
            count, rows, columns, num_channels
        )
    return images


def _unfilter(
    scanlines: np.ndarray, height: int, width: int, pixel_bytes: int
) -> np.ndarray:
    """Reverse the scanline filters for a batch of images with the same shape.

    Each pixel is predicted from its left, upper and upper-left neighbours, so an entire anti-diagonal
    can be reconstructed across all images in one vectorized step.
    """
    count = len(scanlines)
    filters = np.repeat(scanlines[:, :, 0].T, pixel_bytes, axis=1)
    filter_masks = np.array(
        [filters == filter_type for filter_type in (1, 2, 3, 4)], np.int16
    )
    padded = np.zeros((height + 1, width + 1, count, pixel_bytes), np.int16)
    padded[1:, 1:] = (
        scanlines[:, :, 1:]
        .reshape(count, height, width, pixel_bytes)
        .transpose(1, 2, 0, 3)
    )
    pixels = padded.reshape(-1, count * pixel_bytes)
    for diagonal in range(height + width - 1):
        top = max(0, diagonal - width + 1)
        bottom = min(height - 1, diagonal)
        start, stop = (top + 1) * width + diagonal + 2, (
            bottom + 1
        ) * width + diagonal + 3
        current, left, up, up_left = (
            pixels[start - offset : stop - offset : width]
            for offset in (0, 1, width + 1, width + 2)
        )
        dist_left = abs(up - up_left)
        dist_up = abs(left - up_left)
        dist_up_left = abs(left + up - 2 * up_left)
        paeth = np.where(
            dist_left <= np.minimum(dist_up, dist_up_left),
            left,
            np.where(dist_up <= dist_up_left, up, up_left),
        )
        is_sub, is_up, is_average, is_paeth = filter_masks[:, top : bottom + 1]
        current[:] = (
            current
            + is_sub * left
            + is_up * up
            + is_average * ((left + up) >> 1)
            + is_paeth * paeth
        ) & 255
    return np.ascontiguousarray(padded[1:, 1:].transpose(2, 0, 1, 3), np.uint8)
