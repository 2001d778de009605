"""Tests that every file in a raw directory tree is loaded or rejected, regardless of name, size or format."""

import struct
import zlib

import numpy as np
import pytest

from tallyray.kernels import png
from tallyray.plans.post_ingest import load_post_csv
from tallyray.runtime import create_local_df
from tallyray.sources.image_files import decode_images
from tallyray.streaming.post_streams import stream_post_upserts
from tallyray.streaming.xray_streams import stream_xray_ingest
from tests.by_hand import reference_grayscale
from tests.support import HEADER, png_bytes

GRAY = (np.add.outer(np.arange(11), np.arange(13)) * 9).astype(np.uint8)[:, :, None]
COLOUR = np.dstack([GRAY, GRAY[::-1], GRAY // 3])
DEEP_GRAY = GRAY.astype(np.uint16) * 256 + 201

# Adam7 pass number of each pixel in an 8x8 tile of an interlaced PNG.
ADAM7_ROWS = (
    "16462646",
    "77777777",
    "56565656",
    "77777777",
    "36463646",
    "77777777",
    "56565656",
    "77777777",
)
ADAM7 = np.array([list(map(int, row)) for row in ADAM7_ROWS])


def encode_png(samples, depth, colour_type, palette=None, interlaced=False) -> bytes:
    height, width, _ = samples.shape
    passes = (
        ADAM7[np.ix_(np.arange(height) % 8, np.arange(width) % 8)]
        if interlaced
        else np.ones((height, width))
    )
    scanlines = (
        row[row_passes == pass_no]
        for pass_no in range(1, 8)
        for row, row_passes in zip(samples, passes)
        if pass_no in row_passes
    )
    bits = (line.reshape(-1, 1) >> np.arange(depth)[::-1] & 1 for line in scanlines)
    chunks = {
        b"IHDR": struct.pack(
            ">IIBBBBB", width, height, depth, colour_type, 0, 0, interlaced
        ),
        **(
            {b"PLTE": palette.astype(np.uint8).tobytes()} if palette is not None else {}
        ),
        b"IDAT": zlib.compress(
            b"".join(b"\0" + np.packbits(line).tobytes() for line in bits)
        ),
        b"IEND": b"",
    }
    return png.SIGNATURE + b"".join(
        len(body).to_bytes(4) + tag + body + zlib.crc32(tag + body).to_bytes(4)
        for tag, body in chunks.items()
    )


def convert_png(spark, content, image_format) -> bytes:
    """Convert a PNG to another image format using Java ImageIO."""
    jvm = spark._jvm
    output_stream = spark._jvm.java.io.ByteArrayOutputStream()
    image_io = jvm.javax.imageio.ImageIO
    image_io.write(
        image_io.read(jvm.java.io.ByteArrayInputStream(content)),
        image_format,
        output_stream,
    )
    return bytes(output_stream.toByteArray())


@pytest.mark.parametrize("interlaced", [False, True])
@pytest.mark.parametrize("shape", [(1, 1), (3, 9), (17, 10)])
def test_decodes_all_png_colour_types_and_bit_depths(shape, interlaced):
    rng = np.random.default_rng(4)
    palette = np.random.default_rng(5).integers(0, 256, (256, 3))
    depths_by_mode = {
        (0, 1): (1, 2, 4, 8, 16),
        (2, 3): (8, 16),
        (3, 1): (1, 2, 4, 8),
        (4, 2): (8, 16),
        (6, 4): (8, 16),
    }
    for (colour_type, channels), depths in depths_by_mode.items():
        for depth in depths:
            samples = rng.integers(0, 2**depth, (*shape, channels))
            content = encode_png(
                samples,
                depth,
                colour_type,
                palette[: 2**depth] if colour_type == 3 else None,
                interlaced,
            )
            samples_8bit = (
                samples >> 8 if depth == 16 else samples * 255 // (2**depth - 1)
            )
            ((_, decoded),) = png.decode_all([content])
            assert np.array_equal(
                decoded, palette[samples[..., 0]] if colour_type == 3 else samples_8bit
            )


def insert_png_chunks(content, *chunks) -> bytes:
    """Insert chunks into a PNG just before its first IDAT (pixel data) chunk."""
    offset = content.index(b"IDAT") - 4
    encoded_chunks = (
        len(body).to_bytes(4) + tag + body + zlib.crc32(tag + body).to_bytes(4)
        for tag, body in chunks
    )
    return content[:offset] + b"".join(encoded_chunks) + content[offset:]


def test_batch_decode_uses_image_source_and_matches_streaming_decoder(spark):
    rng = np.random.default_rng(6)
    low_depth_pngs = []
    high_depth_pngs = []
    depths_by_mode = {
        (0, 1): (1, 2, 4, 8, 16),
        (2, 3): (8, 16),
        (3, 1): (1, 2, 4, 8),
        (4, 2): (8, 16),
        (6, 4): (8, 16),
    }
    transparency = {0: b"\0\1", 2: bytes(6), 3: b"\0\x80"}
    for (colour_type, channels), depths in depths_by_mode.items():
        extra_chunks = [
            (b"gAMA", (70_000).to_bytes(4)),
            *(
                [(b"tRNS", transparency[colour_type])]
                if colour_type in transparency
                else []
            ),
        ]
        for depth in depths:
            gray_ramp = (np.arange(2**depth) * 255 // (2**depth - 1)).repeat(3)
            for palette in (
                (rng.integers(0, 256, (2**depth, 3)), gray_ramp)
                if colour_type == 3
                else [None]
            ):
                for interlaced in (False, True):
                    content = encode_png(
                        rng.integers(0, 2**depth, (17, 10, channels)),
                        depth,
                        colour_type,
                        palette,
                        interlaced,
                    )
                    (high_depth_pngs if depth == 16 else low_depth_pngs).extend(
                        [content, insert_png_chunks(content, *extra_chunks)]
                    )
    valid_png = png_bytes(COLOUR)
    low_depth_pngs += [
        valid_png,
        valid_png,
        insert_png_chunks(
            valid_png, (b"IDAT", b""), (b"tEXt", b"Title\0amid the pixels")
        ),
    ]
    # Synthetic files, deliberately corrupted in ways that Java's decoder does not detect.
    corrupt_pngs = [
        valid_png[:-1],
        valid_png[:-13] + bytes([valid_png[-13] ^ 1]) + valid_png[-12:],
        encode_png(GRAY, 8, 3, np.zeros((5, 3))),
    ]
    contents = [*low_depth_pngs, *high_depth_pngs, *corrupt_pngs]
    decoded_df = decode_images(
        create_local_df(spark, enumerate(contents), "number int, content binary")
    )
    assert sum(path.endswith(".png") for path in decoded_df.inputFiles()) == len(
        low_depth_pngs
    )
    rows = decoded_df.orderBy("number").collect()
    assert [row.reason for row in rows] == [None] * len(
        low_depth_pngs + high_depth_pngs
    ) + ["damaged"] * len(corrupt_pngs)
    for i, image in png.decode_all(contents):
        assert (rows[i].height, rows[i].width, rows[i].channels) == image.shape
        assert (
            rows[i].pixels
            == reference_grayscale(image[:, :, :1] if rows[i].channels < 3 else image)
            .ravel()
            .tolist()
        )


def test_rejects_out_of_range_palette_index():
    assert png.channels(encode_png(GRAY, 8, 3, np.zeros((5, 3)))) is None


@pytest.fixture(scope="module")
def tree(spark, tmp_path_factory):
    """Write a synthetic upload directory that includes deliberately corrupt files.

    Return its path and each file's expected format, status and image, keyed by relative path.
    """
    upload_dir = tmp_path_factory.mktemp("up load")
    jpeg = convert_png(spark, png_bytes(GRAY), "jpeg")
    bmp, tiff = (
        convert_png(spark, png_bytes(COLOUR), image_format)
        for image_format in ("bmp", "tiff")
    )
    files = {
        "_a.png": (png_bytes(GRAY), "png", "loaded", GRAY),
        ".cache/.b.png": (png_bytes(COLOUR), "png", "loaded", COLOUR),
        "deep.png": (
            encode_png(DEEP_GRAY, 16, 0, interlaced=True),
            "png",
            "loaded",
            GRAY,
        ),
        "palette.png": (
            encode_png(GRAY, 8, 3, np.arange(256).repeat(3)),
            "png",
            "loaded",
            GRAY,
        ),
        "photo [1].png": (jpeg, "jpeg", "loaded", GRAY),
        "_bitmap": (bmp, "bmp", "loaded", COLOUR),
        "scan.tif": (tiff, "tiff", "loaded", COLOUR),
        "deep.tif": (
            convert_png(spark, encode_png(DEEP_GRAY, 16, 0), "tiff"),
            "tiff",
            "loaded",
            GRAY,
        ),
        "empty.png": (b"", None, "empty", None),
        "notes.jpg": (b"no picture", None, "not_image", None),
        "cut.png": (png_bytes(GRAY)[:-20], "png", "damaged", None),
        "cut.jpg": (jpeg[:-20], "jpeg", "damaged", None),
        "cut.bmp": (bmp[:-20], "bmp", "damaged", None),
        "cut.tif": (tiff[:-20], "tiff", "damaged", None),
    }
    (upload_dir / "covid" / ".cache").mkdir(parents=True)
    for name, (content, *_) in files.items():
        (upload_dir / "covid" / name).write_bytes(content)
    return str(upload_dir), {
        f"covid/{name}": expected for name, (_, *expected) in files.items()
    }


@pytest.mark.parametrize("job", [load_post_csv, stream_post_upserts])
def test_hidden_csv_files_are_loaded_once(spark, tmp_path, job):
    names = [
        "plain [1].csv",
        "_first.csv",
        ".second.CSV",
        "_old/third.csv",
        "_day=1/fourth.csv",
    ]
    for row_id, name in enumerate(names):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(f"{HEADER}\n{row_id},5,0,1,2,3,4,1.0,6,7\n")
    (tmp_path / "empty.csv").touch()
    assert sorted(row.row_id for row in job(spark, str(tmp_path)).collect()) == list(
        range(len(names))
    )
