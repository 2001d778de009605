"""Decode common image formats. JPEG, BMP and TIFF files are decoded by Spark's image data source.

That source only opens paths with plain names, but inputs may be stored in a table column, hidden or misnamed.
They are therefore staged in the shared scratch directory first, each named by its ``file_id``.
"""

import re
import struct

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyray.kernels import png
from tallyray.operators.tasks import map_columns
from tallyray.runtime import new_scratch_path
from tallyray.sources import storage
from tallyray.sources.file_tree import resolve_filesystem
from tallyray.sources.image_files import decode_images, read_staged
from tallyray.sources.outputs import write_scratch_table

# Magic bytes that identify each file format.
SIGNATURES = {
    "png": (png.SIGNATURE,),
    "jpeg": (b"\xff\xd8\xff",),
    "bmp": (b"BM",),
    "tiff": (b"II*\0", b"MM\0*"),
}

# TIFF tags.
_WIDTH = 256
_BITS = 258
_SAMPLES = 277
_PREDICTOR = 317
_TILE_WIDTH = 322


def decode_any_format(files: DataFrame, image_size: int) -> DataFrame:
    """Replace ``content`` with its ``format`` and a ``status``: ``empty``, ``not_image``, ``damaged`` or ``loaded``.

    Loaded files also get ``source_height``, ``source_width`` and grayscale ``pixels``, resized to a square of
    ``image_size``. The format is detected from the content, never the file name. ``file_id`` must be unique.
    """
    spark = files.sparkSession
    passthrough_cols = [name for name in files.columns if name != "content"]
    staging_dir = storage.qualify_path(spark, new_scratch_path(spark, "images"))
    # Read each file only once: decode PNGs and stage all other images in the same pass.
    first_pass = write_scratch_table(
        decode_images(
            _stage_files(files.withColumn("format", _detect_format()), staging_dir),
            (image_size, image_size),
        )
    )
    result_cols = {
        "status": F.coalesce("reason", "status"),
        "pixels": F.when(F.isnull("reason"), F.col("pixels")),
    }
    images = first_pass.withColumns(result_cols).select(
        *passthrough_cols, "format", "status", "source_height", "source_width", "pixels"
    )
    if not storage.exists(spark, staging_dir):
        return images
    storage.remove(spark, staging_dir, at_exit=True)
    is_staged = F.coalesce("format", F.lit("png")) != "png"
    readable = read_staged(
        spark, staging_dir, images.filter(is_staged).count(), (image_size, image_size)
    ).dropna(subset="channels")
    decoded = readable.selectExpr(
        "bigint(copy) as file_id", "source_height", "source_width", "pixels"
    )
    staged = (
        images.filter(is_staged)
        .select(*passthrough_cols, "format")
        .join(decoded, "file_id", "left")
    )
    status = F.when(F.isnull("pixels"), "damaged").otherwise("loaded")
    return images.filter(~is_staged).unionByName(staged.withColumn("status", status))


def _detect_format() -> Column:
    prefixes = [
        (name, prefix)
        for name, signatures in SIGNATURES.items()
        for prefix in signatures
    ]
    return F.coalesce(
        *(
            F.when(F.startswith("content", F.lit(prefix)), name)
            for name, prefix in prefixes
        )
    )


def _stage_files(files: DataFrame, staging_dir: str) -> DataFrame:
    """Stage non-PNG images. Truncated JPEGs are written as empty files, since the decoder would silently pad them."""

    def stage_batch(batch: pa.RecordBatch) -> list:
        fs, root = resolve_filesystem(staging_dir)
        for file in batch.filter(pc.not_equal(batch["format"], "png")).to_pylist():
            relabelled_tiff = (
                _relabel_tiff_as_8bit(file["content"])
                if file["format"] == "tiff"
                else None
            )
            extension = relabelled_tiff[:2].decode() if relabelled_tiff else "whole"
            fs.create_dir(root)
            with fs.open_output_stream(f"{root}/{file['file_id']}.{extension}") as sink:
                if file["format"] != "jpeg" or _has_jpeg_end_marker(file["content"]):
                    sink.write(relabelled_tiff or file["content"])
        return [batch["format"]]

    return map_columns(files, stage_batch, "format string", rows=32)


def _has_jpeg_end_marker(jpeg: bytes) -> bool:
    """Return whether an EOI marker follows the last segment. An EOI inside a segment belongs to a thumbnail."""
    marker_pattern = re.compile(rb"\xff[^\x00\x01\xd0-\xd8\xff]")
    offset = 2
    while (marker := marker_pattern.search(jpeg, offset)) and marker[0] != b"\xff\xd9":
        offset = marker.end() + int.from_bytes(jpeg[marker.end() : marker.end() + 2])
    return marker is not None


def _relabel_tiff_as_8bit(tiff: bytes) -> bytes | None:
    """Relabel a 16-bit grayscale TIFF as 8-bit at double width, since the image source would keep only the low bytes."""
    byte_order = "<" if tiff.startswith(b"II") else ">"
    relabelled = bytearray(tiff)
    fields = {}
    try:
        (ifd_offset,) = struct.unpack_from(f"{byte_order}I", tiff, 4)
        for offset in range(
            ifd_offset + 2,
            ifd_offset
            + 2
            + 12 * struct.unpack_from(f"{byte_order}H", tiff, ifd_offset)[0],
            12,
        ):
            tag, field_type = struct.unpack_from(f"{byte_order}HH", tiff, offset)
            value_format = byte_order + ("H" if field_type == 3 else "I")
            fields[tag] = (
                *struct.unpack_from(value_format, tiff, offset + 8),
                value_format,
                offset + 8,
            )
        if [fields.get(tag, [1])[0] for tag in (_BITS, _SAMPLES, _PREDICTOR)] != [
            16,
            1,
            1,
        ]:
            return None
        for tag in fields.keys() & {_WIDTH, _TILE_WIDTH, _BITS}:
            value, value_format, offset = fields[tag]
            struct.pack_into(
                value_format, relabelled, offset, 8 if tag == _BITS else 2 * value
            )
    except struct.error:
        return None
    return bytes(relabelled)
