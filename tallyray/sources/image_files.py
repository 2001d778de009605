"""Decode image files into rows of grayscale pixels, recording a rejection reason for unreadable files."""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyray.domain import CLASS_FOLDERS
from tallyray.functions.labels import label_from_path
from tallyray.kernels import imaging, png
from tallyray.kernels.arrays import rebatch, to_list_array
from tallyray.operators.tasks import map_columns
from tallyray.runtime import (
    broadcast_if_small,
    new_scratch_path,
    ensure_parallelism,
    compute_task_count,
)
from tallyray.sources import storage
from tallyray.sources.file_tree import resolve_filesystem, list_files, with_content
from tallyray.sources.outputs import write_scratch_table
from tallyray.sources.tables import has_table, read_table

_UNREADABLE = np.empty(0, np.uint8)
_COPIES_PER_TASK, _CONVERTED_AT_ONCE = 2000, 64

# Byte offset of the bit depth field in a PNG file.
_BIT_DEPTH_OFFSET = 24

# Image columns holding the high bytes, keyed by staged file extension: all, or every other one by TIFF byte order.
_HIGH_BYTE_SLICES = {
    "png": np.s_[:],
    "sheet": np.s_[:],
    "whole": np.s_[:],
    "II": np.s_[1::2],
    "MM": np.s_[::2],
}


def read_image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``xray_files`` table, falling back to all files in ``data_dir``, including hidden and empty ones."""
    if has_table(spark, data_dir, "xray_files"):
        return ensure_parallelism(read_table(spark, data_dir, "xray_files"), "file_id")
    return with_content(list_files(spark, data_dir), data_dir).drop("location")


def read_class_files(
    spark: SparkSession, data_dir: str, folders: Mapping[str, int] = CLASS_FOLDERS
) -> DataFrame:
    """Recursively read the files in the given class folders and add their ``label``."""
    files = read_image_files(spark, data_dir)
    labelled = files.select(
        "file_id",
        "file_path",
        label_from_path("file_path", folders).alias("label"),
        "content",
    )
    return labelled.where(F.col("label").isNotNull())


def decode_images(
    files: DataFrame,
    size: tuple[int, int] | None = None,
    packed: bool = False,
    use_sprite_sheets: bool = False,
) -> DataFrame:
    """Replace ``content`` with grayscale ``pixels``, ``height`` and ``width``, resizing to ``size`` if given.

    Also adds ``pixel_sum`` and the file's ``size_bytes``, ``source_height``, ``source_width`` and ``channels``.
    Files that are not valid PNGs, regardless of extension, get ``status`` ``rejected`` instead of ``loaded``, and a
    ``reason``: ``empty``, ``not_image`` or ``damaged``. With ``packed``, each pixel is a byte instead of a float.

    Batch input is validated eagerly and staged in the checkpoint directory for Spark's image source. That source
    does not support streaming, so streamed files are decoded directly in their tasks. ``use_sprite_sheets`` packs
    small images into shared staged files, which gives the same rows and avoids listing and opening a file per image.
    """

    def decode(batch: pa.RecordBatch) -> list:
        return _build_gray_columns(
            png.decode_all(batch["content"].to_pylist()), len(batch), size, packed
        )

    if files.isStreaming:
        decoded = _with_decode_status(files, decode, _gray_schema(packed))
    else:
        decoded = _decode_staged_copies(files, size, packed, use_sprite_sheets)
    height, width = (
        map(F.lit, size) if size else map(F.col, ("source_height", "source_width"))
    )
    return decoded.withColumns({"height": height, "width": width})


def resize_decoded(decoded: DataFrame, size: tuple[int, int]) -> DataFrame:
    """Resize ``packed``, original-size output of :func:`decode_images`. Equivalent to decoding at ``size``."""

    def resize(batch: pa.RecordBatch) -> list:
        rows = enumerate(
            zip(batch["pixels"].to_pylist(), batch["source_height"].to_pylist())
        )
        images = (
            (i, np.frombuffer(gray, np.uint8).reshape(height, -1, 1))
            for i, (gray, height) in rows
            if gray
        )
        return _build_gray_columns(images, len(batch), size, packed=True)[-2:]

    resized = map_columns(decoded, resize, "pixel_sum bigint, pixels binary", rows=8)
    return resized.withColumns(
        {"height": F.lit(size[0]), "width": F.lit(size[1])}
    ).select(decoded.columns)


def read_staged(
    spark: SparkSession,
    staging_dir: str,
    n_images: int,
    size: tuple[int, int] | None,
    packed: bool = False,
) -> DataFrame:
    """Read ``<copy>.<layout>`` files as grayscale with Spark's image source. Unreadable files get null ``channels``.

    The ``sheet`` layout yields a row ``<copy>-<position>`` for each image listed in the sidecar file ``_<copy>``.
    ``n_images`` determines the task count, as Spark would otherwise start a task for every few files, however small.
    """
    schema = StructType.fromDDL(f"copy string, {_gray_schema(packed)}")
    arrow_schema = to_arrow_schema(schema)

    def read_file(name: str) -> bytes:
        filesystem, base_path = resolve_filesystem(staging_dir)
        with filesystem.open_input_file(f"{base_path}/{name}") as file:
            return file.read()

    def extract_images(row: dict) -> dict[str, np.ndarray | None]:
        copy_id, layout, image = row["copy"], row["layout"], None
        if row["height"] > 0:
            samples = np.frombuffer(row["data"], np.uint8).reshape(
                row["height"], -1, row["nChannels"]
            )
            image = samples[:, _HIGH_BYTE_SLICES[layout], 2::-1]
        elif layout in ("png", "sheet"):
            # Java's decoder rejects some complete PNGs, such as those with another chunk between IDAT chunks.
            image = dict(png.decode_all([read_file(f"{copy_id}.{layout}")])).get(0)
        if layout != "sheet":
            return {copy_id: image}
        regions = json.loads(read_file(f"_{copy_id}")).items()
        return {
            f"{copy_id}-{position}": image[top : top + height, :width]
            for position, (top, height, width) in regions
        }

    def convert_to_grayscale(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, 8):
            images = {
                copy_id: image
                for row in batch.to_pylist()
                for copy_id, image in extract_images(row).items()
            }
            for offset in range(0, len(images), _CONVERTED_AT_ONCE):
                chunk_ids = list(images)[offset : offset + _CONVERTED_AT_ONCE]
                readable = (
                    (i, images[copy_id])
                    for i, copy_id in enumerate(chunk_ids)
                    if images[copy_id] is not None
                )
                columns = zip(
                    [
                        chunk_ids,
                        *_build_gray_columns(readable, len(chunk_ids), size, packed),
                    ],
                    arrow_schema,
                    strict=True,
                )
                yield pa.record_batch(
                    [pa.array(values, field.type) for values, field in columns],
                    arrow_schema.names,
                )

    name_parts = F.split(F.substring_index("image.origin", "/", -1), r"\.")
    staged = (
        spark.read.format("image")
        .load(staging_dir)
        .coalesce(compute_task_count(spark, n_images, 1, _COPIES_PER_TASK))
    )
    flattened = staged.select(
        name_parts[0].alias("copy"), name_parts[1].alias("layout"), "image.*"
    )
    return flattened.select("copy", "layout", "height", "nChannels", "data").mapInArrow(
        convert_to_grayscale, schema
    )


def check_images(files: DataFrame) -> DataFrame:
    """Add ``size_bytes``, ``status`` and ``reason`` as in :func:`decode_images`, without decoding any pixels."""
    return _with_decode_status(
        files,
        lambda batch: [list(map(png.channels, batch["content"].to_pylist()))],
        "channels int",
    )


def is_loaded() -> Column:
    """Return a predicate that matches valid image files."""
    return F.col("status") == "loaded"


def _decode_staged_copies(
    files: DataFrame,
    size: tuple[int, int] | None,
    packed: bool,
    use_sprite_sheets: bool,
) -> DataFrame:
    """Stage valid PNGs of up to 8 bits per sample for Spark's image source, and decode the rest in Python.

    The image source does not verify checksums and drops the high byte of 16-bit samples.
    """
    spark = files.sparkSession
    staging_dir = storage.qualify_path(spark, new_scratch_path(spark, "images"))

    def stage_batch(batch: pa.RecordBatch) -> list:
        filesystem, base_path = resolve_filesystem(staging_dir)
        contents = batch["content"].to_pylist()
        copy_ids = [None] * len(batch)
        channels = list(map(png.channels, contents))
        filesystem.create_dir(base_path)

        def write_file(name: str, content: bytes) -> None:
            with filesystem.open_output_stream(f"{base_path}/{name}") as sink:
                sink.write(content)

        for sheet, regions in (
            png.build_sprite_sheets(contents) if use_sprite_sheets else ()
        ):
            name = uuid.uuid4().hex
            write_file(f"_{name}", json.dumps(regions).encode())
            # Write to a hidden file, then rename, so a failed task never exposes a partial sheet to the image source.
            write_file(f"_{name}.sheet", sheet)
            filesystem.move(f"{base_path}/_{name}.sheet", f"{base_path}/{name}.sheet")
            for position in regions:
                contents[position], copy_ids[position] = None, f"{name}-{position}"
        for position, content in enumerate(contents):
            if content and channels[position] and content[_BIT_DEPTH_OFFSET] <= 8:
                contents[position], copy_ids[position] = None, uuid.uuid4().hex
                write_file(f"{copy_ids[position]}.png", content)
        heights, widths, _, sums, pixels = _build_gray_columns(
            png.decode_all(contents), len(batch), size, packed
        )
        return [heights, widths, channels, sums, pixels, copy_ids]

    validated = write_scratch_table(
        _with_decode_status(files, stage_batch, f"{_gray_schema(packed)}, copy string")
    )
    if not storage.exists(spark, staging_dir):
        return validated.drop("copy")
    storage.remove(spark, staging_dir, at_exit=True)
    staged = validated.dropna(subset="copy").drop(
        "source_height", "source_width", "pixel_sum", "pixels"
    )
    decoded = read_staged(spark, staging_dir, staged.count(), size, packed).drop(
        "channels"
    )
    return (
        validated.where(F.isnull("copy"))
        .unionByName(decoded.join(broadcast_if_small(staged), "copy"))
        .drop("copy")
    )


def _gray_schema(packed: bool) -> str:
    pixels_type = "binary" if packed else "array<float>"
    return f"source_height int, source_width int, channels int, pixel_sum bigint, pixels {pixels_type}"


def _build_gray_columns(
    indexed_images: Iterable[tuple[int, np.ndarray]],
    n_files: int,
    size: tuple[int, int] | None,
    packed: bool,
) -> list:
    """Build :func:`_gray_schema` columns for ``n_files`` files from the readable files' ``(position, image)`` pairs."""
    shapes = [(None, None, None)] * n_files
    images = [_UNREADABLE] * n_files
    for position, image in indexed_images:
        gray = imaging.gray(image)
        shapes[position] = image.shape
        images[position] = (
            (imaging.resize(gray, *size) + 0.5).astype(np.uint8) if size else gray
        )
    sums = [int(image.sum()) if image.size else None for image in images]
    pixels = (
        [image.tobytes() or None for image in images]
        if packed
        else to_list_array(images, np.float32)
    )
    return [*zip(*shapes), sums, pixels]


def _with_decode_status(
    files: DataFrame, decode_fn: Callable[[pa.RecordBatch], list], added_schema: str
) -> DataFrame:
    size_bytes = F.coalesce(F.length("content"), F.lit(0)).cast("bigint")
    signature_mismatch = F.substring("content", 1, len(png.SIGNATURE)) != F.lit(
        png.SIGNATURE
    )
    candidate_reason = (
        F.when(size_bytes == 0, "empty")
        .when(signature_mismatch, "not_image")
        .otherwise("damaged")
    )
    decoded = map_columns(
        files.withColumns({"size_bytes": size_bytes, "reason": candidate_reason}),
        decode_fn,
        added_schema,
        ["content"],
    )
    failed = F.isnull("channels")
    status = F.when(failed, "rejected").otherwise("loaded")
    return decoded.withColumns(
        {"reason": F.when(failed, F.col("reason")), "status": status}
    )
