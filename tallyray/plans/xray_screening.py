"""Persist the selected screening model and apply it to new, unlabelled X-rays."""

from pyspark.sql import DataFrame, SparkSession

from tallyray.domain import IMAGE_SIZE
from tallyray.operators.screening import MODEL_SCHEMA, ScreeningModel
from tallyray.plans.xray_components import RETAINED_VARIANCE
from tallyray.plans.xray_preparation import read_prepared
from tallyray.runtime import create_local_df
from tallyray.sources.image_files import decode_images, is_loaded, read_image_files
from tallyray.sources.outputs import OutputFolder, write_scratch_table

_PREDICTIONS_SCHEMA = (
    "file_id bigint, file_path string, outlier boolean, margin double, predicted int"
)


def screen_new_xrays(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Fit the cubic-kernel screening model on ``xray_images``, save and reload it, then score all image files.

    Writes ``model``, ``quarantine`` and ``predictions``. If ``model_dir`` points to an earlier run's output,
    training is skipped and only the image files are required.
    """
    output = OutputFolder(spark, output_dir)
    if model_dir is None:
        model = ScreeningModel.fit(read_prepared(spark, data_dir), RETAINED_VARIANCE)
        output.write(
            "model",
            model.table(spark) if model else create_local_df(spark, [], MODEL_SCHEMA),
        )
    return screen_files(
        read_image_files(spark, data_dir), model_dir or output.path, output
    )


def screen_files(files: DataFrame, model_dir: str, output: OutputFolder) -> DataFrame:
    """Score every readable file, including outliers, with a saved model. Returns no rows if there is no model."""
    model = ScreeningModel.from_table(
        OutputFolder(output.spark, model_dir).read("model")
    )
    side = model.side if model else IMAGE_SIZE
    empty_df = create_local_df(output.spark, [], _PREDICTIONS_SCHEMA)
    decoded = write_scratch_table(
        decode_images(
            files.select("file_id", "file_path", "content"), (side, side), packed=True
        )
    )
    images = decoded.filter(is_loaded()).select(
        "file_id", "file_path", "pixel_sum", "pixels"
    )
    return output.write_all(
        predictions=(
            model.screen(images).select(*empty_df.columns) if model else empty_df
        ),
        quarantine=decoded.filter(~is_loaded()).select(
            "file_id", "file_path", "size_bytes", "reason"
        ),
    )["predictions"]
