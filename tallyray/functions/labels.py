"""Mappings between lung class labels, display names and folders."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyray.domain import CLASS_FOLDERS, CLASS_NAMES


def label_name(label: Column | str, names: Sequence[str] = CLASS_NAMES) -> Column:
    """Return a label's display name, or null if the label is unknown."""
    return F.get(F.lit(list(names)), label)


def unhealthy(label_col: str = "label") -> Column:
    """Binarize the label: 0 for a normal lung and 1 for any disease."""
    return (F.col(label_col) != 0).cast("int")


def label_from_path(
    path: Column | str, folders: Mapping[str, int] = CLASS_FOLDERS
) -> Column:
    """Look up the label for the first segment of a relative path. Return null if it is not a class folder."""
    label_map = F.map_from_arrays(F.lit(list(folders)), F.lit(list(folders.values())))
    return F.try_element_at(label_map, F.substring_index(path, "/", 1))
