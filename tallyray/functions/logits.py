"""Column expressions that compute predicted classes, probabilities and losses from logit arrays.

Sums over classes are unrolled instead of using higher-order functions, which keeps them inside
whole-stage code generation. The maximum logit is subtracted first to prevent overflow.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyray.domain import CLASS_NAMES
from tallyray.functions.numeric import all_finite

NUM_CLASSES = len(CLASS_NAMES)


def is_valid_logits(logits: Column) -> Column:
    """Check whether the array has a single binary logit or one logit per class, all finite."""
    return F.coalesce(
        F.array_size(logits).isin(1, NUM_CLASSES) & all_finite(logits), F.lit(False)
    )


def to_class_logits(logits: Column) -> Column:
    """Return per-class logits. A binary logit ``z`` expands to ``[0, z]``, whose softmax matches the sigmoid."""
    return F.when(
        F.array_size(logits) == 1, F.array(F.lit(0.0), F.get(logits, 0))
    ).otherwise(logits)


def sigmoid(logit: Column) -> Column:
    """Convert a binary logit to a probability."""
    return 1 / (1 + F.exp(-logit))


def argmax(logits: Column) -> Column:
    """Return the zero-based index of the first maximum value."""
    return (F.array_position(logits, F.array_max(logits)) - 1).cast("int")


def softmax_denominator(logits: Column, top: Column) -> Column:
    """Compute the softmax denominator, the sum of ``exp(logit - top)``, where ``top`` is the maximum logit."""
    zero = F.lit(0.0)
    return reduce(
        add,
        (
            F.coalesce(F.exp(F.get(logits, index) - top), zero)
            for index in range(NUM_CLASSES)
        ),
    )


def softmax(
    logits: Column, top: Column, total: Column, decimals: int | None = None
) -> Column:
    """Compute class probabilities, given the maximum logit and the :func:`softmax_denominator`."""
    probs = [F.exp(F.get(logits, index) - top) / total for index in range(NUM_CLASSES)]
    if decimals is not None:
        probs = [F.rint(prob * 10.0**decimals) / 10.0**decimals for prob in probs]
    return F.slice(F.array(*probs), 1, F.array_size(logits))


def cross_entropy(logits: Column, top: Column, total: Column, actual: Column) -> Column:
    """Compute the log loss for class ``actual``, given the maximum logit and the :func:`softmax_denominator`."""
    return top - F.get(logits, actual) + F.log(total)
