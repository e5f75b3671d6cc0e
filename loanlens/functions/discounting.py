"""Internal rate of return (IRR) solver for dated cash flows.

Spark has no root finder, so each task solves an Arrow batch of loans with vectorized NumPy.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from loanlens.functions.columns import ColumnOrName
from loanlens.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Search bounds for the annual factor (1 + yield).
MIN_FACTOR = 0.01
MAX_FACTOR = 11.0

# Enough iterations to narrow the search interval to double precision.
_BISECTION_STEPS = 54


def _solve_factor(flows: pa.Array, principal: pa.Array) -> pa.Array:
    """Solve by bisection on log(factor); the present value of positive flows is decreasing in it."""
    row_indices = pc.list_parent_indices(flows).to_numpy()
    years, amounts = (field.to_numpy() for field in pc.list_flatten(flows).flatten())
    principals = principal.to_numpy(zero_copy_only=False)

    def compute_npv(log_factor: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            present_values = amounts * np.exp(-log_factor[row_indices] * years)
        return (
            np.bincount(row_indices, present_values, minlength=len(principals))
            - principals
        )

    low, high = (
        np.full(len(principals), np.log(bound)) for bound in (MIN_FACTOR, MAX_FACTOR)
    )
    has_root = (principals > 0) & (compute_npv(low) >= 0) & (compute_npv(high) <= 0)
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        is_too_low = compute_npv(mid) > 0
        low = np.where(is_too_low, mid, low)
        high = np.where(is_too_low, high, mid)
    return pa.array(np.exp(high), mask=~has_root)


def annual_factor(flows: ColumnOrName, principal: ColumnOrName) -> Column:
    """Return the annual factor f at which the present value of ``flows`` equals ``principal``.

    ``flows`` is an array of positive (years, amount) structs, each discounted as
    ``amount / f ** years``. Returns null if the principal is not positive or there is no root
    within the search bounds.
    """
    return arrow_udf(_solve_factor, "double")(flows, principal)
