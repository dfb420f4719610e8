"""Distributed solver for sparse, positive definite linear systems of any size, keeping the unknowns in a DataFrame."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargauge.functions.numeric import or_zero
from stargauge.operators.lookup import Lookup, attach
from stargauge.operators.materialize import materialize, materialize_with
from stargauge.operators.skew import HotKeys

_BLOCK_SIZE = 1024


def solve(
    matrix_df: DataFrame,
    rhs_df: DataFrame,
    tolerance: float = 1e-12,
    max_steps: int = 1000,
) -> DataFrame:
    """Solve ``Ax = b`` for a symmetric matrix of ``row, column, entry``. Both ``b`` and ``x`` have ``row, value``.

    Row indices must be contiguous from 0. Uses the Chronopoulos-Gear variant of conjugate gradients, which needs one
    global reduction per iteration. The block Jacobi preconditioner makes it converge quickly if strongly coupled rows
    are adjacent. Stops when the residual norm falls to ``tolerance`` times its initial value, and raises
    ``RuntimeError`` if it has not converged after ``max_steps`` iterations.
    """
    matrix_df = materialize(matrix_df)
    hot_keys = HotKeys(matrix_df)
    block_id = F.expr(f"row div {_BLOCK_SIZE}").alias("block")
    diagonal_df = matrix_df.where(
        f"row div {_BLOCK_SIZE} = column div {_BLOCK_SIZE}"
    ).select(block_id, "row", "column", "entry")

    def solve_block(residuals: pa.Table, entries: pa.Table) -> pa.Table:
        residuals, dense = residuals.sort_by("row"), np.zeros(
            (len(residuals), len(residuals))
        )
        row, column = (
            entries[name].to_numpy() % _BLOCK_SIZE for name in ("row", "column")
        )
        dense[row, column] = entries["entry"].to_numpy()
        return pa.table(
            {
                "column": residuals["row"],
                "guess": np.linalg.solve(dense, residuals["residual"].to_numpy()),
            }
        )

    state_df = rhs_df.selectExpr(
        "row",
        "double(value) AS residual",
        "0D AS value",
        "0D AS direction",
        "0D AS change",
    )
    initial_norm_sq = prev_norm_sq = alpha = None
    for _ in range(max_steps):
        residuals = (
            state_df.select(block_id, "row", "residual")
            .toDF("part", "row", "residual")
            .groupBy("part")
        )
        preconditioned_df = residuals.cogroup(
            diagonal_df.groupBy("block")
        ).applyInArrow(solve_block, "column BIGINT, guess DOUBLE")
        products_df = (
            attach(
                matrix_df,
                Lookup.computed(preconditioned_df, "column"),
                hot_keys=hot_keys,
            )
            .groupBy("row")
            .agg(
                F.expr("sum(entry * guess) AS image"),
                F.expr("max(if(row = column, guess, NULL)) AS guess"),
            )
        )
        dot_products = {
            "size": F.expr("sum(residual * guess)"),
            "curvature": F.expr("sum(image * guess)"),
        }
        state_df, metrics = materialize_with(
            state_df.join(products_df, "row"),
            **{name: or_zero(dot_products[name]) for name in dot_products},
        )
        initial_norm_sq = (
            metrics["size"] if initial_norm_sq is None else initial_norm_sq
        )
        if metrics["size"] <= tolerance**2 * initial_norm_sq:
            return state_df.select("row", "value")
        beta = metrics["size"] / prev_norm_sq if prev_norm_sq else 0.0
        alpha = metrics["size"] / (
            metrics["curvature"]
            - (beta * metrics["size"] / alpha if prev_norm_sq else 0.0)
        )
        prev_norm_sq = metrics["size"]
        direction = F.col("guess") + beta * F.col("direction")
        direction_matvec = F.col("image") + beta * F.col("change")
        updates = {
            "value": F.col("value") + alpha * direction,
            "residual": F.col("residual") - alpha * direction_matvec,
        }
        state_df = state_df.withColumns(
            updates | {"direction": direction, "change": direction_matvec}
        ).drop("guess", "image")
    raise RuntimeError(
        f"The linear system has not been solved after {max_steps} steps."
    )
