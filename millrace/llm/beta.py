"""Beta distribution quantiles in Spark SQL, which has neither a gamma nor an incomplete beta function.

The log odds of a beta variable are unimodal with exponential tails. Their density is integrated numerically on a
sinh-spaced grid that is finest near the mode. Dividing by the total mass avoids computing the normalizing constant.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.frames import unpack_input_columns, pack_input_columns

_GRID_CELLS = 256
# The grid is wide enough that each truncated tail holds at most about exp(-12) of the mass.
_TAIL_DEVIATIONS, _TAIL_NATS = 5, 12


def with_beta_quantile(
    df: DataFrame, output_col: str, alpha: Column, beta: Column, probability: float
) -> DataFrame:
    """Add ``output_col`` with the ``probability`` quantile of Beta(``alpha``, ``beta``), accurate to within 0.001.

    The result is null unless both ``alpha`` and ``beta`` are positive.
    """
    is_valid = (alpha > 0) & (beta > 0)
    a, b, peak, scale, start, step = map(
        F.col, ("a", "b", "peak", "scale", "start", "step")
    )
    stddev = F.sqrt(1 / a + 1 / b)

    def grid_extent(tail_rate: Column) -> Column:
        return F.asinh(
            _TAIL_DEVIATIONS + (_TAIL_NATS / tail_rate + F.log1p(stddev**2)) / scale
        )

    def log_odds(position: Column) -> Column:
        return peak + scale * F.sinh(start + step * position)

    def log_density(x: Column) -> Column:
        return F.least(a * x, -b * x) - (a + b) * F.log1p(F.exp(-F.abs(x)))

    def cell_mass(cell: Column) -> Column:
        return F.exp(log_density(log_odds(cell + 0.5)) - F.col("highest")) * F.cosh(
            start + step * (cell + 0.5)
        )

    grid_df = (
        pack_input_columns(
            df,
            a=F.when(is_valid, alpha).cast("double"),
            b=F.when(is_valid, beta).cast("double"),
        )
        # A parameter near 0 flattens one tail, so center the grid where the density curves rather than at the mode.
        .withColumns(
            {"peak": F.log((a + 1) / (b + 1)), "scale": F.least(stddev, F.lit(1.0))}
        )
        .withColumns(
            {
                "start": -grid_extent(a),
                "step": (grid_extent(a) + grid_extent(b)) / _GRID_CELLS,
                "highest": log_density(F.log(a / b)),
            }
        )
        .withColumn(
            "masses",
            F.transform(F.sequence(F.lit(0), F.lit(_GRID_CELLS - 1)), cell_mass),
        )
    )
    quantile = 1 / (
        1 + F.exp(-log_odds(_quantile_cell_position(F.col("masses"), probability)))
    )
    return unpack_input_columns(grid_df.withColumn(output_col, quantile), output_col)


def _quantile_cell_position(masses: Column, probability: float) -> Column:
    """Return the fractional cell position at which the normalized cumulative mass reaches ``probability``."""

    def accumulate_cell(acc: Column, mass: Column) -> Column:
        fraction = (
            F.when(acc.wanted <= 0, 0.0)
            .when(acc.wanted >= mass, 1.0)
            .otherwise(acc.wanted / mass)
        )
        return F.struct(
            (acc.wanted - mass).alias("wanted"), (acc.cells + fraction).alias("cells")
        )

    total = F.aggregate(masses, F.lit(0.0), lambda acc, mass: acc + mass)
    return F.aggregate(
        masses,
        F.struct((probability * total).alias("wanted"), F.lit(0.0).alias("cells")),
        accumulate_cell,
    ).cells
