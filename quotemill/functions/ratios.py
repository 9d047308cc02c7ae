"""Expressions for returns and correlations. Undefined results are null instead of raising an error."""


def relative_change(value: str, base: str) -> str:
    """Compute ``value / base - 1``, or null if either input is null or the base is zero."""
    return f"(try_divide({value}, {base}) - 1)"


def log_change(value: str, base: str) -> str:
    """Compute the natural logarithm of ``value / base``, or null unless the ratio is positive."""
    return f"ln(try_divide({value}, {base}))"


def snap_to_zero(value: str, tolerance: float) -> str:
    """Replace values within ``tolerance`` of zero with zero, to remove floating-point error."""
    return f"if(abs({value}) <= {tolerance!r}D, 0D, {value})"


def pair_count(x: str, y: str) -> str:
    """Return an aggregate that counts the rows where both values are non-null."""
    return f"count_if({x} IS NOT NULL AND {y} IS NOT NULL)"


def correlation(x: str, y: str, min_pairs: int) -> str:
    """Return a Pearson correlation aggregate over non-null pairs; null below ``min_pairs`` or if an input is constant.

    Constant inputs are detected with min and max, because merging partial variances introduces floating-point error.
    """
    paired_x = f"if({y} IS NULL, NULL, {x})"
    paired_y = f"if({x} IS NULL, NULL, {y})"
    both_vary = (
        f"min({paired_x}) < max({paired_x}) AND min({paired_y}) < max({paired_y})"
    )
    pearson = f"try_divide(covar_pop({x}, {y}), stddev_pop({paired_x}) * stddev_pop({paired_y}))"
    return f"if({pair_count(x, y)} >= {min_pairs} AND {both_vary}, {pearson}, NULL)"
