"""SQL expressions for floating-point values."""


def nan_as_null(expr: str) -> str:
    """Cast to double, replacing NaN with null."""
    return f"nanvl(CAST({expr} AS double), NULL)"


def finite_or_null(expr: str) -> str:
    """Cast to double, replacing NaN and infinity with null."""
    return (
        f"IF(abs(CAST({expr} AS double)) < double('inf'), CAST({expr} AS double), NULL)"
    )


def max_ignoring_nan(expr: str) -> str:
    """Compute the aggregate maximum, ignoring NaN unless all non-null values are NaN.

    Spark sorts NaN highest, and negation reverses the order of every value except NaN.
    """
    return f"-min(-{expr})"


def round_to_six_decimals(expr: str) -> str:
    """Round to six decimal places to remove floating-point noise between otherwise equal means.

    Spark's ``round`` first formats each double as a decimal. Plain arithmetic gives the same result
    many times faster, so ``round`` is only a fallback for values that are very large or close to a tie.
    """
    scaled = f"{expr} * 1e6"
    use_fast_path = f"abs({expr}) < 1e7 AND abs({scaled} - rint({scaled})) < 0.49D"
    return f"IF({use_fast_path}, rint({scaled}) / 1e6, round({expr}, 6))"
