"""SQL predicates that test whether the point ``x, y`` is exactly collinear with ``ax, ay`` and ``bx, by``.

Floating-point rounding can cause both false positives and false negatives. A cheap filter with an error
bound therefore runs first, and the few points that pass it are checked with exact arithmetic (Shewchuk,
"Adaptive Precision Floating-Point Arithmetic and Fast Robust Geometric Predicates", 1997).
"""

_LEFT = "(bx - ax) * (y - ay)"
_RIGHT = "(by - ay) * (x - ax)"
NEARLY_COLLINEAR = (
    f"abs({_LEFT} - {_RIGHT}) <= {2.0**-51}D * (abs({_LEFT}) + abs({_RIGHT}))"
)


def _split_double(value: str) -> str:
    """Return SQL that splits a double into two 26-bit parts that sum to it. Products of such parts are exact."""
    high = f"({2**27 + 1}D * {value} - ({2**27 + 1}D * {value} - {value}))"
    return f"array({high}, {value} - {high})"


# The determinant, expanded into exact terms.
_TERMS = f"""flatten(zip_with(
    array(bx, -bx, -ax, -by, by, ay), array(y, ay, y, x, ax, x),
    (u, v) -> flatten(transform({_split_double("u")}, p -> transform({_split_double("v")}, q -> p * q)))
))"""
# The sum is a nonoverlapping expansion. Each term is accumulated with Two-Sum, which preserves rounding errors.
_TWO_SUM = "(sums[0] + part)"
_TWO_SUM_ERROR = f"(sums[0] - ({_TWO_SUM} - ({_TWO_SUM} - sums[0]))) + (part - ({_TWO_SUM} - sums[0]))"
_EXPANSION = f"""aggregate({_TERMS}, CAST(array() AS ARRAY<DOUBLE>), (parts, term) -> aggregate(
    parts, array(term),
    (sums, part) -> concat(array({_TWO_SUM}), slice(sums, 2, size(sums)), array({_TWO_SUM_ERROR})),
    sums -> filter(concat(slice(sums, 2, size(sums)), array(sums[0])), value -> value != 0)
))"""
EXACTLY_COLLINEAR = f"size({_EXPANSION}) = 0"
