"""Column expressions over ``array<double>`` vectors.

All functions return Spark ``Column`` objects built from Spark's array
functions (``zip_with``, ``aggregate``, ``transform``), so a vector
operation is one compact expression whatever the vector length; written
out element by element the expressions grow with the dimension and their
compile time dominates small and medium jobs. Centroid sets are small,
size-checked constants (``MAX_CONSTANT_NUMBERS``) folded into one literal,
which spares a join per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimension of the reduced phrase vectors.
PHRASE_DIM = 50
# Dimension of the encoder output before reduction.
ENCODER_DIM = 128

# Largest literal vector set (centroids, class means) put into a plan.
MAX_CONSTANT_NUMBERS = 2_000_000

# A decimal number in fixed or scientific notation.
NUMBER_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# A bracketed, comma-separated list of at least one number.
NUMBER_LIST_PATTERN = rf"^\s*\[\s*{NUMBER_PATTERN}(?:\s*,\s*{NUMBER_PATTERN})*\s*\]\s*$"
# One pair of brackets around the whole text, white space aside.
BRACKETED_PATTERN = r"^\s*\[[^\[\]]*\]\s*$"
# An empty bracketed list.
EMPTY_LIST_PATTERN = r"^\s*\[\s*\]\s*$"


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def _const(v) -> Column:
    """A constant vector as one literal array."""
    return F.array(*[F.lit(float(x)) for x in v])


def _as_col(a) -> Column:
    return a if isinstance(a, Column) else _const(a)


def dot(a, b, dim: int | None = None) -> Column:
    """a . b as one array fold (``dim`` is accepted for symmetry and not needed)."""
    return _sum(F.zip_with(_as_col(a), _as_col(b), lambda x, y: x * y))


def norm(a: Column, dim: int | None = None) -> Column:
    return F.sqrt(F.aggregate(a, F.lit(0.0).cast("double"), lambda acc, x: acc + x * x))


def sq_euclidean(a, b, dim: int | None = None) -> Column:
    return _sum(F.zip_with(_as_col(a), _as_col(b), lambda x, y: (x - y) * (x - y)))


def euclidean(a, b, dim: int | None = None) -> Column:
    return F.sqrt(sq_euclidean(a, b, dim))


def cosine_distance(a: Column, b: Column, dim: int | None = None) -> Column:
    """1 - a.b / (|a||b|); NaN when either vector is zero."""
    den = norm(a) * norm(b)
    return F.when(den == 0, F.lit(float("nan"))).otherwise(F.lit(1.0) - dot(a, b) / den)


def distance(a: Column, b: Column, metric: str, dim: int | None = None) -> Column:
    """Distance by metric name: cosine, euclidean or sqeuclidean."""
    if metric == "cosine":
        return cosine_distance(a, b, dim)
    if metric == "euclidean":
        return euclidean(a, b, dim)
    if metric == "sqeuclidean":
        return sq_euclidean(a, b, dim)
    raise ValueError(f"unknown distance metric {metric!r}")


def is_all_zero(a: Column, dim: int | None = None) -> Column:
    return F.forall(a, lambda x: x == 0)


def scale(a: Column, factor: Column, dim: int | None = None) -> Column:
    return F.transform(a, lambda x: x * factor)


def _divide_by_norm(a: Column, floor: float | None) -> Column:
    """``a / |a|`` with the norm computed once per row (the fold's finish step)."""

    def finish(acc):
        n = F.sqrt(acc)
        if floor is not None:
            n = F.greatest(n, F.lit(floor))
            return F.transform(a, lambda x: x / n)
        return F.when(n > 0, F.transform(a, lambda x: x / n))

    return F.aggregate(a, F.lit(0.0).cast("double"), lambda acc, x: acc + x * x, finish)


def unit(a: Column, dim: int | None = None) -> Column:
    """``a / |a|``; null for a zero vector."""
    return _divide_by_norm(a, None)


def l2_normalize(a: Column, floor: float = 1e-12, dim: int | None = None) -> Column:
    """Each element divided by max(|a|, floor); zero vectors stay zero."""
    return _divide_by_norm(a, floor)


def sub(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x - y)


def lerp(a: Column, b: Column, t: Column, dim: int | None = None) -> Column:
    """a + t * (b - a), element-wise."""
    return F.zip_with(a, b, lambda x, y: x + t * (y - x))


def check_constant_size(vectors: Sequence[Sequence[float]]) -> None:
    total = sum(len(v) for v in vectors)
    if total > MAX_CONSTANT_NUMBERS:
        raise ValueError(f"vector set of {total} numbers is too large to embed as a constant")


def literal_vectors(vectors: Sequence[Sequence[float]]) -> Column:
    """A constant ``array<array<double>>`` of a small, size-checked vector set.

    The set travels as one JSON text that the optimizer folds into a single
    literal, so the plan stays small however many numbers the set holds.
    """
    import json

    check_constant_size(vectors)
    text = json.dumps([[float(x) for x in v] for v in vectors])
    return F.from_json(F.lit(text), "array<array<double>>")


def _hof_dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def _hof_sq(a: Column, b: Column) -> Column:
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0).cast("double"), lambda acc, x: acc + x
    )


def distances_to_set(x: Column, vectors: Sequence[Sequence[float]], metric: str) -> Column:
    """Array of distances from ``x`` to each vector of a constant set.

    ``metric`` is ``cosine`` (1 - cos), ``sqeuclidean`` or ``euclidean``.
    The set is one folded literal and the distances are array functions
    over it, which keeps the plan and its compile time small. For cosine the
    set is normalised once on the driver (a zero vector gives NaN), so each
    row needs one norm and k dot products.
    """
    import math

    check_constant_size(vectors)
    if not vectors:
        return F.array().cast("array<double>")
    if metric == "cosine":
        units = []
        for v in vectors:
            n = math.sqrt(sum(float(e) * float(e) for e in v))
            units.append([float(e) / n if n > 0 else float("nan") for e in v])
        xn = F.sqrt(F.aggregate(x, F.lit(0.0).cast("double"), lambda acc, e: acc + e * e))
        return F.transform(
            literal_vectors(units),
            lambda u: F.when(xn > 0, F.lit(1.0) - _hof_dot(x, u) / xn).otherwise(F.lit(float("nan"))),
        )
    if metric == "sqeuclidean":
        return F.transform(literal_vectors(vectors), lambda c: _hof_sq(x, c))
    if metric == "euclidean":
        return F.transform(literal_vectors(vectors), lambda c: F.sqrt(_hof_sq(x, c)))
    raise ValueError(f"unknown distance metric {metric!r}")


def vector_mean(col: str, dim: int) -> Column:
    """Aggregate: element-wise plain mean of a fixed-length vector column."""
    return F.array(*[F.avg(F.col(col)[i]) for i in range(dim)])


def _finite_all(values: Column) -> Column:
    return F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))


def _strict_parse(text: Column, dim: int | None) -> Column:
    inner = F.regexp_extract(text, r"^\s*\[\s*(.*?)\s*\]\s*$", 1)
    values = F.transform(F.split(inner, r"\s*,\s*"), lambda s: s.try_cast("double"))
    ok = text.rlike(NUMBER_LIST_PATTERN)
    if dim is not None:
        ok = ok & (F.size(values) == dim)
    return F.when(ok & _finite_all(values), values)


def parse_vector_text(text: Column, dim: int | None = PHRASE_DIM) -> Column:
    """Parse vector text ``[f, f, ...]`` into ``array<double>``.

    Null unless the text is a bracketed list of decimal numbers (white space
    allowed around the text and its elements) with exactly ``dim`` finite
    elements. Each element is parsed to the nearest double.

    The common case is read by the JSON reader (a list of plain numbers is
    valid JSON), which ignores what follows the list, so the brackets are
    checked apart; only texts it rejects, or whose elements are not all
    finite, go through the stricter pattern check, which also accepts forms
    such as ``.5`` or ``+1`` that JSON does not.
    """
    fast = F.from_json(text, "array<double>")
    fast_ok = fast.isNotNull() & _finite_all(fast) & text.rlike(BRACKETED_PATTERN)
    if dim is not None:
        fast_ok = fast_ok & (F.size(fast) == dim)
    return F.when(fast_ok, fast).otherwise(_strict_parse(text, dim))


def computed_once(df: DataFrame, out_col: str, value: Column) -> DataFrame:
    """``df`` with ``out_col`` = ``value``, for values that are costly to compute.

    Spark copies the expression of a plain column into every later filter and column that uses it, and computes it anew in
    each. An exploded array of one element yields the value as a finished column instead.
    """
    return df.select(*[c for c in df.columns if c != out_col], F.explode(F.array(value)).alias(out_col))


def with_parsed_vector(df: DataFrame, text_col: str, out_col: str, dim: int | None = PHRASE_DIM) -> DataFrame:
    """``df`` with ``out_col`` = ``parse_vector_text(text_col)``, each text read once per row whatever uses the vector."""
    fast = "__fast_vec"
    staged = computed_once(df, fast, F.from_json(F.col(text_col), "array<double>"))
    f = F.col(fast)
    ok = f.isNotNull() & _finite_all(f) & F.col(text_col).rlike(BRACKETED_PATTERN)
    if dim is not None:
        ok = ok & (F.size(f) == dim)
    return computed_once(staged, out_col, F.when(ok, f).otherwise(_strict_parse(F.col(text_col), dim))).drop(fast)


def vector_text_reason(text: Column, dim: int = PHRASE_DIM, parsed: Column | None = None) -> Column:
    """Why a vector text is unusable: ``null``, ``length``, ``parse``; null when valid.

    ``parsed`` is the text's vector, if it was read already.

    ``length``: a well-formed bracketed list of finite numbers (possibly
    empty) with a count other than ``dim``; ``parse``: anything else.
    """
    inner = F.regexp_extract(text, r"^\s*\[\s*(.*?)\s*\]\s*$", 1)
    values = F.transform(F.split(inner, r"\s*,\s*"), lambda s: s.try_cast("double"))
    well_formed = text.rlike(NUMBER_LIST_PATTERN) & _finite_all(values)
    parsed = parse_vector_text(text, dim) if parsed is None else parsed
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(parsed.isNotNull(), F.lit(None).cast("string"))
        .when(text.rlike(EMPTY_LIST_PATTERN), F.lit("length"))
        .when(well_formed, F.lit("length"))
        .otherwise(F.lit("parse"))
    )
