"""A seekable uniform random draw per position, as Spark column arithmetic.

U(n) is the 64-bit hash from *Numerical Recipes* (3rd ed., p. 352): with x the
position as a signed 64-bit integer and every operation wrapping modulo 2^64,

    x = x * 3935559000370003845 + 2691343689449507681
    x ^= x >> 21;  x ^= x << 37;  x ^= x >> 4
    x *= 4768777513237032717
    x ^= x << 20;  x ^= x >> 41;  x ^= x << 5
    U = x * 2^-64 + 0.5

with sign-filling right shifts. Because the draw depends only on the
position, a generated table is the same for any number of tasks or
partitions, unlike ``rand(seed)``.

Spark's ``bigint`` multiply and add raise on overflow under ANSI mode, so the
wrapping multiply-add is done on 22/22/20-bit limbs whose partial products
stay below 2^47, with explicit carries; shifts, AND, OR and XOR are bitwise
and never overflow. Each step is its own projection: a step reads its input
several times, and separate projections keep the expression tree linear.
The chain ends in a one-element ``explode`` so that a filter on the draw is
not inlined back through every step by predicate pushdown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: multiplier, increment and second multiplier of the hash
MUL_1 = 3935559000370003845
ADD_1 = 2691343689449507681
MUL_2 = 4768777513237032717
#: 2^-64, the scale from a signed 64-bit integer to (-0.5, 0.5)
TWO_POW_MINUS_64 = 5.421010862427522e-20

_M22 = (1 << 22) - 1
_M20 = (1 << 20) - 1


def _limbs(value: int) -> tuple[int, int, int]:
    v = value & ((1 << 64) - 1)
    return v & _M22, (v >> 22) & _M22, (v >> 44) & _M20


def _mul_add_steps(df: DataFrame, xs: list[str], mul: int, add: int) -> DataFrame:
    """Replace each column of ``xs`` by ``(x * mul + add) mod 2^64``."""
    m0, m1, m2 = _limbs(mul)
    a0, a1, a2 = _limbs(add)
    c = F.col
    df = df.withColumns({f"{x}_{i}": e for x in xs for i, e in enumerate((
        c(x).bitwiseAND(F.lit(_M22)),
        F.shiftright(c(x), 22).bitwiseAND(F.lit(_M22)),
        F.shiftrightunsigned(c(x), 44).bitwiseAND(F.lit(_M20)),
    ))})
    df = df.withColumns({f"{x}_s0": c(f"{x}_0") * m0 + F.lit(a0) for x in xs})
    df = df.withColumns({
        f"{x}_s1": c(f"{x}_0") * m1 + c(f"{x}_1") * m0 + F.lit(a1) + F.shiftright(c(f"{x}_s0"), 22)
        for x in xs})
    df = df.withColumns({
        f"{x}_s2": c(f"{x}_0") * m2 + c(f"{x}_1") * m1 + c(f"{x}_2") * m0 + F.lit(a2)
        + F.shiftright(c(f"{x}_s1"), 22)
        for x in xs})
    df = df.withColumns({
        x: c(f"{x}_s0").bitwiseAND(F.lit(_M22))
        .bitwiseOR(F.shiftleft(c(f"{x}_s1").bitwiseAND(F.lit(_M22)), 22))
        .bitwiseOR(F.shiftleft(c(f"{x}_s2").bitwiseAND(F.lit(_M20)), 44))
        for x in xs})
    return df.drop(*[f"{x}_{t}" for x in xs for t in ("0", "1", "2", "s0", "s1", "s2")])


def _xor_shift(df: DataFrame, xs: list[str], left: bool, bits: int) -> DataFrame:
    def step(x: str) -> Column:
        shifted = F.shiftleft(F.col(x), bits) if left else F.shiftright(F.col(x), bits)
        return F.col(x).bitwiseXOR(shifted)
    return df.withColumns({x: step(x) for x in xs})


def with_uniforms(df: DataFrame, positions: dict[str, Column], offset: int = 0) -> DataFrame:
    """Add one column per entry of ``positions``: ``out`` = U(position + offset),
    a double in [0, 1). All draws advance through the same projections."""
    outs = list(positions)
    xs = [f"__{o}_x" for o in outs]
    df = df.withColumns({x: positions[o].cast("long") for x, o in zip(xs, outs)})
    # (x + offset) * MUL_1 + ADD_1: the offset only changes the constant.
    df = _mul_add_steps(df, xs, MUL_1, offset * MUL_1 + ADD_1)
    df = _xor_shift(df, xs, False, 21)
    df = _xor_shift(df, xs, True, 37)
    df = _xor_shift(df, xs, False, 4)
    df = _mul_add_steps(df, xs, MUL_2, 0)
    df = _xor_shift(df, xs, True, 20)
    df = _xor_shift(df, xs, False, 41)
    df = _xor_shift(df, xs, True, 5)
    df = df.withColumns({
        x: F.col(x).cast("double") * F.lit(TWO_POW_MINUS_64) + F.lit(0.5) for x in xs})
    cols = [c for c in df.columns if c not in xs]
    packed = F.struct(*[F.col(x).alias(o) for x, o in zip(xs, outs)])
    barrier = df.select(*cols, F.explode(F.array(packed)).alias("__draws"))
    return barrier.select(*cols, *[F.col(f"__draws.{o}").alias(o) for o in outs])


def with_uniform(df: DataFrame, position: Column | str, out: str = "u",
                 offset: int = 0) -> DataFrame:
    """Add column ``out`` = U(position + offset), a double in [0, 1)."""
    pos = F.col(position) if isinstance(position, str) else position
    return with_uniforms(df, {out: pos}, offset)
