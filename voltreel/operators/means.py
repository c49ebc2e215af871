"""Exact means for values of arbitrary magnitude and precision.

Each value is decomposed into integer multiples of units (powers of two or ten). Spark sums the
multiples per unit, and one Python UDF call per group combines the few partial sums without rounding.
"""

from __future__ import annotations

import decimal
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    length,
    lit,
    log2,
    ltrim,
    posexplode_outer,
    regexp_extract_all,
    replace,
    size,
    struct,
    substring_index,
    transform,
    udf,
    when,
    zeroifnull,
    zip_with,
)

_LIMB_DIGITS = 18


def float_terms(value: Column) -> Column:
    """Express a finite 32-bit float as an integer multiple of a power of two."""
    # Use an exponent one lower than the 24-bit significand needs, in case log2 was rounded up.
    unit = F.pow(lit(2.0), zeroifnull(floor(log2(F.abs(value)))) - 24)
    return array(_term_struct(unit, value / unit))


def decimal_terms(text: Column) -> Column:
    """Decompose a plain decimal string, such as ``-12.5``, into multiples of powers of ten."""
    unsigned = ltrim(text, lit("+-"))
    digits = replace(unsigned, lit("."))
    limbs = regexp_extract_all(digits, lit(f".{{1,{_LIMB_DIGITS}}}"), 0)
    # Attach the integer digit count and sign to each limb to avoid reparsing the string per limb.
    metadata = struct(
        length(substring_index(unsigned, ".", 1)).alias("whole_digits"),
        when(text.startswith("-"), -1).otherwise(1).alias("sign"),
    )

    def build_term(pair: Column, index: Column) -> Column:
        limb, number_info = pair["limb"], pair["number"]
        exponent = number_info["whole_digits"] - index * _LIMB_DIGITS - length(limb)
        return _term_struct(
            concat(lit("1e"), exponent), number_info["sign"] * limb.cast("long")
        )

    pairs = zip_with(
        limbs,
        array_repeat(metadata, size(limbs)),
        lambda limb, number_info: struct(
            limb.alias("limb"), number_info.alias("number")
        ),
    )
    return transform(pairs, build_term)


def exact_means(df: DataFrame, keys: Sequence[str], terms: Column) -> DataFrame:
    """Compute the exact mean per key, returning ``count``, ``skipped``, ``mean`` and ``text``.

    ``count`` is the number of values and ``skipped`` the number of rows with null terms. ``text``
    is the mean rounded half away from zero to one decimal place, such as ``7.0`` or ``-0.0``.
    ``mean`` and ``text`` are null for groups with no values.
    """

    def finalize_mean(partial_sums: list, count: int) -> tuple:
        if not count:
            return None, None
        exponent_limits = {"Emax": decimal.MAX_EMAX, "Emin": decimal.MIN_EMIN}
        with decimal.localcontext(decimal.Context(decimal.MAX_PREC, **exponent_limits)):
            total = sum(
                decimal.Decimal(unit) * multiple
                for unit, multiple in partial_sums
                if unit
            )
            tenths = (20 * abs(total) + count) // (2 * count)
            text = f"{'-' * (total < 0)}{tenths.scaleb(-1):f}"
        return float(decimal.Context(40, **exponent_limits).divide(total, count)), text

    result = udf(finalize_mean, "mean double, text string", useArrow=False)(
        "sums", "count"
    )
    return (
        df.select(*keys, posexplode_outer(terms).alias("place", "term"))
        .groupBy(*keys, "term.unit")
        .agg(
            F.sum("term.multiple").alias("multiple"),
            count_if(col("place") == 0).alias("count"),
            count_if(col("place").isNull()).alias("skipped"),
        )
        .groupBy(*keys)
        .agg(
            collect_list(struct("unit", "multiple")).alias("sums"),
            *(zeroifnull(F.sum(name)).alias(name) for name in ("count", "skipped")),
        )
        .withColumn("result", result)
        .select(*keys, "count", "skipped", "result.*")
    )


def _term_struct(unit: Column, multiple: Column) -> Column:
    return struct(unit.alias("unit"), multiple.cast("decimal(28, 0)").alias("multiple"))
