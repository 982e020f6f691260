"""Report tables: console lines, dashboard chart points and headlines.

Every report is a table computed by Spark over all requests at once; text is
assembled with `concat` and `format_string`, never on the Spark driver. Console
numbers use four decimals (`fixed4`); dashboard numbers use the first five
characters of the fixed-notation value (`first5`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volscope.functions.numbers import first5, fixed4


def _txt(c: Column) -> Column:
    """NULL prints as empty text."""
    return F.coalesce(c, F.lit(""))


def _label(c: Column) -> Column:
    return F.format_string("%.1f", c)


def band_line(symbol: Column, label: Column, lo: Column, hi: Column, fmt) -> Column:
    """'{symbol} {label}% band: {from} to {to}'."""
    return F.concat(
        _txt(symbol),
        F.lit(" "),
        _label(label),
        F.lit("% band: "),
        _txt(fmt(lo)),
        F.lit(" to "),
        _txt(fmt(hi)),
    )


def _bands_of(sym: Column, mu: Column, sd: Column):
    """(k, label, from, to) of the three historical bands: sd -/+ k*mu."""
    from volscope.operators.bands import BAND_LABELS

    return [
        (k, F.lit(float(label)), sd - k * mu, sd + k * mu)
        for k, label in zip((1, 2, 3), BAND_LABELS)
    ]


def _line(no: int, text: Column) -> Column:
    return F.struct(F.lit(no).alias("line_no"), text.alias("text"))


def verdict_report(frame: DataFrame) -> DataFrame:
    """Numbered console lines per request, generated from one row per request.

    `frame`: request_id, symbol_a, symbol_b, stddev_a, stddev_b, mean_a,
    mean_b, outcome, preferred (the statistics of each side's profile). A
    winner gives 4 lines (verdict and the winner's three bands), a tie 9
    (verdict, then a heading and three bands per symbol), an undefined
    verdict 1. Lines are built as an array per row and inlined: no join, no
    union, one pass.
    """
    a, b = _txt(F.col("symbol_a")), _txt(F.col("symbol_b"))
    sa, sb = F.col("stddev_a"), F.col("stddev_b")
    ma, mb = F.col("mean_a"), F.col("mean_b")
    o = F.col("outcome")
    first = o == "first"
    pref = F.when(first, a).otherwise(b)
    other = F.when(first, b).otherwise(a)
    deviations = F.concat(
        F.lit(". Standard deviation: "), a, F.lit(" "), _txt(fixed4(sa)), F.lit(", "),
        b, F.lit(" "), _txt(fixed4(sb)),
    )
    head = (
        F.when(
            o.isin("first", "second"),
            F.concat(F.lit("Prefer "), pref, F.lit(" over "), other, deviations),
        )
        .when(o == "tie", F.concat(a, F.lit(" and "), b, F.lit(" are equally volatile"), deviations))
        .otherwise(F.concat(F.lit("Not enough data to compare "), a, F.lit(" and "), b))
    )

    def band_lines(sym, mu, sd, start):
        return [
            _line(start + k - 1, band_line(sym, label, lo, hi, fixed4))
            for k, label, lo, hi in _bands_of(sym, mu, sd)
        ]

    winner = [_line(1, head)] + band_lines(
        pref, F.when(first, ma).otherwise(mb), F.when(first, sa).otherwise(sb), 2
    )
    tie = (
        [_line(1, head), _line(2, F.concat(F.lit("Bands for "), a))]
        + band_lines(a, ma, sa, 3)
        + [_line(6, F.concat(F.lit("Bands for "), b))]
        + band_lines(b, mb, sb, 7)
    )
    lines = (
        F.when(o.isin("first", "second"), F.array(*winner))
        .when(o == "tie", F.array(*tie))
        .otherwise(F.array(_line(1, head)))
    )
    return frame.select("request_id", F.inline(lines))


def chart_points(frame: DataFrame) -> DataFrame:
    """Six band charts per request as plotted points, from one row per request.

    Side 1 is symbol_a and side 2 symbol_b, whoever wins. A side whose mean
    and deviation are both known draws three charts, chart_no = 3 * (side - 1)
    + k, each with the point (band_from, 0) and the point (band_to, 1); the
    caption uses dashboard number text.
    """

    def side_points(side: int, sym: Column, mu: Column, sd: Column) -> Column:
        pts = []
        for k, label, lo, hi in _bands_of(sym, mu, sd):
            no = 3 * (side - 1) + k
            cap = band_line(sym, label, lo, hi, first5)
            for y, x in ((0, lo), (1, hi)):
                pts.append(
                    F.struct(
                        F.lit(no).alias("chart_no"),
                        F.lit(y).alias("y"),
                        x.alias("x"),
                        sym.alias("symbol"),
                        F.lit(k).alias("k"),
                        F.lit(f"Chart-{no}").alias("title"),
                        cap.alias("caption"),
                    )
                )
        arr = F.array(*pts)
        known = mu.isNotNull() & sd.isNotNull()
        return F.coalesce(F.when(known, arr), F.filter(arr, lambda _: F.lit(False)))

    both = F.concat(
        side_points(1, F.col("symbol_a"), F.col("mean_a"), F.col("stddev_a")),
        side_points(2, F.col("symbol_b"), F.col("mean_b"), F.col("stddev_b")),
    )
    return frame.select("request_id", F.inline(both))


def headline(frame: DataFrame) -> DataFrame:
    """One dashboard sentence per request under the dashboard rule (a tie
    goes to the second symbol): 'Prefer P (sP) over O (sO)'."""
    sa, sb = F.col("stddev_a"), F.col("stddev_b")
    a, b = F.col("symbol_a"), F.col("symbol_b")
    undefined = sa.isNull() | sb.isNull() | F.isnan(sa) | F.isnan(sb)
    first = sa < sb
    pref = F.when(undefined, F.lit(None).cast("string")).when(first, a).otherwise(b)
    text = F.when(
        undefined,
        F.concat(F.lit("Not enough data to compare "), _txt(a), F.lit(" and "), _txt(b)),
    ).otherwise(
        F.concat(
            F.lit("Prefer "),
            _txt(F.when(first, a).otherwise(b)),
            F.lit(" ("),
            first5(F.when(first, sa).otherwise(sb)),
            F.lit(") over "),
            _txt(F.when(first, b).otherwise(a)),
            F.lit(" ("),
            first5(F.when(first, sb).otherwise(sa)),
            F.lit(")"),
        )
    )
    return frame.select("request_id", pref.alias("preferred"), text.alias("headline"))
