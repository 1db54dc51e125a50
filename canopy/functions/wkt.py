"""Well-known text for points and single-ring polygons, as column expressions.

Parsing accepts an optional ``SRID=4326;`` prefix, the keyword in any case and
any white space.  A boundary that cannot be used gets a reject reason instead
of a ring; the checks run in this order: null, empty, srid, holes, malformed,
unclosed, too_few_points, out_of_range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal number; possessive quantifiers keep matching linear on malformed text.
_NUM = r"[+-]?+(?:\d++(?:\.\d*+)?+|\.\d++)(?:[eE][+-]?+\d++)?+"
_PAIR = rf"\s*+{_NUM}\s++{_NUM}\s*+"
_RING_TEXT = rf"^{_PAIR}(?:,{_PAIR})*$"


def _strip(text: Column) -> Column:
    return F.btrim(text, F.lit(" \t\n\r\f\v"))


def _srid_split(text: Column):
    t = _strip(text)
    has_srid = t.rlike(r"(?i)^SRID\s*=")
    srid = F.regexp_extract(t, r"(?i)^SRID\s*=\s*([^;]*);", 1)
    body = _strip(F.when(has_srid, F.regexp_replace(t, r"(?i)^SRID\s*=[^;]*;", "")).otherwise(t))
    srid_ok = ~has_srid | (_strip(srid) == F.lit("4326"))
    return body, srid_ok


def _parse_stages(text: Column):
    """Column builders for each parsing stage, so that each stage can be projected once."""
    body, srid_ok = _srid_split(text)
    rings_text = _strip(F.regexp_extract(body, r"(?is)^POLYGON\s*\((.*)\)$", 1))
    return body, srid_ok, rings_text


def _ring_from_text(ring_text: Column) -> Column:
    pts = F.transform(F.split(_strip(ring_text), r"\s*,\s*"), lambda p: F.split(_strip(p), r"\s+"))
    return F.transform(
        pts,
        lambda xy: F.struct(
            F.get(xy, 0).try_cast("double").alias("lng"),
            F.get(xy, 1).try_cast("double").alias("lat"),
        ),
    )


def _reason(text: Column, body: Column, srid_ok: Column, rings_text: Column, ring_text: Column, ring: Column) -> Column:
    is_polygon = body.rlike(r"(?is)^POLYGON\s*\(.*\)$")
    is_empty = body.rlike(r"(?i)^POLYGON\s+EMPTY$")
    has_holes = rings_text.rlike(r"\)\s*,\s*\(")
    ring_ok = rings_text.rlike(r"(?s)^\(.*\)$") & ring_text.rlike(_RING_TEXT)
    n = F.size(ring)
    first, last = F.get(ring, 0), F.try_element_at(ring, F.lit(-1))
    closed = (first["lng"] == last["lng"]) & (first["lat"] == last["lat"])
    in_range = F.forall(ring, lambda p: (F.abs(p["lat"]) <= 90) & (F.abs(p["lng"]) <= 180))
    finite = F.forall(
        ring,
        lambda p: p["lng"].isNotNull() & p["lat"].isNotNull() & ~F.isnan(p["lng"]) & ~F.isnan(p["lat"])
        & (F.abs(p["lng"]) < float("inf")) & (F.abs(p["lat"]) < float("inf")),
    )
    return (
        F.when(text.isNull(), "null")
        .when(is_empty, "empty")
        .when(~srid_ok, "srid")
        .when(is_polygon & has_holes, "holes")
        .when(~is_polygon | ~ring_ok | ~finite, "malformed")
        .when(~closed, "unclosed")
        .when(n < 4, "too_few_points")
        .when(~in_range, "out_of_range")
    )


def with_parsed_polygon(df: DataFrame, text_col: str, ring_col: str = "ring", reason_col: str = "reject_reason") -> DataFrame:
    """``df`` plus the accepted ring and the reject reason of polygon WKT in ``text_col``.

    Each stage is its own projection, so the text is split and converted once
    per row and later expressions (area, containment) read a plain column.
    """
    body, srid_ok, rings_text = _parse_stages(F.col(text_col))
    tmp = ["_wkt_body", "_wkt_srid_ok", "_wkt_rings", "_wkt_ring_text", "_wkt_ring"]
    staged = df.select("*", body.alias(tmp[0]), srid_ok.alias(tmp[1]), rings_text.alias(tmp[2]))
    staged = staged.select("*", F.regexp_extract(F.col(tmp[2]), r"(?s)^\((.*)\)$", 1).alias(tmp[3]))
    staged = staged.select("*", _ring_from_text(F.col(tmp[3])).alias(tmp[4]))
    reason = _reason(F.col(text_col), *[F.col(c) for c in tmp])
    staged = staged.select("*", reason.alias(reason_col))
    staged = staged.select("*", F.when(F.col(reason_col).isNull(), F.col(tmp[4])).alias(ring_col))
    return staged.drop(*tmp)


def wkt_number(x: Column) -> Column:
    """Plain decimal text rounded to 9 fractional digits, no exponent, no trailing zeros."""
    value = x.try_cast("decimal(28,9)")
    whole = F.floor(F.abs(value))
    fraction = ((F.abs(value) - whole) * 10**9).cast("bigint").cast("string")
    # Written in two parts: a small decimal as a whole may print with an exponent.
    s = F.concat(F.when(value < 0, "-").otherwise(""), whole.cast("string"), F.lit("."), F.lpad(fraction, 9, "0"))
    s = F.regexp_replace(s, r"0+$", "")
    s = F.regexp_replace(s, r"\.$", "")
    return F.when(s == "-0", "0").otherwise(s)


def point_wkt(point: Column) -> Column:
    return F.when(
        point.isNotNull(),
        F.concat(F.lit("POINT("), wkt_number(point["lng"]), F.lit(" "), wkt_number(point["lat"]), F.lit(")")),
    )


def polygon_wkt(ring: Column) -> Column:
    pts = F.transform(ring, lambda p: F.concat(wkt_number(p["lng"]), F.lit(" "), wkt_number(p["lat"])))
    return F.when(ring.isNotNull(), F.concat(F.lit("POLYGON(("), F.array_join(pts, ", "), F.lit("))")))
