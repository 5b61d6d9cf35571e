"""Plain-Python versions of the reports, for checking the Spark jobs row by row.

They read the Parquet tables with pyarrow and compute everything with ordinary
loops, so they share no code and no engine with the library.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict

import pyarrow.parquet as pq

UTC = dt.timezone.utc
PLACEHOLDERS = {"nan", "null", "n/a", "na", "none", "-", ""}


def rows(tables_dir: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(tables_dir, f"{table}.parquet")).to_pylist()


def clean_name(name):
    return None if name is None else name.strip(" ").lower()


def utc_year(ts):
    return None if ts is None else ts.astimezone(UTC).year


# --- XML dump lines --------------------------------------------------------

_PROLOG = re.compile("\ufeff?" + r"<\?xml([ \t\r\n][^>]*)?\?>")


def classify_line(line: str, root: str = "badges"):
    """('blank'|'prolog'|'root'|'corrupt', None) or ('element', attributes)."""
    c = line[:-1] if line.endswith("\r") else line
    c = c.strip(" \t\r\n")
    if c == "":
        return "blank", None
    if _PROLOG.fullmatch(c):
        return "prolog", None
    if c in (f"<{root}>", f"</{root}>"):
        return "root", None
    try:
        el = ET.fromstring(c)
    except ET.ParseError:
        return "corrupt", None
    if el.tag != "row" or len(el) or el.text is not None:
        return "corrupt", None
    return "element", dict(el.attrib)


def parse_long(v):
    if v is None or not re.fullmatch(r"-?[0-9]+", v):
        return None
    n = int(v)
    return n if -(2**63) <= n < 2**63 else None


def parse_date(v):
    if v is None:
        return None
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(T([0-9]{2}):([0-9]{2}):([0-9]{2})(\.([0-9]{3}))?)?", v)
    if not m:
        return None
    try:
        return dt.datetime(
            int(m[1]), int(m[2]), int(m[3]),
            int(m[5] or 0), int(m[6] or 0), int(m[7] or 0), int(m[9] or 0) * 1000, tzinfo=UTC,
        )
    except ValueError:
        return None


def parse_bool(v):
    if v is None:
        return None
    return {"true": True, "false": False}.get(v.lower())


_CTRL = "".join(chr(i) for i in range(0x21))


def typed_element(attrs: dict, trim: bool = False) -> dict:
    def get(a):
        v = attrs.get(a)
        return v.strip(_CTRL) if (trim and v is not None) else v

    return {
        "_Id": parse_long(get("Id")),
        "_UserId": parse_long(get("UserId")),
        "_Name": get("Name"),
        "_Date": parse_date(get("Date")),
        "_Class": parse_long(get("Class")),
        "_TagBased": parse_bool(get("TagBased")),
    }


def parsed_lines(tables_dir: str, trim: bool = False) -> list[dict]:
    out = []
    for r in rows(tables_dir, "badge_xml_lines"):
        kind, attrs = classify_line(r["line"])
        if kind == "element":
            out.append({"file_name": r["file_name"], "line_no": r["line_no"], **typed_element(attrs, trim)})
    return out


def corrupt_lines(tables_dir: str) -> list[tuple]:
    return [
        (r["file_name"], r["line_no"], r["line"])
        for r in rows(tables_dir, "badge_xml_lines")
        if classify_line(r["line"])[0] == "corrupt"
    ]


def file_stats(tables_dir: str) -> list[tuple]:
    by_file = defaultdict(list)
    for r in rows(tables_dir, "badge_xml_lines"):
        by_file[r["file_name"]].append(r)
    out = []
    for name, lines in by_file.items():
        lines.sort(key=lambda r: r["line_no"])
        kinds = [classify_line(r["line"])[0] for r in lines]
        non_blank = [r for r, k in zip(lines, kinds) if k != "blank"]
        last = non_blank[-1]["line"] if non_blank else None
        last = None if last is None else (last[:-1] if last.endswith("\r") else last).strip(" \t\r\n")
        out.append((
            name, len(lines), kinds.count("element"), kinds.count("corrupt"), kinds.count("blank"),
            sum(r["line"].endswith("\r") for r in lines), kinds[0] == "prolog", last == "</badges>",
        ))
    return out


def inferred_types(tables_dir: str) -> dict[str, str]:
    values = defaultdict(list)
    for r in rows(tables_dir, "badge_xml_lines"):
        kind, attrs = classify_line(r["line"])
        if kind == "element":
            for k, v in attrs.items():
                values["_" + k].append(v.strip(_CTRL))
    fits = {
        "bigint": lambda v: parse_long(v) is not None,
        "double": lambda v: re.fullmatch(r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", v) is not None,
        "boolean": lambda v: v.lower() in ("true", "false"),
        "timestamp": lambda v: parse_date(v) is not None,
    }
    out = {}
    for col, vals in values.items():
        vals = [v for v in vals if v != ""]
        chosen = "string"
        if vals:
            for t in ("bigint", "double", "boolean", "timestamp"):
                if all(fits[t](v) for v in vals):
                    chosen = t
                    break
        out[col] = chosen
    return out


# --- lenient parsing of text attributes ------------------------------------


def lenient_long(v, bits=64):
    if v is None:
        return None
    v = v.strip(_CTRL)
    if not re.fullmatch(r"[+-]?[0-9]+", v):
        return None
    n = int(v)
    return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None


def lenient_date(v):
    if v is None:
        return None
    v = v.strip(_CTRL)
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})([T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.([0-9]{1,6}))?)?", v)
    if not m:
        return None
    try:
        return dt.datetime(
            int(m[1]), int(m[2]), int(m[3]), int(m[5] or 0), int(m[6] or 0), int(m[7] or 0),
            int((m[9] or "0").ljust(6, "0")), tzinfo=UTC,
        )
    except ValueError:
        return None


def lenient_bool(v):
    if v is None:
        return None
    v = v.strip(_CTRL).lower()
    if v in ("true", "t", "yes", "y", "1"):
        return True
    if v in ("false", "f", "no", "n", "0"):
        return False
    return None


def lenient_row(r: dict) -> tuple:
    return (
        lenient_long(r["_Id"]), lenient_long(r["_UserId"]), r["_Name"], lenient_date(r["_Date"]),
        lenient_long(r["_Class"], 32), lenient_bool(r["_TagBased"]),
    )


CONFORMS = {
    "_Id": lambda v: lenient_long(v) is not None,
    "_UserId": lambda v: lenient_long(v) is not None,
    "_Name": lambda v: True,
    "_Date": lambda v: lenient_date(v) is not None,
    "_Class": lambda v: lenient_long(v, 32) is not None,
    "_TagBased": lambda v: lenient_bool(v) is not None,
}


def nonconforming(tables_dir: str) -> Counter:
    c = Counter()
    for r in rows(tables_dir, "badge_attr_strings"):
        for col, ok in CONFORMS.items():
            v = r[col]
            if v is not None and not ok(v):
                c[(col, v)] += 1
    return c
