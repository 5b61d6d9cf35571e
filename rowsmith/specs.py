"""Declared schemas and table specs.

Every reader in the library passes one of these schemas to Spark, so no job pays for
an inference pass and a dirty value can never change a column's type.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Attributes of one <row> element of Badges.xml, typed as the dump means them.
BADGE_AWARDS = T.StructType(
    [
        T.StructField("_Id", T.LongType()),
        T.StructField("_UserId", T.LongType()),
        T.StructField("_Name", T.StringType()),
        T.StructField("_Date", T.TimestampType()),
        T.StructField("_Class", T.LongType()),
        T.StructField("_TagBased", T.BooleanType()),
    ]
)

BADGE_COLUMNS = [f.name for f in BADGE_AWARDS.fields]
BADGE_PAYLOAD = ["_UserId", "_Name", "_Date", "_Class", "_TagBased"]

# The same attributes before any cast.
BADGE_ATTR_STRINGS = T.StructType([T.StructField(c, T.StringType()) for c in BADGE_COLUMNS])

# A dump file as numbered text lines.
DUMP_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Attributes of one <row> element of Users.xml.
SITE_USERS = T.StructType(
    [
        T.StructField("_Id", T.LongType()),
        T.StructField("_AccountId", T.LongType()),
        T.StructField("_DisplayName", T.StringType()),
        T.StructField("_Reputation", T.LongType()),
        T.StructField("_CreationDate", T.TimestampType()),
        T.StructField("_LastAccessDate", T.TimestampType()),
        T.StructField("_Location", T.StringType()),
        T.StructField("_WebsiteUrl", T.StringType()),
        T.StructField("_AboutMe", T.StringType()),
        T.StructField("_Views", T.LongType()),
        T.StructField("_UpVotes", T.LongType()),
        T.StructField("_DownVotes", T.LongType()),
    ]
)

USER_COLUMNS = [f.name for f in SITE_USERS.fields]
USER_TEXT_COLUMNS = ["_DisplayName", "_Location", "_WebsiteUrl", "_AboutMe"]

# Change feed of award rows: one event per seq, payload NULL on deletes.
BADGE_DELTAS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("delivery_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("change", T.StringType()),
    ]
    + list(BADGE_AWARDS.fields)
)

TABLE_SCHEMAS = {
    "badge_awards": BADGE_AWARDS,
    "badge_attr_strings": BADGE_ATTR_STRINGS,
    "badge_xml_lines": DUMP_LINES,
    "users_xml_lines": DUMP_LINES,
    "site_users": SITE_USERS,
    "badge_deltas": BADGE_DELTAS,
}

# Types each badge attribute should carry, as Spark type names.
BADGE_EXPECTED_TYPES = {
    "_Id": "bigint",
    "_UserId": "bigint",
    "_Name": "string",
    "_Date": "timestamp",
    "_Class": "int",
    "_TagBased": "boolean",
}

# What the dump itself should hold: the class is a plain XML integer.
BADGE_DUMP_TYPES = dict(BADGE_EXPECTED_TYPES, _Class="bigint")


@dataclass(frozen=True)
class ColumnSpec:
    """One column of a table spec: where it comes from and what it becomes."""

    source: str
    target: str
    dtype: str
    normalize: str | None = None  # "trim", "trim_lower" or None


@dataclass(frozen=True)
class TableSpec:
    """Drives reading, cleaning and publishing of one dump table.

    ``name`` is also the root tag of the table's dump file.
    """

    name: str
    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...] = ()
    partition_source: str | None = None  # timestamp column whose UTC year partitions
    partition_column: str | None = None
    dump_file: str | None = None  # the table's file name in a site's dump folder


BADGES_SPEC = TableSpec(
    name="badges",
    columns=(
        ColumnSpec("_Id", "id", "bigint"),
        ColumnSpec("_UserId", "user_id", "bigint"),
        ColumnSpec("_Name", "name", "string", "trim_lower"),
        ColumnSpec("_Date", "date", "timestamp"),
        ColumnSpec("_Class", "badge_class", "int"),
        ColumnSpec("_TagBased", "tag_based", "boolean"),
    ),
    key=("id",),
    partition_source="date",
    partition_column="badge_year",
    dump_file="Badges.xml",
)

USERS_SPEC = TableSpec(
    name="users",
    columns=(
        ColumnSpec("_Id", "id", "bigint"),
        ColumnSpec("_AccountId", "account_id", "bigint"),
        ColumnSpec("_DisplayName", "display_name", "string", "trim"),
        ColumnSpec("_Reputation", "reputation", "bigint"),
        ColumnSpec("_CreationDate", "creation_date", "timestamp"),
        ColumnSpec("_LastAccessDate", "last_access_date", "timestamp"),
        ColumnSpec("_Location", "location", "string", "trim"),
        ColumnSpec("_WebsiteUrl", "website_url", "string"),
        ColumnSpec("_AboutMe", "about_me", "string"),
        ColumnSpec("_Views", "views", "bigint"),
        ColumnSpec("_UpVotes", "up_votes", "bigint"),
        ColumnSpec("_DownVotes", "down_votes", "bigint"),
    ),
    key=("id",),
    partition_source="creation_date",
    partition_column="creation_year",
    dump_file="Users.xml",
)


SPARK_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
}


def clean_schema(spec: TableSpec) -> T.StructType:
    """Schema of a spec's published table, partition column last."""
    fields = [T.StructField(c.target, SPARK_TYPES[c.dtype]) for c in spec.columns]
    if spec.partition_column:
        fields.append(T.StructField(spec.partition_column, T.IntegerType()))
    return T.StructType(fields)
